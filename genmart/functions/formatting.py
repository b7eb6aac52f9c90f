"""Display formatting of headline figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number_label(c) -> Column:
    """Round half to even, then write with comma thousands separators and no decimals

    Adding 0.0 turns a rounded negative zero into zero, so it is written "0".
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.format_number(F.bround(c, 0) + F.lit(0.0), 0)
