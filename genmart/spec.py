"""Fixed labels, thresholds and column names of the feed, in one place."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The sixteen header names of the feed's CSV data member, in the published order.
FEED_HEADERS = (
    "REF_DATE",
    "GEO",
    "DGUID",
    "Class of electricity producer",
    "Type of electricity generation",
    "UOM",
    "UOM_ID",
    "SCALAR_FACTOR",
    "SCALAR_ID",
    "VECTOR",
    "COORDINATE",
    "VALUE",
    "STATUS",
    "SYMBOL",
    "TERMINATED",
    "DECIMALS",
)

# Header names that do not simply map to their lower-case form.
HEADER_RENAMES = {
    "Class of electricity producer": "producer_class",
    "Type of electricity generation": "generation_type",
    "VALUE": "value_mwh",
}


def raw_column_name(header: str) -> str:
    """Column name of a feed header in the raw table."""
    return HEADER_RENAMES.get(header, header.lower())


RAW_TEXT_COLUMNS = tuple(raw_column_name(h) for h in FEED_HEADERS)

# Integer header fields that become integers once a delivery is merged into the history.
RAW_INT_COLUMNS = ("uom_id", "scalar_id", "decimals")

# Text written for a missing value in feed CSVs; any of these reads back as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
)

# Name of the data member inside a delivery archive; the metadata member is ignored.
DATA_MEMBER = "25100015.csv"


@dataclass(frozen=True)
class Spec:
    """Labels and limits that define the clean table and its gates."""

    national_label: str = "Canada"
    source_total_prefix: str = "Total"
    producer_total_label: str = "Total all classes of electricity producer"
    utility_label: str = "Utility producers"
    industrial_label: str = "Industrial producers"
    all_types_label: str = "Total all types of electricity generation"
    non_combustible_label: str = "Total non-combustible generation"
    anomaly_threshold_mwh: float = -150000.0
    future_months_allowed: int = 2
    preferred_region: str = "Ontario"
    as_of: dt.date = dt.date(2027, 1, 1)
    # Raw column -> clean column, in the order of the clean table (producer class
    # is used by the filters and then dropped).
    rename: tuple = field(
        default=(
            ("ref_date", "date"),
            ("geo", "region"),
            ("producer_class", "producer_class"),
            ("generation_type", "source"),
            ("value_mwh", "generation_mwh"),
            ("vector", "vector"),
        )
    )


DEFAULT_SPEC = Spec()

CLEAN_COLUMNS = ("date", "region", "source", "generation_mwh", "vector")
