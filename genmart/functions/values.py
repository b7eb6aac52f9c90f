"""Measure and label predicates that keep nulls visible."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from genmart.spec import DEFAULT_SPEC, NULL_TOKENS, Spec


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is the feed's other spelling of a missing measure; make it SQL NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c) -> Column:
    """Null or NaN; zero and negative values are present values."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def null_token_to_null(c) -> Column:
    """Empty text and the usual missing-value tokens become null; '..' stays text."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def not_national(region, spec: Spec = DEFAULT_SPEC) -> Column:
    """Region is not exactly the national label; a null region is kept."""
    return ~_col(region).eqNullSafe(F.lit(spec.national_label))


def not_source_total(source, spec: Spec = DEFAULT_SPEC) -> Column:
    """Source does not begin with the exact total prefix; a null source is kept."""
    return ~F.coalesce(_col(source).startswith(spec.source_total_prefix), F.lit(False))


def is_producer_total(producer_class, spec: Spec = DEFAULT_SPEC) -> Column:
    """Producer class is exactly the all-classes total; null is not."""
    return F.coalesce(_col(producer_class) == F.lit(spec.producer_total_label), F.lit(False))


def keeps_detail_level(region, source, producer_class, spec: Spec = DEFAULT_SPEC) -> Column:
    """One level per axis: areas, individual types, all classes of producer."""
    return (
        not_national(region, spec)
        & not_source_total(source, spec)
        & is_producer_total(producer_class, spec)
    )
