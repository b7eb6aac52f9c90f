"""From raw feed rows to the clean long table.

The raw cube mixes detail and totals on three axes (area, type of generation,
class of producer). Summing it as delivered double-counts, so cleaning keeps one
level per axis: every area but the national total, every individual type, and the
all-classes producer total. Text is compared exactly throughout; padded or
re-encoded labels are distinct members and surface in the audits instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genmart.functions.months import is_valid_month, parse_month
from genmart.functions.values import is_missing, keeps_detail_level
from genmart.spec import CLEAN_COLUMNS, DEFAULT_SPEC, Spec


class MonthFormatError(ValueError):
    """Reference-month text that is neither empty nor a year-month."""


def select_rename(raw: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Keep the six columns the jobs use, in fixed order, under their clean names.

    Values are unchanged (NaN stays NaN); a missing source column is an analysis error.
    """
    missing = [src for src, _ in spec.rename if src not in raw.columns]
    if missing:
        raise ValueError(f"raw table lacks columns: {missing}")
    return raw.select(*[F.col(src).alias(dst) for src, dst in spec.rename])


def remove_rollups(renamed: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Drop the national, type-total and producer-class rows, then the producer column."""
    return renamed.where(
        keeps_detail_level("region", "source", "producer_class", spec)
    ).drop("producer_class")


def drop_missing_counts(rows: DataFrame) -> DataFrame:
    """One row: rows in, rows dropped for a null or NaN measure, rows kept."""
    return rows.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(is_missing("generation_mwh")).alias("rows_dropped"),
    ).select(
        "rows_in", "rows_dropped", (F.col("rows_in") - F.col("rows_dropped")).alias("rows_out")
    )


def drop_missing(rows: DataFrame) -> DataFrame:
    """Drop rows whose measure is null or NaN; zero and negatives stay."""
    return rows.where(~is_missing("generation_mwh"))


def canonical_order(prefix: str = "") -> list[Column]:
    """Region, source, date ascending with nulls last (text by code point)."""
    return [F.asc_nulls_last(f"{prefix}{c}") for c in ("region", "source", "date")]


def canonical_tiebreak() -> list[Column]:
    """Extra sort keys that split ties so range partitions stay balanced."""
    return [F.asc_nulls_last("vector"), F.asc_nulls_last("generation_mwh")]


def require_valid_months(raw: DataFrame) -> None:
    """Action: fail if any raw row, even one later removed, has a malformed month."""
    bad = raw.where(~is_valid_month("ref_date")).select("ref_date").limit(5).collect()
    if bad:
        examples = ", ".join(repr(r.ref_date) for r in bad)
        raise MonthFormatError(f"reference months that are not YYYY-MM: {examples}")


def clean_rows(raw: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Rename, parse months, remove embedded totals and drop missing measures (lazy).

    The month check is separate (require_valid_months) because it must see every
    raw row, while Catalyst would otherwise push the filters below the parse.
    """
    renamed = select_rename(raw, spec).withColumn("date", parse_month("date"))
    kept = drop_missing(remove_rollups(renamed, spec))
    return kept.select(*CLEAN_COLUMNS)


def clean_stats(raw: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """One row from one pass over the raw table: malformed months over every row,
    rows left after the totals are removed, and those with a missing measure."""
    kept = keeps_detail_level("geo", "generation_type", "producer_class", spec)
    return raw.agg(
        F.count_if(~is_valid_month("ref_date")).alias("bad_months"),
        F.count_if(kept).alias("rows_in"),
        F.count_if(kept & is_missing("value_mwh")).alias("rows_dropped"),
    )


def clean_generation(raw: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """The clean long table, validated and sorted by region, source, date (nulls last).

    Runs the month check as an action first and raises MonthFormatError on bad text.
    """
    require_valid_months(raw)
    return clean_rows(raw, spec).orderBy(*canonical_order())


def parse_month_report(raw: DataFrame) -> DataFrame:
    """One row per distinct ref_date text: its date, whether it is valid, and its row count."""
    return (
        raw.groupBy("ref_date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "ref_date",
            parse_month("ref_date").alias("date"),
            is_valid_month("ref_date").alias("valid"),
            "n_rows",
        )
    )
