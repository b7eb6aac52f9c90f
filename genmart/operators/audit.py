"""Audits of the landed history: labels, repeated lines, deliveries, coverage, gaps
and a quarantine split of bad rows."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genmart.functions.months import parse_month, utc_month
from genmart.functions.values import is_missing
from genmart.operators.current import newest_per_key
from genmart.operators.rollups import dimension_column
from genmart.spec import DEFAULT_SPEC, Spec

LABEL_COLUMNS = ("geo", "producer_class", "generation_type")


def label_conformance(raw: DataFrame, geographies: DataFrame, members: DataFrame) -> DataFrame:
    """Raw labels equal to no published member name, byte for byte, with their row counts.

    One scan stacks the three label columns, partial aggregation collapses repeats,
    and an anti-join against the known names keeps the nonconforming ones (null
    never matches, so it is reported as a value).
    """
    stacked = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in LABEL_COLUMNS])
        ).alias("l")
    ).select("l.*")
    counts = stacked.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    known = geographies.select(F.lit("geo").alias("column_name"), F.col("GEO").alias("label")).unionByName(
        members.select(dimension_column("dimension").alias("column_name"), F.col("member_name").alias("label"))
    )
    return counts.join(known.distinct(), ["column_name", "label"], "left_anti")


def repeated_lines(raw: DataFrame) -> DataFrame:
    """File lines (delivery_id, line_no) landed more than once, with their copies."""
    return (
        raw.groupBy("delivery_id", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def series_label_drift(raw: DataFrame) -> DataFrame:
    """Series delivered under two or more distinct area labels, labels sorted."""
    labels = raw.groupBy("vector").agg(F.array_sort(F.collect_set("geo")).alias("labels"))
    return labels.select(
        "vector", F.size("labels").cast("bigint").alias("n_labels"), "labels"
    ).where(F.col("n_labels") >= 2)


def delivery_summary(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Per delivery request: rows, distinct lines, series and months that landed."""
    month = parse_month("ref_date")
    lines = raw.groupBy("delivery_id", "line_no", "vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min(month).alias("first"), F.max(month).alias("last")
    )
    series = lines.groupBy("delivery_id", "vector").agg(
        F.sum("copies").alias("copies"),
        F.count("line_no").alias("lines"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    landed = series.groupBy("delivery_id").agg(
        F.sum("copies").alias("n_rows"),
        F.sum("lines").alias("n_lines"),
        F.count("vector").alias("n_series"),
        F.min("first").alias("month_min"),
        F.max("last").alias("month_max"),
    )
    joined = deliveries.join(landed, "delivery_id", "left")
    return joined.select(
        "delivery_id",
        "state",
        "api_status",
        "row_count",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_series", F.lit(0)).cast("bigint").alias("n_series"),
        "month_min",
        "month_max",
        (F.col("row_count") == F.coalesce("n_lines", F.lit(0))).alias("count_matches"),
    )


def request_outcomes(deliveries: DataFrame) -> DataFrame:
    """Requests to the feed per UTC month: total, succeeded, failed, forced."""
    ok = F.coalesce(F.col("api_status") == F.lit("SUCCESS"), F.lit(False))
    return (
        deliveries.groupBy(utc_month("requested_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(ok).alias("n_success"),
            F.count_if(~ok).alias("n_failed"),
            F.count_if(F.coalesce(F.col("forced_refresh"), F.lit(False))).alias("n_forced"),
        )
    )


def series_coverage(current: DataFrame, raw: DataFrame) -> DataFrame:
    """Per series of the current cube: span, months, months with a value, ended flag."""
    spans = current.groupBy("vector").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("n_months"),
        F.count("value_mwh").alias("n_with_value"),
    )
    ended = raw.groupBy("vector").agg(
        F.max(F.coalesce(F.col("terminated") == F.lit("t"), F.lit(False))).alias("terminated")
    )
    return spans.join(ended, "vector", "left").select(
        "vector",
        "first_month",
        "last_month",
        "n_months",
        "n_with_value",
        F.coalesce("terminated", F.lit(False)).alias("terminated"),
    )


def series_gaps(current: DataFrame) -> DataFrame:
    """Calendar months inside each series' span that have no row in the current cube."""
    spans = current.groupBy("vector").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = spans.select(
        "vector",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return months.join(current.select("vector", "month"), ["vector", "month"], "left_anti")


REASONS = (
    "bad_month",
    "below_threshold",
    "future_month",
    "missing_value",
    "null_label",
    "repeated_line",
)


def _failures(spec: Spec, as_of: dt.date | None) -> Column:
    """A bit for each of REASONS that a row fails by itself."""
    month, value = parse_month("ref_date"), F.col("value_mwh")
    cutoff = F.add_months(F.lit(as_of or spec.as_of), spec.future_months_allowed)
    checks = {
        "bad_month": month.isNull(),
        "below_threshold": value < spec.anomaly_threshold_mwh,
        "future_month": month > cutoff,
        "missing_value": is_missing("value_mwh"),
        "null_label": F.col("geo").isNull() | F.col("producer_class").isNull() | F.col("generation_type").isNull(),
    }
    bits = [F.when(check, 1 << REASONS.index(name)).otherwise(0) for name, check in checks.items()]
    return reduce(Column.bitwiseOR, bits)


def quarantined_lines(raw: DataFrame, spec: Spec = DEFAULT_SPEC, as_of: dt.date | None = None) -> DataFrame:
    """Per bad (delivery_id, line_no): every reason it fails, in alphabetical order, and its copies.

    Only the two keys, a count and the reasons as bits are shuffled.
    """
    lines = raw.select("delivery_id", "line_no", _failures(spec, as_of).alias("bits")).groupBy("delivery_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.bit_or("bits").alias("bits")
    )
    reasons = [F.when(F.col("bits").bitwiseAND(1 << k) != 0, F.lit(name)) for k, name in enumerate(REASONS[:-1])]
    reasons.append(F.when(F.col("copies") > 1, F.lit(REASONS[-1])))
    found = lines.select("delivery_id", "line_no", F.array_compact(F.array(*reasons)).alias("reasons"), "copies")
    return found.where(F.size("reasons") > 0)


def accepted_rows(raw: DataFrame, spec: Spec = DEFAULT_SPEC, as_of: dt.date | None = None) -> DataFrame:
    """One copy of each line that fails for no reason but a repeated landing."""
    return newest_per_key(raw.where(_failures(spec, as_of) == 0), ("delivery_id", "line_no"), counted=raw)
