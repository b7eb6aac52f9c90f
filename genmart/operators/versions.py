"""Published values over time: which value stood from when until when, and verdicts it has outrun."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genmart.functions.values import nan_to_null
from genmart.operators.current import with_month
from genmart.operators.reviews import reviewed_months


def _versions(rows: DataFrame) -> DataFrame:
    """Versions of rows that have a month; every window shares one shuffle on vector and month."""
    series_month = Window.partitionBy("vector", "month")
    landing = series_month.orderBy("landed_at", "delivery_id", "line_no")
    rows = rows.select("vector", "month", "landed_at", "delivery_id", "line_no", nan_to_null("value_mwh").alias("value_mwh"))
    # Of rows that landed at the same moment only the last was ever visible.
    seen = rows.withColumn("next", F.lead("landed_at").over(landing)).where(
        F.col("next").isNull() | (F.col("next") != F.col("landed_at"))
    )
    before = F.lag(F.struct("value_mwh")).over(landing)
    begins = seen.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.value_mwh").eqNullSafe(F.col("value_mwh"))
    )
    return begins.select(
        "vector",
        "month",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(landing).alias("valid_to"),
        "value_mwh",
        "delivery_id",
    )


def value_versions(raw: DataFrame) -> DataFrame:
    """One row per value that a series month held: when it became valid, and until when (null: still).

    The version with valid_from <= t and valid_to > t (or null) holds the value that was
    known at the moment t. A missing value is a version too; rows without a month are left out.
    """
    return _versions(with_month(raw))


def outdated_verdicts(reviews: DataFrame, raw: DataFrame) -> DataFrame:
    """Reviews with a verdict whose value has been revised since, with the value then and now.

    Only deliveries of reviewed series months are read into versions. A review without a
    month is left out; a value that is gone or missing now differs from any reviewed one.
    """
    judged = reviewed_months(reviews.where(F.col("verdict").isNotNull())).select(
        "review_id", F.col("VECTOR").alias("vector"), "month", "verdict", "reviewed_value", "reviewed_at"
    )
    reviewed = with_month(raw).join(judged.select("vector", "month"), ["vector", "month"], "left_semi")
    versions = _versions(reviewed).drop("delivery_id")
    open_end = F.col("valid_to").isNull()
    then = (F.col("valid_from") <= F.col("reviewed_at")) & (open_end | (F.col("valid_to") > F.col("reviewed_at")))
    # At most one version holds at a moment, so the maximum is its value.
    compared = judged.join(versions, ["vector", "month"], "left").groupBy(
        "review_id", "vector", "month", "verdict", "reviewed_value"
    ).agg(
        F.max(F.when(then, F.col("value_mwh"))).alias("value_then"),
        F.max(F.when(open_end, F.col("value_mwh"))).alias("value_now"),
    )
    return compared.where(~F.col("value_now").eqNullSafe(F.col("reviewed_value")))
