"""How the feed revises itself: re-deliveries per series month and their timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genmart.functions.months import MICROS_PER_DAY, month_index, utc_micros, utc_month
from genmart.functions.values import nan_to_null
from genmart.operators.current import delivery_order, with_month


def revision_history(raw: DataFrame) -> DataFrame:
    """Per vector and month: deliveries, first and latest value and landing, revised flag.

    The distinct deliveries and values of one series month are few (at most one per
    delivery of the feed), so they are counted as set sizes: one hash aggregate with
    map-side partial sets, instead of the row expansion that two exact distinct
    counts in one aggregate would need. Adding 0.0 makes -0.0 and 0.0 one value.
    """
    rows = with_month(raw).withColumn("value", nan_to_null("value_mwh"))
    order = delivery_order()
    agg = rows.groupBy("vector", "month").agg(
        F.size(F.collect_set("delivery_id")).cast("bigint").alias("n_deliveries"),
        F.min_by(F.struct("value"), order).alias("first"),
        F.max_by(F.struct("value"), order).alias("latest"),
        F.size(F.collect_set(F.col("value") + F.lit(0.0))).cast("bigint").alias("n_values"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("latest_landed"),
    )
    return agg.select(
        "vector",
        "month",
        "n_deliveries",
        F.col("first.value").alias("first_value"),
        F.col("latest.value").alias("latest_value"),
        "n_values",
        "first_landed",
        "latest_landed",
        (~F.col("first.value").eqNullSafe(F.col("latest.value"))).alias("revised"),
    )


def revision_steps(raw: DataFrame) -> DataFrame:
    """Every row after the first of its series month, with the previous row's value.

    Exact repeats share delivery_id and line_no, so they sort next to each other and
    are recognised against the previous row without a separate deduplication shuffle.
    """
    rows = with_month(raw).withColumn("value", nan_to_null("value_mwh"))
    w = Window.partitionBy("vector", "month").orderBy("landed_at", "delivery_id", "line_no")
    stepped = rows.select(
        "vector",
        "month",
        "delivery_id",
        "line_no",
        "landed_at",
        "value",
        F.lag("delivery_id").over(w).alias("prev_delivery"),
        F.lag("line_no").over(w).alias("prev_line"),
        F.lag("value").over(w).alias("prev_value"),
    )
    return stepped.where(
        F.col("prev_delivery").isNotNull()
        & ~((F.col("prev_delivery") == F.col("delivery_id")) & (F.col("prev_line") == F.col("line_no")))
    )


def revision_by_age(raw: DataFrame) -> DataFrame:
    """Revisions per age in months after the reference month, and how many change the value."""
    steps = revision_steps(raw).withColumn(
        "age_months", (month_index(utc_month("landed_at")) - month_index("month")).cast("int")
    )
    return steps.groupBy("age_months").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_if(~F.col("value").eqNullSafe(F.col("prev_value"))).alias("n_changed"),
    )


def late_first_releases(raw: DataFrame, late_days: int = 60) -> DataFrame:
    """Per month: series published, those first landed over `late_days` after month end."""
    first = with_month(raw).groupBy("vector", "month").agg(F.min("landed_at").alias("first_landed"))
    month_end_micros = (
        F.unix_date(F.add_months("month", 1)).cast("bigint") * F.lit(MICROS_PER_DAY)
    )
    lag = utc_micros("first_landed") - month_end_micros
    return (
        first.withColumn("lag_micros", lag)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_series"),
            F.count_if(F.col("lag_micros") > F.lit(late_days * MICROS_PER_DAY)).alias("n_late"),
            F.max("lag_micros").alias("max_lag"),
        )
        .select(
            "month",
            "n_series",
            "n_late",
            F.floor(F.col("max_lag") / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_lag_days"),
        )
    )
