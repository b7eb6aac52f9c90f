"""Analyst reviews of net-negative values: the open queue and conflicting verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmart.functions.months import parse_month


def reviewed_months(reviews: DataFrame) -> DataFrame:
    """Reviews keyed by series and parsed month; reviews without a month cover nothing."""
    return reviews.withColumn("month", parse_month("REF_DATE")).where(F.col("month").isNotNull())


def unreviewed_negatives(clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """Net-negative clean rows that no review covers: the investigation queue."""
    covered = reviewed_months(reviews).select(
        F.col("VECTOR").alias("vector"), F.col("month").alias("date")
    )
    return (
        clean.where(F.col("generation_mwh") < 0)
        .join(covered, ["vector", "date"], "left_anti")
        .select("vector", "date", "region", "source", "generation_mwh")
    )


def review_conflicts(reviews: DataFrame) -> DataFrame:
    """Series months with two or more distinct verdicts, and the verdict that stands."""
    grouped = reviewed_months(reviews).groupBy(
        F.col("VECTOR").alias("vector"), "month"
    ).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.array_sort(F.collect_set("verdict")).alias("verdicts"),
        F.max_by(F.struct("verdict"), F.struct("reviewed_at", "review_id")).alias("latest"),
    )
    return grouped.where(F.size("verdicts") >= 2).select(
        "vector", "month", "n_reviews", "verdicts", F.col("latest.verdict").alias("latest_verdict")
    )
