"""Sketch-based summaries that stay cheap over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_series(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct series per area label."""
    return (
        raw.where(F.col("geo").isNotNull())
        .groupBy("geo")
        .agg(F.approx_count_distinct("vector", rsd).cast("bigint").alias("approx_series"))
    )


def approx_generation_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of generation per source."""
    q = F.percentile_approx("generation_mwh", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(q.alias("q"))
        .select(
            "source",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_top_areas(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k area labels with the most raw rows.

    Counting per label is a map-side-combined aggregate (one row per label and
    task reaches the shuffle), so the counts are exact at the price of a sketch;
    the top k is a distributed take-ordered.
    """
    return (
        raw.where(F.col("geo").isNotNull())
        .groupBy("geo")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
        .orderBy(F.desc("approx_rows"), F.asc("geo"))
        .limit(k)
    )
