"""Parquet tables partitioned by month that a stream keeps up to date.

A micro-batch rewrites the months that it touches by Spark's dynamic partition overwrite. Should it
stop midway, the stream replays it, so merging the same rows again must change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genmart.session import materialize
from genmart.sources import store


def read_months(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at `path`; empty if no batch has written it yet."""
    if not store.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_months(rows: DataFrame, path: str) -> None:
    """Store the rows in place of the months that they have; other months stay as they are."""
    # Rebalancing gives small months one file each, and splits large ones over several tasks.
    writer = rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(path)


def merge_months(changes: DataFrame, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge new rows into their months of the table at `path`; return all rows of these months.

    `merge` collapses the union of stored and new rows, and keeps some of each month.
    """
    changes = changes.persist()
    # There are as many months as the calendar has, however many rows.
    touched = [row.month for row in changes.select("month").distinct().collect()]
    old = read_months(changes.sparkSession, path, schema).where(F.col("month").isin(touched))
    # A table can't be overwritten while it is read, so the merged rows are stored first.
    merged = materialize(merge(old.unionByName(changes)))
    changes.unpersist()
    replace_months(merged, path)
    return merged
