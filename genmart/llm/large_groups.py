"""A join of rows with their groups that doesn't bring the rows of a large group together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group is large if it has at least this fraction of all rows; there can't be more large groups than this.
LARGE = 1000


def with_groups(rows: DataFrame, groups: DataFrame, key: str, spread: Column) -> DataFrame:
    """Each row with the other columns of its group, as the struct `group`; null for a row without one.

    `groups` is stored, and has one row per value of the column `key` (long) and, as `members`, how
    many of `rows` have it. Large groups are few, so they are sent to every task. The rest are
    joined by key, while rows of large groups are dealt by the hash `spread` of each.
    """
    described = groups.select(F.col(key).alias("_key"), F.struct(*(x for x in groups.columns if x != key)).alias("group"))
    total = groups.agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    is_large = F.col("group.members") * LARGE >= total
    large = F.broadcast(described.where(is_large).select(F.col("_key").alias("_large_key"), F.col("group").alias("_large")))
    marked = rows.join(large, F.col(key) == F.col("_large_key"), "left")
    marked = marked.withColumn("_dealt", F.when(F.col("_large").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(spread))
    others = described.where(~is_large)
    joined = marked.join(others, (F.col("_dealt") == F.col("_key")) & (F.col("_dealt") == F.col(key)), "left")
    return joined.withColumn("group", F.coalesce("_large", "group")).drop("_large", "_large_key", "_dealt", "_key")
