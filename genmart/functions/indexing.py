"""Dense 0-based positions in a global order, computed without a single-task window.

A window ordered over the whole table moves every row into one task. Instead the
rows are range-partitioned on the order and sorted inside each partition, which
numbers them locally with no further shuffle; each row is then shifted by the row
counts of the partitions before it. The numbered rows are stored once (a reliable
checkpoint in the session's checkpoint folder), so the counts and the rows come
from the same partitions. Only one count per partition is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genmart.session import materialize

# monotonically_increasing_id keeps the row's index within its partition in the
# low 33 bits and the partition index above them.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def dense_positions(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add `name`: 0 .. n-1 in the order given by `order` (ties in any order).

    `order` holds sort expressions (e.g. F.asc_nulls_last("region")). Range
    partitioning spreads equal-width slices of the order over tasks, so no task
    holds more than its slice; the partition offsets are a broadcast of at most
    `partitions` rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION_MASK)))
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
