"""Connected components of a graph given as a table of links, without gathering it anywhere.

Every round hangs nodes on smaller ones that they are linked with, until each hangs on the smallest
of its component. Rounds follow each other through reliable checkpoints, so a lost executor costs no
more than the round it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def checkpointed(frame: DataFrame) -> DataFrame:
    """Store the rows in the session's checkpoint folder, which every executor must reach."""
    context = frame.sparkSession.sparkContext
    folder = frame.sparkSession.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder)
    return frame.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    `links` has two columns of one type, in any order and with repeats; links of a node to itself
    and links with a null end don't count. The result has `node` and `component`, the smallest
    node that links lead to. An empty table gives an empty result.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    edges = checkpointed(edges.distinct())
    own = Window.partitionBy("node")
    while True:
        # What a node hangs on may hang on a smaller one itself; then the node does too.
        least = edges.groupBy(F.col("node").alias("above")).agg(F.min("to").alias("least"))
        moved = edges.join(least, F.col("to") == F.col("above"), "left").select("node", F.coalesce("least", "to").alias("to"), F.col("least").isNotNull().alias("moved"))
        # Of several nodes that one hangs on, the smallest stays, and the others hang on it.
        moved = moved.groupBy("node", "to").agg(F.max("moved").alias("moved")).withColumn("least", F.min("to").over(own))
        is_least = F.col("to") == F.col("least")
        moved = moved.select(F.when(is_least, F.col("node")).otherwise(F.col("to")).alias("node"), F.col("least").alias("to"), (F.col("moved") | ~is_least).alias("moved"))
        moved = checkpointed(moved)
        edges = moved.drop("moved")
        if not moved.agg(F.max("moved")).first()[0]:
            break
    smallest = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.withColumnRenamed("to", "component").unionByName(smallest)
