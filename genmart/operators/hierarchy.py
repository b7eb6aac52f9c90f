"""Walking parent links: geography ancestors and the producer-class / type trees.

Both walks advance one level per iteration with a join of the open chains against
the member table, so the work is distributed and the number of iterations is the
depth of the deepest chain (a visited list stops cycles). Only the emptiness of
the open set is checked on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cut the lineage of the open set after this many levels, so deep hierarchies do
# not grow an unbounded plan.
CHECKPOINT_EVERY = 8


def _cut(df: DataFrame, level: int) -> DataFrame:
    if level % CHECKPOINT_EVERY == 0 and df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def geography_ancestors(geographies: DataFrame) -> DataFrame:
    """Every ancestor reached from each member by following parent_dguid.

    The chain stops after a null parent, after an ancestor missing from the table
    (listed with known = false), or before a dguid already on the chain.
    """
    nodes = geographies.select(F.col("DGUID").alias("node"), F.col("parent_dguid").alias("node_parent"))
    present = nodes.select(F.col("node").alias("ancestor_dguid")).distinct().withColumn("known", F.lit(True))
    start = geographies.where(F.col("parent_dguid").isNotNull()).select(
        "member_id",
        F.col("parent_dguid").alias("ancestor_dguid"),
        F.lit(1).alias("depth"),
        F.array(F.col("DGUID")).alias("visited"),
    )
    level = start.where(~F.array_contains("visited", F.col("ancestor_dguid")))
    level = level.join(present, "ancestor_dguid", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    found = [level.select("member_id", "ancestor_dguid", "depth", "known")]
    n = 1
    while True:
        nxt = (
            level.where(F.col("known"))
            .join(nodes, F.col("ancestor_dguid") == F.col("node"), "inner")
            .where(F.col("node_parent").isNotNull())
            .select(
                "member_id",
                F.col("node_parent").alias("ancestor_dguid"),
                (F.col("depth") + 1).alias("depth"),
                F.concat("visited", F.array(F.col("ancestor_dguid"))).alias("visited"),
            )
            .where(~F.array_contains("visited", F.col("ancestor_dguid")))
            .join(present, "ancestor_dguid", "left")
            .withColumn("known", F.coalesce("known", F.lit(False)))
        )
        n += 1
        nxt = _cut(nxt, n)
        if nxt.isEmpty():
            break
        found.append(nxt.select("member_id", "ancestor_dguid", "depth", "known"))
        level = nxt
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select("member_id", "ancestor_dguid", F.col("depth").cast("int"), "known")


def member_hierarchy(members: DataFrame) -> DataFrame:
    """Root, depth and root-to-member path of every member, per dimension.

    The walk follows parent_member_id within the dimension until a null parent, a
    parent missing from the table, or a member already on the path.
    """
    nodes = members.select(
        F.col("dimension").alias("node_dimension"),
        F.col("member_id").alias("node"),
        F.col("member_name").alias("node_name"),
        F.col("parent_member_id").alias("node_parent"),
    )
    state = members.select(
        "dimension",
        "member_id",
        F.col("member_id").alias("at"),
        F.col("parent_member_id").alias("next"),
        F.lit(0).alias("depth"),
        F.array(F.col("member_name")).alias("path"),
        F.array(F.col("member_id")).alias("visited"),
    )
    done = []
    n = 0
    while True:
        stepped = state.join(
            nodes,
            (F.col("dimension") == F.col("node_dimension")) & (F.col("next") == F.col("node")),
            "left",
        ).drop("node_dimension")
        can_move = (
            F.col("next").isNotNull() & F.col("node").isNotNull() & ~F.array_contains("visited", F.col("next"))
        )
        stepped = stepped.withColumn("moves", can_move)
        done.append(
            stepped.where(~F.col("moves")).select(
                "dimension", "member_id", F.col("at").alias("root_member_id"), "depth", "path"
            )
        )
        state = stepped.where(F.col("moves")).select(
            "dimension",
            "member_id",
            F.col("node").alias("at"),
            F.col("node_parent").alias("next"),
            (F.col("depth") + 1).alias("depth"),
            F.concat(F.array(F.col("node_name")), F.col("path")).alias("path"),
            F.concat("visited", F.array(F.col("node"))).alias("visited"),
        )
        n += 1
        state = _cut(state, n)
        if state.isEmpty():
            break
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select(
        "dimension",
        F.col("member_id").cast("int"),
        F.col("root_member_id").cast("int"),
        F.col("depth").cast("int"),
        "path",
    )
