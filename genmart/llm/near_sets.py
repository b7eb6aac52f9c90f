"""Exact links between similar sets, found without listing the pairs of a large group.

Candidates come as keys: two sets that may be similar share a key. `families` joins the sets that
keys connect, at the cost of one row per set and key. `similar_links` then compares the sets of a
family block by block and returns enough links to connect all that are similar, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmart.llm.components import checkpointed, components

#: A block of a family holds about this many hashes and sets; two blocks are in memory at once.
BLOCK_HASHES, BLOCK_SETS = 400_000, 512
#: The blocks of a large family are dealt to so many tasks at least.
PARTS = 64


def families(keys: DataFrame) -> DataFrame:
    """Sets that shared keys connect, as (node, component), from rows of (node, key).

    A key that only one node has connects nothing. Of a key's nodes, each is linked with the
    smallest, so a key of a third of all rows gives as many links as rows.
    """
    first = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return components(keys.join(first.drop("last"), "key").where("node != first").select("node", "first"))


def similar_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the nodes whose sets are similar, from rows of (node, family, hashes).

    Two sets are similar when 100 * intersection >= percent * union. `hashes` holds a set's distinct
    64-bit hashes as bytes, one at least. Nodes of one family are connected by the result exactly
    when a chain of similar sets connects them; links inside a chain that is already connected may
    be left out.

    A family of one block is compared within the block. In a larger one each block is compared
    together with the first; whatever that doesn't connect with the family's largest group is
    packed anew and compared with every block. Of two similar sets in different groups, one is
    outside the largest, so no link between groups is missed. Copies of the first block, and of what
    is packed anew, go to PARTS tasks, so that none has to read a whole family.
    """
    packed = checkpointed(_packed(sets, least=2))

    alone = packed.where("blocks = 1").select("members", F.lit(None).cast(packed.schema["members"].dataType).alias("others"))
    large = packed.where("blocks > 1").withColumn("part", F.pmod("block", F.lit(PARTS)))
    parts = F.explode(F.sequence(F.lit(0), F.least(F.col("blocks"), F.lit(PARTS)) - 1)).alias("part")
    first = large.where("block = 0").select("family", parts, F.col("members").alias("others"))
    own = large.join(first, ["family", "part"]).select("members", F.when(F.col("block") > 0, F.col("others")).alias("others"))
    links = checkpointed(_compared(alone.unionByName(own), percent, all_members=False))
    if large.isEmpty():
        return links

    nodes = large.select("family", "block", F.explode("members.node").alias("node"))
    groups = nodes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = groups.groupBy("family", "component").count()
    largest = sizes.groupBy("family").agg(F.max(F.struct("count", "component")).alias("largest"))
    outside = groups.join(largest, "family").where("component != largest.component")
    outside = outside.groupBy("family", "block").agg(F.collect_set("node").alias("chosen"))
    chosen = F.filter("members", lambda x: F.array_contains("chosen", x["node"]))
    rest = large.join(outside, ["family", "block"]).select("family", F.inline(chosen))
    counts = large.groupBy("family").agg(F.max("blocks").alias("blocks"))
    rest = _packed(rest, least=1).drop("blocks").join(counts, "family").select("family", parts, "members")
    others = large.select("family", "part", F.col("members").alias("others"))
    return links.unionByName(_compared(rest.join(others, ["family", "part"]), percent, all_members=True))


def _packed(sets: DataFrame, least: int) -> DataFrame:
    """The sets of each family with at least so many, in as few blocks as hold them."""
    totals = sets.groupBy("family").agg(F.sum(F.length("hashes") / 8).alias("total"), F.count("*").alias("count")).where(F.col("count") >= least)
    blocks = F.ceil(F.greatest(F.col("total") / BLOCK_HASHES, F.col("count") / BLOCK_SETS)).cast("int")
    placed = sets.join(totals.select("family", blocks.alias("blocks")), "family")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
    members = F.collect_list(F.struct("node", "hashes")).alias("members")
    return placed.select("family", "blocks", block, "node", "hashes").groupBy("family", "blocks", "block").agg(members)


def _compared(blocks: DataFrame, percent: int, *, all_members: bool) -> DataFrame:
    """Links between the sets of `members` and `others`; with `all_members` each member is held against every set."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                nodes, sets = _sets(batch.column("members")[row])
                count = len(nodes) if all_members else 0
                if batch.column("others")[row].is_valid:
                    more = _sets(batch.column("others")[row])
                    nodes, sets = np.concatenate([nodes, more[0]]), sets + more[1]
                a, b = connecting_links(sets, percent, count).T
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    return blocks.select("members", "others").mapInArrow(compare, "a long, b long")


def _sets(members: pa.ListScalar) -> tuple[np.ndarray, list[np.ndarray]]:
    nodes, hashes = members.values.flatten()
    return nodes.to_numpy(zero_copy_only=False), [np.frombuffer(x.as_buffer(), np.uint64) for x in hashes]


def connecting_links(sets: list[np.ndarray], percent: int, count: int = 0) -> np.ndarray:
    """Links between similar sets, by their places, as few as connect them.

    With a `count`, only links of the first `count` sets with any others are looked for.
    """
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    group, seen, links = np.arange(len(sets)), np.zeros(len(sets), bool), []

    def compare(k: int) -> None:
        """Join the groups of all sets similar to this one."""
        own = np.zeros(len(values), np.int32)
        own[codes[starts[k] : starts[k] + sizes[k]]] = 1
        shared = np.add.reduceat(own[codes], starts)
        similar = np.flatnonzero(100 * shared.astype(np.int64) >= percent * (sizes + sizes[k] - shared))
        joined, first = np.unique(group[similar], return_index=True)
        links.extend((k, j) for j in similar[first] if group[j] != group[k])
        group[np.isin(group, joined)] = group[k]
        seen[k] = True

    if count:
        for k in range(count):
            compare(k)
    else:
        # One set of each group first; then all that don't belong to the largest group.
        alone = np.ones(len(sets), bool)
        for k in range(len(sets)):
            if alone[k]:
                compare(k)
                alone[group == group[k]] = False
        for k in np.flatnonzero((group != np.bincount(group).argmax()) & ~seen):
            compare(k)
    return np.array(links, np.int64).reshape(-1, 2)
