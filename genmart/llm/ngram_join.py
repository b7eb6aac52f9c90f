"""Groups of documents whose sets of word n-grams are alike, found by filters under many token orders.

Two similar sets are likely to have the same first token under any fixed order of all tokens. A key
joins the first tokens under several orders, so that candidates agree under each of them. There are
so many keys, each with orders of its own, that a similar pair practically always shares one. The
whole sets of candidates are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmart.llm import words
from genmart.llm.components import checkpointed, components
from genmart.llm.large_groups import with_groups
from genmart.llm.near_sets import families, similar_links

#: Under so many orders at once two sets must have the same first token to be candidates.
ORDERS = 4
#: The chance that two sets which are just similar enough share no key.
MISSED = 1e-12

_TOKENS_AT_ONCE = 1024


def order_factors(percent: int) -> np.ndarray:
    """One row of ORDERS factors per key; an order sorts tokens by their product with its factor."""
    keys = max(1, ceil(log(MISSED) / log(max(1e-9, 1 - (percent / 100) ** ORDERS))))
    return np.random.default_rng(31).integers(0, 2**63, (keys, ORDERS), np.uint64) * np.uint64(2) + np.uint64(1)


def first_token_keys(tokens: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The keys of a set, each a hash of its first tokens under the orders of one row of `factors`."""
    if not len(tokens):
        return tokens
    first = np.full(factors.size, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(tokens), _TOKENS_AT_ONCE):
        part = np.multiply.outer(factors.ravel(), tokens[begin : begin + _TOKENS_AT_ONCE])
        np.minimum(first, part.min(1), out=first)
    keys = np.arange(len(factors), dtype=np.uint64)
    for column in first.reshape(factors.shape).T:
        keys = words.mixed(keys + column)
    return keys


def set_hash(tokens: np.ndarray) -> int | None:
    """A signed 64-bit hash of a set, whatever the order of its tokens; None for an empty set."""
    return int(words.mixed(tokens * np.uint64(2654435769)).sum(dtype=np.uint64).view(np.int64)) if len(tokens) else None


def ngram_groups(documents: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `width`-word shingles are alike: 100 * intersection >= percent * union.

    `documents` needs `doc_id` (long) and `text`; other columns don't matter. The result has one
    row per row of `documents`: `doc_id`, `n_shingles` (size of the set) and `component_id`, the
    smallest doc_id that a chain of such links reaches, itself included. A text with fewer words
    than `width` has its whole sequence as its one shingle. Documents without words, null texts
    among them, and rows with a null doc_id are linked with nothing; their component_id is their
    doc_id. Repeated rows stay and share a component. Shingles are told apart by 64-bit hashes.
    """
    texts, factors = documents.select("doc_id", "text"), order_factors(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for tokens, known in zip(words.shingle_sets(batch.column("text"), width), batch.column("doc_id").is_valid().to_pylist(), strict=True):
                sizes.append(len(tokens))
                nodes.append(set_hash(tokens) if known else None)
                keys.append(first_token_keys(tokens, factors).view(np.int64))
            keys = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate([np.zeros(0, np.int64), *keys]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), keys], ["doc_id", "n_shingles", "node", "keys"])

    described = checkpointed(texts.mapInArrow(describe, "doc_id long, n_shingles long, node long, keys array<long>"))
    # One document stands for each distinct set.
    distinct = described.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "keys")).alias("first"))
    distinct = checkpointed(distinct.select("node", "first.*"))
    found = families(distinct.select("node", F.explode("keys").alias("key")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A doc_id on several texts brings them all here; only the one that the node stands for counts.
            tokens = list(words.shingle_sets(batch.column("text"), width))
            own = [set_hash(x) == node for x, node in zip(tokens, batch.column("node").to_pylist(), strict=True)]
            batch, tokens = batch.filter(pa.array(own, pa.bool_())), [x.tobytes() for x, kept in zip(tokens, own, strict=True) if kept]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("family"), pa.array(tokens, pa.binary())], ["node", "family", "hashes"])

    chosen = distinct.join(found, "node").select("doc_id", "node", F.col("component").alias("family"))
    sets = chosen.join(texts, "doc_id").select("node", "family", "text").mapInArrow(unpack, "node long, family long, hashes binary")
    groups = components(similar_links(sets, percent))
    placed = described.join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("group"))
    smallest = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("members"))
    found = with_groups(placed.withColumnRenamed("group", "key"), checkpointed(smallest.where("members > 1").withColumnRenamed("group", "key")), "key", F.xxhash64("doc_id"))
    return found.select("doc_id", "n_shingles", F.coalesce("group.component_id", "doc_id").alias("component_id"))
