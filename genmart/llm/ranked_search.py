"""Ranked search of a set of items in all documents, as products of dense matrices.

The items' vocabulary is small, so a document shrinks to its counts of those terms. Tiles of the
vocabulary's weights are multiplied with tiles of the documents' impacts. All numbers are whole and
every sum stays below 2^53, so the products of doubles are exact, and equal scores really tie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genmart.llm import words
from genmart.llm.components import checkpointed

#: The items are searched in blocks of about this many, or this many bytes of text; a block's weights are in every task.
BLOCK_ITEMS, BLOCK_BYTES = 512, 1_000_000
#: Terms and documents of a tile.
TILE_TERMS, TILE_DOCUMENTS = 1024, 2048
#: An impact is below this, and a product's sums are kept below 2^53.
_LARGEST_IMPACT = 1_000_000
_LARGEST_WEIGHT = (2**53 - 1) // _LARGEST_IMPACT // TILE_TERMS

#: Letters and digits of ASCII and all bytes of other characters make up terms.
_PARTS_TERMS = np.ones(256, bool)
for _first, _last in ("09", "AZ", "az", "\x80\xff"):
    _PARTS_TERMS[ord(_first) : ord(_last) + 1] = False


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term in order, and the offsets of each text's terms among them."""
    data, offsets = words.text_bytes(texts)
    starts, ends, term_offsets = words.word_bounds(data, offsets, _PARTS_TERMS)
    return words.hashes_of(data, starts, ends), term_offsets


@dataclass(frozen=True)
class Items:
    """The items of a block: their ids, the hashes of all their terms, sorted, and how often each has which."""

    ids: np.ndarray
    vocabulary: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> Items:
        hashes, offsets = _terms(table.column("text").combine_chunks())
        ids, item = np.unique(table.column("item_id").to_numpy(), return_inverse=True)
        vocabulary, term = np.unique(hashes, return_inverse=True)
        counts = np.zeros((len(ids), len(vocabulary)), np.int64)
        np.add.at(counts, (np.repeat(item, np.diff(offsets)), term), 1)
        return Items(ids, vocabulary, counts)


def weight_tiles(weights: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Tiles of the weights, with the place of each one's first term; their sum is `weights`.

    A weight that could take a sum beyond 2^53 is spread over several tiles.
    """
    for begin in range(0, weights.shape[1], TILE_TERMS):
        rest = weights[:, begin : begin + TILE_TERMS]
        while rest.any():
            tile = np.minimum(rest, _LARGEST_WEIGHT)
            yield begin, tile.astype(np.float64)
            rest = rest - tile


class Best:
    """The `count` best documents of each item among those seen; equal scores go to the smallest doc_id."""

    def __init__(self, items: int, count: int) -> None:
        self.count = count
        self.item, self.score, self.document = np.zeros((3, 0), np.int64)
        self.least = np.ones(items, np.int64)  # no score below this can still enter

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        """Take in the scores of some documents, one row per item."""
        item, place = np.nonzero(scores >= self.least[:, None])
        item, score = np.concatenate([self.item, item]), np.concatenate([self.score, scores[item, place]])
        document = np.concatenate([self.document, documents[place]])
        order = np.lexsort((document, -score, item))
        item, score, document = item[order], score[order], document[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        best = rank < self.count
        self.item, self.score, self.document = item[best], score[best], document[best]
        last = rank == self.count - 1
        self.least[item[last]] = score[last]


def ranked_documents(documents: DataFrame, items: DataFrame, *, count: int = 20) -> DataFrame:
    """The `count` documents that match each item best, by weighted counts of common terms.

    `documents` needs `doc_id` (long) and `text`, `items` needs `item_id` (long) and `text`; other
    columns don't matter. Terms are runs of letters, digits and characters beyond ASCII, with A to Z
    in lower case. A term's weight falls with the documents that hold it; its effect in a document
    rises with its count there and falls with the document's length. One row per item and document:
    `item_id`, `rank` (from 1), `doc_id` and `score`. Equal scores are ranked by doc_id. Items and
    documents without a common term don't meet, so null and empty texts give no rows. A repeated
    row of `items` counts once, and an item_id on several texts has the terms of all. Repeated
    documents are ranked each. Rows with a null item_id are ignored; documents with a null doc_id
    count in the statistics, but aren't returned.
    """
    items = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    n_items, n_bytes = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, ceil(n_items / BLOCK_ITEMS), ceil(n_bytes / BLOCK_BYTES))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_ranked(documents, Items.of(items.where(block == k).toArrow()), count) for k in range(blocks)]
    scores = reduce(DataFrame.unionByName, found)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def _ranked(documents: DataFrame, items: Items, count: int) -> DataFrame:
    """The best documents of each task, as (item_id, doc_id, score)."""
    context = documents.sparkSession.sparkContext
    vocabulary = context.broadcast(items.vocabulary)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.slices(batch.column("text")):
                hashes, offsets = _terms(batch.column("text")[begin:end])
                known = vocabulary.value
                term = np.searchsorted(known, hashes)
                here = known[np.minimum(term, len(known) - 1)] == hashes if len(known) else np.zeros(len(hashes), bool)
                document = np.repeat(np.arange(end - begin), np.diff(offsets))
                # Counts of each term in each document; sorting puts a document's terms in a row.
                pairs, counts = np.unique(document[here] * len(known) + term[here], return_counts=True)
                edges = np.searchsorted(pairs, np.arange(end - begin + 1) * len(known)).tolist()
                pairs, counts = (pairs % max(1, len(known))).astype(np.int32), counts.astype(np.int32)
                parts = [[x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)] for x in (pairs, counts)]
                columns = [batch.column("doc_id")[begin:end], pa.array(np.diff(offsets)), *(pa.array(x, pa.binary()) for x in parts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    described = documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, n long, terms binary, counts binary")
    described = checkpointed(described.where("n > 0"))
    n_documents, n_terms = described.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.vocabulary), np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch.column("terms")), minlength=len(total))
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "n"])

    table = described.select("terms").mapInArrow(spread, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    holding = np.zeros(len(items.vocabulary), np.int64)
    holding[table["term"].to_numpy(np.int64)] = table["n"]
    weights = np.array([floor(1000 * log((2 * n_documents + 2) / (2 * x + 1))) for x in holding.tolist()], np.int64)
    shared = context.broadcast(list(weight_tiles(items.counts * weights)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items.ids), count)
        for batch in batches:
            for begin in range(0, len(batch), TILE_DOCUMENTS):
                part = batch.slice(begin, TILE_DOCUMENTS)
                length = 75 + 25 * part.column("n").to_numpy() * n_documents // n_terms
                sizes = pc.binary_length(part.column("terms")).to_numpy() // 4
                document, term = np.repeat(np.arange(len(part)), sizes), _joined(part.column("terms"))
                counts = _joined(part.column("counts")).astype(np.int64)
                impacts = 1_000_000_000 * counts // (1000 * counts + 12 * length[document])
                scores = np.zeros((len(items.ids), len(part)), np.int64)
                for first, tile in shared.value:
                    own = (term >= first) & (term < first + tile.shape[1])
                    dense = np.zeros((tile.shape[1], len(part)))
                    dense[term[own] - first, document[own]] = impacts[own]
                    scores += (tile @ dense).astype(np.int64)
                best.add(scores, part.column("doc_id").to_numpy())
        columns = [items.ids[best.item], best.document, best.score]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["item_id", "doc_id", "score"])

    return described.where("doc_id is not null").mapInArrow(score, "item_id long, doc_id long, score long")


def _joined(parts: pa.Array) -> np.ndarray:
    """All the 32-bit numbers of a column of bytes in a row."""
    return words.text_bytes(parts)[0].view(np.int32)
