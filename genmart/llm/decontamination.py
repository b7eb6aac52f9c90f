"""Benchmark passages in training documents, found by spaced seeds.

A seed is a hash of some of the words in a short window; a fixed mask says which. A passage with a
few words replaced still agrees with the benchmark in the seeds that ignore those positions. Seeds
that both sides have are joined, and the texts around each hit are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmart.llm import words
from genmart.llm.components import checkpointed

#: Word positions that count (1) or are ignored (0) in each kind of seed.
MASKS = ("111111", "1101100101", "11100010011")
#: An overlap counts from this many words on, of which at least PERCENT must be equal. Shorter items must be there whole.
MIN_WORDS, PERCENT = 13, 80
#: Documents are first held against a bitmap of this many bits, whatever the size of the benchmark.
FILTER_BITS = 2**26


def seeds(hashes: np.ndarray, mask: int) -> np.ndarray:
    """The seed at every position where the mask fits."""
    pattern = MASKS[mask]
    count = len(hashes) - len(pattern) + 1
    if count <= 0:
        return hashes[:0]
    total = np.full(count, mask + 1, np.uint64)
    for k in np.flatnonzero([x == "1" for x in pattern]):
        total = (total + hashes[k : k + count]) * words._POSITION_FACTORS[k]
    return words.mixed(total)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of documents with benchmark items that hold up word by word.

    `documents` needs `doc_id` (long) and `text`, `benchmark` needs `item_id` (long) and `text`.
    One row per document and item that overlap: `doc_id`, `item_id`, the longest overlap's
    `doc_word` and `item_word` (where it starts), `n_words` and `n_equal`. An overlap has at least
    MIN_WORDS words, of which PERCENT are equal, and lies around a common seed. Of a shorter item all
    words must be there in a row. ASCII letters count in lower case. Items of fewer words than a seed
    has are everyday phrases; they, empty texts and nulls overlap with nothing. Rows with a null
    doc_id or item_id are ignored; a doc_id on several texts stands for all of them.
    """

    def of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = words.hashed_words(batch.column("text"))
            for item, first, last in zip(batch.column("item_id"), offsets[:-1], offsets[1:], strict=True):
                own = hashes[first:last]
                found = [seeds(own, mask) for mask in range(len(MASKS))]
                at = np.concatenate([np.arange(len(x)) for x in found])
                values = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.repeat(item, len(at)), pa.array(values), pa.array(at)], ["item_id", "seed", "item_at"])

    items = benchmark.where("item_id is not null").select("item_id", "text")
    item_seeds = checkpointed(items.mapInArrow(of_items, "item_id long, seed long, item_at long").distinct())
    bitmap = documents.sparkSession.sparkContext.broadcast(_bitmap(item_seeds))

    def of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for begin, end in words.slices(batch.column("text")):
                hashes, offsets = words.hashed_words(batch.column("text")[begin:end])
                at, values = [], []
                for mask in range(len(MASKS)):
                    found = seeds(hashes, mask)
                    hit = np.flatnonzero(_is_in(bitmap.value, found))
                    # A seed that reaches into the next text is none.
                    hit = hit[np.searchsorted(offsets, hit, "right") == np.searchsorted(offsets, hit + len(MASKS[mask]) - 1, "right")]
                    at.append(hit)
                    values.append(found[hit])
                at, values = np.concatenate(at), np.concatenate(values).view(np.int64)
                document = np.searchsorted(offsets, at, "right") - 1
                for k in np.unique(document):
                    own = document == k
                    row = (number + begin + int(k), batch.column("doc_id")[begin + int(k)].as_py())
                    rows.append((*row, values[own].tolist(), (at[own] - offsets[k]).tolist(), hashes[offsets[k] : offsets[k + 1]].tobytes()))
            number += len(batch)
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()), strict=True)], ["row", "doc_id", "seeds", "at", "words"])

    texts = documents.where("doc_id is not null").select("doc_id", "text")
    hits = checkpointed(texts.mapInArrow(of_documents, "row long, doc_id long, seeds array<long>, at array<long>, words binary"))
    exploded = hits.select("row", F.explode(F.arrays_zip("seeds", "at")).alias("hit")).select("row", F.col("hit.seeds").alias("seed"), F.col("hit.at").alias("at"))
    # Hits of one document and item at the same distance belong to one alignment.
    aligned = exploded.join(item_seeds, "seed").groupBy("row", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("hits"))
    pairs = aligned.join(hits.select("row", "doc_id", "words"), "row").join(items.withColumnRenamed("text", "item"), "item_id")
    overlaps = pairs.select("doc_id", "item_id", "shift", "hits", "words", "item").mapInArrow(_overlaps, "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_equal long")
    longest = overlaps.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_equal", "n_words", "doc_word", "item_word")).alias("best"))
    return longest.select("doc_id", "item_id", "best.doc_word", "best.item_word", "best.n_words", "best.n_equal")


def _slots(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return values & np.uint64(FILTER_BITS - 1), (values >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)


def _is_in(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    first, second = _slots(values)
    found = (bitmap[first >> np.uint64(6)] >> (first & np.uint64(63))) & np.uint64(1) == 1
    second = second[found]
    found[found] = (bitmap[second >> np.uint64(6)] >> (second & np.uint64(63))) & np.uint64(1) == 1
    return found


def _bitmap(item_seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the seeds, put together by Spark; its size doesn't depend on how many there are."""
    slot = F.explode(F.array(F.col("seed").bitwiseAND(FILTER_BITS - 1), F.shiftrightunsigned("seed", 32).bitwiseAND(FILTER_BITS - 1)))
    parts = item_seeds.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("part")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    table, bitmap = parts.toPandas(), np.zeros(FILTER_BITS // 64, np.uint64)
    bitmap[table["part"].to_numpy(np.int64)] = table["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, offsets = words.hashed_words(batch.column("item"))
        rows = []
        for k, (doc_id, item_id, shift, hits) in enumerate(zip(*(batch.column(x).to_pylist() for x in ("doc_id", "item_id", "shift", "hits")), strict=True)):
            item, text = hashes[offsets[k] : offsets[k + 1]], np.frombuffer(batch.column("words")[k].as_buffer(), np.uint64)
            begin, end = max(0, -shift), min(len(item), len(text) - shift)
            equal = item[begin:end] == text[begin + shift : end + shift]
            if len(item) < MIN_WORDS:
                best = (0, len(item), len(item)) if len(equal) == len(item) and equal.all() else None
            else:
                best = longest_overlap(equal, np.sort(hits) - begin)
            if best:
                start, stop, equal = best
                rows.append((doc_id, item_id, start + begin + shift, start + begin, stop - start, equal))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        names = ["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_equal"]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)


def longest_overlap(equal: np.ndarray, hits: np.ndarray) -> tuple[int, int, int] | None:
    """The longest stretch with enough equal words that holds one of the sorted `hits`, as (start, stop, equal words)."""
    # The share of equal words in a stretch is high enough when this sum doesn't fall over it.
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 100 - PERCENT, -PERCENT))])
    reach = np.maximum.accumulate(sums[::-1])[::-1]  # the most that the sum comes to from here on
    starts = np.flatnonzero(equal[: hits[-1] + 1])
    stops = np.searchsorted(-reach, -sums[starts], "right") - 1
    sizes = np.where(stops > hits[np.searchsorted(hits, starts)], stops - starts, 0)
    if not len(sizes) or sizes.max() < MIN_WORDS:
        return None
    start, stop = int(starts[sizes.argmax()]), int(stops[sizes.argmax()])
    return start, stop, int(equal[start:stop].sum())
