"""Repeated passages across documents: paragraphs that are alike, and passages inside longer ones.

MinHash bands bring paragraphs together that may be alike, the exact Jaccard similarity of their
word shingles decides, and connected components say which paragraphs repeat one another. A passage
may also repeat inside paragraphs that differ otherwise, or over several short ones. Cutting points
that depend on a few words around them mark the same short passages in it wherever it stands. Of
what repeats, the first place stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genmart.llm import words
from genmart.llm.components import checkpointed, components
from genmart.llm.large_groups import with_groups
from genmart.llm.near_sets import families, similar_links

WIDTH, PERCENT = 5, 80
#: Two paragraphs that are 80 % alike share one of these bands with a probability of 99.9 %.
BANDS, ROWS = 10, 3
#: Lines of fewer words aren't compared as paragraphs: changing a word leaves them less than 80 % alike.
PARAGRAPH_WORDS = 45
#: One of every CUT_WORDS neighbouring words begins a passage of PASSAGE_WORDS words.
PASSAGE_WORDS, CUT_WORDS = 32, 19

_FACTORS = np.random.default_rng(7).integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in words.slices(batch.column("text")):
            lines = pc.split_pattern(pc.fill_null(batch.column("text")[begin:end], ""), "\n")
            ends = lines.offsets.to_numpy() - lines.offsets[0].as_py()
            document = np.repeat(np.arange(end - begin), np.diff(ends))
            hashes, offsets = words.hashed_words(lines.flatten())
            sizes = np.diff(offsets)
            long = np.flatnonzero(sizes >= PARAGRAPH_WORDS)
            if not len(long):
                continue
            # The shingles of all paragraphs in a row; those that reach over an end are left out.
            inside = np.repeat(sizes >= PARAGRAPH_WORDS, sizes)
            inside[np.concatenate([offsets[long + 1] - k for k in range(1, WIDTH)])] = False
            tokens = words.shingles(np.append(hashes, np.zeros(WIDTH - 1, np.uint64)), WIDTH)[inside]
            starts = np.concatenate([[0], np.cumsum(sizes[long] - WIDTH + 1)[:-1]])
            least = np.stack([np.minimum.reduceat(words.mixed(tokens ^ factor), starts) for factor in _FACTORS]).reshape(BANDS, ROWS, -1)
            bands = np.full(least[:, 0].shape, 1, np.uint64) * np.arange(BANDS, dtype=np.uint64)[:, None]
            for row in range(ROWS):
                bands = words.mixed(bands + least[:, row])
            node = np.add.reduceat(words.mixed(tokens + np.uint64(1)), starts)
            keys = pa.ListArray.from_arrays(np.arange(0, BANDS * len(long) + 1, BANDS, dtype=np.int32), bands.T.ravel().view(np.int64))
            first = ends[document[long]]
            columns = [offsets[long] - offsets[first], sizes[long], node.view(np.int64), long - first]
            columns = [batch.column("doc_id").take(pa.array(begin + document[long])), *map(pa.array, columns), keys]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "word", "n_words", "node", "line", "keys"])


def passage_starts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The words that begin a passage: the first with the least hash of itself and the next among any CUT_WORDS in a row.

    Two texts that share PASSAGE_WORDS + CUT_WORDS - 1 words in a row so share the start of a passage and all of it.
    """
    if len(hashes) < PASSAGE_WORDS:
        return np.zeros(0, np.int64)
    pairs = words.shingles(hashes, 2)
    count = len(pairs) - CUT_WORDS + 1
    place = np.lib.stride_tricks.sliding_window_view(pairs, CUT_WORDS).argmin(1)
    # The words looked at must be of one text, and so must the passage.
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.unique((np.arange(count) + place)[text[:count] == text[CUT_WORDS:]])
    return starts[starts + PASSAGE_WORDS <= offsets[text[starts] + 1]]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in words.slices(batch.column("text")):
            hashes, offsets = words.hashed_words(batch.column("text")[begin:end])
            starts = passage_starts(hashes, offsets)
            document = np.searchsorted(offsets, starts, "right") - 1
            node = words.shingles(hashes, WIDTH)[starts]
            for k in range(WIDTH, PASSAGE_WORDS):
                node = words.mixed(node + hashes[starts + k])
            columns = [batch.column("doc_id").take(pa.array(begin + document)), pa.array(starts - offsets[document]), pa.array(node.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "word", "node"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = list(words.shingle_sets(batch.column("content"), WIDTH))
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("family"), pa.array([x.tobytes() for x in tokens], pa.binary())], ["node", "family", "hashes"])


def _clustered_paragraphs(texts: DataFrame) -> DataFrame:
    """Every paragraph as (doc_id, word, n_words, cluster); those with a chain of similar ones share a cluster."""
    schema = "doc_id long, word long, n_words long, node long, line long, keys array<long>"
    paragraphs = checkpointed(texts.mapInArrow(_paragraphs, schema))
    found = checkpointed(families(paragraphs.select("node", F.explode("keys").alias("key"))))
    # One paragraph stands for all that have the same shingles.
    chosen = paragraphs.join(found, "node").groupBy("node", "component").agg(F.min(F.struct("doc_id", "line")).alias("at"))
    chosen = chosen.groupBy("at.doc_id").agg(F.collect_list(F.struct("node", "component", "at.line")).alias("nodes"))
    content = chosen.join(texts, "doc_id").select(F.split("text", "\n").alias("lines"), F.explode("nodes").alias("chosen"))
    content = content.select("chosen.node", F.col("chosen.component").alias("family"), F.get("lines", F.col("chosen.line").cast("int")).alias("content"))
    groups = components(similar_links(content.mapInArrow(_sets, "node long, family long, hashes binary"), PERCENT))
    return paragraphs.join(groups, "node", "left").select("doc_id", "word", "n_words", F.coalesce("component", "node").alias("cluster"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages to remove because they repeat one that stays, exactly or nearly.

    `documents` needs `doc_id` (long) and `text`. Two kinds of passages are held against each other:
    lines of at least PARAGRAPH_WORDS words, alike when their sets of WIDTH-word shingles are
    (100 * intersection >= PERCENT * union), and runs of PASSAGE_WORDS equal words wherever they
    stand. Any PASSAGE_WORDS + CUT_WORDS - 1 words in a row that another place has are found, also
    inside longer lines or over short ones; fewer than PASSAGE_WORDS are not. Of what repeats, the
    first place stays, by doc_id and word. One row per passage that goes, overlapping ones joined:
    `doc_id`, `word` (where it starts), `n_words`, and `keep_doc_id` and `keep_word`, the place that
    its beginning repeats. Words are told apart in lower case. Null and empty texts have no
    passages; rows with a null doc_id are ignored, and rows with one doc_id are one document.
    """
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    passages = texts.mapInArrow(_passages, "doc_id long, word long, node long")
    places = _clustered_paragraphs(texts).unionByName(passages.select("doc_id", "word", F.lit(PASSAGE_WORDS).cast("long").alias("n_words"), F.col("node").alias("cluster")))
    place = F.struct("doc_id", "word")
    first = places.groupBy("cluster").agg(F.min(place).alias("kept"), F.max(place).alias("last"), F.count("*").alias("members"))
    first = checkpointed(first.where("kept < last").drop("last"))
    repeated = with_groups(places, first, "cluster", F.xxhash64("doc_id", "word")).where(F.col("group").isNotNull() & (place != F.col("group.kept")))

    in_order = Window.partitionBy("doc_id").orderBy("word", "n_words")
    end = F.col("word") + F.col("n_words")
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("word") > reached, F.lit(True)).cast("long")
    runs = repeated.select("doc_id", "word", "n_words", "group.kept", begins.alias("begins")).withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("doc_id", "run").agg(F.min(F.struct("word", "kept")).alias("first"), F.max(end).alias("end"))
    return runs.select("doc_id", "first.word", (F.col("end") - F.col("first.word")).alias("n_words"), F.col("first.kept.doc_id").alias("keep_doc_id"), F.col("first.kept.word").alias("keep_word"))
