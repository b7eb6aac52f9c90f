"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context: the last one, two or three words before the next. A context is
kept where it predicts the next word clearly better than its shorter suffix. Each word is scored by
the longest context kept, whose distribution is smoothed with those of its suffixes and, at the
root, with the frequencies of single words.

The tree is a table of word sequences. Each adds a term to the score of a text wherever it occurs:
what a context leaves to its suffix, or what it tells more about a next word. So a text's score is
a sum over a join, and neither the tree nor its counts have to fit in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genmart.llm import words
from genmart.sources.kept_tables import KeptTables

#: Longest context in words.
DEPTH = 3
#: A continuation seen once may be chance; from this count on it is learned, however large the corpus is.
LEAST_COUNT = 2
#: Bits that a context must save over its suffix for each word known to follow it, and once for itself.
LEAST_GAIN = 12.0
#: Sequences with this share of all tokens are looked up on the spot, others by a join; scores are the same.
#: Its reciprocal bounds how many of each length there can be, so they fit in every task.
COMMON_SHARE = 1e-6
#: Sequences are first held against a bitmap of this many bits, so that few without a match are sent.
FILTER_BITS = 2**26
#: The tree is built and looked up in so many shares of its sequences, one after the other, so that less is stored at once.
SHARES = 2
#: Tokens are counted in slices of this many bytes of text, and all counts added up.
_SLICE_BYTES = 4_000_000
#: What is added up over the sequences of a text.
_SUMS = "known", "base", "more"
#: A sequence's hash is turned by this many bits before the next word's is added.
_TURN = 21

#: The end of a text counts as one more word.
_END = words.hashes_of(np.frombuffer(b"\n", np.uint8), np.array([0]), np.array([1]))[0]


def held_out(doc_id: Column) -> Column:
    """Whether a document's id keeps it out of training; a missing id does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(True))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and its end, and where each text's tokens begin."""
    hashes, offsets = words.hashed_words(texts)
    return np.insert(hashes, offsets[1:], _END), offsets + np.arange(len(offsets))


def _sequences(tokens: np.ndarray, offsets: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lengths from 1 on, the hash of the sequence that ends at each token, and whether one text holds it."""
    place = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    found = tokens
    for length in range(1, longest + 1):
        if length > 1:
            before = np.concatenate([tokens[:1], found[:-1]])
            found = (before << np.uint64(_TURN) | before >> np.uint64(64 - _TURN)) ^ tokens
        yield found, place >= length - 1


def _followed(sequence: str, word: str) -> Column:
    """The hash of a sequence with one more word after it, as in `_sequences`."""
    return F.shiftleft(sequence, _TURN).bitwiseOR(F.shiftrightunsigned(sequence, 64 - _TURN)).bitwiseXOR(F.col(word))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in words.slices(batch.column("text"), _SLICE_BYTES):
            found, counts = np.unique(_tokens(batch.column("text")[begin:end])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])


def _bitmap(sequences: DataFrame) -> np.ndarray:
    """A bit for each hash in the column `sequence`, put together by Spark; its size doesn't depend on how many there are."""
    slot = F.col("sequence").bitwiseAND(FILTER_BITS - 1)
    parts = sequences.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("part")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    table, bitmap = parts.toArrow(), np.zeros(FILTER_BITS // 64, np.uint64)
    bitmap[table["part"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bitmap


def _may_be_in(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = values & np.uint64(FILTER_BITS - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _continuations(training: DataFrame, length: int, shorter: Broadcast, share: int) -> DataFrame:
    """How often each word follows each context of `length` words, from LEAST_COUNT on, for one of the SHARES of contexts.

    A sequence can only be as frequent as the shorter ones in it, so others than those of `shorter` aren't sent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.slices(batch.column("text"), _SLICE_BYTES):
                tokens, offsets = _tokens(batch.column("text")[begin:end])
                *_, (context, _), (sequence, inside) = _sequences(tokens, offsets, length + 1)
                frequent = _may_be_in(shorter.value, context)
                inside = inside & frequent
                inside[1:] &= (frequent & _in_share(context, share))[:-1]
                at = np.flatnonzero(inside)
                _, first, counts = np.unique(sequence[at], return_index=True, return_counts=True)
                at = at[first]
                columns = [context[at - 1].view(np.int64), tokens[at].view(np.int64), counts]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["context", "next", "n"])

    counts = training.mapInArrow(count, "context long, next long, n long")
    return counts.groupBy("context", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _in_share(sequences: np.ndarray, share: int) -> np.ndarray:
    """Which sequences belong to one of the SHARES; the bits differ from those of the bitmap."""
    return (sequences >> np.uint64(40)) % np.uint64(SHARES) == np.uint64(share)


def _contexts(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Contexts of one length, with the share of their places that they leave to their suffixes."""
    contexts = counts.groupBy("context").agg(F.count("*").alias("kinds"), F.sum("n").alias("listed"))
    contexts = contexts.join(shorter.select(F.col("sequence").alias("context"), "suffix", F.col("n").alias("total")), "context")
    # Witten-Bell smoothing: shorter contexts get the rest, and as much again as there are different continuations.
    contexts = contexts.withColumn("places", F.col("total") + F.col("kinds") + 1)
    return contexts.withColumn("rest", (F.col("places") - F.col("listed")) / F.col("places"))


def _chances(counts: DataFrame, contexts: DataFrame, shorter: DataFrame) -> DataFrame:
    """The chance of each word listed after a context, and its ratio to that after the context's suffix."""
    lower = shorter.select(F.col("sequence").alias("lower"), F.col("chance").alias("lower_chance"))
    rows = counts.join(contexts.select("context", "suffix", "places", "rest"), "context")
    rows = rows.select("context", "n", "places", "rest", _followed("context", "next").alias("sequence"), _followed("suffix", "next").alias("lower")).join(lower, "lower")
    rows = rows.withColumn("chance", F.col("n") / F.col("places") + F.col("rest") * F.col("lower_chance"))
    return rows.select("sequence", F.col("lower").alias("suffix"), "n", "chance", "context", (F.col("chance") / F.col("lower_chance")).alias("ratio"))


def _telling(contexts: DataFrame, level: DataFrame) -> DataFrame:
    """Contexts with whether they tell clearly more about the next word than their suffixes."""
    gains = level.groupBy("context").agg(F.sum(F.col("n") * F.log2("ratio")).alias("gain"))
    gain = F.col("gain") + (F.col("total") - F.col("listed")) * F.log2("rest")
    return contexts.join(gains, "context").select("context", "suffix", "total", "rest", (gain >= LEAST_GAIN * (F.col("kinds") + 1)).alias("tells"))


def _terms(training: DataFrame, vocabulary: DataFrame, places: int, tables: KeptTables) -> DataFrame:
    """The tree as rows of (sequence, n, known, base, more): what a sequence adds to a text's sums where it occurs."""
    chance = (F.col("n") + 1) / F.lit(float(places))
    shorter = vocabulary.select(F.col("word").alias("sequence"), F.lit(0).cast("long").alias("suffix"), "n", chance.alias("chance"))
    levels = []
    for length in range(1, DEPTH + 1):
        frequent = training.sparkSession.sparkContext.broadcast(_bitmap(shorter.where(F.col("n") >= LEAST_COUNT)))
        parts = []
        for share in range(SHARES):
            counts = tables.keep(_continuations(training, length, frequent, share))
            contexts = tables.keep(_contexts(counts, shorter))
            level = tables.keep(_chances(counts, contexts, shorter))
            told = tables.keep(_telling(contexts, level))
            tables.remove(counts, contexts)
            if length == DEPTH:
                # No longer context needs the others.
                telling = tables.keep(level.join(told.where("tells").select("context"), "context", "left_semi").select(level.columns))
                tables.remove(level)
                level = telling
            parts.append((level, told))
        frequent.destroy()
        levels.append(parts)
        shorter = reduce(DataFrame.union, [level for level, _ in parts])

    zero = F.lit(0.0)
    terms = vocabulary.select(F.col("word").alias("sequence"), "n", F.lit(1).cast("long").alias("known"), F.log10(F.col("n") + 1).alias("base"), zero.alias("more"))
    longer = None
    for parts in reversed(levels):
        level, contexts = (reduce(DataFrame.union, x) for x in zip(*parts, strict=True))
        # A context stays if it, or a longer one that ends with it, tells more than its suffix.
        kept = contexts.where("tells")
        if longer is not None:
            kept = contexts.join(kept.select("context").union(longer.select("suffix")).distinct(), "context")
        longer = kept = tables.keep(kept.select("context", "suffix", "total", F.log10("rest").alias("rest")))
        own = F.lit(0).cast("long"), zero
        terms = terms.union(kept.select("context", "total", *own, "rest"))
        listed = level.join(kept.select("context", "rest"), "context").select("sequence", "n", (F.log10("ratio") - F.col("rest")).alias("more"))
        terms = terms.union(tables.keep(listed).select("sequence", "n", *own, "more"))
        tables.remove(*(table for part in parts for table in part))
    return terms.groupBy("sequence").agg(F.max("n").alias("n"), *(F.sum(x).alias(x) for x in ("known", "base", "more")))


def _rows_of(doc_ids: pa.Array, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each document's id and tokens, which names it whenever the texts are read."""
    place = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    whole = np.add.reduceat(tokens * (2 * place + 1).astype(np.uint64), offsets[:-1])
    ids = pc.fill_null(doc_ids, -(2**63)).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return words.mixed(whole ^ words.mixed(ids + np.uint64(1)))


def _summed(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up the common terms of each text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for begin, end in words.slices(batch.column("text")):
                own = batch.slice(begin, end - begin)
                tokens, offsets = _tokens(own.column("text"))
                document = np.repeat(np.arange(end - begin), np.diff(offsets))
                sums = np.zeros((3, end - begin))
                for found, inside in _sequences(tokens, offsets, DEPTH + 1) if len(table["sequence"]) else ():
                    found, of = found[inside], document[inside]
                    at = np.minimum(np.searchsorted(table["sequence"], found), len(table["sequence"]) - 1)
                    here = table["sequence"][at] == found
                    for k, name in enumerate(_SUMS):
                        sums[k] += np.bincount(of[here], table[name][at[here]], end - begin)
                row = _rows_of(own.column("doc_id"), tokens, offsets).view(np.int64)
                values = [pa.array(row), own.column("doc_id"), own.column("held_out"), pa.array(np.diff(offsets)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])]
                yield pa.RecordBatch.from_arrays(values, ["row", "doc_id", "held_out", "n_tokens", *_SUMS])

    return score


def _looked_up(texts: DataFrame, others: DataFrame, bitmap: Broadcast, share: int) -> DataFrame:
    """Sums of the terms in `others` over each text, for one of the SHARES of sequences."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.slices(batch.column("text")):
                tokens, offsets = _tokens(batch.column("text")[begin:end])
                row = np.repeat(_rows_of(batch.column("doc_id")[begin:end], tokens, offsets), np.diff(offsets))
                for found, inside in _sequences(tokens, offsets, DEPTH + 1):
                    sent = np.flatnonzero(inside & _in_share(found, share))
                    sent = sent[_may_be_in(bitmap.value, found[sent])]
                    yield pa.RecordBatch.from_arrays([pa.array(row[sent].view(np.int64)), pa.array(found[sent].view(np.int64))], ["row", "sequence"])

    places = texts.select("doc_id", "text").mapInArrow(find, "row long, sequence long")
    own = others.where(F.shiftrightunsigned("sequence", 40) % SHARES == share)
    return places.join(own, "sequence").groupBy("row").agg(*(F.sum(x).alias(x) for x in _SUMS))


def language_scores(documents: DataFrame) -> DataFrame:
    """Score every text by a language model learned from the documents that aren't held out.

    `documents` needs `doc_id` (long) and `text`; a null text counts as empty. Tokens are words with
    A to Z in lower case, then one end per text. One row per row of `documents`: `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens that training texts have), `train_tokens` (tokens of
    all training texts), `base_score` (log10 probability by add-one word frequencies) and `score`
    (log10 probability by the suffix tree). Words that training lacks have the same chance each.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out(F.col("doc_id")).alias("held_out"))
    training = texts.where("not held_out").select("text")
    tables = KeptTables(documents.sparkSession)
    vocabulary = tables.keep(training.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    places = tokens + distinct + 1

    terms = tables.keep(_terms(training, vocabulary, places, tables))
    tables.remove_all_but(terms)
    is_common = F.col("n") >= COMMON_SHARE * tokens
    common = terms.where(is_common).drop("n").toPandas()
    common = {x: common[x].to_numpy() for x in common}
    common["sequence"] = common["sequence"].astype(np.int64).view(np.uint64)
    order = np.argsort(common["sequence"])
    context, others = documents.sparkSession.sparkContext, terms.where(~is_common).drop("n")
    bitmap = context.broadcast(_bitmap(others))
    looked_up = [tables.keep(_looked_up(texts, others, bitmap, share)) for share in range(SHARES)]
    bitmap.destroy()
    tables.remove(terms)

    common = context.broadcast({k: x[order] for k, x in common.items()})
    sums = texts.mapInArrow(_summed(common), "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, more double")
    for part in looked_up:
        sums = sums.unionByName(part, allowMissingColumns=True)
    # Rows with the same id and text are one here, with the sums of all.
    copies = F.count("n_tokens")
    sums = sums.groupBy("row").agg(*(F.max(x).alias(x) for x in ("doc_id", "held_out", "n_tokens")), copies.alias("copies"), *((F.sum(x) / copies).alias(x) for x in _SUMS))
    sums = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    base = F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(places)))
    return sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("more")).alias("score"),
    )
