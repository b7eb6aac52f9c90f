"""A quality classifier on statistics of a text, trained where the data is.

Random Fourier features approximate a Gaussian kernel over the statistics. Ridge regression is
fitted from normal equations that partitions sum up, and isotonic regression turns its output into
a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genmart.llm import words
from genmart.llm.components import checkpointed

#: Number of random features, width of the kernel in standard deviations, and weight of the penalty per row.
FEATURES, KERNEL_WIDTH, PENALTY = 384, 4.0, 1e-4
#: Documents with a score below this are rejected.
THRESHOLD = 0.3
#: A task sums the normal equations of this many rows, and further tasks add up this many sums each.
SUMMED_ROWS, SUMMED_PARTS = 20_000, 32
_BINS = 1000

_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".,", ";:'\"?()-", "!", "|", "*#$%&", "{}<>[]@~^=_+\\/`"]
_KIND_OF = np.full(256, len(_KINDS), np.int64)
for _k, _characters in enumerate(_KINDS):
    _KIND_OF[list(_characters.encode())] = _k
#: How many statistics describe a text.
STATISTICS = len(_KINDS) + 1 + 7


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text, over all of it; the same for every empty or null text."""
    rows = []
    for begin, end in words.slices(texts):
        data, offsets = words.text_bytes(texts[begin:end])
        starts, ends, word_offsets = words.word_bounds(data, offsets)
        hashes = words.hashes_of(data, starts, ends)
        for k in range(end - begin):
            own, text = hashes[word_offsets[k] : word_offsets[k + 1]], data[offsets[k] : offsets[k + 1]]
            kinds = np.bincount(_KIND_OF[text], minlength=len(_KINDS) + 1)
            n_words, n_bytes, n_lines = len(own), len(text), kinds[4] + 1
            counts = np.unique(own, return_counts=True)[1] if n_words else np.zeros(1)
            pairs = len(np.unique(words.shingles(own, 2))) / max(1, n_words - 1)
            more = [np.log1p(n_words), np.log1p(n_bytes), n_bytes / (n_words + 1), np.log1p(n_words / n_lines), len(counts) / (n_words + 1), counts.max() / (n_words + 1), min(1.0, pairs)]
            rows.append(np.concatenate([np.sqrt(kinds / max(1, n_bytes)), more]))
    return np.array(rows, np.float64).reshape(-1, STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    """Turns statistics into the probability that a document is good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(11)
        directions = random.normal(0, 1 / KERNEL_WIDTH, (rows.shape[1], FEATURES))
        angles = (rows - self.mean) / self.scale @ directions + random.uniform(0, 2 * np.pi, FEATURES)
        return np.hstack([np.cos(angles) * np.sqrt(2 / FEATURES), np.ones((len(rows), 1))])

    def output(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.output(rows), self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing values, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m, i), (b, n, j) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.repeat([x[0] for x in pools], [int(x[2]) for x in pools])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def described(documents: DataFrame) -> DataFrame:
    """The documents' ids and statistics, stored."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = statistics(batch.column("text"))
            offsets = np.arange(0, rows.size + 1, STATISTICS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, rows.ravel())], ["doc_id", "statistics"])

    return checkpointed(documents.select("doc_id", "text").mapInArrow(describe, "doc_id long, statistics array<double>"))


def part(doc_id: Column) -> Column:
    """A document's part of five, by its id; documents of part 0 are held out from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def trained(statistics_of: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model on labelled documents of parts 1 to 3 and calibrate it on part 4.

    `labels` needs `doc_id` and `quality` (0 or 1); rows with a null are ignored. Without any usable
    label the model gives every document the score 1, which rejects none.
    """
    labels = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    rows = checkpointed(statistics_of.join(labels, "doc_id").withColumn("part", part(F.col("doc_id"))).where("part > 0"))
    fitted = rows.where("part < 4")
    sums = [F.avg(F.col("statistics")[k]).alias(f"mean{k}") for k in range(STATISTICS)] + [F.stddev_pop(F.col("statistics")[k]) for k in range(STATISTICS)]
    moments = fitted.agg(F.count("*"), *sums).first()
    if not moments[0]:
        zero = np.zeros(STATISTICS)
        return QualityModel(zero, zero + 1, np.zeros(FEATURES + 1), np.zeros(1), np.ones(1))
    mean, deviation = np.array(moments[1:], float).reshape(2, -1)
    model = QualityModel(mean, np.maximum(deviation, 1e-3))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features, label = model.features(_matrix(batch.column("statistics"))), batch.column("label").to_numpy()
            total += features.T @ np.column_stack([features, label])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1) * (FEATURES + 2))
        for batch in batches:
            for part in batch.column("total"):
                total += np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = ceil(moments[0] / SUMMED_ROWS)
    sums = fitted.select("statistics", "label").repartition(parts).mapInArrow(equations, "total binary")
    while parts > 1:
        parts = ceil(parts / SUMMED_PARTS)
        sums = sums.repartition(parts).mapInArrow(added, "total binary")
    total = np.frombuffer(sums.first().total).reshape(FEATURES + 1, FEATURES + 2)
    penalty = PENALTY * moments[0] * np.diag([1.0] * FEATURES + [0.0])
    weights = np.linalg.solve(total[:, :-1] + penalty + 1e-9 * np.eye(FEATURES + 1), total[:, -1])
    model = QualityModel(model.mean, model.scale, weights)

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output = np.clip(model.output(_matrix(batch.column("statistics"))), -0.5, 1.5)
            yield pa.RecordBatch.from_arrays([pa.array(output), batch.column("label")], ["output", "label"])

    held = rows.where("part = 4").select("statistics", "label").mapInArrow(outputs, "output double, label double")
    bins = held.groupBy(F.floor(F.col("output") * (_BINS / 2)).alias("bin")).agg(F.avg("output").alias("raw"), F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("bin").toPandas()
    if bins.empty:
        return QualityModel(model.mean, model.scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return QualityModel(model.mean, model.scale, weights, bins["raw"].to_numpy(), isotonic(bins["label"].to_numpy(), bins["n"].to_numpy()))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's quality between 0 and 1.

    `documents` needs `doc_id` (long) and `text`; nothing but the text enters a score. One row per
    row of `documents`: `doc_id`, `held_out` (its labels weren't used), `score` and `predicted`, 1
    from a score of THRESHOLD on. Empty and null texts are scored like any other. Rows with a null
    doc_id are scored and held out.
    """
    stored = described(documents)
    model = documents.sparkSession.sparkContext.broadcast(trained(stored, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.score(_matrix(batch.column("statistics"))) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = stored.mapInArrow(score, "doc_id long, score double")
    held_out = F.coalesce(part(F.col("doc_id")) == 0, F.lit(True))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
