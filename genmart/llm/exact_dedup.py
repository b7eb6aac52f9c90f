"""Exact duplicates, found by exchanging compressed fingerprints instead of texts.

Each partition of documents sends the sorted fingerprints of its texts, Golomb-coded, to the owners
of their ranges, and gets back a bitmap of those that others have as well. Only texts whose bit is
set are shuffled, to be compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmart.llm.components import checkpointed

#: Fingerprints are the first bits of a text's SHA-256; different texts rarely share one, and then only cost a comparison.
FINGERPRINT_BITS = 48
#: An owner gets the fingerprints of about this many documents.
OWNED_DOCUMENTS = 2_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = bytes.maketrans(_UPPER.encode(), _LOWER.encode())


def golomb_encoded(values: np.ndarray) -> tuple[bytes, bytes, int]:
    """Sorted distinct numbers as Golomb-Rice codes of their gaps: unary parts, binary parts, bits of a binary part."""
    gaps = np.diff(values, prepend=0).astype(np.uint64)
    shift = max(0, int(np.log2(max(1.0, float(gaps.mean()) * 0.69)))) if len(gaps) else 0
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1)
    unary = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    binary = (gaps[:, None] >> np.arange(shift, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(unary).tobytes(), np.packbits(binary.astype(np.uint8)).tobytes(), shift


def golomb_decoded(unary: bytes, binary: bytes, shift: int, count: int) -> np.ndarray:
    """The numbers that `golomb_encoded` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(binary, np.uint8))[: count * shift].reshape(count, shift).astype(np.int64)
    return np.cumsum((quotients.astype(np.int64) << shift) + (bits << np.arange(shift)).sum(1, dtype=np.int64))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Which document stays of each group with equal texts.

    `documents` needs `doc_id` (long) and `text`. Texts are equal when identical after lower-casing
    A to Z; a null text counts as empty. The result has one row per row of `documents`: `doc_id`,
    `keep_id` (the group's largest doc_id), `group_size` (rows of the group), `kept` and
    `text_sha256` (hex digest of the lower-cased text). A row repeated with its doc_id is the same
    document: its copies count in the size and stay or go together. A row with a null doc_id is
    kept only if no equal text has an id.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId()
        for batch in batches:
            digests = [hashlib.sha256(x.as_buffer().to_pybytes().translate(_TO_LOWER)) for x in batch.column("text")]
            prints = [int.from_bytes(x.digest()[:8]) >> (64 - FINGERPRINT_BITS) for x in digests]
            columns = [pa.array([x.hexdigest() for x in digests], pa.string()), pa.array(prints, pa.int64()), pa.array([sender] * len(batch), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "text_sha256", "print", "sender"])

    described = checkpointed(texts.mapInArrow(describe, "doc_id long, text_sha256 string, print long, sender long"))
    owners = 1 + described.count() // OWNED_DOCUMENTS
    span = -(-(2**FINGERPRINT_BITS) // owners)

    # A sender's rows are one partition of the input, and each of its fingerprints is sent once.
    sent = described.groupBy("sender").applyInArrow(
        lambda rows: _sent(rows, span), "sender long, owner long, n long, unary binary, binary binary, shift long"
    )
    bitmaps = sent.groupBy("owner").applyInArrow(_answered, "sender long, owner long, shared binary")
    marked = described.groupBy("sender").cogroup(bitmaps.groupBy("sender")).applyInArrow(
        lambda rows, answers: _marked(rows, answers, span), "doc_id long, text_sha256 string, suspect boolean"
    )
    marked = checkpointed(marked)

    suspects = marked.where("suspect")
    # On large inputs Spark keeps most other texts out of this shuffle by a Bloom filter of the suspects.
    ids = suspects.select(F.col("doc_id").alias("id")).distinct()
    compared = texts.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    groups = compared.groupBy(F.translate("text", _UPPER, _LOWER).alias("text")).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    return (
        suspects.join(groups, "text_sha256", "left")
        .unionByName(marked.where("not suspect"), allowMissingColumns=True)
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def _sent(rows: pa.Table, span: int) -> pa.Table:
    """A sender's distinct fingerprints, one message per owner."""
    prints = np.unique(rows["print"].to_numpy())
    owners, starts = np.unique(prints // span, return_index=True)
    messages = []
    for owner, part in zip(owners, np.split(prints, starts[1:]), strict=True):
        unary, binary, shift = golomb_encoded(part - owner * span)
        messages.append((rows["sender"][0].as_py(), int(owner), len(part), unary, binary, shift))
    names = ["sender", "owner", "n", "unary", "binary", "shift"]
    return pa.table(dict(zip(names, map(list, zip(*messages, strict=True)), strict=True)))


def _answered(messages: pa.Table) -> pa.Table:
    """For each message a bitmap of its fingerprints that some other message has too."""
    rows = messages.to_pylist()
    parts = [golomb_decoded(x["unary"], x["binary"], x["shift"], x["n"]) for x in rows]
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    shared = values[counts > 1]
    answers = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in parts]
    return pa.table({"sender": messages["sender"], "owner": messages["owner"], "shared": answers})


def _marked(rows: pa.Table, answers: pa.Table, span: int) -> pa.Table:
    """The sender's documents, with a mark on those whose fingerprint isn't the only one of its kind."""
    prints, inverse, counts = np.unique(rows["print"].to_numpy(), return_inverse=True, return_counts=True)
    suspect = counts > 1
    owners = prints // span
    for answer in answers.to_pylist():
        own = np.flatnonzero(owners == answer["owner"])
        suspect[own] |= np.unpackbits(np.frombuffer(answer["shared"], np.uint8))[: len(own)].astype(bool)
    return rows.select(["doc_id", "text_sha256"]).append_column("suspect", pa.array(suspect[inverse]))
