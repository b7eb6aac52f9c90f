"""Packing of training examples into sequences under several limits at once.

Each task keeps some sequences open. An example goes where the dot product of its needs and what a
sequence has left is largest, so that many short examples join a few long ones instead of using up
a sequence's segments. Tasks pack on their own; no example moves between machines for it.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each task remembers the ids of this many words at most, none longer than this many characters; then it starts anew.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 64
#: This string is one token, the first after all ranks, wherever a text has it.
END_OF_TEXT = "<|endoftext|>"

#: Runs of letters, digits or other characters, each with the space before it, and English clitics.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


@dataclass
class Packer:
    """Places examples in open sequences; `closed` are those that take no more, as lists of what they were given."""

    limits: Limits
    open_sequences: int = 16
    closed: list[list] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.full = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], np.float64)
        self.left = np.tile(self.full, (self.open_sequences, 1))
        self.content: list[list] = [[] for _ in self.left]

    def place(self, what: object, tokens: int, loss_tokens: int) -> None:
        """Put a whole example in the best open sequence; if none has room, the fullest one makes way."""
        need = np.array([tokens, 1, loss_tokens], np.float64)
        fits = (self.left >= need).all(1)
        if not fits.any():
            self._close(int(self.left[:, 0].argmin()))
            fits = (self.left >= need).all(1)
        k = int(np.where(fits, (self.left / self.full) @ (need / self.full), -1).argmax())
        self._put(k, what, need)

    def room(self, tokens: int) -> tuple[int, int]:
        """The best open sequence for an example that may be cut, all of whose tokens bear loss, and how much it can take."""
        need = np.array([tokens, 1, tokens]) / self.full
        k = int(((self.left / self.full) @ need).argmax())
        return k, int(min(tokens, self.left[k, 0], self.left[k, 2]))

    def _put(self, k: int, what: object, need: np.ndarray) -> None:
        self.content[k].append(what)
        self.left[k] -= need
        if (self.left[k] <= 0).any():
            self._close(k)

    def put(self, k: int, what: object, tokens: int) -> None:
        self._put(k, what, np.array([tokens, 1, tokens], np.float64))

    def _close(self, k: int) -> None:
        self.closed.append(self.content[k])
        self.content[k], self.left[k] = [], self.full

    def finish(self) -> None:
        for k, content in enumerate(self.content):
            if content:
                self._close(k)


def pack_examples(examples: DataFrame, limits: Limits = Limits(), open_sequences: int = 64) -> DataFrame:
    """Pack whole examples, such as instructions with answers, into sequences.

    `examples` needs `example_id` (long), `n_tokens` and `loss_tokens` (tokens that count in the
    loss). One row per row of `examples`: `example_id`, `sequence_id` and `offset`, where its tokens
    begin. No sequence exceeds any of the limits. An example without tokens, with a null length or
    beyond a limit by itself gets a null sequence_id and offset.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, packer = TaskContext.get().partitionId() << 33, Packer(limits, open_sequences)
        for batch in batches:
            alone = []
            for example, tokens, loss in zip(*(batch.column(x).to_pylist() for x in ("example_id", "n_tokens", "loss_tokens")), strict=True):
                if not tokens or loss is None or tokens > limits.tokens or loss > limits.loss_tokens:
                    alone.append((example, None, None))
                else:
                    packer.place((example, tokens), tokens, loss)
            yield _example_rows(packer.closed, number, alone)
            number += len(packer.closed)
            packer.closed = []
        packer.finish()
        yield _example_rows(packer.closed, number, [])

    return examples.select("example_id", "n_tokens", "loss_tokens").mapInArrow(pack, "example_id long, sequence_id long, offset long")


def _example_rows(sequences: list[list], number: int, alone: list[tuple]) -> pa.RecordBatch:
    rows = list(alone)
    for k, content in enumerate(sequences):
        offset = 0
        for example, tokens in content:
            rows.append((example, number + k, offset))
            offset += tokens
    columns = list(zip(*rows, strict=True)) or [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["example_id", "sequence_id", "offset"])


class TokenIds(dict):
    """Token ids of texts as 32-bit little-endian bytes, from a file of byte-pair ranks."""

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = None

    def of(self, text: str) -> bytes:
        """The ids of a whole text."""
        end = np.array([len(self.ranks)], "<u4").tobytes()
        return end.join(map(self._ordinary, text.split(END_OF_TEXT)))

    def _ordinary(self, text: str) -> bytes:
        parts = text.split(" ")
        try:
            return self.encoded(parts[0]) + b"".join(map(self.__getitem__, parts[1:]))
        except KeyError:  # spaces next to other white space don't begin a token
            return b"".join(map(self.encoded, re.split(r"(?<=\S)(?= \S)", text)))

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise KeyError(part)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self.encoded(" " + part)
        if len(part) <= REMEMBERED_LENGTH:
            self[part] = ids
        return ids

    def encoded(self, text: str) -> bytes:
        if self.encoding is None:
            self.encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __reduce__(self) -> tuple:
        return _restored, (self.ranks,)


def _restored(ranks: dict[bytes, int]) -> TokenIds:
    ids = TokenIds.__new__(TokenIds)
    ids.ranks, ids.encoding = ranks, None
    return ids


def pack_documents(documents: DataFrame, ranks_file: str, limits: Limits = Limits(), *, keep_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them into sequences, cutting them where a sequence is full.

    `documents` needs `doc_id` (long) and `text`; a null text counts as empty. A document's tokens
    are its ids by the byte-pair ranks in `ranks_file`, then id 0. Every token counts in the loss.
    One row per piece of a document: `doc_id`, `start` (tokens of the document before it), `length`,
    `ids_crc32` (of the ids as little-endian 32-bit numbers), `doc_tokens`, `sequence_id` and
    `offset` (where the piece begins in its sequence), and with `keep_ids` also `token_ids`. A
    sequence is full or as long as a power of two, so that none needs padding: what a task has left
    at its end, or what reached another limit before, is split into such lengths.
    """
    ids = documents.sparkSession.sparkContext.broadcast(TokenIds(ranks_file))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def rows(sequences: list[list], number: int) -> pa.RecordBatch:
        found = []
        for k, content in enumerate(sequences):
            offset = 0
            for doc_id, start, part, total in content:
                found.append((doc_id, start, len(part) // 4, zlib.crc32(part), total, number + k, offset, part))
                offset += len(part) // 4
        *numbers, parts = list(zip(*found, strict=True)) or [[]] * 8
        columns = [pa.array(x, pa.int64()) for x in numbers]
        if keep_ids:
            offsets = np.cumsum([0, *(len(x) // 4 for x in parts)]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(parts), np.int32)))
        return pa.RecordBatch.from_arrays(columns, names + ["token_ids"] * keep_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, packer = TaskContext.get().partitionId() << 33, Packer(limits)

        def cut(doc_id: int | None, start: int, part: bytes, total: int) -> None:
            while part:
                k, take = packer.room(len(part) // 4)
                packer.put(k, (doc_id, start, part[: 4 * take], total), take)
                start, part = start + take, part[4 * take :]

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                tokens = ids.value.of(text.as_py() or "") + bytes(4)
                total, whole = len(tokens) // 4, min(limits.tokens, limits.loss_tokens)
                rest = total - total % whole
                packer.closed += [[(doc_id, k, tokens[4 * k : 4 * (k + whole)], total)] for k in range(0, rest, whole)]
                cut(doc_id, rest, tokens[4 * rest :], total)
                if len(packer.closed) >= 4096:
                    done = _unpadded(packer.closed, limits.tokens)
                    yield rows(done, number)
                    number += len(done)
                    packer.closed = []
        # What is left in the open sequences is packed again, one sequence after the other.
        left, packer.content = [x for content in packer.content for x in content], [[]]
        packer.left = packer.full[None].copy()
        for piece in left:
            cut(*piece)
        packer.finish()
        yield rows(_unpadded(packer.closed, limits.tokens), number)

    schema = ", ".join(f"{x} long" for x in names) + ", token_ids array<int>" * keep_ids
    return documents.select("doc_id", "text").mapInArrow(pack, schema)


def _unpadded(sequences: list[list], tokens: int) -> list[list]:
    """The sequences with those that aren't full cut into lengths that are powers of two."""
    done = []
    for content in sequences:
        left = sum(len(part) // 4 for _, _, part, _ in content)
        if left == tokens:
            done.append(content)
            continue
        room = 0
        for doc_id, start, part, total in content:
            while part:
                if not room:
                    room = 1 << (left.bit_length() - 1)
                    left -= room
                    done.append([])
                take = min(room, len(part) // 4)
                done[-1].append((doc_id, start, part[: 4 * take], total))
                start, part, room = start + take, part[4 * take :], room - take
    return done


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """A file in a folder of tokenizers, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def conversation_lengths(conversations: DataFrame, ranks_file: str, *, answering: str = "assistant") -> DataFrame:
    """The length of each conversation in tokens, as examples for `pack_examples`.

    `conversations` needs `conv_id` (long), `role` and `text`, one row per turn. Each turn ends with
    one more token; null and empty texts have only that. One row per conversation: `example_id`,
    `n_tokens` and `loss_tokens`, those of the turns with the role `answering`. Rows with a null
    conv_id are ignored; repeated rows are further turns.
    """
    ids = TokenIds(ranks_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(ids.of(text or "")) // 4 + 1 for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("answers"), pa.array(sizes, pa.int64())], ["conv_id", "answers", "n"])

    answers = F.coalesce(F.col("role") == answering, F.lit(False)).alias("answers")
    turns = conversations.where("conv_id is not null").select("conv_id", answers, "text").mapInArrow(count, "conv_id long, answers boolean, n long")
    loss = F.sum(F.when(F.col("answers"), F.col("n")).otherwise(0)).alias("loss_tokens")
    return turns.groupBy(F.col("conv_id").alias("example_id")).agg(F.sum("n").alias("n_tokens"), loss)
