"""Greedy word-piece counts of texts, by an automaton that never builds the pieces.

The automaton is a trie of the vocabulary. When a word leaves the trie, a failure link leads to
where the rest of the matched characters continues, and a stored number says how many pieces the
link completes. Each byte is read once, however often greedy matching would have backtracked.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Each task remembers the counts of this many words at most; then it starts anew.
REMEMBERED_WORDS = 500_000
#: Longer words are counted anew each time.
REMEMBERED_LENGTH = 64


def byte_pieces(tokenizer_file: str) -> list[bytes]:
    """The vocabulary of a byte-level tokenizer file as bytes; a piece that begins a word begins with a space."""
    # The file writes each byte as one visible character: printable ones as themselves, the others from code 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of = {chr(x): x for x in visible} | {chr(256 + k): x for k, x in enumerate(sorted({*range(256)} - {*visible}))}
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return [bytes(of[c] for c in piece) for piece in vocabulary if all(c in of for c in piece)]


class PieceCounter(dict):
    """Greedy longest-match counts by word; asking for a new word runs the automaton."""

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.edges: dict[tuple[int, int], int] = {}
        ends, below = [False], [[]]
        for piece in pieces:
            node = 0
            for byte in piece:
                if (node, byte) not in self.edges:
                    self.edges[node, byte] = len(ends)
                    below[node].append(byte)
                    ends.append(False)
                    below.append([])
                node = self.edges[node, byte]
            ends[node] = node > 0
        # links[n]: where the characters read up to n continue once `completed[n]` pieces are taken off; -1: nowhere.
        self.links, self.completed = [-1] * len(ends), [0] * len(ends)
        todo = deque([0])
        while todo:
            node = todo.popleft()
            for byte in below[node]:
                child = self.edges[node, byte]
                todo.append(child)
                if ends[child]:
                    self.links[child], self.completed[child] = 0, 1
                    continue
                link, count = self.links[node], self.completed[node]
                while link >= 0 and (link, byte) not in self.edges:
                    link, count = self.links[link], count + self.completed[link]
                if link >= 0:
                    self.links[child], self.completed[child] = self.edges[link, byte], count

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self.count(b" " + word.encode())
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = count
        return count

    def count(self, word: bytes) -> int:
        """How many pieces greedy longest matching cuts a word into; 1 if it can't be cut into pieces."""
        node, count, edges, links, completed = 0, 0, self.edges, self.links, self.completed
        for byte in word:
            while (after := edges.get((node, byte))) is None:
                count += completed[node]
                node = links[node]
                if node < 0:
                    return 1
            node = after
        while node:
            count += completed[node]
            node = links[node]
            if node < 0:
                return 1
        return count


def piece_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """How many words and greedy word pieces each text has.

    `documents` needs `doc_id` and `text`. One row per row of `documents`: `doc_id`, `n_words` and
    `n_pieces`. Words are what stands between white space; each is matched with a space before it,
    so that pieces which begin a word match only there. A word that can't be cut into pieces counts
    as one. Empty and null texts have no words.
    """
    counter = documents.sparkSession.sparkContext.broadcast(PieceCounter(byte_pieces(tokenizer_file)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_pieces = [], []
            for text in batch.column("text"):
                found = (text.as_py() or "").split()
                n_words.append(len(found))
                n_pieces.append(sum(map(counter.value.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_pieces, pa.int64())], ["doc_id", "n_words", "n_pieces"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")
