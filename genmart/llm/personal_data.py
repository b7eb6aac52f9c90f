"""Personal data in texts: fixed patterns, and a model that adds what is written a little differently.

The model is a semi-Markov conditional random field. It scores whole candidate spans, by features
that only a whole span has (how many digits, which separators, a valid checksum), and a dynamic
program picks the boundaries and kinds that score best together. Only stretches of words with a
digit or an @ can hold a span, so the rest of a text needs no scoring.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmart.llm.components import checkpointed

KINDS = ("email", "ip", "card", "phone")
#: A span has at most this many atoms: runs of digits, runs of letters, and other characters.
MAX_ATOMS = 24
#: Spans are scored for so many first atoms at a time, so memory doesn't grow with the features of a long line.
BLOCK_ATOMS = 2048
#: The model learns from the stretches of so many documents with a pattern match and so many without.
TRAINING_DOCUMENTS = 400
#: Of each of them it takes so many stretches at most, of so many characters at most; all stretches are searched.
TRAINING_STRETCHES, TRAINING_LENGTH = 50, 500
#: A span that no pattern finds is added only if it scores this much better than plain text.
MARGIN = 3.0

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken whole, which finds the same matches and stays linear on long numbers.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNAL = re.compile(r"[0-9@]")
_FOLLOWING = re.compile(r" [^\s0-9@]*[0-9@]")
_ATOM = re.compile(r"[0-9]+|[A-Za-z]+|.", re.DOTALL)


def _digits(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the checksum of a card number is right."""
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the fixed patterns as (start, kind, end), in order."""
    found, at, free = [], text.find("@"), 0
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if _SIGNAL.search(text):
        found += [(x.start(), 1, x.end()) for x in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in x[0].split("."))]
        found += [(x.start(), 2, x.end()) for x in _CARD.finditer(text) if 14 <= len(d := _digits(x[0])) <= 19 and passes_luhn(d)]
        found += [(x.start(), 3, x.end()) for x in _PHONE.finditer(text) if 10 <= len(_digits(x[0])) <= 15]
    return sorted(found)


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """Runs of words, one space apart, that each hold a digit or an @, with their positions."""
    end = 0
    while signal := _SIGNAL.search(text, end):
        start = signal.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = signal.end()
        while True:
            while end < len(text) and not text[end].isspace():
                end += 1
            following = _FOLLOWING.match(text, end)
            if not following:
                break
            end = following.end()
        yield start, text[start:end]


def span_features(atoms: list[str]) -> np.ndarray:
    """Features of every span, by first atom and length: the field only looks at whole spans."""
    n = len(atoms)
    kinds = {"digits": str.isdigit, "letters": str.isalpha, "at": "@".__eq__, "dots": ".".__eq__, "spaces": " ".__eq__, "brackets": "()".__contains__, "dashes": "-".__eq__, "plus": "+".__eq__}
    numbers = np.array([x.isascii() and x.isdigit() for x in atoms])
    counts = {name: np.concatenate([[0], np.cumsum([test(x) for x in atoms])]) for name, test in kinds.items()}
    counts["figures"] = np.concatenate([[0], np.cumsum([len(x) if y else 0 for x, y in zip(atoms, numbers, strict=True)])])
    counts["large"] = np.concatenate([[0], np.cumsum([bool(y) and (len(x) > 3 or int(x) > 255) for x, y in zip(atoms, numbers, strict=True)])])
    first = np.arange(n)[:, None]
    last = np.minimum(first + np.arange(1, MAX_ATOMS + 1), n)
    has = {name: x[last] - x[first] for name, x in counts.items()}
    known = sum(has[x] for x in kinds)
    word = np.array([x.isalnum() for x in atoms] + [False])
    plus = np.array([x == "+" for x in atoms] + [False])
    figures = has["figures"]
    checked = np.zeros(figures.shape, bool)
    for i, k in zip(*np.nonzero((figures >= 14) & (figures <= 19) & (has["letters"] == 0) & word[first] & word[last - 1]), strict=True):
        checked[i, k] = passes_luhn(_digits("".join(atoms[i : i + k + 1])))
    whole = [
        np.ones(figures.shape, bool),
        *((figures >= a) & (figures <= b) for a, b in ((0, 0), (1, 3), (4, 6), (7, 9), (10, 12), (13, 13), (14, 19), (20, 10**9))),
        *(has["dots"] == k for k in range(4)),
        has["at"] == 1, has["at"] > 1, has["letters"] > 0, has["spaces"] > 0, has["brackets"] == 2, has["brackets"] % 2 == 1, has["dashes"] > 0, known < last - first,
        plus[first] & (last > first), has["plus"] > 1, word[first] & (last > first), word[last - 1],
        np.where(first > 0, word[first - 1], False) & (last > 0), word[last], checked,
        (has["large"] == 0) & (has["digits"] == 4) & (has["dots"] == 3) & (last - first == 7),
        np.where(first > 0, plus[first - 1], False) & (last > 0),
        (figures >= 10) & (figures <= 15) & (has["letters"] == 0) & (has["brackets"] == 2) & (has["at"] == 0),
    ]
    features = np.stack(whole, -1).astype(np.float64)
    features[first + np.arange(1, MAX_ATOMS + 1) > n] = np.nan  # a span that reaches beyond the end
    return features


def _scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.nan_to_num(features @ weights, nan=-1e9)


def best_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int, float]]:
    """The spans (start, kind, end, score) that together score best; an atom outside of any scores 0."""
    places = np.fromiter(itertools.chain([0], (x.end() for x in _ATOM.finditer(text))), np.int64)
    n = len(places) - 1
    # For each end, the best sum so far, and the length, kind and score of the span that ends there, if any.
    total, lengths, kinds, scores = np.full(n + 1, -np.inf), np.zeros(n + 1, np.int8), np.zeros(n + 1, np.int8), np.zeros(n + 1, np.float32)
    total[0] = 0
    for begin in range(0, n, BLOCK_ATOMS):
        # Features look at one atom before a span and one after it.
        left, end = max(begin - 1, 0), min(begin + BLOCK_ATOMS, n)
        atoms = _ATOM.findall(text, places[left], places[min(end + MAX_ATOMS, n)])
        found = _scores(span_features(atoms), weights)[begin - left : end - left]
        kind, best = found.argmax(-1), found.max(-1)
        for first in range(begin, end):
            if first and total[first] <= total[first - 1]:
                total[first], lengths[first] = total[first - 1], 0
            ends = slice(first + 1, min(first + MAX_ATOMS, n) + 1)
            gained = best[first - begin, : ends.stop - ends.start]
            better = np.flatnonzero(total[first] + gained >= total[ends])
            at = first + 1 + better
            total[at], lengths[at], kinds[at], scores[at] = total[first] + gained[better], better + 1, kind[first - begin, better], gained[better]
    if n and total[n] <= total[n - 1]:
        lengths[n] = 0
    spans, end = [], n
    while end:
        if length := int(lengths[end]):
            spans.append((int(places[end - length]), int(kinds[end]), int(places[end]), float(scores[end])))
        end -= length or 1
    return spans[::-1]


def _log_sum(values: np.ndarray) -> float:
    top = values.max()
    return top + np.log(np.exp(values - top).sum())


def trained(examples: list[tuple[list[str], list[tuple[int, int, int]]]], rounds: int = 12) -> np.ndarray:
    """Weights that make the given spans (first atom, kind, end) likely, by gradient steps on their conditional likelihood."""
    prepared = [(span_features(atoms), spans) for atoms, spans in examples if atoms]
    weights = np.zeros((span_features(["0"]).shape[-1], len(KINDS)))
    squares = np.full_like(weights, 1e-2)
    for _ in range(rounds):
        for features, spans in prepared:
            n, scores = len(features), _scores(features, weights)
            # Sums over all segmentations of what comes before and after each boundary.
            before, after = np.zeros(n + 1), np.zeros(n + 1)
            for end in range(1, n + 1):
                lengths = np.arange(1, min(MAX_ATOMS, end) + 1)
                before[end] = _log_sum(np.append(before[end - lengths, None] + scores[end - lengths, lengths - 1], before[end - 1]))
            for start in range(n - 1, -1, -1):
                lengths = np.arange(1, min(MAX_ATOMS, n - start) + 1)
                after[start] = _log_sum(np.append(after[start + lengths, None] + scores[start, lengths - 1], after[start + 1]))
            ends = np.minimum(np.arange(n)[:, None] + np.arange(1, MAX_ATOMS + 1), n)
            expected = np.exp(before[:n, None, None] + scores + after[ends][..., None] - before[n])
            gradient = -np.einsum("ilf,ilk->fk", np.nan_to_num(features), expected) - 1e-3 * weights
            for first, kind, end in spans:
                gradient[:, kind] += features[first, end - first - 1]
            squares += gradient**2
            weights += 0.5 * gradient / np.sqrt(squares)
    return weights


def _example(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[str], list[tuple[int, int, int]]]:
    """A stretch as atoms, with the spans that begin and end with one."""
    atoms = _ATOM.findall(text)
    place = {p: k for k, p in enumerate(np.cumsum([0, *map(len, atoms)]).tolist())}
    placed, free = [], 0
    for start, kind, end in spans:
        if start >= free and start in place and end in place and place[end] - place[start] <= MAX_ATOMS:
            placed.append((place[start], kind, place[end]))
            free = end
    return atoms, placed


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(documents: DataFrame) -> DataFrame:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers in every text.

    `documents` needs `doc_id` and `text`; a null text counts as empty. One row per row of
    `documents`: `doc_id`, the pattern matches of each kind as `n_email`, `n_ip`, `n_card` and
    `n_phone`, `base_sha256` (hex digest of those matches as text), `spans` (all spans, the model's
    too) and `n_added` (spans of the model alone). Spans are `kind:start:end` by start, then kind,
    joined by commas; positions count code points. A span of the model that touches a match is left
    out. The model learns from the matches and from phone numbers without their plus sign, in a
    sample of TRAINING_DOCUMENTS with matches and as many without, chosen by a hash of their text,
    and there from TRAINING_STRETCHES of up to TRAINING_LENGTH characters. Every stretch is searched,
    however long it is.
    """
    span = "array<struct<start: long, kind: long, end: long>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, parts = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                spans.append([dict(zip(("start", "kind", "end"), x, strict=True)) for x in pattern_spans(text)])
                parts.append([{"at": at, "part": part} for at, part in stretches(text)])
            kinds = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())]), pa.struct([("at", pa.int64()), ("part", pa.string())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(kinds[0])), pa.array(parts, pa.list_(kinds[1]))], ["doc_id", "spans", "parts"])

    scanned = documents.select("doc_id", "text").mapInArrow(scan, f"doc_id long, spans {span}, parts array<struct<at: long, part: string>>")
    scanned = checkpointed(scanned)
    useful = scanned.where("size(parts) > 0").select("spans", F.slice("parts", 1, TRAINING_STRETCHES).alias("parts"), F.xxhash64("parts").alias("order"))
    examples = []
    for matched in (True, False):
        rows = useful.where((F.size("spans") > 0) == matched).orderBy("order", F.size("spans")).limit(TRAINING_DOCUMENTS).collect()
        for row in rows:
            for at, text in row.parts:
                if len(text) <= TRAINING_LENGTH:
                    inside = [(x.start - at, x.kind, x.end - at) for x in row.spans if at <= x.start and x.end <= at + len(text)]
                    examples.append(_example(text, inside))
                    if len(inside) == 1 and inside[0][1] == 3:
                        start, kind, end = inside[0]
                        examples.append(_example(text[:start] + text[start + 1 :], [(start, kind, end - 1)]))
    weights = documents.sparkSession.sparkContext.broadcast(trained(examples))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, spans, parts in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "spans", "parts")), strict=True):
                base = [(x["start"], x["kind"], x["end"]) for x in spans]
                taken = _merged(base)
                added = []
                for part in parts:
                    for start, kind, stop, score in best_spans(part["part"], weights.value):
                        start, stop = part["at"] + start, part["at"] + stop
                        k = np.searchsorted(taken[:, 1], start, "right")
                        if score >= MARGIN and (k == len(taken) or taken[k, 0] >= stop):
                            added.append((start, kind, stop))
                counts = [sum(x[1] == kind for x in base) for kind in range(len(KINDS))]
                rows.append((doc_id, *counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(sorted(base + added)), len(added)))
            columns = list(zip(*rows, strict=True)) or [[]] * 8
            kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"])

    return scanned.mapInArrow(add, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")


def _merged(spans: list[tuple[int, int, int]]) -> np.ndarray:
    """The text that spans cover, as ordered ranges apart from each other."""
    ranges: list[list[int]] = []
    for start, _, end in spans:
        if ranges and start < ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    return np.array(ranges, np.int64).reshape(-1, 2)
