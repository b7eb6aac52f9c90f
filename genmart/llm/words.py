"""Word and shingle hashes of whole Arrow batches of texts, without a Python object per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. ASCII letters count in lower case. A null text counts as empty. Every function
works on all words of a text, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, so that the arrays derived from them stay small.
SLICE_BYTES = 2_000_000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_random = np.random.default_rng(20240501)
_BYTE_VALUES = _random.integers(0, 2**64, 256, np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 2**64)
_POSITION_FACTORS = _random.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        factors = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each text begins and the last one ends."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about `size` bytes of text each, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, begin = np.cumsum(lengths), 0
    while begin < len(lengths):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + size, "right")))
        yield begin, end
        begin = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, parting: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends in `data`, and the offsets of each text's words among them.

    `parting` says of each byte value whether it parts words.
    """
    inside = ~parting[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the offsets of each text's words among them."""
    data, offsets = text_bytes(texts)
    starts, ends, word_offsets = word_bounds(data, offsets)
    return hashes_of(data, starts, ends), word_offsets


def hashes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes; ASCII letters count in lower case."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` words in a row of one text; of the whole sequence if it is shorter."""
    width = min(width, len(words))
    if not width:
        return words
    total = words[: len(words) - width + 1] * _POSITION_FACTORS[0]
    for k in range(1, width):
        total = total + words[k : len(words) - width + 1 + k] * _POSITION_FACTORS[k]
    return mixed(total)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text in turn; none for a text without words."""
    for begin, end in slices(texts):
        words, offsets = hashed_words(texts[begin:end])
        for first, last in zip(offsets[:-1], offsets[1:], strict=True):
            yield np.unique(shingles(words[first:last], width))
