"""Ranked search against scores computed one by one. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from genmart.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(documents, items, count):
    own = [(k, Counter(terms(text))) for k, text in documents]
    own = [(k, counts) for k, counts in own if counts]
    total, held = sum(x.total() for _, x in own), Counter(term for _, x in own for term in x)
    rows = []
    for item, text in items:
        scores = []
        for k, counts in own:
            length = 75 + 25 * counts.total() * len(own) // total
            shared = [(floor(1000 * log((2 * len(own) + 2) / (2 * held[t] + 1))), counts[t]) for t in terms(text)]
            score = sum(w * (1_000_000_000 * n // (1000 * n + 12 * length)) for w, n in shared)
            if score > 0:
                scores.append((-score, k))
        rows += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:count], 1)]
    return sorted(rows)


def ranked(spark, documents, items, count=20, parts=3):
    left = spark.createDataFrame([(*x, 7) for x in documents], "doc_id long, text string, score int").repartition(parts)
    right = spark.createDataFrame([(*x, 7) for x in items], "item_id long, text string, doc_id int")
    return sorted(tuple(x) for x in ranked_search.ranked_documents(left, right, count=count).collect())


def some_words(made, n):
    return " ".join(made.choice("ΑΒé的a_bC1-d\x00ef,g") * made.randrange(1, 3) + made.choice("xyz-Ä ") for _ in range(n))


@pytest.mark.parametrize("tile", [1024, 3])
def test_scores_and_ties_agree(spark, monkeypatch, tile):
    monkeypatch.setattr(ranked_search, "TILE_TERMS", tile)
    monkeypatch.setattr(ranked_search, "TILE_DOCUMENTS", 16)
    made = random.Random(4)
    documents = [(k, some_words(made, made.randrange(40))) for k in range(150)]
    documents += [(200 + k, text) for k, text in documents[:60]]  # equal texts tie
    documents += [(300, None), (301, ""), (302, "--- !"), (303, "xx " * 50_000)]
    items = [(k, some_words(made, made.randrange(12))) for k in range(12)] + [(50, None), (51, ""), (52, "unheard")]
    assert ranked(spark, documents, items) == expected(documents, items, 20)
    assert ranked(spark, documents, items, count=1) == expected(documents, items, 1)


def test_blocks_of_items_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 2)
    made = random.Random(5)
    documents = [(k, some_words(made, 20)) for k in range(40)]
    items = [(k, some_words(made, 8)) for k in range(5)]
    assert ranked(spark, documents, [*items, items[0], (None, "xx")]) == expected(documents, items, 20)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a b")]) == []
    assert ranked(spark, [(1, "a b")], []) == []


def test_heavy_weights_are_spread_over_tiles():
    weights = np.array([[0, 5, 3 * ranked_search._LARGEST_WEIGHT + 1], [2, 0, 1]])
    tiles = list(ranked_search.weight_tiles(weights))
    assert sum(x.astype(np.int64) for _, x in tiles).tolist() == weights.tolist()
    assert len(tiles) == 4
