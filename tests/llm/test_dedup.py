"""Duplicate detection on small rows: exact texts, n-gram sets, paragraphs and lines. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from genmart.llm import line_dedup, near_sets
from genmart.llm.components import components
from genmart.llm.exact_dedup import exact_duplicates, golomb_decoded, golomb_encoded
from genmart.llm.large_groups import with_groups
from genmart.llm.line_dedup import without_repeated_lines
from genmart.llm.ngram_join import ngram_groups
from genmart.llm.paragraph_dedup import repeated_passages

SCHEMA = "doc_id long, text string, keep_id long, node string"


def words(seed, n):
    made = random.Random(seed)
    return ["".join(made.choices("abcdefghij", k=5)) for _ in range(n)]


def table(spark, rows, parts=3):
    return spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA).repartition(parts)


@pytest.mark.parametrize("operator", [exact_duplicates, ngram_groups, repeated_passages, without_repeated_lines])
def test_an_empty_table_gives_no_rows(spark, operator):
    assert operator(table(spark, [])).count() == 0


def test_golomb_codes_give_the_numbers_back():
    for values in ([], [0], [5, 6, 7], [0, 2**40, 2**40 + 1], range(0, 10**6, 97)):
        values = np.array(values, np.int64)
        assert golomb_decoded(*golomb_encoded(values), len(values)).tolist() == values.tolist()


def test_exact_duplicates_keep_the_largest_id(spark):
    rows = [(1, "Same Text"), (2, "same text"), (9, "SAME TEXT"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "alone"), (8, "x" * 300_000), (10, "X" * 300_000), (11, "twice"), (11, "twice")]
    found = {}
    for row in exact_duplicates(table(spark, rows, 5)).collect():
        found.setdefault(row.doc_id, []).append((row.keep_id, row.group_size, row.kept))
        text = next(t or "" for i, t in rows if i == row.doc_id)
        lower = text.translate({c: c + 32 for c in range(65, 91)})
        assert row.text_sha256 == hashlib.sha256(lower.encode()).hexdigest()
    assert found == {
        1: [(9, 3, False)], 2: [(9, 3, False)], 9: [(9, 3, True)], 3: [(3, 1, True)], 4: [(4, 1, True)], 5: [(6, 2, False)], 6: [(6, 2, True)],
        7: [(7, 1, True)], 8: [(10, 2, False)], 10: [(10, 2, True)], 11: [(11, 2, True)] * 2,
    }


def test_components_connect_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(40, 30), (50, 50), (30, 31), (31, 30)], "a long, b long")
    expected = {k: 0 for k in range(21)} | {30: 30, 31: 30, 40: 30}
    assert sorted(map(tuple, components(links).collect())) == sorted(expected.items())


@pytest.mark.parametrize("n_links", [0, 150, 400])
def test_components_of_random_links(spark, n_links):
    made, of = random.Random(n_links), {k: k for k in range(300)}
    links = [(made.randrange(300), made.randrange(300)) for _ in range(n_links)] + [(299, k) for k in range(0, 100, 7) if n_links]
    for a, b in links * 2:
        low, high = sorted((of[a], of[b]))
        of = {k: low if x == high else x for k, x in of.items()}
    linked = {x for a, b in links for x in (a, b) if a != b}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((k, of[k]) for k in linked)


def brute_force_groups(rows, width, percent):
    sets = []
    for _, text in rows:
        found = (text or "").lower().split()
        sets.append({tuple(found[k : k + width]) for k in range(max(1, len(found) - width + 1))} if found else set())
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        least[root(k)] = min(doc_id, least.get(root(k), doc_id))
    return sorted((doc_id, len(sets[k]), least[root(k)]) for k, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_ngram_groups_are_those_of_all_pairs(spark, monkeypatch, width, percent):
    monkeypatch.setattr(near_sets, "BLOCK_SETS", 16)  # so that one group takes several blocks
    base, rows, made = words(1, 80), [], random.Random(3)
    for k in range(90):  # copies of one text with more and more words replaced
        copy = list(base)
        for _ in range(k % 7):
            copy[made.randrange(80)] = "".join(made.choices("klm", k=6))
        rows.append((1000 - k, " ".join(copy)))
    rows += [(k, " ".join(words(k + 100, 3 + k % 40))) for k in range(60)]
    rows += [(200, None), (201, "  \n"), (202, "one"), (203, "ONE"), (204, "one two"), (205, "one two"), (205, "one two")]
    found = sorted(map(tuple, ngram_groups(table(spark, rows), width=width, percent=percent).collect()))
    assert found == brute_force_groups(rows, width, percent)


def test_alike_paragraphs_are_found_and_others_left_alone(spark):
    passage, near = words(5, 60), words(5, 60)
    near[30] = "changed"
    short = " ".join(words(6, 12))
    rows = [(k, "\n".join([" ".join(words(k + 50, 30)), short])) for k in range(10)]
    rows += [(20, " ".join(passage)), (21, "intro\n" + " ".join(near) + "\nend"), (22, " ".join(passage).upper()), (23, None), (None, " ".join(passage))]
    rows += [(24, ""), (25, "one word " * 40_000), (20, " ".join(passage))]
    found = {(x.doc_id, x.word): (x.n_words, x.keep_doc_id, x.keep_word) for x in repeated_passages(table(spark, rows)).collect()}
    assert {k: v for k, v in found.items() if k[0] != 25} == {(21, 1): (60, 20, 0), (22, 0): (60, 20, 0)}
    assert all(keep == 25 for (doc, _), (_, keep, _) in found.items() if doc == 25)


def longest_shared_run(a, b):
    """How many words in a row both have at most, and where they start in `a`."""
    best, before = (0, 0), [0] * (len(b) + 1)
    for i, x in enumerate(a):
        row = [0] * (len(b) + 1)
        for j, y in enumerate(b):
            if x == y:
                row[j + 1] = before[j] + 1
                best = max(best, (row[j + 1], i - row[j + 1] + 1))
        before = row
    return best


def test_passages_agree_with_brute_force(spark):
    """Passages of 20 to 90 words, put into other texts with line breaks anywhere."""
    made, texts = random.Random(12), []
    for k in range(60):
        content = words(1000 + k, made.randrange(20, 150))
        if k % 3:
            passage, at = words(k // 6, 100)[: made.randrange(20, 90)], made.randrange(len(content))
            content[at:at] = passage
        texts.append(content)
    rows = [(k, "".join(x + made.choice(["\n"] + [" "] * made.choice([3, 100])) for x in text)) for k, text in enumerate(texts)]
    found = {}
    for row in repeated_passages(table(spark, rows)).collect():
        found.setdefault(row.doc_id, []).append(row)
    long = 0
    for k, text in enumerate(texts):
        size, start = max((longest_shared_run(text, x) for x in texts[:k]), default=(0, 0))
        if size >= 50:
            long += 1
            assert any(x.word < start + size and x.word + x.n_words > start for x in found[k])
        if size < 32:
            assert k not in found
        for x in found.get(k, []):
            assert texts[x.keep_doc_id][x.keep_word : x.keep_word + 32] == text[x.word : x.word + 32]
    assert long > 10


def test_a_large_group_is_joined_like_others(spark):
    rows = spark.createDataFrame([(k, 7 if k % 3 else k) for k in range(5000)] + [(9000, None)], "id long, key long").repartition(4)
    groups = spark.createDataFrame([(7, "large", 3334), (6, "small", 1), (12, "small", 1)], "key long, name string, members long")
    joined = with_groups(rows, groups, "key", F.xxhash64("id"))
    assert joined.columns == ["id", "key", "group"]
    names = {x.id: x.group and x.group.name for x in joined.collect()}
    assert names == {k: "large" if k % 3 else "small" if k in (6, 12) else None for k in range(5000)} | {9000: None}


def test_later_runs_of_lines_go(spark):
    lines = [" ".join(words(k, 15)) for k in range(8)]
    first = "\n".join(["start", *lines, "end"])
    rows = [
        (1, first),
        (2, "\n".join(["own words", *lines[2:6], lines[0]])),  # 60 repeated words, then 15 alone
        (3, "\n".join(["loop"] + lines[:4] * 3)),
        (4, None), (5, ""), (6, "just one line"), (None, first), (7, first), (7, first),
        (8, " ".join(words(99, 80))), (9, "a\n" + " ".join(words(99, 80)) + "\nb"),
    ]
    found = {}
    for row in without_repeated_lines(table(spark, rows)).collect():
        found.setdefault(row.doc_id, []).append((row.text, row.removed_lines))
    assert found[1] == [(first, 0)] and found[None] == [(first, 0)]
    assert found[2] == [("\n".join(["own words", lines[0]]), 4)]
    assert found[3] == [("loop", 12)]
    assert found[4] == [(None, 0)] and found[5] == [("", 0)] and found[6] == [("just one line", 0)]
    assert found[7] == [("", 10)] * 2
    assert found[8][0][1] == 0 and found[9] == [("a\nb", 1)]


def test_line_removal_runs_no_python(spark):
    plan = line_dedup.without_repeated_lines(table(spark, [(1, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_columns_of_any_name_stay_when_lines_go(spark):
    passage = "\n".join(f"the same passage of many words stands here too {k}" for k in range(12))
    rows = [(1, f"first\n{passage}", "a", 1, None, 5), (2, f"second\n{passage}", "b", 2, "x", 5), (3, None, "c", 3, "y", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _doc string, _version int, _gone string, removed_lines int")
    found = {x.doc_id: x for x in without_repeated_lines(documents).collect()}
    assert [(x._doc, x._version, x._gone, x.removed_lines) for _, x in sorted(found.items())] == [("a", 1, None, 0), ("b", 2, "x", 12), ("c", 3, "y", 0)]
    assert found[1].text == rows[0][1] and found[2].text == "second" and found[3].text is None
