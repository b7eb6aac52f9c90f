"""Quality rules against figures counted one by one. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from genmart.llm import line_rules

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, host string, version int, lost_lines string"


def table(spark, rows):
    return spark.createDataFrame([(*x, "a", 1, "b") for x in rows], SCHEMA).repartition(3)


def figures(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    repeated = {k + i for k, x in enumerate(windows) if windows.count(x) > 1 for i in range(8)}
    symbols = sum(text.count(x) for x in "#*$%&|<>")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_figures_agree(spark):
    made = random.Random(8)
    texts = ["", " \n\t\x0b ", "\x1c \x85 é　x", "a " * 8, "a " * 9, " ".join("abcdefgh" * 2), "one\n\none\n one\r\none\n", None]
    texts += ["".join(made.choices(["ab", "Ba", "ñ#", "$", " ", " ", "\n", "\t"], k=made.randrange(150))) for _ in range(60)]
    passage = " ".join(made.choices("xyz", k=30))
    texts += [f"{passage} more\n{passage} and {passage}", "word " * 50_000 + "\n" + " ".join(map(str, range(90_000)))]
    rows = line_rules.judged(table(spark, [(k, x, "s") for k, x in enumerate(texts)])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        if len(texts[row.doc_id] or "") < 10_000:
            assert tuple(row[2:8]) == figures(texts[row.doc_id] or ""), texts[row.doc_id]
        else:
            assert tuple(row[2:8]) == (140_000, 4 * 50_000 + len("".join(map(str, range(90_000)))), 0, 0, 50_000, True)


def prose(k, n=30):
    made = random.Random(k)
    return " ".join("".join(made.choices("aeioustrn", k=5)) for _ in range(n))


def test_common_lines_of_a_host_go(spark):
    menu = f"Home | News | About us {prose(77, 15)}"
    rows = [(k, f"{prose(k)}\n {menu.upper()}\n{prose(-k - 1)}", "news") for k in range(15)]
    rows += [(50, f"{menu}\n{prose(50, 16)}", "news"), (51, f"{prose(51)}\n{menu}", "other"), (52, f"{menu}\n{prose(52)}", None)]
    rows += [(100 + k, f"{prose(99)}\nsame text", "copies") for k in range(30)]  # copies count as one document
    documents = table(spark, [*rows, rows[0]])
    verdicts = {x.doc_id: x for x in line_rules.judged(documents).collect()}
    assert [k for k, x in verdicts.items() if not x.kept] == [50]
    assert sorted(k for k, x in verdicts.items() if x.lost_chars) == [*range(15), 50]
    assert verdicts[3].lost_chars == len(menu) + 1

    cleaned = line_rules.cleaned(documents)
    assert cleaned.columns == documents.columns
    texts = {x.doc_id: x.text for x in cleaned.collect()}
    assert cleaned.count() == len(rows)
    assert texts == {k: f"{prose(k)}\n{prose(-k - 1)}" if k < 15 else text for k, text, _ in rows if k != 50}


@pytest.mark.parametrize("apply", [line_rules.judged, line_rules.cleaned])
def test_empty_table(spark, apply):
    assert apply(table(spark, [])).count() == 0
