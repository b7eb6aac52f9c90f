"""Token counts, packing, decontamination, personal data, quality and language models on small rows. All texts are made up."""

from __future__ import annotations

import itertools
import json
import os
import random
import re
import tracemalloc
import zlib
from collections import defaultdict
from math import log10
from pathlib import Path

import numpy as np
import pytest

from genmart.llm import packing, personal_data, quality, suffix_tree_lm
from genmart.llm.decontamination import contaminated
from genmart.llm.packing import Limits, pack_documents, pack_examples
from genmart.llm.piece_counts import PieceCounter, byte_pieces, piece_counts
from genmart.llm.suffix_tree_lm import language_scores

ODD = ["", "   ", "a  b\n\n c\t", "It's  naïve — ok!!", "x" * 5000, "日本語 text here", "<|endoftext|> 12,5 %", "\x1c odd\x1f \x85 space", " lead", "trail "]


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def table(spark, rows, parts=2):
    return spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, score int").repartition(parts)


def prose(seed, n):
    made = random.Random(seed)
    return " ".join("".join(made.choices("aeioustrn", k=made.randrange(1, 9))) for _ in range(n))


def greedy(word, pieces):
    count = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


def test_piece_counts_are_those_of_greedy_matching():
    made = random.Random(1)
    for _ in range(60):
        pieces = {bytes(made.choices(b" abc", k=made.randrange(1, 6))) for _ in range(12)} | ({b"a", b"b", b"c", b" "} if made.random() < 0.7 else set())
        counter = PieceCounter(pieces)
        for _ in range(60):
            word = bytes(made.choices(b"abc", k=made.randrange(0, 14)))
            assert counter.count(b" " + word) == greedy(b" " + word, pieces), (word, pieces)


def test_piece_counts_of_texts(spark, tokenizers_dir):
    path = packing.tokenizer_path("byte_bpe_50k.json", tokenizers_dir)
    pieces = set(byte_pieces(path))
    assert len(pieces) == len(json.load(open(path, encoding="utf-8"))["model"]["vocab"])
    rows = [*enumerate(ODD), (50, None), (51, prose(1, 300))]
    found = {x.doc_id: (x.n_words, x.n_pieces) for x in piece_counts(table(spark, rows), path).collect()}
    assert found == {k: (len((t or "").split()), sum(greedy(b" " + w.encode(), pieces) for w in (t or "").split())) for k, t in rows}


def test_packed_pieces_put_the_documents_together(spark, tokenizers_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_path("byte_bpe_50k.json", tokenizers_dir))
    rows = [*enumerate(ODD), (50, None), (51, "<|endoftext|>"), (52, "one <|endoftext|><|endoftext|> two<|endoftext"), *((100 + k, prose(k, 3 ** (k % 7))) for k in range(60))]
    packed = pack_documents(table(spark, rows), packing.tokenizer_path("byte_bpe_50k.tiktoken", tokenizers_dir), keep_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packed:
        assert row.length == len(row.token_ids) and row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text in rows:
        own = sorted(pieces[doc_id], key=lambda x: x.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [t for x in own for t in x.token_ids] == ids and {x.doc_tokens for x in own} == {len(ids)}
        assert [x.start for x in own] == np.cumsum([0, *(x.length for x in own)])[:-1].tolist()
    sizes = []
    for content in sequences.values():
        content.sort(key=lambda x: x.offset)
        assert [x.offset for x in content] == np.cumsum([0, *(x.length for x in content)])[:-1].tolist()
        sizes.append(sum(x.length for x in content))
    assert all(x <= 1024 and x & (x - 1) == 0 for x in sizes) and sum(x < 1024 for x in sizes) <= 20


def test_examples_are_packed_whole_within_every_limit(spark):
    made, limits = random.Random(5), Limits(100, 6, 50)
    rows = [(k, made.choice([1, 3, 10, 40, 90]), None) for k in range(800)]
    rows = [(k, n, made.randrange(0, min(n, 50) + 1)) for k, n, _ in rows] + [(900, 101, 1), (901, 60, 51), (902, None, 1), (903, 5, None), (904, 0, 0)]
    packed = pack_examples(spark.createDataFrame(rows, "example_id long, n_tokens long, loss_tokens long").repartition(2), limits).collect()
    needs, sequences = {k: (n, loss) for k, n, loss in rows}, defaultdict(list)
    assert sorted(x.example_id for x in packed) == sorted(needs)
    assert {x.example_id for x in packed if x.sequence_id is None} == {900, 901, 902, 903, 904}
    for row in packed:
        sequences[row.sequence_id].append(row)
    del sequences[None]
    for content in sequences.values():
        tokens, loss = zip(*(needs[x.example_id] for x in content), strict=True)
        assert sum(tokens) <= 100 and len(content) <= 6 and sum(loss) <= 50
    used = [max(sum(needs[x.example_id][0] for x in c) / 100, len(c) / 6, sum(needs[x.example_id][1] for x in c) / 50) for c in sequences.values()]
    assert np.mean(used) > 0.85


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    items = [(k, prose(500 + k, 40)) for k in range(20)] + [(90, "too short"), (91, None)]
    changed = items[3][1].split()
    changed[7] = changed[19] = changed[33] = "other"
    rows = [(k, prose(k, 200)) for k in range(40)]
    rows += [(100, prose(1, 50) + "\n" + items[2][1].upper()), (101, " ".join(changed)), (102, " ".join(items[5][1].split()[10:30])), (103, items[5][1][:30]), (104, None), (None, items[1][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(x.doc_id, x.item_id): (x.doc_word, x.item_word, x.n_words, x.n_equal) for x in contaminated(table(spark, rows), benchmark).collect()}
    assert found == {(100, 2): (50, 0, 40, 40), (101, 3): (0, 0, 40, 37), (102, 5): (0, 10, 20, 20)}
    assert contaminated(table(spark, rows), benchmark.limit(0)).count() == 0
    assert contaminated(table(spark, []), benchmark).count() == 0


def test_short_benchmark_items_must_be_there_whole(spark):
    item = prose(701, 8)
    benchmark = spark.createDataFrame([(1, item), (2, "of the")], "item_id long, text string")
    own = prose(702, 30)
    rows = [(5, f"{own} {item.upper()} of the {own}"), (6, f"{own} {item.rsplit(' ', 1)[0]} other {own}"), (7, item), (8, item.rsplit(" ", 1)[0])]
    found = contaminated(table(spark, rows), benchmark).collect()
    assert sorted(map(tuple, found)) == [(5, 1, 30, 0, 8, 8), (7, 1, 0, 0, 8, 8)]


def test_conversations_keep_three_limits(spark, tokenizers_dir):
    """Turns of invented conversations."""
    path = packing.tokenizer_path("byte_bpe_50k.tiktoken", tokenizers_dir)
    turns = [(k, role, prose(k + n, 3 + k % 40)) for k in range(80) for n, role in enumerate(("user", "assistant", None))]
    turns += [(90, "assistant", None), (91, "user", ""), (None, "user", "x"), (92, "user", prose(1, 2000))]
    lengths = packing.conversation_lengths(spark.createDataFrame(turns, "conv_id long, role string, text string").repartition(3), path)
    ids, sizes = packing.TokenIds(path), defaultdict(lambda: [0, 0])
    for k, role, text in turns:
        sizes[k][0] += len(ids.of(text or "")) // 4 + 1
        sizes[k][1] += (len(ids.of(text or "")) // 4 + 1) * (role == "assistant")
    assert {x.example_id: [x.n_tokens, x.loss_tokens] for x in lengths.collect()} == {k: x for k, x in sizes.items() if k is not None}
    sequences = defaultdict(list)
    for row in pack_examples(lengths, Limits(tokens=600, segments=4, loss_tokens=200)).collect():
        sequences[row.sequence_id].append(row)
    assert [x.example_id for x in sequences.pop(None)] == [92]
    for rows in sequences.values():
        rows.sort(key=lambda x: x.offset)
        assert [x.offset for x in rows] == np.cumsum([0, *(sizes[x.example_id][0] for x in rows)])[:-1].tolist()
        tokens, loss = np.sum([sizes[x.example_id] for x in rows], 0)
        assert tokens <= 600 and loss <= 200 and len(rows) <= 4
    assert sum(map(len, sequences.values())) == 82


def test_a_benchmark_passage_between_rewritten_ones_is_found(spark):
    item = prose(700, 58).split()
    text = [f"new{k}" if 7 <= k < 19 or 39 <= k < 51 else word for k, word in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = contaminated(table(spark, [(5, " ".join(text))]), benchmark).collect()
    assert [tuple(x) for x in found] == [(5, 1, 19, 19, 25, 20)]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip" and max(map(int, match[0].split("."))) > 255:
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and personal_data.passes_luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((match.start(), k, match.end()))
    return sorted(found)


def test_pattern_spans_are_those_of_the_patterns():
    made = random.Random(2)
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")
    for _ in range(4000):
        text = "".join(made.choices(["1", "22", "300", ".", "@", "a", "b.c", " ", "-", "+", "(", ")", "é", "\n", "4111111111111111", "+1 (555) 010-9999"], k=made.randrange(1, 25)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text
    for text in ("a" * 200_000 + "@", "1" * 200_000, "1." * 100_000, "@" * 100_000, "+1" + " " * 200_000):
        personal_data.pattern_spans(text)


def test_the_model_adds_phones_without_a_plus(spark):
    made, rows = random.Random(4), []
    for k in range(150):  # invented numbers and addresses
        number = f"{made.randrange(200, 999)}) 555-{made.randrange(1000, 9999)}"
        rows.append((k, f"{prose(k, 5)} +1 ({number} {prose(k, 3)} a{k}@mail.example.com then 10.0.{k}.7 and 7 of {made.randrange(9999)}"))
    rows += [(900, "call 1 (415) 555-0199 now"), (901, None), (902, "version 3. and 12 eggs"), (903, "")]
    found = {x.doc_id: x for x in personal_data.personal_data(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert found[5].n_phone == found[5].n_email == found[5].n_ip == 1 and found[5].n_card == 0
    assert (found[900].spans, found[900].n_added, found[900].n_phone) == ("phone:5:21", 1, 0)
    assert found[901].spans == found[902].spans == found[903].spans == ""
    assert personal_data.personal_data(table(spark, [])).count() == 0


def test_spans_are_the_best_in_blocks_of_any_size(monkeypatch):
    made = random.Random(8)
    weights = np.random.default_rng(3).normal(-0.3, 1, (personal_data.span_features(["0"]).shape[-1], 4))
    for _ in range(40):
        text = "".join(made.choices(["1", "22", "300", ".", "@", "ab", " ", "-", "+", "(", ")"], k=made.randrange(1, 90)))
        atoms = re.findall(r"[0-9]+|[A-Za-z]+|.", text)
        scores = np.nan_to_num(personal_data.span_features(atoms) @ weights, nan=-1e9).max(-1)
        best = [0.0]  # over all ways to part the first atoms into spans and single atoms
        for end in range(1, len(atoms) + 1):
            best.append(max([best[-1], *(best[end - k] + scores[end - k, k - 1] for k in range(1, min(personal_data.MAX_ATOMS, end) + 1))]))
        found = []
        for size in (1, 7, 2048):
            monkeypatch.setattr(personal_data, "BLOCK_ATOMS", size)
            found.append(personal_data.best_spans(text, weights))
        assert found[0] == found[1] == found[2]
        assert sum(x[3] for x in found[0]) == pytest.approx(best[-1], abs=1e-4)
        assert all(x[2] <= y[0] for x, y in itertools.pairwise(found[0]))


def test_one_long_line_of_numbers_takes_bounded_memory():
    weights = np.zeros((personal_data.span_features(["0"]).shape[-1], 4)) - 1
    text = "12 345 6.7 " * 3_000
    tracemalloc.start()
    assert personal_data.best_spans(text, weights) == []
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6


def test_quality_is_learned(spark):
    made = random.Random(6)
    rows = [(k, prose(k, made.randrange(3, 200)) if k % 3 else "BUY!! NOW!! " * made.randrange(3, 80)) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(500)] + [(501, None)], "doc_id long, quality int")
    found = quality.quality_scores(table(spark, [*rows, (700, None), (None, "x")]), labels).collect()
    assert len(found) == 602 and all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.3) for x in found)
    known = [x for x in found if x.doc_id is not None and x.doc_id < 600]
    assert all(x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 5 == 0) for x in known)
    assert np.mean([x.predicted == (x.doc_id % 3 > 0) for x in known if x.held_out or x.doc_id >= 500]) > 0.97
    assert {x.predicted for x in quality.quality_scores(table(spark, rows[:9]), labels.limit(0)).collect()} == {1}


def test_language_scores(spark):
    phrase = "the quick brown fox jumps over the lazy dog"
    rows = [(k, f"{prose(k, 30)} {phrase} {prose(k + 900, 9)}") for k in range(300)] + [(400, None), (401, ""), (None, "one two"), (402, "Dog " * 3000)]
    found = {x.doc_id: x for x in language_scores(table(spark, rows)).collect()}
    texts = {k: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for k, t in rows}
    train = [w for k, t in texts.items() if k is not None and zlib.crc32(str(k).encode()) % 7 != 2 for w in t]
    counts = {w: train.count(w) for w in {w for t in texts.values() for w in t}}
    places = len(train) + len(set(train)) + 1
    for k, tokens in texts.items():
        row = found[k]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), len(train))
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / places) for w in tokens))
    unseen = [x for x in found.values() if x.held_out and x.doc_id is not None and x.doc_id < 300]
    assert unseen and sum(x.score for x in unseen) > sum(x.base_score for x in unseen)
    assert language_scores(table(spark, [])).count() == 0


def test_language_scores_do_not_depend_on_the_partitions(spark):
    rows = [(k, f"{prose(k, 8)} spread evenly over all texts {prose(k + 900, 5)}") for k in range(60)]
    one, many = ({x.doc_id: x.score for x in language_scores(table(spark, rows, parts)).collect()} for parts in (1, 60))
    assert one == pytest.approx(many)


def test_rare_contexts_of_a_large_corpus_are_learned(spark, monkeypatch):
    filler = [(1000 + k, "same " * 64_000) for k in range(100)]
    rows = [(k, f"{prose(k, 8)} seldom heard but always alike {prose(k + 900, 5)}") for k in range(5)]
    found = {x.doc_id: x for x in language_scores(table(spark, [*rows, *filler])).collect()}
    assert all(found[k].score > found[k].base_score + 8 for k in range(5))
    monkeypatch.setattr(suffix_tree_lm, "COMMON_SHARE", 0.01)  # nearly all of the tree is joined
    joined = {x.doc_id: x.score for x in language_scores(table(spark, [*rows, *filler])).collect()}
    assert joined == pytest.approx({k: x.score for k, x in found.items()})


def test_language_scores_store_only_what_the_result_reads(spark):
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(shared.rglob("part-*"))
    rows = [(k, prose(k % 7, 40)) for k in range(30)]
    scores = language_scores(table(spark, rows))
    assert len({x.parent for x in set(shared.rglob("part-*")) - before}) <= suffix_tree_lm.SHARES
    assert scores.count() == 30


def test_language_scores_of_rows_that_come_twice(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "COMMON_SHARE", 0.01)  # nearly all of the tree is joined
    rows = [(k, prose(k % 7, 40)) for k in range(30)]
    found = language_scores(table(spark, [*rows, *rows, (None, rows[0][1]), (3, "other text")])).collect()
    assert len(found) == 62
    assert all(len({(x.n_known, round(x.score, 6)) for x in found if x.doc_id == k}) == 1 for k in range(30) if k != 3)
    assert [x.held_out for x in found if x.doc_id is None] == [True]
    assert len({x.score for x in found if x.doc_id == 3}) == 2
