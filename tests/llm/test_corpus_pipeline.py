"""Each stage of the corpus pipeline on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, quality string, item_id long"


def prose(seed, n):
    made = random.Random(seed)
    return " ".join("".join(made.choices("aeioustrn", k=6)) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(k, 1, 0) for k in range(0, 40)] + [(0, None, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    items = [(1, prose(900, 30)), (2, None), (None, "x")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def documents(spark):
    near = prose(5, 80).split()
    near[3] = "changed"
    lines = "\n".join(prose(700 + k, 15) for k in range(5))
    texts = {k: prose(k, 80) for k in range(40)} | {50: " ".join(near), 51: f"{prose(51, 40)} {prose(900, 30)}", 52: None, 53: "", 60: lines, 61: f"{prose(61, 20)}\n{lines}"}
    rows = [(k, text, "en", None, len(text or ""), "x", 1) for k, text in texts.items()]
    return spark.createDataFrame([*rows, rows[7], (None, prose(99, 50), None, "s", None, None, None)], DOCUMENTS)


GONE = {
    "quality_classifier": set(),
    "line_dedup": set(),
    "near_duplicates": {50},
    "benchmark_decontamination": {51},
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_keep_clean_documents(spark, folder, name, stage):
    if name == "packing" and not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    table = documents(spark)
    before, after = table.collect(), stage(spark, table, folder)
    rows = after.collect()
    if name != "packing":
        assert after.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert sorted(str(x.doc_id) for x in rows) == sorted(str(x.doc_id) for x in before if x.doc_id not in GONE[name])
    else:
        assert {x.doc_id for x in rows} == {x.doc_id for x in before}
    if name == "line_dedup":
        assert {x.doc_id: x.text for x in rows}[61] == prose(61, 20)
    assert stage(spark, table.limit(0), folder).count() == 0
