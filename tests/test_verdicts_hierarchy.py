"""Verdict model held-out accuracy, and the parent-link walks of the hierarchies."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from genmart.operators import hierarchy, verdicts


def test_verdict_model_separates_held_out_errors(spark):
    rng = random.Random(7)
    clean_rows, labelled = [], []
    for s in range(60):
        vector, level = f"v{s}", rng.uniform(1e4, 1e6)
        for m in range(1, 13):
            clean_rows.append((dt.date(2020, m, 1), "R", "Wind turbine", level * rng.uniform(0.8, 1.2), vector))
        is_error = s % 2 == 0
        # errors are sign flips of the series level; legitimate negatives are small idle draws
        value = -level * rng.uniform(0.8, 1.2) if is_error else -rng.uniform(1, 200)
        labelled.append((vector, dt.date(2021, 1, 1), value, None, 1.0 if is_error else 0.0))
    clean = spark.createDataFrame(clean_rows, "date date, region string, source string, generation_mwh double, vector string")
    rows = spark.createDataFrame(labelled, "vector string, date date, value_mwh double, source string, label double")
    featured = verdicts.with_features(rows, verdicts.series_profile(clean), "value_mwh")
    train = featured.where(F.substring("vector", 2, 3).cast("int") < 45)
    test = featured.where(F.substring("vector", 2, 3).cast("int") >= 45)
    model = verdicts.fit_verdict_model(train)
    scored = verdicts.error_probability(model, test).collect()
    correct = sum((r.p_data_error > 0.5) == (r.label == 1.0) for r in scored)
    assert len(scored) == 15 and correct / len(scored) >= 0.9


def test_geography_ancestors_stop_at_missing_parent_and_cycles(spark):
    geos = spark.createDataFrame(
        [
            (1, "N", "Nation", None, "national", None),
            (2, "P", "Province", "N", "province", None),
            (3, "A", "Area", "P", "area", None),
            (4, "B", "Orphan", "GONE", "area", None),
            (5, "C1", "Loop one", "C2", "area", None),
            (6, "C2", "Loop two", "C1", "area", None),
        ],
        "member_id bigint, DGUID string, GEO string, parent_dguid string, level string, terminated string",
    )
    got = sorted(tuple(r) for r in hierarchy.geography_ancestors(geos).collect())
    assert got == [
        (2, "N", 1, True),
        (3, "N", 2, True),
        (3, "P", 1, True),
        (4, "GONE", 1, False),
        (5, "C2", 1, True),
        (6, "C1", 1, True),
    ]


def test_member_hierarchy_paths(spark):
    members = spark.createDataFrame(
        [
            (1, "Type of electricity generation", 10, "All", None, None),
            (2, "Type of electricity generation", 12, "Non-combustible", 10, None),
            (3, "Type of electricity generation", 1, "Hydro", 12, None),
            (4, "Class of electricity producer", 1, "All classes", None, None),
            (5, "Class of electricity producer", 2, "Utility", 1, None),
            (6, "Class of electricity producer", 3, "Lost", 99, None),
        ],
        "member_key bigint, dimension string, member_id int, member_name string, parent_member_id int, footnote string",
    )
    got = {(r.dimension[:4], r.member_id): (r.root_member_id, r.depth, r.path) for r in hierarchy.member_hierarchy(members).collect()}
    assert got[("Type", 1)] == (10, 2, ["All", "Non-combustible", "Hydro"])
    assert got[("Clas", 1)] == (1, 0, ["All classes"])
    assert got[("Clas", 2)] == (1, 1, ["All classes", "Utility"])
    assert got[("Clas", 3)] == (3, 0, ["Lost"])


def test_scores_read_the_clean_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    clean = spark.range(60).selectExpr(
        "add_months(date'2020-01-01', cast(id % 12 as int)) date", "'Ontario' region", "'Wind turbine' source",
        "(id - 30) * 10.0D generation_mwh", "concat('v', id div 12) vector",
    )
    reviews = spark.createDataFrame(
        [(k, f"v{k % 3}", f"2020-{k + 1:02d}", -10.0 * k, "data_error" if k % 2 else "legitimate_net_negative", "a reviewer") for k in range(8)],
        "review_id long, VECTOR string, REF_DATE string, reviewed_value double, verdict string, reviewer string",
    ).selectExpr("*", "timestamp'2024-01-01' reviewed_at")
    scored = verdicts.score_unreviewed(clean.mapInArrow(counted, clean.schema), reviews)
    assert scored.count() > 0
    assert read.value == 60
