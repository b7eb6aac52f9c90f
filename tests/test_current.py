"""The current cube, snapshots and revision analyses on hand-made deliveries."""

from __future__ import annotations

import datetime as dt

from helpers import UTC, landed, raw_frame, raw_row

from genmart.operators import current, revisions
from genmart.plans import profile


def _deliveries(spark):
    return raw_frame(
        spark,
        [
            # first release, landed early
            raw_row("2023-01", "Ontario", "Wind turbine", 100.0, delivery_id=1, line_no=2, landed_at=landed(1, 2, 2023)),
            # revision, landed later but with a smaller delivery id
            raw_row("2023-01", "Ontario", "Wind turbine", 120.0, delivery_id=0, line_no=9, landed_at=landed(1, 6, 2023)),
            # exact repeat of the revision line
            raw_row("2023-01", "Ontario", "Wind turbine", 120.0, delivery_id=0, line_no=9, landed_at=landed(1, 6, 2023)),
            # same landing time and delivery: the greater line wins
            raw_row("2023-02", "Ontario", "Wind turbine", 1.0, delivery_id=5, line_no=2, landed_at=landed(1, 4, 2023)),
            raw_row("2023-02", "Ontario", "Wind turbine", float("nan"), delivery_id=5, line_no=3, landed_at=landed(1, 4, 2023)),
            # no month: left out
            raw_row("", "Ontario", "Wind turbine", 7.0, delivery_id=5, line_no=4, landed_at=landed(1, 4, 2023)),
        ],
    )


def test_newest_delivery_wins_whatever_the_order(spark):
    cur = {(r.vector, r.month): r for r in current.current_generation(_deliveries(spark)).collect()}
    assert len(cur) == 2
    jan = cur[("v1", dt.date(2023, 1, 1))]
    assert jan.value_mwh == 120.0 and jan.delivery_id == 0
    feb = cur[("v1", dt.date(2023, 2, 1))]
    assert feb.value_mwh is None


def test_rows_are_dealt_out_by_series_month_before_sorting(spark, capsys):
    current.current_clean(_deliveries(spark)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]


def test_large_tables_are_dealt_out_to_more_tasks(spark, monkeypatch):
    setting = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(current, "ROWS_PER_TASK", 2)
    raw = raw_frame(spark, [raw_row("2023-01", "Ontario", "Wind turbine", 1.0, vector=f"v{k % 9}", line_no=k) for k in range(2 * setting + 6)])
    newest = current.current_rows(raw)
    assert newest.rdd.getNumPartitions() == setting + 3
    assert newest.count() == 9 and current.current_clean(raw).count() == 9


def test_totals_are_sorted_without_labels_and_counted_by_stage(spark):
    rows = [
        raw_row("2023-01", "Ontario", "Wind turbine", 1.0, line_no=2, vector="a"),
        raw_row("2023-01", "Ontario", "Wind turbine", float("nan"), line_no=3, vector="b"),
        raw_row("2023-01", "Canada", "Wind turbine", 2.0, line_no=4, vector="c"),
        raw_row("2023-01", "Canada", "Wind turbine", 2.0, line_no=4, vector="c"),
    ]
    raw = raw_frame(spark, rows)
    assert {r.vector: r.detail and r.detail.region for r in current.newest_details(raw).collect()} == {"a": "Ontario", "b": "Ontario", "c": None}
    stages = {r.stage: r.n_rows for r in profile.row_counts(raw).collect()}
    assert stages == {
        "raw_rows": 4, "current_rows": 3, "rollups_kept": 2, "dropped_missing": 1, "clean_rows": 1,
        "dim_region": 1, "dim_source": 1, "dim_date": 1, "fact_rows": 1,
    }


def test_merge_is_idempotent_and_ignores_late_old_rows(spark):
    raw = _deliveries(spark)
    rows = current.current_rows(raw)
    twice = current.merge_current(rows.unionByName(rows)).orderBy("month").collect()
    once = rows.orderBy("month").collect()
    assert twice == once


def test_snapshot_as_of_and_diff(spark):
    raw = _deliveries(spark)
    at = dt.datetime(2023, 3, 1, tzinfo=UTC)
    snap = {r.month: r.value_mwh for r in current.current_generation(raw, at=at).collect()}
    assert snap == {dt.date(2023, 1, 1): 100.0}
    diff = {r.month: r for r in current.snapshot_diff(raw, at, dt.datetime(2023, 12, 1, tzinfo=UTC)).collect()}
    assert diff[dt.date(2023, 1, 1)].kind == "changed"
    assert (diff[dt.date(2023, 1, 1)].old_value, diff[dt.date(2023, 1, 1)].new_value) == (100.0, 120.0)
    assert diff[dt.date(2023, 2, 1)].kind == "added" and diff[dt.date(2023, 2, 1)].old_value is None


def test_revision_history_counts_repeats_once(spark):
    hist = {r.month: r for r in revisions.revision_history(_deliveries(spark)).collect()}
    jan = hist[dt.date(2023, 1, 1)]
    assert jan.n_deliveries == 2 and jan.first_value == 100.0 and jan.latest_value == 120.0
    assert jan.n_values == 2 and jan.revised
    feb = hist[dt.date(2023, 2, 1)]
    assert feb.first_value == 1.0 and feb.latest_value is None and feb.revised


def test_clean_rows_are_those_of_the_current_cube(spark):
    raw = raw_frame(
        spark,
        [
            raw_row("2023-01", "Ontario", "Wind turbine", 5.0, vector="v1", landed_at=landed(1)),
            raw_row("2023-01", "Canada", "Wind turbine", 9.0, vector="v1", landed_at=landed(2)),
            raw_row("2023-01", "Ontario", "Wind turbine", 5.0, vector="v2", landed_at=landed(1)),
            raw_row("2023-01", "Ontario", "Wind turbine", float("nan"), vector="v2", landed_at=landed(2)),
            raw_row("2023-1", None, None, -1.0, vector="v3", landed_at=landed(1)),
        ],
    )
    clean = current.current_clean(raw)
    expected = current.clean_from_current(current.current_generation(raw))
    assert [tuple(r) for r in clean.collect()] == [(dt.date(2023, 1, 1), None, None, -1.0, "v3")]
    assert clean.collect() == expected.select(*clean.columns).collect()


def test_totals_are_sorted_without_their_labels(spark, capsys):
    current.current_clean(_deliveries(spark)).explain("formatted")
    sorts = [x for x in capsys.readouterr().out.split("\n\n") if ") Sort" in x]
    assert sorts and not any("geo#" in x or "producer_class#" in x for x in sorts)
