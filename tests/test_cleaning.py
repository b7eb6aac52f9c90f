"""Cleaning: month parsing, removal of embedded totals, missing measures, order."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from helpers import raw_frame, raw_row

from genmart.operators import audit, cleaning


def test_parse_month_report_flags_every_distinct_text(spark):
    texts = ["2019-03", "2019-3", "2061-02", "", None, "2019-13", " 2019-03", "2019-03-01", "2019-03\n"]
    raw = raw_frame(spark, [raw_row(t, "Ontario", "Wind turbine", 1.0) for t in texts] + [raw_row("2019-3", "Ontario", "Wind turbine", 2.0)])
    got = {r.ref_date: r for r in cleaning.parse_month_report(raw).collect()}
    assert len(got) == len(texts)
    assert got["2019-03"].date == dt.date(2019, 3, 1) and got["2019-03"].valid
    assert got["2019-3"].date == dt.date(2019, 3, 1) and got["2019-3"].n_rows == 2
    assert got["2061-02"].valid and got["2061-02"].date == dt.date(2061, 2, 1)
    assert got[""].valid and got[""].date is None
    assert got[None].valid and got[None].date is None
    for bad in ("2019-13", " 2019-03", "2019-03-01", "2019-03\n"):
        assert not got[bad].valid and got[bad].date is None


def test_remove_rollups_keeps_one_level_per_axis(spark):
    rows = [
        raw_row("2020-01", "Canada", "Wind turbine", 1.0),
        raw_row("2020-01", None, "Wind turbine", 2.0),
        raw_row("2020-01", "Ontario", "Total all types of electricity generation", 3.0),
        raw_row("2020-01", "Ontario", "Totally", 4.0),
        raw_row("2020-01", "Ontario", " Total combustible fuel generation", 5.0),
        raw_row("2020-01", "Ontario", "total combustible fuel generation", 6.0),
        raw_row("2020-01", "Ontario", "Subtotal", 7.0),
        raw_row("2020-01", "Ontario", None, 8.0),
        raw_row("2020-01", "Ontario", "Wind turbine", 9.0, producer_class="Utility producers"),
        raw_row("2020-01", "Ontario", "Wind turbine", 10.0, producer_class=None),
        raw_row("2020-01", "Canada ", "Wind turbine", 11.0),
    ]
    kept = cleaning.remove_rollups(cleaning.select_rename(raw_frame(spark, rows)))
    assert kept.columns == ["date", "region", "source", "generation_mwh", "vector"]
    assert sorted(r.generation_mwh for r in kept.collect()) == [2.0, 5.0, 6.0, 7.0, 8.0, 11.0]


def test_clean_rows_drop_null_and_nan_but_keep_zero_and_negative(spark):
    rows = [
        raw_row("2020-01", "Ontario", "Wind turbine", None),
        raw_row("2020-02", "Ontario", "Wind turbine", float("nan")),
        raw_row("2020-03", "Ontario", "Wind turbine", 0.0),
        raw_row("2020-04", "Ontario", "Wind turbine", -12.5),
        raw_row("", "Ontario", "Wind turbine", 3.0),
    ]
    raw = raw_frame(spark, rows)
    counts = cleaning.drop_missing_counts(cleaning.remove_rollups(cleaning.select_rename(raw))).first()
    assert (counts.rows_in, counts.rows_dropped, counts.rows_out) == (5, 2, 3)
    clean = cleaning.clean_generation(raw).collect()
    assert [r.generation_mwh for r in clean] == [0.0, -12.5, 3.0]
    assert clean[-1].date is None
    assert not any(math.isnan(r.generation_mwh) for r in clean)


def test_clean_generation_fails_on_bad_month_even_in_a_removed_row(spark):
    rows = [
        raw_row("2020-01", "Ontario", "Wind turbine", 1.0),
        raw_row("2020-13", "Canada", "Wind turbine", 1.0),
    ]
    with pytest.raises(cleaning.MonthFormatError):
        cleaning.clean_generation(raw_frame(spark, rows))


def test_canonical_order_sorts_by_code_point_with_nulls_last(spark):
    rows = [
        raw_row("2020-02", "ontario", "Wind turbine", 1.0),
        raw_row("2020-01", "Ontario", "Wind turbine", 2.0),
        raw_row("2020-01", None, "Wind turbine", 3.0),
        raw_row("2020-01", "Ontario", None, 4.0),
        raw_row("2020-01", "Ontario", "Hydraulic turbine", 5.0),
        raw_row(None, "Ontario", "Hydraulic turbine", 6.0),
    ]
    got = [r.generation_mwh for r in cleaning.clean_generation(raw_frame(spark, rows)).collect()]
    assert got == [5.0, 6.0, 2.0, 4.0, 1.0, 3.0]


def test_select_rename_keeps_nan_and_text(spark):
    raw = raw_frame(spark, [raw_row("2019-3", "Québec ", " wind", float("nan"))])
    row = cleaning.select_rename(raw).first()
    assert row.date == "2019-3" and row.region == "Québec " and row.source == " wind"
    assert math.isnan(row.generation_mwh)


def test_clean_stats_count_bad_months_in_removed_rows(spark):
    rows = [
        raw_row("2020-01", "Ontario", "Wind turbine", 1.0),
        raw_row("2020-02", "Ontario", "Wind turbine", None),
        raw_row("2020-13", "Canada", "Wind turbine", 1.0),
    ]
    stats = cleaning.clean_stats(raw_frame(spark, rows)).first()
    assert (stats.bad_months, stats.rows_in, stats.rows_dropped) == (1, 2, 1)


def test_accepted_rows_keep_one_copy_and_are_dealt_out_before_sorting(spark, capsys):
    rows = [
        raw_row("2023-01", "Ontario", "Wind turbine", 1.0, delivery_id=1, line_no=2),
        raw_row("2023-01", "Ontario", "Wind turbine", 1.0, delivery_id=1, line_no=2),
        raw_row("2023-02", "Ontario", "Wind turbine", 2.0, delivery_id=1, line_no=3),
        raw_row("2023-03", None, "Wind turbine", 3.0, delivery_id=1, line_no=4),
    ]
    accepted = audit.accepted_rows(raw_frame(spark, rows))
    accepted.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]
    assert sorted((r.line_no, r.value_mwh) for r in accepted.collect()) == [(2, 1.0), (3, 2.0)]
