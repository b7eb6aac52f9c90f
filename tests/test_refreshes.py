"""Refreshes, forecasts and versions on small tables with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import RAW_SCHEMA, landed, raw_frame, raw_row

from genmart.operators import conform, forecast, impact, versions

WIND, HYDRO = "Wind turbine", "Hydraulic turbine"
CLASS, TYPE = "Class of electricity producer", "Type of electricity generation"


def row(*values, coordinate="1.1.1", **more):
    made = list(raw_row(*values, **more))
    made[RAW_SCHEMA.fieldNames().index("coordinate")] = coordinate
    return tuple(made)


@pytest.fixture(scope="module")
def members(spark):
    geographies = spark.createDataFrame([(1, "Ontario"), (2, "Québec")], "member_id long, GEO string")
    names = [(1, CLASS, 1, "Total all classes of electricity producer"), (2, TYPE, 1, "old name"), (3, TYPE, 1, WIND), (4, TYPE, 2, HYDRO)]
    return geographies, spark.createDataFrame(names, "member_key long, dimension string, member_id int, member_name string")


def test_labels_come_from_the_member_lists(spark, members):
    rows = [
        row("2020-01", "Ontario ", None, 1.0, vector="v1"),
        row("2020-01", "Quebec", "hydro", 2.0, vector="v2", coordinate="2.1.2"),
        row("2020-01", "Elsewhere", "Tidal", 3.0, vector="v3", coordinate="9.9.9"),
        row("2020-01", None, None, 4.0, vector="v4", coordinate="odd"),
    ]
    clean = conform.conformed_clean(raw_frame(spark, rows), *members)
    assert sorted((r.vector, r.region, r.source) for r in clean.collect()) == [
        ("v1", "Ontario", WIND), ("v2", "Québec", HYDRO), ("v3", "Elsewhere", "Tidal"), ("v4", None, None),
    ]


def test_accepted_rows_need_no_list_of_reasons(spark, capsys):
    raw = raw_frame(spark, [row("2020-01", "Ontario", WIND, v) for v in (5.0, None, float("nan"), -150001.0)] + [row(None, "A", WIND, -150001.0)])
    assert conform.publishable(raw).count() == 3
    assert sorted(r.reasons for r in conform.set_aside(raw).collect()) == [["bad_month", "below_threshold"], ["below_threshold"]]
    conform.publishable(raw).explain()
    assert "array" not in capsys.readouterr().out


def test_impact_counts_what_a_refresh_would_change(spark):
    old = [
        raw_row("2020-01", "A", WIND, 1000.0, vector="v1"),
        raw_row("2020-02", "A", WIND, 2000.0, vector="v1"),
        raw_row("2020-01", "A", HYDRO, 3000.0, vector="v2"),
        raw_row("2021-01", "A", HYDRO, 1.0, vector="v2"),
        raw_row("2020-01", None, HYDRO, 500.0, vector="v3"),
    ]
    later = {"delivery_id": 2, "landed_at": landed(9)}
    new = [
        raw_row("2020-01", "A", WIND, 1500.0, vector="v1", **later),
        raw_row("2020-02", "A", WIND, None, vector="v1", **later),
        raw_row("2020-01", "B", HYDRO, 3000.0, vector="v2", **later),
        raw_row("2021-01", "A", HYDRO, 9.0, vector="v2", delivery_id=0, landed_at=landed(1, year=2023)),
        raw_row("2020-01", None, HYDRO, 600.0, vector="v3", **later),
    ]
    rows = impact.refresh_impact(raw_frame(spark, old), raw_frame(spark, new)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("A", 2020, 6.0, 1.5, 0, 2, 1), ("B", 2020, None, 3.0, 1, 0, 0), (None, 2020, 0.5, 0.6, 0, 0, 1),
    ], key=str)
    assert impact.refresh_impact(raw_frame(spark, old), raw_frame(spark, [])).count() == 0


def test_versions_follow_the_visible_values(spark):
    values = [(1, 5.0), (2, 5.0), (3, None), (4, float("nan")), (5, 6.0)]
    rows = [raw_row("2020-01", "A", WIND, v, delivery_id=k, landed_at=landed(k)) for k, v in values]
    rows += [raw_row("2020-01", "A", WIND, 9.0, delivery_id=4, line_no=1, landed_at=landed(5)), rows[-1]]
    found = versions.value_versions(raw_frame(spark, rows)).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.value_mwh) for r in found] == [(1, 3, 5.0), (3, 5, None), (5, None, 6.0)]


def test_forecasts_follow_the_season_and_need_no_long_history(spark):
    rows = [(dt.date(y, m, 1), "A", WIND, 100.0 * m + (5000 if y == 2022 else y - 2020)) for y in range(2020, 2024) for m in range(1, 13)]
    rows += [(dt.date(2023, 12, 1), "B", WIND, -7.0), (dt.date(2020, 1, 1), "gone", WIND, 1.0), (dt.date(2024, 5, 1), "A", WIND, 9e9)]
    clean = spark.createDataFrame(rows, "date date, region string, source string, generation_mwh double")
    found = {(r.region, r.date): r.forecast_mwh for r in forecast.generation_forecast(clean, dt.date(2024, 2, 1)).collect()}
    assert len(found) == 24 and {region for region, _ in found} == {"A", "B"}
    assert found["B", dt.date(2024, 6, 1)] == -7.0
    assert found["A", dt.date(2024, 6, 1)] == 602.0  # the median of 600, 601, 603 and the odd 5600


def test_forecasts_beat_last_years_values(spark, data_dir):
    from genmart import jobs

    as_of = dt.date(2025, 9, 1)
    clean = jobs.current_clean(spark, f"{data_dir}/sf0.01")
    actual = clean.groupBy("region", "source", "date").sum("generation_mwh").toDF("region", "source", "date", "mwh").toPandas()
    known = {(r.region, r.source, r.date): r.mwh for r in actual.itertuples()}
    errors = [
        (abs(r.forecast_mwh - known[key]), abs(known[before] - known[key]))
        for r in forecast.generation_forecast(clean, as_of).collect()
        if (key := (r.region, r.source, r.date)) in known and (before := (*key[:2], r.date.replace(year=r.date.year - 1))) in known
    ]
    assert len(errors) > 100 and sum(e for e, _ in errors) < sum(e for _, e in errors)
