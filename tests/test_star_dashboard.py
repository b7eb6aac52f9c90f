"""Star keys by first appearance, the stored star round trip and the dashboard figures."""

from __future__ import annotations

import datetime as dt

from helpers import raw_frame, raw_row

from genmart.operators import current, dashboard, star
from genmart.plans import star_load


def _clean(spark):
    rows = [
        raw_row("2020-01", "Alberta", "Wind turbine", 10.0, vector="a1"),
        raw_row("2020-02", "Alberta", "Hydraulic turbine", 20.0, vector="a2"),
        raw_row("2019-05", "Ontario", "Hydraulic turbine", 1500.0, vector="o1"),
        raw_row("2016-05", "Ontario", "Hydraulic turbine", 1000.0, vector="o1"),
        raw_row("2016-06", "Ontario", "Wind turbine", 1000.0, vector="o2"),
        raw_row("2016-06", "Ontario", "Solar photovoltaic", -5.0, vector="o3"),
        raw_row("2016-07", "Ontario", None, 3.0, vector="o4"),
        raw_row("2016-07", None, "Wind turbine", 4.0, vector="n1"),
    ]
    return current.current_clean(raw_frame(spark, rows))


def test_dimension_keys_follow_first_appearance(spark):
    clean = _clean(spark)
    regions = [r.region for r in star.dim_region(clean).orderBy("region_id").collect()]
    assert regions == ["Alberta", "Ontario", None]
    sources = [r.source for r in star.dim_source(clean).orderBy("source_id").collect()]
    # Wind turbine first appears under Alberta 2020-01, Hydraulic under Alberta 2020-02
    assert sources == ["Hydraulic turbine", "Wind turbine", "Solar photovoltaic", None]
    dates = star.dim_date(clean).orderBy("date_id").collect()
    assert [d.date for d in dates[:2]] == [dt.date(2020, 2, 1), dt.date(2020, 1, 1)]
    assert sorted(d.date_id for d in dates) == list(range(len(dates)))


def test_stored_star_flattens_back_to_the_clean_rows(spark, tmp_path):
    clean = _clean(spark)
    folder = star_load.load_star(spark, clean, str(tmp_path / "star"))
    flat = star_load.read_star(spark, folder).flat()
    got = sorted(repr((r.date, r.region, r.source, r.generation_mwh)) for r in flat.collect())
    want = sorted(repr((r.date, r.region, r.source, r.generation_mwh)) for r in clean.collect())
    assert got == want
    assert star_load.latest_star(spark, str(tmp_path / "star")) is not None


def test_slice_kpis_mix_and_shares(spark):
    flat = star.star_flatten(
        star.fact_generation(_clean(spark), *[f(_clean(spark)) for f in (star.dim_region, star.dim_source, star.dim_date)]),
        star.dim_region(_clean(spark)),
        star.dim_source(_clean(spark)),
        star.dim_date(_clean(spark)),
    )
    view = dashboard.slice_rows(flat)
    kpis = dashboard.slice_kpis(view).first()
    assert kpis.total_gwh == (1500.0 + 1000.0 + 1000.0 - 5.0) / 1000.0
    assert kpis.total_gwh_label == "3" and kpis.n_sources == 3 and kpis.n_months == 3
    mix = dashboard.source_mix(view).collect()
    assert [(m.source, m.year, m.generation_mwh) for m in mix] == [("Hydraulic turbine", 2019, 1500.0)]
    empty = dashboard.slice_kpis(dashboard.slice_rows(flat, dashboard.Slice(sources=()))).first()
    assert empty.total_gwh == 0.0 and empty.total_gwh_label == "0"


def test_shares_leave_negative_totals_out(spark):
    mix = spark.createDataFrame([("a", 30.0), ("b", 10.0), ("c", -5.0)], "source string, generation_mwh double")
    shares = {r.source: r.share for r in dashboard.source_share(mix).collect()}
    assert shares == {"a": 0.75, "b": 0.25, "c": None}


def test_label_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1.5,), (2.5,), (1234567.4,), (-0.4,)], "x double")
    from genmart.functions.formatting import whole_number_label

    got = [r.l for r in df.select(whole_number_label("x").alias("l")).collect()]
    assert got == ["2", "2", "1,234,567", "0"]


def test_clean_rows_are_not_sorted_for_first_appearances(spark, capsys, monkeypatch):
    numbered, dense_positions = [], star.dense_positions
    monkeypatch.setattr(star, "dense_positions", lambda df, *rest: numbered.append(df) or dense_positions(df, *rest))
    month, later = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = [(later, "A", "Wind", 1.0, "v1"), (month, "A", "Wind", 1.0, "v1"), (month, None, "Gas", 1.0, "v2"), (None, "A", "Coal", 1.0, "v3"), (later, "B", None, 1.0, "v4")]
    clean = spark.createDataFrame(rows, "date date, region string, source string, generation_mwh double, vector string")
    assert [r.source for r in star.dim_source(clean).orderBy("source_id").collect()] == ["Coal", "Wind", None, "Gas"]
    assert [r.date for r in star.dim_date(clean).orderBy("date_id").collect()] == [None, month, later]
    for firsts in numbered:
        firsts.explain()
        nearest_to_rows = [x for x in capsys.readouterr().out.splitlines() if "Aggregate" in x][-1]
        assert "HashAggregate" in nearest_to_rows


def test_pages_store_only_the_regions_that_are_shown(spark, monkeypatch):
    from genmart.operators import pages

    stored, materialize = [], pages.materialize
    monkeypatch.setattr(pages, "materialize", lambda df: stored.append(materialize(df)) or stored[-1])
    flat = spark.range(400).selectExpr(
        "date'2020-01-01' date", "2020 year", "1 month", "concat('Area ', 100 + id) region", "'Wind turbine' source", "1000.0D generation_mwh"
    )
    found = pages.dashboard_pages(flat, [pages.Selection(1), pages.Selection(2, region="Area 300")]).collect()
    assert {(r.selection, r.value) for r in found if r.panel == "total_gwh"} == {(1, 1.0), (2, 1.0)}
    assert sum(df.count() for df in stored) == 4
