"""Jobs as a scheduler calls them, on small landed tables built here."""

from __future__ import annotations

import io
import logging
import uuid
import zipfile

import pytest
from helpers import landed, raw_frame, raw_row
from pyspark.sql import functions as F

from genmart import jobs
from genmart.operators import dashboard, star
from genmart.sources import store
from genmart.spec import FEED_HEADERS

WIND, HYDRO = "Wind turbine", "Hydraulic turbine"
GOOD = [
    raw_row("2020-01", "Ontario", WIND, 2000.0, vector="v1"),
    raw_row("2020-02", "Ontario", HYDRO, 1000.0, vector="v2"),
    raw_row("2021-03", "Alberta", WIND, 500.0, vector="v3", line_no=3),
]
ARCHIVES = "archive_id long, file_name string, landed_at timestamp, n_bytes long, content binary"


def archive(archive_id, value, vector="v1", data=True):
    values = dict.fromkeys(FEED_HEADERS, "x") | {"UOM_ID": "1", "SCALAR_ID": "0", "DECIMALS": "0", "REF_DATE": "2020-01", "GEO": "Ontario", "VECTOR": vector, "VALUE": value}
    values |= {"Class of electricity producer": "Total all classes of electricity producer", "Type of electricity generation": WIND}
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as file:
        file.writestr("25100015.csv" if data else "other.csv", ",".join(FEED_HEADERS) + "\n" + ",".join(values[h] for h in FEED_HEADERS) + "\n")
    return archive_id, "a.zip", landed(archive_id % 28 + 1, month=5), 1, content.getvalue()


@pytest.fixture
def source(spark, tmp_path):
    """Writes landed tables and returns their folder; later calls replace them."""
    folder = str(tmp_path / uuid.uuid4().hex)

    def write(rows, archives=()):
        raw_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/generation_raw.parquet")
        spark.createDataFrame(list(archives), ARCHIVES).write.mode("overwrite").parquet(f"{folder}/landed_archives.parquet")
        spark.catalog.clearCache()
        return folder

    return write


def flat_total(spark, folder):
    return jobs.star_flatten(spark, folder).agg(F.sum("generation_mwh")).first()[0]


def test_a_merge_that_stopped_midway_is_done_again(spark, source, monkeypatch):
    folder = source(GOOD, [archive(10, "2500")])
    with monkeypatch.context() as patch:
        patch.setattr(store, "write_marker", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            jobs.run_refresh(spark, folder)
    jobs.run_refresh(spark, folder)
    assert flat_total(spark, folder) == 4000.0


def test_all_archives_without_data_are_reported(spark, source, caplog):
    folder = source(GOOD, [archive(k, "1", data=False) for k in range(1, 26)])
    with caplog.at_level(logging.WARNING):
        assert jobs.ingest_archives(spark, folder).count() == 0
    assert "25 archives lack the data member" in caplog.text
    stored = caplog.text.split("listed in ")[1].split()[0]
    assert spark.read.parquet(stored).count() == 25


def test_the_snapshot_is_reused_until_forced(spark, source):
    folder = source(GOOD)
    assert jobs.raw_snapshot(spark, folder).count() == 3
    source(GOOD[:1])
    assert jobs.raw_snapshot(spark, folder).count() == 3
    assert jobs.raw_snapshot(spark, folder, force=True).count() == 1


def test_any_slice_can_be_asked_for(spark, source):
    folder = source(GOOD)
    assert jobs.slice_kpis(spark, folder).first().total_gwh == 3.0
    other = dashboard.Slice("Alberta", (WIND,), 2021, 2021)
    assert jobs.slice_kpis(spark, folder, other).first().total_gwh == 0.5
    assert jobs.source_mix(spark, folder, dashboard.Slice(sources=())).count() == 0
    domain = {r.region: r.is_default for r in jobs.region_domain(spark, folder).collect()}
    assert domain == {"Alberta": False, "Ontario": True}


def test_raw_profile_and_preview(spark, source):
    rows = [*GOOD, GOOD[0], raw_row("", None, WIND, float("nan"), delivery_id=2, line_no=9, landed_at=landed(3)), raw_row("x", "a", "b", 1.0, delivery_id=2, line_no=4, landed_at=landed(3))]
    folder = source(rows)
    profile = {r.column_name: (r.position, r.n_rows, r.n_missing, r.n_distinct) for r in jobs.raw_profile(spark, folder).collect()}
    assert len(profile) == 19
    assert profile["ref_date"] == (0, 6, 0, 5) and profile["geo"] == (1, 6, 1, 3) and profile["value_mwh"] == (11, 6, 1, 4)
    assert [(r.position, r.line_no, r.geo) for r in jobs.raw_preview(spark, folder).collect()] == [(0, 4, "a"), (1, 9, None)]


def test_a_month_with_most_rows_is_spread_over_partitions(spark):
    rows = spark.range(20000).select(F.lit(1).alias("region_id"), F.lit(2).alias("source_id"), F.lit(3).alias("date_id"), F.col("id").cast("string").alias("vector"), F.lit(1.0).alias("generation_mwh"))
    sizes = star.layout_fact(rows, 4).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 4 and max(r["count"] for r in sizes) < 10000


def test_bad_lines_are_set_aside_and_repeats_accepted_once(spark, source):
    rows = [
        GOOD[0],
        GOOD[0],
        raw_row("2020-1x", None, WIND, float("nan"), line_no=7),
        raw_row("2027-04", "Ontario", WIND, -150001.0, line_no=8),
        raw_row("2027-03", "Ontario", WIND, -150000.0, line_no=9),
    ]
    folder = source(rows)
    bad = {r.line_no: (r.reasons, r.copies) for r in jobs.quarantine_bad_rows(spark, folder).collect()}
    assert bad == {
        2: (["repeated_line"], 2),
        7: (["bad_month", "missing_value", "null_label"], 1),
        8: (["below_threshold", "future_month"], 1),
    }
    stored = store.latest_version(spark, jobs.store_root(spark, "quarantine", folder))
    accepted = spark.read.parquet(f"{stored}/accepted")
    assert accepted.columns == raw_frame(spark, []).columns
    assert sorted(r.line_no for r in accepted.collect()) == [2, 9]


def test_approximate_figures_stay_within_their_error(spark, source):
    rows = [raw_row("2020-01", f"area {k % 2}", WIND, float(k), vector=f"v{k}", line_no=k) for k in range(2000)]
    folder = source(rows)
    for row in jobs.approx_distinct_series(spark, folder).collect():
        assert abs(row[1] - 1000) <= 50
    row = jobs.approx_generation_quantiles(spark, folder).first().asDict()
    middle, high, top = [v for v in row.values() if isinstance(v, float)][:3]
    assert abs(middle - 1000) <= 20 and abs(high - 1800) <= 20 and abs(top - 1980) <= 20


UTILITY, ALL_TYPES = "Utility producers", "Total all types of electricity generation"
#: Invented figures with the cube's totals, a missing value, a missing area, and two rows that tie.
MIXED = [
    raw_row("2020-02", "Ontario", WIND, 10.0, vector="v1", line_no=2),
    raw_row("2020-01", "Ontario", WIND, 20.0, vector="v1", line_no=3),
    raw_row("2020-01", "Ontario", WIND, 5.0, vector="v0", line_no=4),
    raw_row("2021-04", "Ontario", WIND, 30.0, vector="v1", line_no=5),
    raw_row("2020-03", "Ontario", WIND, None, vector="v1", line_no=6, status=".."),
    raw_row("2020-01", "Canada", WIND, 99.0, vector="v2", line_no=7),
    raw_row("2020-01", "Alberta", ALL_TYPES, 99.0, vector="v3", line_no=8),
    raw_row("2020-01", "Alberta", HYDRO, 99.0, vector="v4", producer_class=UTILITY, line_no=9),
    raw_row("2020-03", "Alberta", HYDRO, -150000.0, vector="v5", line_no=10),
    raw_row("2020-04", "Alberta", HYDRO, -150000.5, vector="v5", line_no=11),
    raw_row("2019-12", None, HYDRO, 1.0, vector="v6", line_no=12),
]
IN_ORDER = [
    ("Alberta", HYDRO, "2020-03-01", -150000.0, "v5"),
    ("Alberta", HYDRO, "2020-04-01", -150000.5, "v5"),
    ("Ontario", WIND, "2020-01-01", 5.0, "v0"),
    ("Ontario", WIND, "2020-01-01", 20.0, "v1"),
    ("Ontario", WIND, "2020-02-01", 10.0, "v1"),
    ("Ontario", WIND, "2021-04-01", 30.0, "v1"),
    (None, HYDRO, "2019-12-01", 1.0, "v6"),
]


def values_of(rows):
    return [(x.region, x.source, str(x.date)[:10], x.generation_mwh, x.vector) for x in rows]


def test_the_clean_table_is_sorted_and_counts_what_it_drops(spark, source, caplog):
    folder = source(MIXED)
    with caplog.at_level(logging.INFO, logger="genmart.jobs"):
        rows = jobs.clean_generation(spark, folder).collect()
    # Rows of one area, type and month may come in any order.
    assert sorted(values_of(rows), key=IN_ORDER.index) == IN_ORDER
    assert [(x.region, x.source, str(x.date)[:10]) for x in rows] == [x[:3] for x in IN_ORDER]
    assert "8 rows after totals removed, 1 dropped for a missing measure, 7 kept" in caplog.text


def test_positions_run_from_zero_with_ties_and_nulls_in_place(spark, source):
    rows = sorted(jobs.canonical_sort(spark, source(MIXED)).collect(), key=lambda x: x.position)
    assert [x.position for x in rows] == list(range(7))
    assert values_of(rows) == IN_ORDER


def test_the_preview_is_the_first_five_rows(spark, source):
    rows = jobs.preview(spark, source(MIXED)).collect()
    assert [x.position for x in rows] == [0, 1, 2, 3, 4]
    assert values_of(rows) == IN_ORDER[:5]
    assert jobs.preview(spark, source([])).count() == 0


def test_rows_are_counted_at_each_stage(spark, source):
    again = raw_row("2020-02", "Ontario", WIND, 11.0, vector="v1", delivery_id=2, landed_at=landed(9))
    counts = {x.stage: x.n_rows for x in jobs.row_counts(spark, source([*MIXED, again])).collect()}
    assert {k: counts[k] for k in ("raw_rows", "current_rows", "rollups_kept", "dropped_missing", "clean_rows")} == {
        "raw_rows": 12, "current_rows": 11, "rollups_kept": 8, "dropped_missing": 1, "clean_rows": 7,
    }
    assert (counts["dim_source"], counts["dim_date"], counts["fact_rows"]) == (2, 6, 7)


def test_only_values_below_the_bound_are_anomalies(spark, source):
    assert values_of(jobs.anomaly_rows(spark, source(MIXED)).collect()) == [IN_ORDER[1]]


def test_the_profile_counts_distinct_areas_and_types(spark, source):
    (row,) = jobs.dataset_profile(spark, source(MIXED)).collect()
    assert (row.n_rows, row.n_regions, row.n_sources) == (7, 2, 2)
    assert (str(row.date_min)[:10], str(row.date_max)[:10]) == ("2019-12-01", "2021-04-01")


def test_the_dashboard_keeps_gaps_and_whole_domains(spark, source):
    folder = source(MIXED)
    series = jobs.time_series(spark, folder).collect()
    assert [(str(x.date)[:10], x.source, x.generation_mwh) for x in series] == [("2020-01-01", WIND, 25.0), ("2020-02-01", WIND, 10.0), ("2021-04-01", WIND, 30.0)]
    assert [tuple(x) for x in jobs.source_domain(spark, folder).collect()] == [(0, HYDRO), (1, WIND)]
    assert tuple(jobs.year_bounds(spark, folder).first()) == (2019, 2021)
