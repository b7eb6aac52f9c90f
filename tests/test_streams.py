"""Streams over a raw table that grows by delivery files, restarted between deliveries."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from helpers import landed, raw_frame, raw_row

from genmart.operators import current
from genmart.streaming import feeds


def _delivery(spark, rows, folder, name):
    raw_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


DELIVERIES = [
    [
        raw_row("2023-01", "Ontario", "Wind turbine", 100.0, vector="v1", delivery_id=1, line_no=2, landed_at=landed(1, 2, 2023)),
        raw_row("2023-01", "Ontario", "Solar photovoltaic", 50.0, vector="v2", delivery_id=1, line_no=3, landed_at=landed(1, 2, 2023)),
        raw_row("2023-01", "Ontario", "Solar photovoltaic", 50.0, vector="v2", delivery_id=1, line_no=3, landed_at=landed(1, 2, 2023)),
    ],
    [
        raw_row("2023-01", "Ontario", "Wind turbine", 130.0, vector="v1", delivery_id=3, line_no=2, landed_at=landed(1, 8, 2023)),
        raw_row("2023-01", "Ontario", "Solar photovoltaic", float("nan"), vector="v2", delivery_id=3, line_no=3, landed_at=landed(1, 8, 2023)),
    ],
    # arrives last but landed between the two others
    [
        raw_row("2023-01", "Ontario", "Wind turbine", 105.0, vector="v1", delivery_id=2, line_no=2, landed_at=landed(1, 5, 2023)),
        raw_row("bad", "Ontario", None, -200000.0, vector="v3", delivery_id=2, line_no=3, landed_at=landed(1, 5, 2023)),
    ],
]


def _brute_force_alerts(rows):
    df = pd.DataFrame(rows, columns=["ref_date", "vector", "value", "delivery", "line", "landed"])
    df = df[df["ref_date"] == "2023-01"].drop_duplicates(["delivery", "line"])
    out = []
    for vector, group in df.sort_values(["landed", "delivery", "line"]).groupby("vector"):
        prev = None
        for _, r in group.iterrows():
            new = None if pd.isna(r["value"]) else r["value"]
            if prev is not None and new is not None and prev != 0 and abs(new - prev) > 0.1 * abs(prev):
                out.append((vector, int(r["delivery"]), prev, new))
            prev = new
    return sorted(out)


def test_streams_survive_restarts_and_late_deliveries(spark, tmp_path):
    source = str(tmp_path / "raw")
    state = str(tmp_path / "state")
    seen = []
    for i, rows in enumerate(DELIVERIES):
        _delivery(spark, rows, source, f"delivery={i}")
        seen.extend(rows)
        ingested = feeds.ingest_raw(spark, source, f"{state}/ingest")
        assert ingested.count() == len(seen)
        alerts = feeds.revision_alerts(spark, source, f"{state}/alerts")
        upserted = feeds.upsert_current(spark, source, f"{state}/current")
        metrics = feeds.gate_metrics(spark, source, f"{state}/gates")
        days = feeds.landing_windows(spark, source, f"{state}/days", lateness_days=60)
        closed = spark.read.parquet(f"{state}/days/days").orderBy("window_start").collect() if i else []
        assert [x.window_start.month for x in closed] == [[], [2], [2, 5]][i]

    brute = _brute_force_alerts([(r[0], r[9], r[11], r[16], r[17], r[18]) for r in seen])
    got = sorted((a.vector, a.delivery_id, a.prev_value, a.new_value) for a in alerts.collect())
    assert got == brute == [("v1", 3, 105.0, 130.0)]

    batch = current.current_generation(raw_frame(spark, seen)).orderBy("vector").collect()
    assert upserted.orderBy("vector").collect() == batch
    assert {r.vector: r.value_mwh for r in batch} == {"v1": 130.0, "v2": None}

    by_delivery = {r.delivery_id: r for r in metrics.collect()}
    assert by_delivery[1].n_rows == 3
    assert (by_delivery[2].n_bad_month, by_delivery[2].n_null_label, by_delivery[2].n_below_threshold) == (1, 1, 1)
    assert by_delivery[3].n_missing == 1

    per_day = {r.window_start: (r.n_rows, r.n_deliveries, r.n_series) for r in days.collect()}
    assert per_day[dt.datetime(2023, 2, 1)] == (3, 1, 2)
    assert per_day[dt.datetime(2023, 5, 1)] == (2, 1, 2)


def test_the_stored_report_of_late_deliveries_follows_restarts(spark, tmp_path):
    source, root = str(tmp_path / "raw"), str(tmp_path / "report")
    schema = "delivery_id long, arrived_at timestamp"
    # the third delivery landed on 1 May, but was handed over in September, after the one of August
    arrivals = spark.createDataFrame([(2, landed(1, 9, 2023)), (2, landed(3, 9, 2023)), (9, landed(1))], schema)
    expected = [{1: (2, 0, 0)}, {1: (2, 0, 0), 3: (2, 2, 0)}, {1: (2, 0, 0), 3: (2, 2, 0), 2: (1, 1, 92 * 86400)}]
    for i, rows in enumerate(DELIVERIES):
        _delivery(spark, rows, source, f"delivery={i}")
        for _ in range(2):  # a restart without new files changes nothing
            report = feeds.late_delivery_report(spark, source, arrivals, root)
            assert {r.delivery_id: (r.n_series_months, r.n_revised, r.lag_seconds) for r in report.collect()} == expected[i]

    # More of the first delivery lands after all others: it then revises what they brought, in months of other batches too.
    late = raw_row("2024-02", "Ontario", "Wind turbine", 1.0, vector="v1", delivery_id=1, line_no=9, landed_at=landed(1, 12, 2023))
    _delivery(spark, [late], source, "delivery=3")
    report = feeds.late_delivery_report(spark, source, arrivals, root)
    found = {r.delivery_id: (r.n_series_months, r.n_revised, r.lag_seconds) for r in report.collect()}
    assert found == {1: (3, 2, 0), 3: (2, 0, 0), 2: (1, 1, 92 * 86400)}
