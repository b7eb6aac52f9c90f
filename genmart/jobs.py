"""Runnable jobs: each takes a SparkSession and a folder of landed Parquet tables.

These are the entry points a scheduler calls. Each returns a DataFrame (lazy where
possible). Jobs that store tables or stream progress keep them under the cluster's
shared folder (`spark.checkpoint.dir`), in a sub-folder per job and per source
folder, so several sources can be processed side by side.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genmart.operators import (
    approx,
    audit,
    cleaning,
    current,
    dashboard,
    forecast,
    gates,
    hierarchy,
    impact,
    pages,
    reviews,
    revisions,
    rollups,
    star,
    trends,
    versions,
)
from genmart.plans import star_load
from genmart.session import materialize, read_table, shared_dir
from genmart.spec import DEFAULT_SPEC

UTC = dt.timezone.utc
SNAPSHOT_AT = dt.datetime(2022, 1, 1, tzinfo=UTC)
DIFF_FROM = dt.datetime(2024, 1, 1, tzinfo=UTC)
DIFF_TO = dt.datetime(2026, 1, 1, tzinfo=UTC)


def store_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder of a job's stored tables for one source folder, under the shared folder."""
    key = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/genmart/{job}/{key}"


def _raw(spark, source_dir):
    return read_table(spark, source_dir, "generation_raw")


def _current(spark, source_dir):
    return current.current_generation(_raw(spark, source_dir))


def _clean(spark, source_dir):
    return current.current_clean(_raw(spark, source_dir))


def _sorted(df: DataFrame) -> DataFrame:
    # The ties are split too, so that no partition has to hold a whole month of a region.
    return df.orderBy(*cleaning.canonical_order(), *cleaning.canonical_tiebreak())


# ---- cleaning -------------------------------------------------------------


def select_rename(spark, source_dir):
    """The six used columns of the raw table under their clean names."""
    return cleaning.select_rename(_raw(spark, source_dir))


def parse_month(spark, source_dir):
    """Every distinct reference-month text with its date and validity."""
    return cleaning.parse_month_report(_raw(spark, source_dir))


def remove_rollups(spark, source_dir):
    """Raw rows without the embedded national, type and producer-class totals."""
    return cleaning.remove_rollups(cleaning.select_rename(_raw(spark, source_dir)))


def drop_missing(spark, source_dir):
    """Rows dropped for a missing measure after the totals are removed."""
    return cleaning.drop_missing_counts(remove_rollups(spark, source_dir))


def clean_generation(spark, source_dir):
    """The clean long table of all raw rows; stored, and returned in canonical order.

    One aggregate pass checks every month text (raising MonthFormatError before
    anything is written) and counts the rows dropped for a missing measure; a
    second pass writes the rows as a new version of the stored table.
    """
    from genmart.sources import store

    raw = _raw(spark, source_dir)
    stats = cleaning.clean_stats(raw).first()
    if stats.bad_months:
        raise cleaning.MonthFormatError(
            f"{stats.bad_months} raw rows have reference months that are not YYYY-MM"
        )
    logging.getLogger(__name__).info(
        "clean_generation: %d rows after totals removed, %d dropped for a missing measure, %d kept",
        stats.rows_in,
        stats.rows_dropped,
        stats.rows_in - stats.rows_dropped,
    )
    root = store_root(spark, "clean_generation", source_dir)
    folder = store.publish_table(spark, root, cleaning.clean_rows(raw))
    return _sorted(spark.read.parquet(f"{folder}/data"))


def canonical_sort(spark, source_dir):
    """Clean rows numbered 0.. in region, source, date order (nulls last)."""
    raw = _raw(spark, source_dir)
    cleaning.require_valid_months(raw)
    rows = cleaning.clean_rows(raw)
    from genmart.functions.indexing import dense_positions

    order = cleaning.canonical_order() + cleaning.canonical_tiebreak()
    return dense_positions(rows, order, "position").select(
        "position", "date", "region", "source", "generation_mwh", "vector"
    )


def preview(spark, source_dir):
    """First five rows of the current clean table in canonical order.

    Vector and value break ties, so the same rows come back on every run. The
    sort with a limit plans as a per-task top five merged in one task.
    """
    order = cleaning.canonical_order() + cleaning.canonical_tiebreak()
    top = _clean(spark, source_dir).orderBy(*order).limit(5)
    from pyspark.sql import Window

    w = Window.orderBy(*order)
    return top.select(
        (F.row_number().over(w) - 1).cast("bigint").alias("position"),
        "date",
        "region",
        "source",
        "generation_mwh",
        "vector",
    )


# ---- current cube ---------------------------------------------------------


def current_generation(spark, source_dir):
    """The current cube: per series and month, the row of the newest delivery.

    Upserted into the stored current table, which is returned.
    """
    from genmart.plans import refresh

    return refresh.upsert_current_table(
        spark, _raw(spark, source_dir), store_root(spark, "current", source_dir)
    )


def current_clean(spark, source_dir):
    """The clean table of the current cube, in canonical order."""
    return _sorted(_clean(spark, source_dir))


def snapshot_as_of(spark, source_dir):
    """The cube as known at the start of 2022 (UTC)."""
    return current.current_generation(_raw(spark, source_dir), at=SNAPSHOT_AT)


def snapshot_diff(spark, source_dir):
    """Series months added or revised between 2024-01-01 and 2026-01-01."""
    return current.snapshot_diff(_raw(spark, source_dir), DIFF_FROM, DIFF_TO)


def revision_history(spark, source_dir):
    """Per series month: deliveries and the move from first to latest value."""
    return revisions.revision_history(_raw(spark, source_dir))


def revision_by_age(spark, source_dir):
    """Re-deliveries per age in months, and how many changed the value."""
    return revisions.revision_by_age(_raw(spark, source_dir))


def late_first_releases(spark, source_dir):
    """Per month, series first published more than 60 days after month end."""
    return revisions.late_first_releases(_raw(spark, source_dir))


def value_versions(spark, source_dir):
    """Which value each series month held from when until when; stored, and returned."""
    from genmart.sources import store

    root = store_root(spark, "value_versions", source_dir)
    store.publish_table(spark, root, versions.value_versions(_raw(spark, source_dir)))
    return store.read_latest(spark, root)


# ---- gates ----------------------------------------------------------------


def quality_report(spark, source_dir):
    """All gate metrics of the current clean table.

    Every gate is evaluated; then gates.QualityError is raised for the first failing
    gate (nulls, duplicates, future dates, negatives) with the report attached.
    Returns the report when every gate passes. Nothing is stored.
    """
    from genmart.plans.refresh import REPORT_SCHEMA

    rows = gates.enforce(gates.quality_report(_clean(spark, source_dir)))
    return spark.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)


def quality_metrics(spark, source_dir):
    """The gate metrics of the current clean table as a report, without raising."""
    return gates.quality_report(_clean(spark, source_dir))


def gate_nulls(spark, source_dir, enforce: bool = False):
    """Report of nulls in each key column; with `enforce`, a failing gate raises gates.QualityError."""
    clean = _clean(spark, source_dir)
    if enforce:
        gates.check_nulls(clean)
    return gates.gate_nulls(clean)


def gate_duplicates(spark, source_dir, enforce: bool = False):
    """Report of keys on more than one row; with `enforce`, a failing gate raises gates.QualityError."""
    clean = _clean(spark, source_dir)
    if enforce:
        gates.check_duplicates(clean)
    return gates.gate_duplicates(clean)


def gate_future_dates(spark, source_dir, enforce: bool = False):
    """Report of months after the cutoff; with `enforce`, a failing gate raises gates.QualityError."""
    clean = _clean(spark, source_dir)
    if enforce:
        gates.check_future_dates(clean)
    return gates.gate_future_dates(clean)


def gate_negatives(spark, source_dir, enforce: bool = False):
    """Report of negative and anomalous values; with `enforce`, a failing gate raises gates.QualityError."""
    clean = _clean(spark, source_dir)
    if enforce:
        gates.check_negatives(clean)
    return gates.gate_negatives(clean)


def anomaly_rows(spark, source_dir):
    return gates.anomaly_rows(_clean(spark, source_dir))


# ---- star -----------------------------------------------------------------


def dim_region(spark, source_dir):
    return star.dim_region(_clean(spark, source_dir))


def dim_source(spark, source_dir):
    return star.dim_source(_clean(spark, source_dir))


def dim_date(spark, source_dir):
    return star.dim_date(materialize(_clean(spark, source_dir)))


def fact_generation(spark, source_dir):
    clean = materialize(_clean(spark, source_dir))
    return star.fact_generation(
        clean, star.dim_region(clean), star.dim_source(clean), star.dim_date(clean)
    )


def load_star(spark, source_dir):
    """Build and store the star from the current clean table; return it flattened."""
    root = store_root(spark, "star", source_dir)
    folder = star_load.load_star(spark, _clean(spark, source_dir), root)
    return star_load.read_star(spark, folder).flat()


def _stored_star(spark, source_dir) -> star_load.Star:
    root = store_root(spark, "star", source_dir)
    loaded = star_load.latest_star(spark, root)
    if loaded is None:
        star_load.load_star(spark, _clean(spark, source_dir), root)
        loaded = star_load.latest_star(spark, root)
    return loaded


def star_flatten(spark, source_dir):
    """The flat view of the newest stored star (loaded first if there is none)."""
    return _stored_star(spark, source_dir).flat()


def fact_layout(spark, source_dir):
    """The stored fact, partitioned by region key and sorted by the three keys."""
    return _stored_star(spark, source_dir).fact_generation


# ---- dashboard ------------------------------------------------------------


def slice_rows(spark, source_dir, chosen: dashboard.Slice = dashboard.DEFAULT_SLICE):
    """Rows of the star in one region, set of sources and range of years."""
    return dashboard.slice_rows(star_flatten(spark, source_dir), chosen)


def slice_kpis(spark, source_dir, chosen: dashboard.Slice = dashboard.DEFAULT_SLICE):
    """Headline figures of a slice."""
    return dashboard.slice_kpis(slice_rows(spark, source_dir, chosen))


def time_series(spark, source_dir, chosen: dashboard.Slice = dashboard.DEFAULT_SLICE):
    """Monthly generation per source of a slice."""
    return dashboard.time_series(slice_rows(spark, source_dir, chosen))


def latest_year_rows(spark, source_dir, chosen: dashboard.Slice = dashboard.DEFAULT_SLICE):
    """Rows of a slice's own latest year."""
    return dashboard.latest_year_rows(slice_rows(spark, source_dir, chosen))


def source_mix(spark, source_dir, chosen: dashboard.Slice = dashboard.DEFAULT_SLICE):
    """Generation per source in the latest year of a slice."""
    return dashboard.source_mix(slice_rows(spark, source_dir, chosen))


def source_share(spark, source_dir, chosen: dashboard.Slice = dashboard.DEFAULT_SLICE):
    """Each source's share of the latest year of a slice."""
    return dashboard.source_share(source_mix(spark, source_dir, chosen))


def region_domain(spark, source_dir):
    return dashboard.region_domain(star_flatten(spark, source_dir))


def source_domain(spark, source_dir):
    return dashboard.source_domain(star_flatten(spark, source_dir))


def year_bounds(spark, source_dir):
    return dashboard.year_bounds(star_flatten(spark, source_dir))


def region_year_kpis(spark, source_dir):
    return dashboard.region_year_kpis(star_flatten(spark, source_dir))


def dashboard_pages(spark, source_dir, selections: Sequence[pages.Selection] | None = None):
    """Everything the dashboard shows for many users' selections, in one run.

    Without `selections`: the page nobody has touched yet, the last region since 2020, wind and
    solar power from 2015 to 2024, and a page with no source chosen.
    """
    flat = star_flatten(spark, source_dir)
    if selections is None:
        selections = [
            pages.Selection(1),
            pages.Selection(2, region=flat.agg(F.max("region")).first()[0], year_from=2020, year_to=2026),
            pages.Selection(3, sources=("Wind turbine", "Solar photovoltaic"), year_from=2015, year_to=2024),
            pages.Selection(4, sources=()),
        ]
    return pages.dashboard_pages(flat, selections)


# ---- analysis -------------------------------------------------------------


def latest_mix_all_regions(spark, source_dir):
    return trends.latest_mix_all_regions(_clean(spark, source_dir))


def annual_totals(spark, source_dir):
    return trends.annual_totals(_clean(spark, source_dir))


def month_over_month_change(spark, source_dir):
    return trends.month_over_month_change(_clean(spark, source_dir))


def year_over_year_change(spark, source_dir):
    return trends.year_over_year_change(_clean(spark, source_dir))


def rolling_12_month_total(spark, source_dir):
    return trends.rolling_12_month_total(_clean(spark, source_dir))


def seasonal_profile(spark, source_dir):
    return trends.seasonal_profile(_clean(spark, source_dir))


def top_sources_per_region(spark, source_dir):
    return trends.top_sources_per_region(_clean(spark, source_dir))


def negative_generation_profile(spark, source_dir):
    return trends.negative_generation_profile(_clean(spark, source_dir))


def generation_forecast(spark, source_dir, as_of: dt.date = DEFAULT_SPEC.as_of):
    """The next twelve months of every region and source that still reports."""
    return forecast.generation_forecast(_clean(spark, source_dir), as_of)


def national_resum(spark, source_dir):
    raw = _raw(spark, source_dir)
    cur = current.current_generation(raw)
    return rollups.national_resum(current.clean_from_current(cur), cur)


def rollup_reconciliation(spark, source_dir):
    return rollups.rollup_reconciliation(_current(spark, source_dir))


def producer_class_split(spark, source_dir):
    """Yearly generation per area and type split into utility and industrial producers."""
    return rollups.producer_class_split(_current(spark, source_dir))


def non_combustible_share(spark, source_dir):
    return rollups.non_combustible_share(
        _clean(spark, source_dir), read_table(spark, source_dir, "cube_members")
    )


def parent_area_totals(spark, source_dir):
    return rollups.parent_area_totals(
        _clean(spark, source_dir), read_table(spark, source_dir, "geographies")
    )


# ---- audits ---------------------------------------------------------------


def label_conformance(spark, source_dir):
    return audit.label_conformance(
        _raw(spark, source_dir),
        read_table(spark, source_dir, "geographies"),
        read_table(spark, source_dir, "cube_members"),
    )


def repeated_lines(spark, source_dir):
    return audit.repeated_lines(_raw(spark, source_dir))


def series_label_drift(spark, source_dir):
    return audit.series_label_drift(_raw(spark, source_dir))


def delivery_summary(spark, source_dir):
    return audit.delivery_summary(read_table(spark, source_dir, "deliveries"), _raw(spark, source_dir))


def request_outcomes(spark, source_dir):
    return audit.request_outcomes(read_table(spark, source_dir, "deliveries"))


def series_coverage(spark, source_dir):
    raw = _raw(spark, source_dir)
    return audit.series_coverage(current.current_generation(raw), raw)


def series_gaps(spark, source_dir):
    return audit.series_gaps(_current(spark, source_dir))


def quarantine_bad_rows(spark, source_dir):
    """Store quarantined lines with their reasons and the accepted rows; return the former."""
    raw = _raw(spark, source_dir)
    from genmart.sources import store

    root = store_root(spark, "quarantine", source_dir)

    def write(folder: str) -> None:
        audit.quarantined_lines(raw).write.parquet(f"{folder}/quarantined")
        audit.accepted_rows(raw).write.parquet(f"{folder}/accepted")

    folder = store.publish(spark, root, write)
    return spark.read.parquet(f"{folder}/quarantined")


def dataset_profile(spark, source_dir):
    from genmart.plans.profile import dataset_profile as profile

    return profile(_clean(spark, source_dir))


def raw_profile(spark, source_dir):
    """What each column of the raw table holds: rows, missing and distinct values."""
    from genmart.plans.profile import raw_profile as profile

    return profile(_raw(spark, source_dir))


def raw_preview(spark, source_dir):
    """The first five lines of the newest delivery, as landed."""
    from genmart.plans.profile import raw_preview as preview

    return preview(_raw(spark, source_dir))


def row_counts(spark, source_dir):
    from genmart.plans.profile import row_counts as counts

    return counts(_raw(spark, source_dir))


# ---- hierarchies ----------------------------------------------------------


def geography_ancestors(spark, source_dir):
    return hierarchy.geography_ancestors(read_table(spark, source_dir, "geographies"))


def member_hierarchy(spark, source_dir):
    return hierarchy.member_hierarchy(read_table(spark, source_dir, "cube_members"))


# ---- sketches -------------------------------------------------------------


def approx_distinct_series(spark, source_dir):
    return approx.approx_distinct_series(_raw(spark, source_dir))


def approx_generation_quantiles(spark, source_dir):
    return approx.approx_generation_quantiles(_clean(spark, source_dir))


def approx_top_areas(spark, source_dir):
    return approx.approx_top_areas(_raw(spark, source_dir))


# ---- reviews --------------------------------------------------------------


def unreviewed_negatives(spark, source_dir):
    return reviews.unreviewed_negatives(
        _clean(spark, source_dir), read_table(spark, source_dir, "anomaly_reviews")
    )


def review_conflicts(spark, source_dir):
    return reviews.review_conflicts(read_table(spark, source_dir, "anomaly_reviews"))


def outdated_verdicts(spark, source_dir):
    """Analyst verdicts on values that have been revised since."""
    return versions.outdated_verdicts(read_table(spark, source_dir, "anomaly_reviews"), _raw(spark, source_dir))


# ---- landing: archives, snapshots, CSV, refresh ----------------------------


def archive_inventory(spark, source_dir):
    """Members and sizes of every landed archive, flagging archives without data."""
    from genmart.sources import archives as arch

    return arch.archive_inventory(read_table(spark, source_dir, "landed_archives"))


def ingest_archives(spark, source_dir):
    """Parse the data member of every landed archive into text rows and store them.

    Archives lacking the data member are logged and stored beside the rows; the
    stored rows are returned.
    """
    from genmart.sources import archives as arch
    from genmart.sources import store

    landed = read_table(spark, source_dir, "landed_archives")
    root = store_root(spark, "ingest_archives", source_dir)

    def write(folder: str) -> None:
        arch.archive_rows(landed).write.parquet(f"{folder}/data")
        arch.archives_without_data(landed).write.parquet(f"{folder}/without_data")

    folder = store.publish(spark, root, write)
    arch.report_without_data(spark, f"{folder}/without_data")
    return spark.read.parquet(f"{folder}/data")


def raw_snapshot(spark, source_dir, force: bool = False):
    """The stored snapshot of the raw table; taken once, replaced only when forced."""
    from genmart.plans import refresh

    root = store_root(spark, "raw_snapshot", source_dir)
    return refresh.raw_snapshot(spark, _raw(spark, source_dir), root, force=force)


def _clean_export_root(spark, source_dir):
    return store_root(spark, "clean_csv", source_dir)


def clean_csv_export(spark, source_dir):
    """Write the clean table as CSV, replacing the earlier export; return it read back."""
    from genmart.sources import feed_csv

    raw = _raw(spark, source_dir)
    cleaning.require_valid_months(raw)
    folder = feed_csv.export_clean_csv(
        spark, cleaning.clean_rows(raw), _clean_export_root(spark, source_dir)
    )
    return feed_csv.scan_clean_csv(spark, f"{folder}/data")


def clean_csv_scan(spark, source_dir):
    """Read the newest clean CSV export with its schema (exporting first if there is none)."""
    from genmart.sources import feed_csv

    path = feed_csv.latest_clean_export(spark, _clean_export_root(spark, source_dir))
    if path is None:
        return clean_csv_export(spark, source_dir)
    return feed_csv.scan_clean_csv(spark, path)


def run_refresh(spark, source_dir):
    """Merge pending archives into the stored history, gate the current clean table, and
    load the star that the dashboard reads only if every gate passes; returns the report."""
    from genmart.plans import refresh

    return refresh.run_refresh(
        spark,
        _raw(spark, source_dir),
        read_table(spark, source_dir, "landed_archives"),
        store_root(spark, "history", source_dir),
        store_root(spark, "star", source_dir),
        as_of=DEFAULT_SPEC.as_of,
    )


def conformed_refresh(spark, source_dir):
    """As run_refresh, with labels repaired from the published lists and bad rows set aside; returns the flat star."""
    from genmart.plans import refresh

    return refresh.conformed_refresh(
        spark,
        _raw(spark, source_dir),
        read_table(spark, source_dir, "landed_archives"),
        read_table(spark, source_dir, "geographies"),
        read_table(spark, source_dir, "cube_members"),
        store_root(spark, "history", source_dir),
        store_root(spark, "set_aside", source_dir),
        store_root(spark, "star", source_dir),
        as_of=DEFAULT_SPEC.as_of,
    )


def refresh_impact(spark, source_dir):
    """What the landed archives would change in each region's yearly figures; stores nothing."""
    from genmart.sources import archives as arch

    landed = read_table(spark, source_dir, "landed_archives")
    return impact.refresh_impact(_raw(spark, source_dir), arch.typed_feed_rows(arch.archive_rows(landed), landed))


# ---- streams --------------------------------------------------------------


def _raw_path(source_dir):
    from genmart.session import table_path

    return table_path(source_dir, "generation_raw")


def stream_ingest_raw(spark, source_dir):
    """generation_raw ingested as a stream into a stored raw table, exactly once."""
    from genmart.streaming import feeds

    return feeds.ingest_raw(spark, _raw_path(source_dir), store_root(spark, "stream_raw", source_dir))


def stream_current_upsert(spark, source_dir):
    """The current cube kept up to date by upserts as the raw table streams in."""
    from genmart.streaming import feeds

    return feeds.upsert_current(spark, _raw_path(source_dir), store_root(spark, "stream_current", source_dir))


def stream_landing_windows(spark, source_dir):
    """Rows, deliveries and series landed per UTC day, over the raw stream."""
    from genmart.streaming import feeds

    return feeds.landing_windows(spark, _raw_path(source_dir), store_root(spark, "stream_landing", source_dir))


def stream_gate_metrics(spark, source_dir):
    """Row-level quality counts per delivery, over the raw stream."""
    from genmart.streaming import feeds

    return feeds.gate_metrics(spark, _raw_path(source_dir), store_root(spark, "stream_gates", source_dir))


def stream_revision_alerts(spark, source_dir):
    """Revisions that move a published value by more than ten percent, over the raw stream."""
    from genmart.streaming import feeds

    return feeds.revision_alerts(spark, _raw_path(source_dir), store_root(spark, "stream_alerts", source_dir))


def stream_late_delivery_report(spark, source_dir):
    """Per delivery, the series months it revises and how late it landed, over the raw stream."""
    from genmart.streaming import feeds

    arrivals = read_table(spark, source_dir, "delivery_arrivals")
    return feeds.late_delivery_report(spark, _raw_path(source_dir), arrivals, store_root(spark, "stream_late", source_dir))


def anomaly_verdict_classifier(spark, source_dir):
    """Unreviewed net-negative values scored by a model learnt from analyst verdicts."""
    from genmart.operators import verdicts

    return verdicts.score_unreviewed(
        _clean(spark, source_dir), read_table(spark, source_dir, "anomaly_reviews")
    )
