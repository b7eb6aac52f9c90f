"""Structured Streaming over the landed raw table.

Every stream reads generation_raw as a file stream (new Parquet files are new
deliveries), is drained with an available-now trigger in batches of a bounded number
of files, and keeps its progress in a checkpoint folder under the cluster's shared
folder, so it can be stopped at any point and restarted. Sinks are exactly once: the
raw ingest uses Spark's Parquet file sink (committed through its metadata log); the
others keep Parquet tables, of which each micro-batch overwrites the months it touches
(see `monthly`), or write small partial counts into a folder named by the batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genmart.functions.months import MICROS_PER_DAY, is_valid_month, utc_date, utc_micros, utc_month
from genmart.functions.values import is_missing, nan_to_null
from genmart.operators import current
from genmart.session import materialize
from genmart.sources import store
from genmart.spec import DEFAULT_SPEC, Spec
from genmart.streaming.monthly import merge_months, read_months, replace_months

BATCH_COLUMN = "batch_id"
#: A stop loses at most the work on so many files.
FILES_PER_BATCH = 1000


def raw_stream(spark: SparkSession, path: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """The raw table at `path` read as a stream of files, with the table's own schema.

    A table stored as a folder of files (one or more per delivery) is watched as is;
    a table stored as a single file is watched through its folder, filtered to its name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if store.is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def drain(writer, checkpoint: str) -> None:
    """Run a stream writer until every available input is processed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(folder: str, build: Callable[[DataFrame], dict[str, DataFrame]]):
    """foreachBatch function writing each named output of a batch under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        for name, out in build(batch).items():
            out.write.mode("overwrite").parquet(f"{folder}/{name}/{BATCH_COLUMN}={batch_id}")

    return write


def _read_batches(spark: SparkSession, folder: str, name: str, schema: T.StructType, with_batch: bool = False) -> DataFrame:
    """Rows of every batch folder of one output (empty if nothing was written yet)."""
    path = f"{folder}/{name}"
    if with_batch:
        schema = T.StructType([*schema, T.StructField(BATCH_COLUMN, T.LongType())])
    if not store.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


# ---- exactly-once raw ingest ----------------------------------------------


def ingest_raw(spark: SparkSession, raw_path: str, root: str) -> DataFrame:
    """Append the raw stream to a stored table at `root`/table, exactly once; return it."""
    table = f"{root}/table"
    stream = raw_stream(spark, raw_path)
    drain(stream.writeStream.format("parquet").option("path", table), f"{root}/_progress")
    return spark.read.parquet(table)


# ---- current cube by upsert -----------------------------------------------

_CURRENT_SCHEMA = (
    "vector string, month date, geo string, producer_class string, source string, value_mwh double, "
    "status string, delivery_id long, landed_at timestamp, line_no int"
)


def upsert_current(spark: SparkSession, raw_path: str, root: str) -> DataFrame:
    """Keep the current cube at `root` up to date from the raw stream; return it.

    Each micro-batch upserts the newest row of each of its series months into the stored
    table. The newest stays (landed_at, delivery_id, line_no), so a late, older delivery
    never overwrites a newer value and repeats change nothing.
    """
    table = f"{root}/table"

    def take(batch: DataFrame, batch_id: int) -> None:
        merge_months(current.current_rows(batch), table, _CURRENT_SCHEMA, current.merge_current)

    drain(raw_stream(spark, raw_path).writeStream.foreachBatch(take), f"{root}/_progress")
    return read_months(spark, table, _CURRENT_SCHEMA).select(*current.CURRENT_COLUMNS)


# ---- landing activity per day ---------------------------------------------


#: Deliveries that land later than this after the newest one reopen their day.
LATENESS_DAYS = 31

_LANDED_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("vector", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)
_DAY_FIGURES = ("n_rows", "n_deliveries", "n_series")
_DAYS_SCHEMA = "month date, window_start timestamp, n_rows long, n_deliveries long, n_series long"


def _landed_counts(batch: DataFrame) -> dict[str, DataFrame]:
    days = batch.where("landed_at is not null").groupBy(utc_date("landed_at").alias("day"), "delivery_id", "vector")
    return {"counts": days.agg(F.count(F.lit(1)).alias("n_rows"))}


def _day_figures(counts: DataFrame) -> DataFrame:
    figures = F.sum("n_rows").alias("n_rows"), F.count_distinct("delivery_id").alias("n_deliveries"), F.count_distinct("vector").alias("n_series")
    start = F.timestamp_micros(F.unix_date("day").cast("long") * MICROS_PER_DAY)
    return counts.groupBy("day").agg(*figures).select(F.trunc("day", "month").alias("month"), start.alias("window_start"), *_DAY_FIGURES)


def _fullest(days: DataFrame) -> DataFrame:
    """Each day once; its figures can only grow."""
    return days.groupBy("month", "window_start").agg(*[F.max(x).alias(x) for x in _DAY_FIGURES])


def landing_windows(spark: SparkSession, raw_path: str, root: str, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Rows, distinct deliveries and distinct series per UTC day of landed_at.

    Tumbling one-day windows start at UTC midnight. A day is closed, and its figures stored in
    `root`/days, once a delivery has landed more than `lateness_days` after it. Rows that come even
    later aren't dropped; they reopen their day, which is stored anew. The result has the closed
    days and those still open when the stream is drained. Rows without landed_at are in no window.
    """
    folder, days = f"{root}/parts", f"{root}/days"
    store_counts = _batch_writer(folder, _landed_counts)

    def take(batch: DataFrame, batch_id: int) -> None:
        store_counts(batch, batch_id)
        counts = _read_batches(batch.sparkSession, folder, "counts", _LANDED_SCHEMA, with_batch=True)
        new = F.col(BATCH_COLUMN) == batch_id
        until, before = counts.where(F.col(BATCH_COLUMN) <= batch_id).agg(F.max("day"), F.max(F.when(~new, F.col("day")))).first()
        if until is None:
            return
        ended = F.col("day") < F.lit(until) - F.expr(f"interval {lateness_days} days")
        changed = counts.where(new).select("day").distinct()
        if before is not None:  # days that had ended before are stored already, unless they get more rows
            newly = F.col("day") >= F.lit(before) - F.expr(f"interval {lateness_days} days")
            changed = changed.union(counts.where(newly).select("day")).distinct()
            counts = counts.join(changed, "day", "left_semi")
        merge_months(_day_figures(counts.where(ended)), days, _DAYS_SCHEMA, _fullest)

    drain(raw_stream(spark, raw_path).writeStream.foreachBatch(take), f"{root}/_progress")
    closed = read_months(spark, days, _DAYS_SCHEMA)
    counts = _read_batches(spark, folder, "counts", _LANDED_SCHEMA)
    newest = counts.agg(F.max("day")).first()[0]
    still_open = counts.where(F.col("day") >= F.lit(newest) - F.expr(f"interval {lateness_days} days"))
    return closed.unionByName(_day_figures(still_open)).select("window_start", *_DAY_FIGURES)


# ---- quality metrics per delivery -----------------------------------------

GATE_METRICS = ("n_rows", "n_bad_month", "n_null_label", "n_missing", "n_negative", "n_below_threshold")

_GATE_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType())] + [T.StructField(m, T.LongType()) for m in GATE_METRICS]
)


def delivery_metric_counts(rows: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Per delivery: rows and the rows failing each row-level quality check."""
    v = F.col("value_mwh")
    bad_month = F.col("ref_date").isNull() | (F.col("ref_date") == "") | ~is_valid_month("ref_date")
    null_label = F.col("geo").isNull() | F.col("producer_class").isNull() | F.col("generation_type").isNull()
    return rows.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(bad_month).alias("n_bad_month"),
        F.count_if(null_label).alias("n_null_label"),
        F.count_if(is_missing("value_mwh")).alias("n_missing"),
        F.count_if(v < 0).alias("n_negative"),
        F.count_if(v < F.lit(spec.anomaly_threshold_mwh)).alias("n_below_threshold"),
    )


def gate_metrics(spark: SparkSession, raw_path: str, root: str) -> DataFrame:
    """Quality counts per delivery, updated batch by batch as the raw table streams in."""
    folder = f"{root}/parts"
    stream = raw_stream(spark, raw_path)
    drain(
        stream.writeStream.foreachBatch(_batch_writer(folder, lambda b: {"counts": delivery_metric_counts(b)})),
        f"{root}/_progress",
    )
    parts = _read_batches(spark, folder, "counts", _GATE_SCHEMA)
    return parts.groupBy("delivery_id").agg(*[F.sum(m).cast("bigint").alias(m) for m in GATE_METRICS])


# ---- revision alerts ------------------------------------------------------

ALERT_COLUMNS = ("vector", "month", "delivery_id", "prev_value", "new_value")
REVISION_ALERT_RATIO = 0.10

_SEQUENCE_SCHEMA = (
    "vector string, month date, landed_at timestamp, delivery_id long, line_no int, value_mwh double, prev_value double"
)


def _sequence_rows(batch: DataFrame) -> DataFrame:
    """One row per delivered line of a series month (exact repeats once), NaN as null."""
    value = nan_to_null("value_mwh").alias("value_mwh")
    return _lines_once(current.with_month(batch).select("vector", "month", "landed_at", "delivery_id", "line_no", value))


def _lines_once(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["delivery_id", "line_no"])


def _with_previous(rows: DataFrame) -> DataFrame:
    """Each line once, with the value before it in landing order (landed_at, delivery_id, line_no)."""
    order = Window.partitionBy("vector", "month").orderBy("landed_at", "delivery_id", "line_no")
    return _lines_once(rows).withColumn("prev_value", F.lag("value_mwh").over(order))


def revision_alerts(spark: SparkSession, raw_path: str, root: str, ratio: float = REVISION_ALERT_RATIO) -> DataFrame:
    """Revisions moving a series month's value by more than `ratio` of the previous value.

    Both values must be present and the previous one non-zero. The stored table holds the values of
    each series month in landing order, each with the one before it, so that a delivery that arrives
    late takes its place among them.
    """
    table = f"{root}/table"

    def take(batch: DataFrame, batch_id: int) -> None:
        merge_months(_sequence_rows(batch).withColumn("prev_value", F.lit(None).cast("double")), table, _SEQUENCE_SCHEMA, _with_previous)

    drain(raw_stream(spark, raw_path).writeStream.foreachBatch(take), f"{root}/_progress")
    moved = (F.col("prev_value") != 0) & (F.abs(F.col("value_mwh") - F.col("prev_value")) > F.lit(ratio) * F.abs("prev_value"))
    return read_months(spark, table, _SEQUENCE_SCHEMA).where(moved).withColumnRenamed("value_mwh", "new_value").select(*ALERT_COLUMNS)


# ---- late deliveries ------------------------------------------------------


_CARRIED_SCHEMA = "vector string, month date, delivery_id long"
_COUNTS_SCHEMA = "month date, delivery_id long, n_series_months long, n_first long"
_REPORT_SCHEMA = (
    "delivery_id long, landed_at timestamp, arrived_at timestamp, n_series_months long, n_revised long, lag_seconds long"
)


def late_delivery_report(spark: SparkSession, raw_path: str, arrivals: DataFrame, root: str) -> DataFrame:
    """Per delivery: the series months it carries and revises, and how far it lags the newest one seen.

    Deliveries arrive at their least `arrived_at` in `arrivals`, or else when they landed, in
    order of that time and delivery_id. A series month is revised if a delivery that arrived before
    carries it too. Each micro-batch counts the months that it touches anew and stores the report,
    which has one row per delivery. Repeated lines, hand-overs and batches change nothing, nor does
    the order in which files are read.
    """
    folder, carried, counts, report = (f"{root}/{name}" for name in ("deliveries", "carried", "counts", "report"))
    handed_over = arrivals.groupBy("delivery_id").agg(F.min("arrived_at").alias("arrived_at"))
    store_landed = _batch_writer(folder, lambda batch: {"landed": batch.groupBy("delivery_id").agg(F.max("landed_at").alias("landed_at"))})
    landed_schema = T.StructType([T.StructField("delivery_id", T.LongType()), T.StructField("landed_at", T.TimestampType())])

    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        store_landed(batch, batch_id)
        landed = _read_batches(session, folder, "landed", landed_schema).groupBy("delivery_id").agg(F.max("landed_at").alias("landed_at"))
        arrived = F.coalesce("arrived_at", "landed_at")
        deliveries = materialize(landed.join(handed_over, "delivery_id", "left").withColumn("arrived_at", arrived))
        rows = current.with_month(batch).select("vector", "month", "delivery_id")
        before = store.read_latest(session, report, _REPORT_SCHEMA)
        if before is not None:
            # Where a known delivery's arrival has changed, all of its months are counted anew.
            known = before.select("delivery_id", F.col("arrived_at").alias("known"))
            moved = deliveries.join(known, "delivery_id").where(~F.col("arrived_at").eqNullSafe(F.col("known"))).select("delivery_id")
            rows = rows.union(read_months(session, carried, _CARRIED_SCHEMA).join(moved, "delivery_id").select(*rows.columns))
        merged = merge_months(rows.distinct(), carried, _CARRIED_SCHEMA, DataFrame.distinct)
        replace_months(_carried_counts(merged, deliveries), counts)
        totals = read_months(session, counts, _COUNTS_SCHEMA).groupBy("delivery_id").agg(
            F.sum("n_series_months").alias("n_series_months"), F.sum(F.col("n_series_months") - F.col("n_first")).alias("n_revised")
        )
        rows = _with_lag(deliveries).join(totals, "delivery_id", "left").fillna(0, ["n_series_months", "n_revised"])
        store.publish_table(session, report, rows.select("delivery_id", "landed_at", "arrived_at", "n_series_months", "n_revised", "lag_seconds"))

    drain(raw_stream(spark, raw_path).writeStream.foreachBatch(take), f"{root}/_progress")
    stored = store.read_latest(spark, report, _REPORT_SCHEMA)
    return spark.createDataFrame([], _REPORT_SCHEMA) if stored is None else stored


def _carried_counts(carried: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per month and delivery, its series and those that no delivery brought before."""
    arrived = carried.join(deliveries.select("delivery_id", "arrived_at"), "delivery_id")
    order = Window.partitionBy("vector", "month").orderBy("arrived_at", "delivery_id")
    is_first = F.row_number().over(order) == 1
    return arrived.withColumn("is_first", is_first).groupBy("month", "delivery_id").agg(F.count(F.lit(1)).alias("n_series_months"), F.count_if("is_first").alias("n_first"))


def _with_lag(deliveries: DataFrame) -> DataFrame:
    """Deliveries with the seconds from their landing to the newest one among those that arrived before.

    The newest of earlier days comes from one row per day, so no task holds all deliveries.
    """
    dated = deliveries.withColumn("day", utc_date("arrived_at"))
    days = dated.groupBy("day").agg(F.max("landed_at").alias("newest"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.max("newest").over(earlier_days).alias("of_earlier_days"))
    same_day = Window.partitionBy("day").orderBy("arrived_at", "delivery_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("of_earlier_days", F.max("landed_at").over(same_day))
    lag = F.floor((utc_micros(newest) - utc_micros("landed_at")) / 1_000_000)
    return dated.join(days, "day").withColumn("lag_seconds", F.greatest(F.coalesce(lag, F.lit(0)), F.lit(0)).cast("long")).drop("day")
