"""The current cube: every delivery merged, the newest row winning per series month.

Revised figures arrive as new deliveries, never as edits, so the published value of
a series (vector) for a month is the one of the newest delivery: greatest landed_at,
then delivery_id, then line_no. A series month comes once in most deliveries, and a
delivery fills whole files, so few rows could be left out before they move. They are
dealt out by series month first and sorted only then: a task sorts its share of the
series months instead of all that it reads. Larger tables are dealt out to more tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genmart.functions.months import parse_month
from genmart.functions.values import is_missing, keeps_detail_level, nan_to_null
from genmart.spec import CLEAN_COLUMNS, DEFAULT_SPEC, Spec

CURRENT_COLUMNS = (
    "vector",
    "month",
    "geo",
    "producer_class",
    "source",
    "value_mwh",
    "status",
    "delivery_id",
    "landed_at",
)


#: About as many rows are sorted by one task, however many there are.
ROWS_PER_TASK = 1_000_000


def delivery_order() -> Column:
    """Order of the rows of one series month: landing time, delivery, line."""
    return F.struct("landed_at", "delivery_id", "line_no")


def with_month(raw: DataFrame) -> DataFrame:
    """Raw rows with their parsed month; rows with no month are left out."""
    return raw.withColumn("month", parse_month("ref_date")).where(F.col("month").isNotNull())


def _dealt_out(rows: DataFrame, keys: tuple[str, ...], counted: DataFrame) -> DataFrame:
    """Rows moved by key, to more tasks than the session's setting where ROWS_PER_TASK asks for them."""
    tasks = -(-counted.count() // ROWS_PER_TASK)
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(tasks, *keys)
    return rows.repartition(*keys)


def newest_per_key(rows: DataFrame, keys: tuple[str, ...] = ("vector", "month"), counted: DataFrame | None = None) -> DataFrame:
    """The newest row (landed_at, delivery_id, line_no) of every key.

    The rows are counted first, or instead `counted`: a table of about as many that is counted faster.
    """
    # Sorting compares the first 8 bytes at once. Those of a hash tell keys apart, those of series names don't.
    order = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(
        F.desc("landed_at"), F.desc("delivery_id"), F.desc("line_no")
    )
    dealt = _dealt_out(rows, keys, rows if counted is None else counted)
    return dealt.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def delivered_rows(raw: DataFrame) -> DataFrame:
    """Every delivered row that has a month, in the columns of the current cube with line_no, NaN as null."""
    return with_month(raw).select(
        "vector",
        "month",
        "geo",
        "producer_class",
        F.col("generation_type").alias("source"),
        nan_to_null("value_mwh").alias("value_mwh"),
        "status",
        "delivery_id",
        "landed_at",
        "line_no",
    )


def current_rows(raw: DataFrame, at: dt.datetime | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Per vector and month, the newest delivered row with its line_no, NaN as null.

    With `at`, only rows landed at or before that instant count. `counted` is as in newest_per_key.
    """
    rows = delivered_rows(raw)
    if at is not None:
        rows = rows.where(F.col("landed_at") <= F.lit(at))
    return newest_per_key(rows, counted=raw if counted is None else counted)


def merge_current(rows: DataFrame) -> DataFrame:
    """Collapse current or delivered rows (with line_no) from several sources to one per vector and month.

    The newest row wins whatever the order of the inputs, so merging the same rows
    again, or an older delivery after a newer one, changes nothing.
    """
    return newest_per_key(rows.select(*CURRENT_COLUMNS, "line_no"))


def current_generation(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row per vector and month: the newest delivered row, NaN as null.

    With `at`, only rows landed at or before that instant count, giving the cube as
    it was known then.
    """
    return current_rows(raw, at).select(*CURRENT_COLUMNS)


def clean_from_current(current: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Detail rows of the current cube with a measure, in the clean table's columns."""
    return current.where(
        keeps_detail_level("geo", "source", "producer_class", spec) & ~is_missing("value_mwh")
    ).select(
        F.col("month").alias("date"),
        F.col("geo").alias("region"),
        "source",
        F.col("value_mwh").alias("generation_mwh"),
        "vector",
    )


def newest_details(raw: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Per vector and date, what the newest row holds: a `detail` of labels and measure, null for totals.

    Totals are told before the newest row is picked, so that they are moved and sorted without their labels.
    """
    detail = F.struct(
        F.col("geo").alias("region"),
        F.col("generation_type").alias("source"),
        F.col("value_mwh").alias("generation_mwh"),
    )
    kept = keeps_detail_level("geo", "generation_type", "producer_class", spec)
    rows = with_month(raw).select(
        "vector", F.col("month").alias("date"), F.when(kept, detail).alias("detail"), "landed_at", "delivery_id", "line_no"
    )
    return newest_per_key(rows, ("vector", "date"), counted=raw).select("vector", "date", "detail")


def clean_from_details(details: DataFrame) -> DataFrame:
    """The clean table of the rows of `newest_details`: details with a measure."""
    measured = details.where(F.col("detail").isNotNull() & ~is_missing("detail.generation_mwh"))
    return measured.select("date", "vector", "detail.*").select(*CLEAN_COLUMNS)


def current_clean(raw: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """The clean table of the current cube (unordered; see canonical_order).

    As clean_from_current over current_generation.
    """
    return clean_from_details(newest_details(raw, spec))


def snapshot_diff(raw: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Series months added or revised between the cube known at t1 and at t2.

    Both snapshots come out of one grouped pass: max_by skips rows whose ordering is
    null, so a conditional ordering picks the newest row landed by each moment.
    """
    rows = with_month(raw.where(F.col("landed_at") <= F.lit(t2)))
    order = delivery_order()
    known = rows.groupBy("vector", "month").agg(
        F.max_by(
            F.struct(nan_to_null("value_mwh").alias("v")),
            F.when(F.col("landed_at") <= F.lit(t1), order),
        ).alias("old"),
        F.max_by(
            F.struct(nan_to_null("value_mwh").alias("v")), order
        ).alias("new"),
    )
    return known.select(
        "vector",
        "month",
        F.when(F.col("old").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("kind"),
        F.col("old.v").alias("old_value"),
        F.col("new.v").alias("new_value"),
    ).where(
        (F.col("kind") == "added") | ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )
