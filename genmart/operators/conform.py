"""Labels repaired from the published member lists, and bad rows set aside with their reasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genmart.functions.months import parse_month
from genmart.functions.values import nan_to_null
from genmart.operators.current import clean_from_current, newest_per_key, with_month
from genmart.operators.rollups import dimension_column
from genmart.spec import CLEAN_COLUMNS, DEFAULT_SPEC, Spec


def _last_month(spec: Spec, as_of: dt.date | None) -> Column:
    return F.add_months(F.lit(as_of or spec.as_of), spec.future_months_allowed)


def _is_publishable(spec: Spec, as_of: dt.date | None) -> Column:
    """True for rows without a reason against them, else false. Most rows are, so this reads each month once."""
    in_time = parse_month("ref_date") <= _last_month(spec, as_of)
    return F.coalesce(in_time, F.lit(False)) & ~F.coalesce(F.col("value_mwh") < spec.anomaly_threshold_mwh, F.lit(False))


def publishable(raw: DataFrame, spec: Spec = DEFAULT_SPEC, as_of: dt.date | None = None) -> DataFrame:
    """Raw rows with a month that isn't in the far future, and no value below the anomaly threshold."""
    return raw.where(_is_publishable(spec, as_of))


def set_aside(raw: DataFrame, spec: Spec = DEFAULT_SPEC, as_of: dt.date | None = None) -> DataFrame:
    """The other raw rows, with `reasons`: why each can't be published."""
    month = parse_month("ref_date")
    return raw.where(~_is_publishable(spec, as_of)).withColumn("reasons", F.array_compact(F.array(
        F.when(month.isNull(), F.lit("bad_month")),
        F.when(F.col("value_mwh") < spec.anomaly_threshold_mwh, F.lit("below_threshold")),
        F.when(month > _last_month(spec, as_of), F.lit("future_month")),
    )))


def conformed_clean(
    raw: DataFrame, geographies: DataFrame, members: DataFrame, spec: Spec = DEFAULT_SPEC, counted: DataFrame | None = None
) -> DataFrame:
    """The clean table of the current cube, with the labels that the published lists give.

    A coordinate holds the member ids of area, producer class and type. Only the newest row of
    each series month is looked up. Delivered text stays where no member matches. `counted` is as in
    newest_per_key.
    """
    rows = newest_per_key(with_month(raw).select(
        "vector", "month", "coordinate", "geo", "producer_class", F.col("generation_type").alias("source"),
        nan_to_null("value_mwh").alias("value_mwh"), "delivery_id", "landed_at", "line_no",
    ), counted=counted)
    ids = F.split("coordinate", r"\.")
    rows = rows.withColumns({f"id{k}": F.get(ids, F.lit(k)).try_cast("long") for k in range(3)})
    rows = rows.join(geographies.select(F.col("member_id").alias("id0"), F.col("GEO").alias("area")), "id0", "left")
    names = members.groupBy(dimension_column("dimension").alias("dimension"), F.col("member_id").cast("long").alias("id")).agg(
        F.max(F.struct("member_key", "member_name")).getField("member_name").alias("name")
    )
    for column, key, name in (("producer_class", "id1", "class"), ("generation_type", "id2", "type")):
        own = names.where(F.col("dimension") == column).select(F.col("id").alias(key), F.col("name").alias(name))
        rows = rows.join(own, key, "left")
    rows = rows.withColumns({
        "geo": F.coalesce("area", "geo"), "producer_class": F.coalesce("class", "producer_class"), "source": F.coalesce("type", "source"),
    })
    return clean_from_current(rows, spec).select(*CLEAN_COLUMNS)
