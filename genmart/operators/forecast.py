"""Expected generation of the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmart.spec import DEFAULT_SPEC

#: A month is expected to be like the same calendar month of so many years before.
YEARS = 5


def generation_forecast(clean: DataFrame, as_of: dt.date | None = None, months: int = 12) -> DataFrame:
    """Forecast `months` months of MWh after the last one with data up to `as_of`.

    Every region and source with data in the last twelve months gets one row per month: the median
    of the same calendar month over the last YEARS years, so that one odd year doesn't count. A
    calendar month that a short history lacks gets the mean of the series' last twelve months.
    """
    known = clean.where(F.col("region").isNotNull() & F.col("source").isNotNull() & (F.col("date") <= F.lit(as_of or DEFAULT_SPEC.as_of)))
    last = known.agg(F.max("date")).scalar()
    monthly = known.where(F.col("date") > F.add_months(last, -12 * YEARS)).groupBy("region", "source", "date").agg(F.sum("generation_mwh").alias("mwh"))
    series = monthly.where(F.col("date") > F.add_months(last, -12)).groupBy("region", "source").agg(F.avg("mwh").alias("level"))
    seasons = monthly.groupBy("region", "source", F.month("date").alias("season")).agg(F.median("mwh").alias("usual"))
    ahead = F.sequence(F.add_months(last, 1), F.add_months(last, months), F.expr("interval 1 month"))
    coming = series.select("*", F.explode(ahead).alias("date")).withColumn("season", F.month("date"))
    return coming.join(seasons, ["region", "source", "season"], "left").select(
        "region", "source", "date", F.coalesce("usual", "level").alias("forecast_mwh")
    )
