"""Series analytics over the clean table: yearly totals, month-on-month and
year-on-year change, trailing twelve months, seasonality and per-region mixes.

Windows always run on per-series or per-(region, source) pre-aggregates, so a
window partition holds at most one row per month of one series, however hot a
region is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genmart.functions.months import month_index
from genmart.operators.dashboard import with_shares


def _labelled(clean: DataFrame) -> DataFrame:
    return clean.where(
        F.col("region").isNotNull() & F.col("source").isNotNull() & F.col("date").isNotNull()
    )


def annual_totals(clean: DataFrame) -> DataFrame:
    """Signed yearly MWh per region and source, with the months reported."""
    return (
        _labelled(clean)
        .groupBy("region", "source", F.year("date").alias("year"))
        .agg(
            F.sum("generation_mwh").alias("generation_mwh"),
            F.count_distinct("date").alias("n_months"),
        )
    )


def _annual_sums(clean: DataFrame) -> DataFrame:
    return (
        _labelled(clean)
        .groupBy("region", "source", F.year("date").alias("year"))
        .agg(F.sum("generation_mwh").alias("generation_mwh"))
    )


def _latest_year_of_region(annual: DataFrame) -> DataFrame:
    w = Window.partitionBy("region")
    return annual.withColumn("latest", F.max("year").over(w)).where(
        F.col("year") == F.col("latest")
    ).drop("latest")


def latest_mix_all_regions(clean: DataFrame) -> DataFrame:
    """Every region's source mix and shares in that region's own latest year."""
    mix = _latest_year_of_region(_annual_sums(clean))
    return with_shares(mix, ["region"]).select("region", "source", "year", "generation_mwh", "share")


def top_sources_per_region(clean: DataFrame, k: int = 3) -> DataFrame:
    """The k largest sources of each region in its latest year (ties by source)."""
    mix = _latest_year_of_region(_annual_sums(clean))
    w = Window.partitionBy("region").orderBy(F.desc("generation_mwh"), F.asc("source"))
    return (
        mix.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("region", "rank", "year", "source", "generation_mwh")
    )


def month_over_month_change(clean: DataFrame) -> DataFrame:
    """Change of each series from the calendar month just before (gaps not bridged)."""
    w = Window.partitionBy("vector").orderBy("date")
    prev = F.lag(F.struct("date", "generation_mwh")).over(w)
    stepped = clean.select("vector", "date", "generation_mwh", prev.alias("p"))
    prev_mwh = F.when(
        F.col("p.date") == F.add_months("date", -1), F.col("p.generation_mwh")
    )
    return stepped.select(
        "vector",
        "date",
        "generation_mwh",
        prev_mwh.alias("prev_mwh"),
        (F.col("generation_mwh") - prev_mwh).alias("change"),
    )


def year_over_year_change(clean: DataFrame) -> DataFrame:
    """Change of each series from the same month a year earlier, absolute and relative."""
    w = (
        Window.partitionBy("vector")
        .orderBy(month_index("date"))
        .rangeBetween(-12, -12)
    )
    with_prev = clean.select(
        "vector", "date", "generation_mwh", F.first("generation_mwh").over(w).alias("prev_year_mwh")
    )
    change = F.col("generation_mwh") - F.col("prev_year_mwh")
    return with_prev.select(
        "vector",
        "date",
        "generation_mwh",
        "prev_year_mwh",
        change.alias("change"),
        F.when(F.col("prev_year_mwh") != 0, change / F.abs(F.col("prev_year_mwh"))).alias(
            "pct_change"
        ),
    )


def rolling_12_month_total(clean: DataFrame) -> DataFrame:
    """Trailing twelve calendar months of MWh per region and source at each month."""
    monthly = (
        _labelled(clean)
        .groupBy("region", "source", "date")
        .agg(F.sum("generation_mwh").alias("mwh"))
    )
    w = (
        Window.partitionBy("region", "source")
        .orderBy(month_index("date"))
        .rangeBetween(-11, 0)
    )
    return monthly.select(
        "region",
        "source",
        "date",
        F.sum("mwh").over(w).alias("total_12m"),
        F.count(F.lit(1)).over(w).alias("n_months"),
    )


def seasonal_profile(clean: DataFrame) -> DataFrame:
    """Mean MWh by calendar month per region and source, with the years seen."""
    return (
        _labelled(clean)
        .groupBy("region", "source", F.month("date").alias("month"))
        .agg(
            F.avg("generation_mwh").alias("avg_mwh"),
            F.count_distinct(F.year("date")).alias("n_years"),
        )
    )


def negative_generation_profile(clean: DataFrame) -> DataFrame:
    """How often and how far each region and source goes net negative."""
    v = F.col("generation_mwh")
    return (
        clean.where(F.col("region").isNotNull() & F.col("source").isNotNull())
        .groupBy("region", "source")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(v < 0).alias("n_negative"),
            F.min(v).alias("min_mwh"),
            F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0.0)).alias("negative_mwh"),
        )
    )
