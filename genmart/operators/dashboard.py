"""The dashboard's queries over the flat star view: filter domains, slice, KPIs,
monthly series and the latest-year source mix.

Only aggregates reach the driver; the slice itself stays a lazy filter that
Catalyst pushes into the star scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genmart.functions.formatting import whole_number_label
from genmart.functions.indexing import dense_positions
from genmart.spec import DEFAULT_SPEC, Spec


@dataclass(frozen=True)
class Slice:
    """One region, a set of sources and an inclusive year range."""

    region: str = "Ontario"
    sources: tuple = ("Hydraulic turbine", "Wind turbine", "Solar photovoltaic")
    year_from: int = 2015
    year_to: int = 2024


DEFAULT_SLICE = Slice()


def slice_rows(flat: DataFrame, s: Slice = DEFAULT_SLICE) -> DataFrame:
    """Flat rows of the region, one of the sources, and a year in the range."""
    if not s.sources:
        return flat.where(F.lit(False))
    return flat.where(
        (F.col("region") == F.lit(s.region))
        & F.col("source").isin(*s.sources)
        & F.col("year").between(s.year_from, s.year_to)
    )


def slice_kpis(view: DataFrame) -> DataFrame:
    """Total GWh with its display label, sources present and months present."""
    kpis = view.agg(
        (F.coalesce(F.sum("generation_mwh"), F.lit(0.0)) / F.lit(1000.0)).alias("total_gwh"),
        F.count_distinct("source").alias("n_sources"),
        F.count_distinct("date").alias("n_months"),
    )
    return kpis.select(
        "total_gwh",
        whole_number_label("total_gwh").alias("total_gwh_label"),
        "n_sources",
        "n_months",
    )


def time_series(view: DataFrame) -> DataFrame:
    """MWh per date and source present; months without rows stay absent."""
    return (
        view.where(F.col("date").isNotNull() & F.col("source").isNotNull())
        .groupBy("date", "source")
        .agg(F.sum("generation_mwh").alias("generation_mwh"))
        .orderBy("date", "source")
    )


def latest_year_rows(view: DataFrame) -> DataFrame:
    """Rows of the view's own greatest year (one maximum over the whole view)."""
    latest = view.agg(F.max("year")).scalar()
    return view.where(F.col("year") == latest)


def source_mix(view: DataFrame) -> DataFrame:
    """Signed MWh per source in the view's latest year, ordered by source."""
    return (
        latest_year_rows(view)
        .where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.first("year").alias("year"), F.sum("generation_mwh").alias("generation_mwh"))
        .orderBy("source")
    )


def with_shares(mix: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Share of each non-negative total in the sum of the non-negative totals.

    A negative total has no slice of the pie; a zero divisor gives null too.
    """
    w = Window.partitionBy(*(partition or []))
    positive = F.when(F.col("generation_mwh") >= 0, F.col("generation_mwh"))
    divisor = F.sum(positive).over(w)
    return mix.withColumn(
        "share", F.when((F.col("generation_mwh") >= 0) & (divisor > 0), F.col("generation_mwh") / divisor)
    )


def source_share(mix: DataFrame) -> DataFrame:
    """The pie chart's shares of the latest-year mix (the mix has a few rows)."""
    return with_shares(mix).select("source", "generation_mwh", "share").orderBy("source")


def region_domain(flat: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Distinct non-null regions in code-point order; the preferred region is the default."""
    regions = flat.select("region").where(F.col("region").isNotNull()).distinct()
    ranked = dense_positions(regions, [F.asc("region")], "position")
    has_preferred = ranked.agg(
        F.max((F.col("region") == F.lit(spec.preferred_region)).cast("int"))
    ).scalar()
    is_default = F.when(
        F.coalesce(has_preferred, F.lit(0)) == 1, F.col("region") == F.lit(spec.preferred_region)
    ).otherwise(F.col("position") == 0)
    return ranked.select("position", "region", is_default.alias("is_default")).orderBy("position")


def source_domain(flat: DataFrame) -> DataFrame:
    """Every distinct non-null source of the whole table, in code-point order."""
    sources = flat.select("source").where(F.col("source").isNotNull()).distinct()
    return dense_positions(sources, [F.asc("source")], "position").select(
        "position", "source"
    ).orderBy("position")


def year_bounds(flat: DataFrame) -> DataFrame:
    """Least and greatest year of the whole table."""
    return flat.agg(
        F.min("year").cast("int").alias("year_min"), F.max("year").cast("int").alias("year_max")
    )


def region_year_kpis(flat: DataFrame) -> DataFrame:
    """Headline figures for every region and year with all sources selected."""
    return (
        flat.where(F.col("region").isNotNull() & F.col("year").isNotNull())
        .groupBy("region", "year")
        .agg(
            (F.sum("generation_mwh") / F.lit(1000.0)).alias("total_gwh"),
            F.count_distinct("source").alias("n_sources"),
            F.count_distinct("date").alias("n_months"),
        )
    )
