"""Dashboard pages of many users at once, each with its own region, sources and years."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genmart.session import materialize
from genmart.spec import DEFAULT_SPEC, Spec


@dataclass(frozen=True)
class Selection:
    """What one user chose; None leaves a choice at its default, an empty tuple of sources selects nothing."""

    selection: int
    region: str | None = None
    sources: tuple[str, ...] | None = None
    year_from: int | None = None
    year_to: int | None = None


_SELECTIONS = "selection int, region string, sources array<string>, year_from int, year_to int"


def default_region(labelled: DataFrame, spec: Spec = DEFAULT_SPEC) -> Column:
    """The region shown first: the preferred one if it has data, else the first by code point."""
    preferred = F.max(F.when(F.col("region") == spec.preferred_region, F.col("region")))
    return labelled.agg(F.coalesce(preferred, F.min("region"))).scalar()


def dashboard_pages(flat: DataFrame, selections: Sequence[Selection], spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """All panels of all selections: (selection, panel, source, date, value).

    `total_gwh`, `n_sources` and `n_months` have one row each, 0 where nothing is selected;
    `series` has one per source and month, `mix` one per source in the selection's latest year.
    Rows with a null region, source or date are never selected. The view is summed per region,
    source and month before selections meet it, so a busy region costs each of them no more;
    regions that nobody chose are left out.
    """
    labelled = flat.where("region is not null and source is not null and date is not null")
    chosen = flat.sparkSession.createDataFrame(
        [(s.selection, s.region, None if s.sources is None else list(s.sources), s.year_from, s.year_to) for s in selections],
        _SELECTIONS,
    )
    chosen = materialize(chosen.withColumn("region", F.coalesce("region", default_region(labelled, spec))))
    shown = labelled.join(chosen.select("region").distinct(), "region", "left_semi")
    monthly = shown.groupBy("region", "source", "date").agg(F.sum("generation_mwh").alias("mwh"))
    year = F.year("date")
    selected = chosen.join(monthly, "region").where(
        (F.col("sources").isNull() | F.array_contains("sources", F.col("source")))
        & (F.col("year_from").isNull() | (year >= F.col("year_from")))
        & (F.col("year_to").isNull() | (year <= F.col("year_to")))
    )
    selected = materialize(selected.select("selection", "source", "date", year.alias("year"), "mwh"))

    figures = selected.groupBy("selection").agg(
        (F.sum("mwh") / 1000).alias("total_gwh"),
        F.count_distinct("source").alias("n_sources"),
        F.count_distinct("date").alias("n_months"),
        F.max("year").alias("latest"),
    )
    names = ("total_gwh", "n_sources", "n_months")
    panels = F.explode(F.array(*[
        F.struct(F.lit(name).alias("panel"), F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias("value")) for name in names
    ]))
    headline = chosen.select("selection").join(figures, "selection", "left").select("selection", panels.alias("p")).select(
        "selection", "p.panel", F.lit(None).cast("string").alias("source"), F.lit(None).cast("date").alias("date"), "p.value"
    )
    series = selected.select("selection", F.lit("series").alias("panel"), "source", "date", F.col("mwh").alias("value"))
    latest = selected.join(figures.select("selection", F.col("latest").alias("year")), ["selection", "year"])
    mix = latest.groupBy("selection", "source").agg(F.sum("mwh").alias("value")).select(
        "selection", F.lit("mix").alias("panel"), "source", F.lit(None).cast("date").alias("date"), "value"
    )
    return headline.unionByName(series).unionByName(mix)
