"""Shape of the clean table and row counts at every stage, as one-row reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genmart.functions.values import is_missing, nan_to_null
from genmart.operators import current, star
from genmart.session import materialize
from genmart.spec import CLEAN_COLUMNS


def dataset_profile(clean: DataFrame) -> DataFrame:
    """Rows, columns, exact distinct regions and sources, and the date range."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(CLEAN_COLUMNS)).alias("n_columns"),
        F.count_distinct("region").alias("n_regions"),
        F.count_distinct("source").alias("n_sources"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
    )


def raw_profile(raw: DataFrame) -> DataFrame:
    """Per column of the raw table: its place, rows, missing values and exact distinct values.

    The columns are stacked and equal values counted first, so that a few frequent
    values don't travel as rows.
    """
    values = [nan_to_null(c) if kind in ("double", "float") else F.col(c) for c, kind in raw.dtypes]
    cells = F.array(
        *[
            F.struct(F.lit(k).alias("position"), F.lit(c).alias("column_name"), v.cast("string").alias("value"))
            for k, (c, v) in enumerate(zip(raw.columns, values, strict=True))
        ]
    )
    counts = raw.select(F.explode(cells).alias("cell")).groupBy("cell.position", "cell.column_name", "cell.value").count()
    return counts.groupBy("position", "column_name").agg(
        F.sum("count").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"),
    )


def raw_preview(raw: DataFrame, rows: int = 5) -> DataFrame:
    """The first lines of the newest delivery as landed, each once, numbered from 0."""
    newest = raw.agg(F.max_by("delivery_id", F.struct("landed_at", "delivery_id"))).scalar()
    lines = raw.where(F.col("delivery_id") == newest).dropDuplicates(["line_no"]).orderBy("line_no").limit(rows)
    position = F.row_number().over(Window.orderBy("line_no")) - 1
    return lines.select(position.alias("position"), *raw.columns)


def row_counts(raw: DataFrame) -> DataFrame:
    """Rows at each stage, from the raw history to the fact table.

    The current cube's stages come out of one aggregate; the dimension and fact
    counts are counted on the tables themselves, so the law
    rollups_kept - dropped_missing = clean_rows = fact_rows is checked, not assumed.
    """
    cube = materialize(current.newest_details(raw))
    kept, missing = F.col("detail").isNotNull(), is_missing("detail.generation_mwh")
    stages = cube.agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.count_if(kept).alias("rollups_kept"),
        F.count_if(kept & missing).alias("dropped_missing"),
        F.count_if(kept & ~missing).alias("clean_rows"),
    )
    clean = current.clean_from_details(cube)
    regions, sources, dates = star.dim_region(clean), star.dim_source(clean), star.dim_date(clean)
    fact = star.fact_generation(clean, regions, sources, dates)

    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")

    parts = [
        one("raw_rows", raw),
        stages.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("stage"), F.col(c).cast("bigint").alias("n_rows"))
                        for c in ("current_rows", "rollups_kept", "dropped_missing", "clean_rows")
                    ]
                )
            ).alias("s")
        ).select("s.*"),
        one("dim_region", regions),
        one("dim_source", sources),
        one("dim_date", dates),
        one("fact_rows", fact),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("n_rows").cast("bigint"))
