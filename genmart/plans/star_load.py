"""Store the star schema as one unit and read it back.

A load writes the clean input once (so the three dimensions and the fact are built
from one materialised table), then the dimensions, then the fact laid out by its
keys, and commits the whole load with a marker last. Readers take the newest
committed load, so they never see two loads mixed, and a load that stops midway
leaves the previous one visible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from genmart.operators.star import (
    DIM_DATE_SCHEMA,
    DIM_REGION_SCHEMA,
    DIM_SOURCE_SCHEMA,
    FACT_SCHEMA,
    dim_date,
    dim_region,
    dim_source,
    fact_generation,
    layout_fact,
    star_flatten,
)
from genmart.sources import store
from genmart.spec import CLEAN_COLUMNS


@dataclass
class Star:
    dim_region: DataFrame
    dim_source: DataFrame
    dim_date: DataFrame
    fact_generation: DataFrame

    def flat(self) -> DataFrame:
        return star_flatten(self.fact_generation, self.dim_region, self.dim_source, self.dim_date)


def load_star(spark: SparkSession, clean: DataFrame, root: str) -> str:
    """Build and store the star from `clean`; return the committed load folder."""

    def write(folder: str) -> None:
        staged = f"{folder}/_clean"
        clean.select(*CLEAN_COLUMNS).write.parquet(staged)
        base = spark.read.parquet(staged)
        for name, build in (("region", dim_region), ("source", dim_source), ("date", dim_date)):
            build(base).write.parquet(f"{folder}/dim_{name}")
        regions = spark.read.parquet(f"{folder}/dim_region")
        sources = spark.read.parquet(f"{folder}/dim_source")
        dates = spark.read.parquet(f"{folder}/dim_date")
        fact = fact_generation(base, regions, sources, dates)
        layout_fact(fact).write.partitionBy("region_id").parquet(f"{folder}/fact_generation")

    return store.publish(spark, root, write)


def read_star(spark: SparkSession, folder: str) -> Star:
    """The four stored tables of one load, with declared schemas and column order."""
    return Star(
        dim_region=spark.read.schema(DIM_REGION_SCHEMA).parquet(f"{folder}/dim_region"),
        dim_source=spark.read.schema(DIM_SOURCE_SCHEMA).parquet(f"{folder}/dim_source"),
        dim_date=spark.read.schema(DIM_DATE_SCHEMA).parquet(f"{folder}/dim_date"),
        fact_generation=spark.read.schema(FACT_SCHEMA)
        .parquet(f"{folder}/fact_generation")
        .select(*FACT_SCHEMA.fieldNames()),
    )


def latest_star(spark: SparkSession, root: str) -> Star | None:
    """The newest committed load under `root`, or None if there is none."""
    folder = store.latest_version(spark, root)
    return read_star(spark, folder) if folder else None
