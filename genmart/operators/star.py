"""Star schema over the clean table: three dimensions with dense keys and a fact.

Keys count from 0 in order of first appearance in the clean table sorted by
region, source, date (nulls last). Row order is not something Spark keeps, so the
first appearance of a member is computed as the least (region, source, date) of its
rows, and members are ranked by it with a distributed dense numbering. As a
consequence region_id is alphabetical, while source_id and date_id are not in
general (date_id must never be range-filtered). A null label is a member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genmart.functions.indexing import dense_positions

DIM_REGION_SCHEMA = T.StructType(
    [T.StructField("region_id", T.LongType()), T.StructField("region", T.StringType())]
)
DIM_SOURCE_SCHEMA = T.StructType(
    [T.StructField("source_id", T.LongType()), T.StructField("source", T.StringType())]
)
DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.LongType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("generation_mwh", T.DoubleType()),
        T.StructField("vector", T.StringType()),
    ]
)
FLAT_COLUMNS = ("date", "year", "month", "region", "source", "generation_mwh")


def _nulls_last_key(*columns: str) -> Column:
    """Struct that orders like the columns ascending with nulls last (min() friendly)."""
    fields = []
    for c in columns:
        fields.append(F.col(c).isNull().alias(f"{c}_null"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def dim_region(clean: DataFrame) -> DataFrame:
    """Distinct regions numbered in ascending code-point order, null last."""
    regions = clean.select("region").distinct()
    return dense_positions(regions, [F.asc_nulls_last("region")], "region_id").select(
        "region_id", "region"
    )


def dim_source(clean: DataFrame) -> DataFrame:
    """Distinct sources ranked by their first row (least region, then date).

    A least date is kept in a hash table, while a least struct has its rows sorted; so only one row
    per source and region comes to the latter.
    """
    dates = clean.groupBy("source", "region").agg(F.min("date").alias("date"))
    firsts = dates.groupBy("source").agg(F.min(_nulls_last_key("region", "date")).alias("f"))
    order = [
        F.asc("f.region_null"),
        F.asc("f.region"),
        F.asc_nulls_last("source"),
        F.asc("f.date_null"),
        F.asc("f.date"),
    ]
    return dense_positions(firsts, order, "source_id").select("source_id", "source")


def dim_date(clean: DataFrame) -> DataFrame:
    """Distinct dates ranked by their first row, with calendar year and month.

    The least region of each date is found among distinct pairs, and the least source among the
    rows of that region, so that the clean rows are never sorted as a whole. Reads `clean` twice.
    """
    # Spark leaves out a plain distinct() below a minimum; the condition on the count keeps it.
    pairs = clean.groupBy("date", "region").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    regions = pairs.groupBy("date").agg(F.min(_nulls_last_key("region")).alias("r"))
    # Dates are months, so there are few.
    regions = F.broadcast(regions.select(F.col("date").alias("_date"), F.col("r.region").alias("_region")))
    first_rows = clean.join(regions, F.col("date").eqNullSafe(F.col("_date")) & F.col("region").eqNullSafe(F.col("_region")))
    firsts = first_rows.groupBy("date").agg(F.min(_nulls_last_key("region", "source")).alias("f"))
    order = [
        F.asc("f.region_null"),
        F.asc("f.region"),
        F.asc("f.source_null"),
        F.asc("f.source"),
        F.asc_nulls_last("date"),
    ]
    return dense_positions(firsts, order, "date_id").select(
        "date_id",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
    )


def fact_generation(
    clean: DataFrame, regions: DataFrame, sources: DataFrame, dates: DataFrame
) -> DataFrame:
    """Every clean row with its labels swapped for keys; null labels match null members.

    Spark broadcasts the dimensions that are small in bytes and shuffles for the others.
    """
    c, r, s, d = clean.alias("c"), regions.alias("r"), sources.alias("s"), dates.alias("d")
    return (
        c.join(r, F.col("c.region").eqNullSafe(F.col("r.region")), "inner")
        .join(s, F.col("c.source").eqNullSafe(F.col("s.source")), "inner")
        .join(d, F.col("c.date").eqNullSafe(F.col("d.date")), "inner")
        .select(
            F.col("d.date_id"),
            F.col("r.region_id"),
            F.col("s.source_id"),
            F.col("c.generation_mwh"),
            F.col("c.vector"),
        )
    )


def star_flatten(
    fact: DataFrame, regions: DataFrame, sources: DataFrame, dates: DataFrame
) -> DataFrame:
    """The flat view: fact rows whose three keys exist, with labels, year and month."""
    return (
        fact.join(dates, "date_id", "inner")
        .join(regions, "region_id", "inner")
        .join(sources, "source_id", "inner")
        .select(*FLAT_COLUMNS)
    )


def layout_fact(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort the fact by region, source and date keys for writing.

    Written with partitionBy("region_id"), each task produces files for a contiguous
    slice of regions, and min/max statistics on source_id and date_id let Parquet
    skip row groups inside a region. Series and value follow as keys, so that a month
    with very many rows is spread over several partitions.
    """
    keys = ["region_id", "source_id", "date_id", "vector", "generation_mwh"]
    n = partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return fact.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
