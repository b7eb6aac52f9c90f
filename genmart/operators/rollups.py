"""Checks of the cube's embedded totals against its detail, and re-aggregation
along the published hierarchies (geography parents, type groups)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genmart.functions.values import is_producer_total, not_source_total
from genmart.spec import DEFAULT_SPEC, HEADER_RENAMES, Spec


def dimension_column(dimension) -> Column:
    """Raw column name of a cube dimension, whether given as header or column name."""
    d = F.col(dimension) if isinstance(dimension, str) else dimension
    expr = F.lower(d)
    for header, column in HEADER_RENAMES.items():
        expr = F.when(d == F.lit(header), F.lit(column)).otherwise(expr)
    return expr


def national_resum(
    clean: DataFrame, current: DataFrame, spec: Spec = DEFAULT_SPEC
) -> DataFrame:
    """Regional MWh summed per source and month beside the reported national figure."""
    regions = (
        clean.where(
            F.col("region").isNotNull() & F.col("source").isNotNull() & F.col("date").isNotNull()
        )
        .groupBy("source", "date")
        .agg(F.sum("generation_mwh").alias("regions_mwh"))
    )
    reported = (
        current.where(
            (F.col("geo") == F.lit(spec.national_label))
            & is_producer_total("producer_class", spec)
            & F.col("source").isNotNull()
        )
        .groupBy("source", F.col("month").alias("date"))
        .agg(F.sum("value_mwh").alias("reported_mwh"))
    )
    both = regions.join(reported, ["source", "date"], "full_outer")
    return both.select(
        "source",
        "date",
        "regions_mwh",
        "reported_mwh",
        (F.col("regions_mwh") - F.col("reported_mwh")).alias("difference"),
    )


def rollup_reconciliation(current: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Each reported all-types total beside the sum of the individual types it covers."""
    value = F.col("value_mwh")
    is_all = F.col("source") == F.lit(spec.all_types_label)
    is_type = F.col("source").isNotNull() & not_source_total("source", spec)
    grouped = (
        current.where(
            F.col("geo").isNotNull() & F.col("producer_class").isNotNull() & F.col("month").isNotNull()
        )
        .groupBy("geo", "producer_class", "month")
        .agg(
            F.count_if(F.coalesce(is_all, F.lit(False))).alias("n_all"),
            F.sum(F.when(is_all, value)).alias("reported_total"),
            F.sum(F.when(is_type, value)).alias("types_sum"),
            F.count_if(F.coalesce(is_type, F.lit(False)) & value.isNotNull()).alias("n_types"),
        )
        .where(F.col("n_all") > 0)
    )
    sum_of_types = F.coalesce(F.col("types_sum"), F.lit(0.0))
    return grouped.select(
        "geo",
        "producer_class",
        "month",
        "reported_total",
        sum_of_types.alias("sum_of_types"),
        "n_types",
        (F.col("reported_total") - sum_of_types).alias("difference"),
    )


def non_combustible_types(members: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Names of the generation types whose parent is the non-combustible total."""
    types = members.where(dimension_column("dimension") == F.lit("generation_type"))
    parent = types.where(F.col("member_name") == F.lit(spec.non_combustible_label)).select(
        F.col("member_id").alias("parent_member_id")
    )
    return types.join(parent, "parent_member_id", "left_semi").select(
        F.col("member_name").alias("source")
    ).distinct()


def non_combustible_share(
    clean: DataFrame, members: DataFrame, spec: Spec = DEFAULT_SPEC
) -> DataFrame:
    """Per region and year: total MWh, MWh of non-combustible types, and their share.

    The type list comes from the member table; Spark broadcasts it if it is small.
    """
    nc = non_combustible_types(members, spec).withColumn("is_nc", F.lit(True))
    rows = clean.where(F.col("region").isNotNull() & F.col("date").isNotNull()).join(
        nc, "source", "left"
    )
    v = F.col("generation_mwh")
    agg = rows.groupBy("region", F.year("date").alias("year")).agg(
        F.sum(v).alias("total_mwh"),
        F.coalesce(F.sum(F.when(F.col("is_nc"), v)), F.lit(0.0)).alias("non_combustible_mwh"),
    )
    return agg.select(
        "region",
        "year",
        "total_mwh",
        "non_combustible_mwh",
        F.when(F.col("total_mwh") > 0, F.col("non_combustible_mwh") / F.col("total_mwh")).alias(
            "share"
        ),
    )


def parent_area_totals(clean: DataFrame, geographies: DataFrame) -> DataFrame:
    """Yearly MWh of areas summed to their parent geography, per source."""
    areas = geographies.where(F.col("level") == F.lit("area")).select(
        F.col("GEO").alias("region"), "member_id", "parent_dguid"
    )
    rows = clean.where(F.col("source").isNotNull() & F.col("date").isNotNull()).join(
        areas, "region", "inner"
    )
    return rows.groupBy("parent_dguid", "source", F.year("date").alias("year")).agg(
        F.sum("generation_mwh").alias("generation_mwh"),
        F.count_distinct("member_id").alias("n_areas"),
    )


def producer_class_split(current: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Yearly MWh per area and type split into utility and industrial producers.

    The split sits beside the published all-classes figure, so the difference shows
    where the two classes do not add up to their total. Areas only (the national
    total is left out), individual types only, values without a measure ignored.
    One grouped aggregate with conditional sums: a single shuffle on the keys.
    """
    v = F.col("value_mwh")
    cls = F.col("producer_class")
    rows = current.where(
        F.col("geo").isNotNull()
        & ~F.col("geo").eqNullSafe(F.lit(spec.national_label))
        & F.col("source").isNotNull()
        & not_source_total("source", spec)
    )
    yearly = rows.groupBy(F.col("geo").alias("region"), "source", F.year("month").alias("year")).agg(
        F.sum(F.when(cls == F.lit(spec.utility_label), v)).alias("utility_mwh"),
        F.sum(F.when(cls == F.lit(spec.industrial_label), v)).alias("industrial_mwh"),
        F.sum(F.when(cls == F.lit(spec.producer_total_label), v)).alias("all_classes_mwh"),
    )
    classes = F.coalesce(F.col("utility_mwh"), F.lit(0.0)) + F.coalesce(F.col("industrial_mwh"), F.lit(0.0))
    return yearly.select(
        "region",
        "source",
        "year",
        "utility_mwh",
        "industrial_mwh",
        "all_classes_mwh",
        (F.col("all_classes_mwh") - classes).alias("difference"),
    )
