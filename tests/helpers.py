"""Builders of small raw tables for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("ref_date", T.StringType()),
        T.StructField("geo", T.StringType()),
        T.StructField("dguid", T.StringType()),
        T.StructField("producer_class", T.StringType()),
        T.StructField("generation_type", T.StringType()),
        T.StructField("uom", T.StringType()),
        T.StructField("uom_id", T.IntegerType()),
        T.StructField("scalar_factor", T.StringType()),
        T.StructField("scalar_id", T.IntegerType()),
        T.StructField("vector", T.StringType()),
        T.StructField("coordinate", T.StringType()),
        T.StructField("value_mwh", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("terminated", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

ALL_CLASSES = "Total all classes of electricity producer"
UTC = dt.timezone.utc


def landed(day: int, month: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, 12, 0, tzinfo=UTC)


def raw_row(
    ref_date,
    geo,
    source,
    value,
    vector="v1",
    producer_class=ALL_CLASSES,
    delivery_id=1,
    line_no=2,
    landed_at=None,
    status=None,
):
    return (
        ref_date,
        geo,
        "2026A0000000001",
        producer_class,
        source,
        "Megawatt hours",
        278,
        "units",
        0,
        vector,
        "1.1.1",
        value,
        status,
        None,
        None,
        0,
        delivery_id,
        line_no,
        landed_at or landed(1),
    )


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
