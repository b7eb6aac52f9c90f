"""Session settings the jobs rely on: the shared storage folder and table paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    Read from `spark.checkpoint.dir` (or the SparkContext checkpoint directory).
    Jobs that store tables or stream progress need it; it must be a path every
    executor can reach (HDFS, object store or a shared mount).
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: stored tables and stream progress need a shared folder"
        )
    return value.rstrip("/")


def table_path(source_dir: str, name: str) -> str:
    """Location of a landed table inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage, for small tables reused by several actions.

    Uses a reliable checkpoint in the session's checkpoint folder, so the stored
    copy survives the loss of an executor.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
