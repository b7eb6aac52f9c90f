"""Stored tables that are replaced as a whole.

Parquet has no multi-file transaction, so each write goes to a fresh version folder
and becomes visible only when a small commit marker is written after it. Readers
take the newest committed version, so they see either the previous table or the
new one in full, never a mix, and a write that stops midway leaves the previous
version in place. Old versions are left for the storage's retention policy.
Sub-folders of a version that begin with an underscore are staging copies, which are
removed before the commit.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a single file rather than a folder."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty if the folder does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; used as the commit point of a version."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def new_version_name() -> str:
    """Version folder names sort by creation time; the suffix keeps them unique."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders under `root`, oldest first."""
    return [
        name
        for name in list_names(spark, root)
        if name.startswith("v") and exists(spark, f"{root}/{name}/{COMMIT_MARKER}")
    ]


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None if nothing was committed."""
    versions = committed_versions(spark, root)
    return f"{root}/{versions[-1]}" if versions else None


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Run `write(folder)` into a fresh version folder, then commit it; return the folder."""
    folder = f"{root}/{new_version_name()}"
    write(folder)
    for name in list_names(spark, folder):
        if name.startswith("_"):
            remove_folder(spark, f"{folder}/{name}")
    write_marker(spark, f"{folder}/{COMMIT_MARKER}")
    return folder


def publish_table(spark: SparkSession, root: str, df: DataFrame, **options) -> str:
    """Replace the table at `root` by `df` as a whole (Parquet)."""
    partition_by = options.pop("partition_by", None)

    def write(folder: str) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{folder}/data")

    return publish(spark, root, write)


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version of the table at `root`, or None."""
    folder = latest_version(spark, root)
    if folder is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder}/data")
