"""Tables that a job keeps for itself while it runs, so that no more is stored than it still needs.

They lie in a new folder under the session's checkpoint folder, which every executor must reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from genmart.session import shared_dir
from genmart.sources import store

#: With this setting Spark removes the shuffled rows of a query as soon as it has ended.
_REMOVE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class KeptTables:
    """Parquet tables of one run; only tables that it wrote itself are ever removed."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = f"{shared_dir(spark)}/kept-{uuid.uuid4().hex}"
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def keep(self, frame: DataFrame) -> DataFrame:
        """Store the rows, without what was shuffled to find them."""
        path = f"{self._root}/{uuid.uuid4().hex}"
        before = self._spark.conf.get(_REMOVE_SHUFFLED)
        self._spark.conf.set(_REMOVE_SHUFFLED, "true")
        try:
            frame.write.parquet(path)
        finally:
            self._spark.conf.set(_REMOVE_SHUFFLED, before)
        kept = self._spark.read.schema(frame.schema).parquet(path)
        self._paths[id(kept)] = kept, path
        return kept

    def remove(self, *tables: DataFrame) -> None:
        """Remove tables that nothing reads any more."""
        for table in tables:
            store.remove_folder(self._spark, self._paths.pop(id(table))[1])

    def remove_all_but(self, table: DataFrame) -> None:
        self.remove(*(x for x, _ in [*self._paths.values()] if x is not table))
