"""A stored table that changes in one step: readers see the whole old version or the whole new one."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.sinks import read_batches

VERSIONS = "version long, folder string"


@dataclass
class StoredTable:
    """A table below the shared folder ``path``, which holds every version and the list of published ones."""

    path: str
    schema: str

    def _latest(self, spark: SparkSession) -> tuple[int, str | None]:
        versions = read_batches(spark, f"{self.path}/versions", VERSIONS)
        newest = versions.orderBy("version", ascending=False).first()
        return (newest["version"], newest["folder"]) if newest else (0, None)

    def read(self, spark: SparkSession) -> DataFrame:
        """The version published last; an empty table before the first."""
        folder = self._latest(spark)[1]
        return spark.read.schema(self.schema).parquet(f"{self.path}/{folder}") if folder else spark.createDataFrame([], self.schema)

    def publish(self, df: DataFrame) -> DataFrame:
        """Replace the content by ``df``, which may be derived from it, and return the new version.

        The data is written first.  Only the one-row entry that follows makes it current, so a run
        that fails leaves the old version in place.  One writer at a time.
        """
        spark, folder = df.sparkSession, f"data-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        version = self._latest(spark)[0] + 1
        spark.createDataFrame([(version, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return self.read(spark)
