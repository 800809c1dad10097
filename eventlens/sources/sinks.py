"""Sinks: exactly-once file outputs, idempotent batch outputs and routed folders.

* :func:`start_file_sink` writes a streaming DataFrame to parquet.  The file
  sink commits each micro-batch in a log next to the data, and readers of the
  folder only see committed files, so a restart never duplicates output.
* :func:`write_batch` is for ``foreachBatch`` jobs: each micro-batch
  overwrites its own ``batch_id=<n>`` folder, so replaying a batch after a
  failure replaces its output instead of adding to it.
* :func:`write_routes` writes one folder per route value.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                    available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Overwrite the output folder of one micro-batch."""
    df.write.mode("overwrite").parquet(f"{base.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """All batch outputs written by :func:`write_batch`, without the batch column.

    A job that has not committed any batch yet reads as an empty table.
    """
    try:
        return spark.read.parquet(base).drop("batch_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_routes(df: DataFrame, path: str, route_col: str = "route") -> None:
    """One folder per route value (``route=<value>``), replacing earlier output."""
    df.write.mode("overwrite").partitionBy(route_col).parquet(path)
