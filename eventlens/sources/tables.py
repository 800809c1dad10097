"""Reading the input tables.

Inputs are parquet tables named after their content (``track_msgs``,
``order_msgs`` ...) inside one folder.  Reads stay lazy so that Catalyst
prunes columns and pushes filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read the parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Expensive per-row work (JSON parsing) should use every core even when a
    table arrives as a few large files or row groups; a round-robin
    repartition does that.  A scan that is already split at least that finely
    is returned unchanged, so large inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
