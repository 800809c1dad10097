"""Session construction and shared settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for any zone-dependent formatting, and
# adaptive execution so joins and shuffles are re-planned from runtime sizes
# (small build sides become broadcasts, skewed join partitions are split,
# tiny shuffle partitions are coalesced).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "eventlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and tables that cut lineage.

    That is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint folder).  Where neither is set, the session's
    warehouse serves, which every executor can reach as well; a machine-local
    temporary folder never does.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table below :func:`checkpoint_root` and read it back.

    Cuts the lineage in a way that survives lost executors, and forgets the
    partitioning, so that later joins shuffle both sides and adaptive execution
    can split their hot keys.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
