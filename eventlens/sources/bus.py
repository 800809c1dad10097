"""Message-bus topics as streaming DataFrames.

Every bus table has the columns ``record_id, topic, kafka_partition,
kafka_offset, arrived_at`` plus ``msg_key`` (tracking only) and ``value``.
Two readers produce that shape:

* :func:`kafka_topic` reads a Kafka topic; Spark keeps the consumed offsets in
  the query checkpoint, so a restarted query resumes where it stopped and a
  fresh one starts from ``starting_offsets``.  It needs Spark's Kafka
  connector on the classpath.
* :func:`file_topic` reads a folder of parquet files that a producer drops in
  arrival order, one file per delivery; the file source records processed
  files in the checkpoint, which gives the same resume-after-restart behaviour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_topic(spark: SparkSession, path: str, schema: StructType | str,
               max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the parquet files dropped into ``path``, oldest first.

    With ``max_files_per_trigger=None`` a micro-batch takes all files that have come since the last, for deliveries
    of several files without an order among them.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                options: dict[str, str] | None = None) -> DataFrame:
    """Stream a Kafka topic in the bus-table shape (``record_id`` is partition and offset packed)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("record_id"),
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrived_at"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"))


def kafka_sink_options(servers: str, topic: str, checkpoint: str) -> dict[str, str]:
    """Options for writing ``key``/``value`` string columns to Kafka (at least once)."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint}


def start_kafka_sink(df: DataFrame, servers: str, topic: str, checkpoint: str,
                     key_col: str = "key", value_col: str = "value"):
    """Publish ``key``/``value`` string columns to a Kafka topic (at least once)."""
    out = df.select(F.col(key_col).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"))
    writer = out.writeStream.format("kafka")
    for key, value in kafka_sink_options(servers, topic, checkpoint).items():
        writer = writer.option(key, value)
    return writer.start()
