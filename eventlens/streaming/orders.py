"""Continuous order jobs: top spenders and as-of goods names; hot items as well."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.lines import parse_behavior
from eventlens.functions.orders import is_big, parse_goods, parse_orders
from eventlens.operators.joins import asof_enrich, dimension_snapshot
from eventlens.operators.sequence import arrival_slice, sequence_slice
from eventlens.plans.behavior import rank_hot_items, views
from eventlens.plans.orders import rank_spenders
from eventlens.sources.sinks import write_batch
from eventlens.streaming.exact_windows import ExactWindowJob

FIVE_MINUTES_MS = 300_000


def top_spenders_job(root: str, n: int = 100, delay_ms: int = 10_000) -> ExactWindowJob:
    """Top ``n`` spenders per city and five-minute window; watermark ``delay_ms`` behind the largest order time."""
    def prepare(batch: DataFrame) -> DataFrame:
        o = parse_orders(batch).where(is_big(F.col("topic")))
        return o.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("city_id").isNotNull()
                       & F.col("price").isNotNull()).withColumn("ts_ms", F.col("ts"))

    def rank(closed: DataFrame) -> DataFrame:
        return rank_spenders(closed.withColumnRenamed("value", "price"), n)

    return ExactWindowJob(root=root, prepare=prepare, order=["arrived_at", "record_id"],
                          groups=["city_id", "user_id"], measure=F.col("price"), split=arrival_slice(F.col("arrived_at")), size_ms=FIVE_MINUTES_MS,
                          lag_ms=delay_ms, rank=rank,
                          state_schema="window_start timestamp, window_end timestamp, city_id int, "
                                       "user_id string, value bigint")


def hot_items_job(root: str, n: int = 3) -> ExactWindowJob:
    """Top ``n`` items per five-minute window; ascending-time watermark (largest view time - 1 ms)."""
    def prepare(batch: DataFrame) -> DataFrame:
        return views(parse_behavior(batch)).withColumn("ts_ms", F.col("ts") * 1000)

    def rank(closed: DataFrame) -> DataFrame:
        return rank_hot_items(closed.withColumnRenamed("value", "view_count"), n)

    return ExactWindowJob(root=root, prepare=prepare, order=["line_id"], groups=["item_id"],
                          measure=F.lit(1).cast("long"), split=sequence_slice(F.col("line_id"), 1 << 16), size_ms=FIVE_MINUTES_MS, lag_ms=1, rank=rank,
                          state_schema="window_start timestamp, window_end timestamp, item_id long, value bigint")


class GoodsAsofJob:
    """Orders enriched with the goods name given by the changes processed before them.

    Input is one stream of bus records from both topics (orders and goods
    changes).  Every micro-batch applies its changes and orders in arrival
    order (a change first on equal arrival time), starting from the goods
    state left by the previous batch; emitted orders are never revised.  The
    state keeps the last change per good, removals included, so a removal
    keeps hiding older names.
    """

    STATE_SCHEMA = "goods_id int, goods_name string, removed boolean, arrived_at timestamp, record_id long"

    def __init__(self, root: str):
        self.root = root

    def _state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id > 0:
            # Every batch writes its state; if it can't be read, the job must stop rather than lose names.
            return spark.read.schema(self.STATE_SCHEMA).parquet(f"{self.root}/state/v={batch_id - 1}")
        return spark.createDataFrame([], self.STATE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = self._state(spark, batch_id)
        changes = (parse_goods(batch.where(F.col("topic") == "goods_changes"))
                   .select("goods_id", "goods_name", "removed", "arrived_at", "record_id"))
        known = state.unionByName(changes)
        orders = parse_orders(batch.where(F.col("topic") != "goods_changes"))
        name = F.when(~F.col("removed"), F.col("goods_name"))
        enriched = asof_enrich(orders, known, "goods_id", "arrived_at", "record_id", name, "goods_name")
        write_batch(enriched.select("record_id", "order_id", "goods_id", "goods_name"), f"{self.root}/out", batch_id)
        latest = dimension_snapshot(known.withColumn("_keep", F.lit(False)), "goods_id",
                                    ["arrived_at", "record_id"], ["goods_name", "removed", "arrived_at", "record_id"],
                                    "_keep")
        latest.write.mode("overwrite").parquet(f"{self.root}/state/v={batch_id}")

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Run over the present input and stop, or as ``trigger`` says, such as ``{"processingTime": "1 minute"}``."""
        return (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())
