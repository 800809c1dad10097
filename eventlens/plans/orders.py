"""Jobs over order messages (``order_msgs``) and goods changes (``goods_msgs``).

Orders come from two topics, ``big_orders`` and ``small_orders``.  Goods
changes carry no time of their own, so they are placed by arrival: a change
and an order with equal ``arrived_at`` are ordered change first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.orders import is_big, is_small, parse_goods, parse_orders, parse_orders_strict
from eventlens.functions.text import time_of_ms
from eventlens.operators.joins import asof_enrich, broadcast_enrich, dimension_snapshot, interval_match, pair_once
from eventlens.operators.ranking import top_n_per_group
from eventlens.operators.windows import window_bounds
from eventlens.sources.tables import read_table

MATCH_WITHIN_MS = 60_000
RAW = ["record_id", "topic", "arrived_at", "value"]


def order_msgs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_msgs").select(*RAW)


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null order messages parsed into typed columns."""
    return parse_orders(order_msgs(spark, folder))


def goods_changes(spark: SparkSession, folder: str) -> DataFrame:
    return parse_goods(read_table(spark, folder, "goods_msgs").select(*RAW))


ORDER_COLUMNS = ["record_id", "topic", "arrived_at", "ts", "order_id", "user_id", "goods_id", "price", "city_id"]


def order_ingest_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows; null messages dropped, any malformed message fails the run."""
    return parse_orders_strict(order_msgs(spark, folder)).select(*ORDER_COLUMNS)


def _sides(spark: SparkSession, folder: str):
    o = orders(spark, folder).where(F.col("ts").isNotNull() & F.col("order_id").isNotNull())
    return o.where(is_big(F.col("topic"))), o.where(is_small(F.col("topic")))


def order_match(spark: SparkSession, folder: str, within_ms: int = MATCH_WITHIN_MS) -> DataFrame:
    """Big and small orders matched by id within 60 s (inclusive), plus the unmatched per side."""
    big, small = _sides(spark, folder)
    return interval_match(big, small, within_ms)


def order_pair_once(spark: SparkSession, folder: str, within_ms: int = MATCH_WITHIN_MS) -> DataFrame:
    """One-to-one pairing of big and small orders per id; a new row replaces a waiting one."""
    big, small = _sides(spark, folder)
    rows = (big.withColumn("side", F.lit("big")).unionByName(small.withColumn("side", F.lit("small")))
            .select("order_id", "side", "ts", "arrived_at", "record_id"))
    return pair_once(rows, within_ms).select("order_id", "status", "big_record_id", "small_record_id",
                                             "big_ts", "small_ts")


def goods_dimension(changes: DataFrame) -> DataFrame:
    """Current goods: last change per good in arrival order, removed goods absent."""
    snap = dimension_snapshot(changes.withColumn("last_record_id", F.col("record_id")), "goods_id",
                              ["arrived_at", "record_id"], ["goods_name", "last_record_id"], "removed")
    return snap.select("goods_id", "goods_name", "last_record_id")


def goods_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The goods change log compacted into the current goods dimension."""
    return goods_dimension(goods_changes(spark, folder))


def goods_name_periods(changes: DataFrame) -> DataFrame:
    """Periods in which a good is present under one name; a change that alters nothing neither starts nor ends one."""
    in_turn = Window.partitionBy("goods_id").orderBy("arrived_at", "record_id")
    state = F.when(~F.col("removed"), F.struct("goods_name"))  # null while the good is absent
    known = changes.where("goods_id is not null").withColumn("state", state)
    turns = known.withColumn("before", F.lag("state").over(in_turn)).where(~F.col("state").eqNullSafe(F.col("before")))
    return (turns.withColumn("valid_to", F.lead("arrived_at").over(in_turn)).where("state is not null")
            .select("record_id", "goods_id", "goods_name", F.col("arrived_at").alias("valid_from"), "valid_to"))


def goods_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """The goods change log as a history table: which good had which name, from when to when."""
    return goods_name_periods(goods_changes(spark, folder))


def order_goods_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the current goods name (null when unknown or removed)."""
    dim = goods_snapshot(spark, folder)
    out = broadcast_enrich(orders(spark, folder), dim, "goods_id", ["goods_name"])
    return out.select("record_id", "order_id", "goods_id", "goods_name")


def order_goods_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the goods name as it stood when the order arrived."""
    changes = goods_changes(spark, folder)
    name = F.when(~F.col("removed"), F.col("goods_name"))
    out = asof_enrich(orders(spark, folder), changes, "goods_id", "arrived_at", "record_id", name, "goods_name")
    return out.select("record_id", "order_id", "goods_id", "goods_name")


def _big_window_orders(spark: SparkSession, folder: str, size: str) -> DataFrame:
    o = orders(spark, folder).where(is_big(F.col("topic")))
    o = o.where(F.col("ts").isNotNull() & F.col("city_id").isNotNull() & F.col("price").isNotNull())
    return window_bounds(o, time_of_ms(F.col("ts")), size)


def top_city_spenders(spark: SparkSession, folder: str, n: int = 100, size: str = "5 minutes") -> DataFrame:
    """Per five-minute window and city, the ``n`` users who spent the most."""
    return rank_spenders(_big_window_orders(spark, folder, size).where(F.col("user_id").isNotNull()), n)


def rank_spenders(rows: DataFrame, n: int = 100) -> DataFrame:
    """Spend per (window, city, user) ranked within (window, city); ties by user id as text."""
    cost = rows.groupBy("window_start", "window_end", "city_id", "user_id").agg(F.try_sum("price").alias("cost"))
    ranked = top_n_per_group(cost, ["window_start", "window_end", "city_id"],
                             [F.col("cost").desc(), F.col("user_id").asc()], n)
    return ranked.select("window_start", "window_end", "city_id", "user_id", "cost", "rank")


def city_window_spend(spark: SparkSession, folder: str, size: str = "5 minutes") -> DataFrame:
    """Spend, order count and distinct users per city and five-minute window."""
    rows = _big_window_orders(spark, folder, size)
    return rows.groupBy("window_start", "window_end", "city_id").agg(
        F.try_sum("price").alias("spend"), F.count("*").alias("orders"), F.count_distinct("user_id").alias("users"))
