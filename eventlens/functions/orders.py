"""Parsing of order and goods-change messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.once import with_once
from eventlens.functions.single_object import single_object

# Declared order record; userId is text even when a producer writes a number.
ORDER_SCHEMA = "ts BIGINT, orderId STRING, userId STRING, goodsId INT, price BIGINT, cityId INT"
# Declared goods change; the removal flag is spelled ``isRemove`` or ``remove``.
GOODS_SCHEMA = "goodsId INT, goodsName STRING, isRemove BOOLEAN, remove BOOLEAN"


def parse_orders(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Orders with a non-null value, parsed into typed columns.

    Adds ``ts``, ``order_id``, ``user_id``, ``goods_id``, ``price`` and
    ``city_id``; a missing or JSON-null field is null.
    """
    parsed = F.from_json(F.col(value_col), ORDER_SCHEMA)
    return (with_once(df.where(F.col(value_col).isNotNull()), _o=parsed)
            .select("*", F.col("_o.ts").alias("ts"), F.col("_o.orderId").alias("order_id"),
                    F.col("_o.userId").alias("user_id"), F.col("_o.goodsId").alias("goods_id"),
                    F.col("_o.price").alias("price"), F.col("_o.cityId").alias("city_id"))
            .drop("_o"))


def parse_orders_strict(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Like :func:`parse_orders`, but any non-null value that is not exactly one JSON object fails the query.

    ``FAILFAST`` makes the JSON reader raise on the first bad record, so the
    run stops before anything is written.
    """
    parsed = single_object(F.col(value_col), ORDER_SCHEMA, {"mode": "FAILFAST"})
    return (with_once(df.where(F.col(value_col).isNotNull()), _o=parsed)
            .withColumn("_o", F.when(F.col("_o").isNotNull(), F.col("_o"))
                        .otherwise(F.raise_error(F.concat(F.lit("malformed order message: "),
                                                          F.col(value_col)))))
            .select("*", F.col("_o.ts").alias("ts"), F.col("_o.orderId").alias("order_id"),
                    F.col("_o.userId").alias("user_id"), F.col("_o.goodsId").alias("goods_id"),
                    F.col("_o.price").alias("price"), F.col("_o.cityId").alias("city_id"))
            .drop("_o"))


def parse_goods(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Goods changes: ``goods_id``, ``goods_name`` (as given) and ``removed``.

    ``removed`` is ``isRemove`` when present, else ``remove``, else false.
    """
    parsed = F.from_json(F.col(value_col), GOODS_SCHEMA)
    return (with_once(df, _g=parsed)
            .select("*", F.col("_g.goodsId").alias("goods_id"),
                    F.col("_g.goodsName").alias("goods_name"),
                    F.coalesce(F.col("_g.isRemove"), F.col("_g.remove"), F.lit(False)).alias("removed"))
            .drop("_g"))


def is_big(topic: Column) -> Column:
    return topic == F.lit("big_orders")


def is_small(topic: Column) -> Column:
    return topic == F.lit("small_orders")
