"""Jobs over timed amount lines (``amount_lines``): ``key,ts,name,amount`` with ts in epoch ms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.lines import parse_amounts
from eventlens.functions.text import time_of_ms
from eventlens.operators.episodes import trailing_sum, triggered_sums
from eventlens.operators.ranking import top_k
from eventlens.operators.windows import window_bounds
from eventlens.sources.tables import read_table

HOUR_MS = 3_600_000


def amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid amount lines."""
    return (parse_amounts(read_table(spark, folder, "amount_lines"))
            .where("valid").select("line_id", "key", "ts", "name", "amount"))


def tumbling_amount_sums(spark: SparkSession, folder: str, size: str = "1 hour") -> DataFrame:
    """Amount totals per key in one-hour tumbling event-time windows.

    ``avg_truncated`` averages whole cents: each amount is rounded half away
    from zero to cents, the cents are summed and integer-divided by the row
    count (toward zero), then shown in units again.  It is null where an amount has
    more than 28 digits of cents.
    """
    rows = window_bounds(amounts(spark, folder), time_of_ms(F.col("ts")), size)
    cents = F.round(F.col("amount") * 100).try_cast("decimal(28,0)")
    out = rows.groupBy("key", "window_start", "window_end").agg(
        F.sum("amount").alias("total"), F.count("*").alias("rows"),
        F.try_sum(cents).alias("_cents"), F.count(cents).alias("_fitting"))
    whole = (F.col("_cents") - F.col("_cents") % F.col("rows")).cast("double") / F.col("rows")
    return (out.withColumn("avg_truncated", F.when(F.col("_fitting") == F.col("rows"), whole / F.lit(100.0)))
            .drop("_cents", "_fitting"))


def sliding_amount_sums(spark: SparkSession, folder: str, size: str = "1 hour",
                        slide: str = "15 minutes") -> DataFrame:
    """Amount totals per key over one-hour windows sliding every fifteen minutes."""
    rows = window_bounds(amounts(spark, folder), time_of_ms(F.col("ts")), size, slide)
    return rows.groupBy("key", "window_start", "window_end").agg(
        F.sum("amount").alias("total"), F.count("*").alias("rows"), F.max("amount").alias("max_amount"))


def top_k_amounts(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` largest amounts across all lines; ties by line id."""
    best = top_k(amounts(spark, folder), [F.col("amount").desc(), F.col("line_id").asc()], k)
    return best.select("rank", "line_id", "key", "ts", "amount")


def trailing_amount_sum(spark: SparkSession, folder: str, span_ms: int = 600_000,
                        slice_ms: int = HOUR_MS) -> DataFrame:
    """For every amount, the key's sum over the trailing ten minutes of event time."""
    out = trailing_sum(amounts(spark, folder), ["key"], "ts", "line_id", "amount", span_ms, slice_ms)
    return out.select("line_id", "key", "ts", "trailing_sum", "trailing_rows")


def triggered_amount_sum(spark: SparkSession, folder: str, horizon_ms: int = 120_000,
                         threshold: float = 100.0, block_ms: int = 24 * HOUR_MS) -> DataFrame:
    """Per key, an amount under 100 opens a two-minute episode that sums every amount until it closes."""
    rows = amounts(spark, folder).select("key", "ts", "line_id", "amount")
    return triggered_sums(rows, horizon_ms, threshold, block_ms)
