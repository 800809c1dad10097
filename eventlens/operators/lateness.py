"""Watermarks, late rows and allowed lateness, judged row by row.

The watermark in force when a row arrives is the largest event time of all
earlier rows (in arrival order, across all keys) minus the allowed delay and
one millisecond, and null for the first row.  This is a running maximum over
the whole table; :func:`eventlens.operators.sequence.keyed_scan` computes it in
two levels (blocks of arrivals, then a prefix over per-block maxima), so no
single task sees every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.sequence import keyed_scan


def with_watermark_at_arrival(df: DataFrame, ts: str, order: Sequence[str], split: Column,
                              delay_ms: int = 0) -> DataFrame:
    """Add ``wm``: max ``ts`` of all earlier rows - ``delay_ms`` - 1, null for the first row."""
    scanned = keyed_scan(df, [], order, split, max_before={"ts": F.col(ts)})
    return scanned.withColumn("wm", F.col("before_ts") - F.lit(delay_ms) - F.lit(1)).drop("before_ts")


def is_late(wm: Column, window_end_ms: Column) -> Column:
    """A row is late when the watermark already reached its window's last millisecond."""
    return F.coalesce(wm >= window_end_ms - F.lit(1), F.lit(False))


def lateness_class(wm: Column, window_end_ms: Column, grace_ms: int) -> Column:
    """``on_time``, ``late_accepted`` (within the grace period) or ``dropped``."""
    fire = window_end_ms - F.lit(1)
    return (F.when(wm.isNull() | (wm < fire), F.lit("on_time"))
            .when(wm < fire + F.lit(grace_ms), F.lit("late_accepted"))
            .otherwise(F.lit("dropped")))


def allowed_lateness_emissions(rows: DataFrame, keys: Sequence[str], seq: str, value: str) -> DataFrame:
    """Window results with revisions: one result over on-time rows, then one per accepted late row.

    ``rows`` carries a ``lateness`` column from :func:`lateness_class` (dropped
    rows removed).  Revisions are few (only accepted late rows), so they are
    numbered with a window over the late rows alone.
    """
    keys = list(keys)
    on = (rows.where(F.col("lateness") == "on_time").groupBy(*keys)
          .agg(F.count("*").alias("on_rows"), F.sum(value).alias("on_total")))
    late = rows.where(F.col("lateness") == "late_accepted")
    w = Window.partitionBy(*keys).orderBy(seq)
    late = (late.withColumn("_k", F.row_number().over(w))
            .withColumn("_late_total", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"_l.{k}").eqNullSafe(F.col(f"_o.{k}"))
    revised = late.alias("_l").join(on.alias("_o"), cond, "left").select(
        *[F.col(f"_l.{k}").alias(k) for k in keys],
        (F.col("_l._k") - 1 + F.when(F.col("_o.on_rows").isNotNull(), 1).otherwise(0)).cast("int").alias("emission"),
        (F.coalesce(F.col("_o.on_rows"), F.lit(0)) + F.col("_l._k")).alias("rows"),
        (F.coalesce(F.col("_o.on_total"), F.lit(0)) + F.col("_l._late_total")).alias("total"),
        F.lit(True).alias("revision"))
    first = on.select(*keys, F.lit(0).alias("emission"), F.col("on_rows").alias("rows"),
                      F.col("on_total").alias("total"), F.lit(False).alias("revision"))
    return first.unionByName(revised)
