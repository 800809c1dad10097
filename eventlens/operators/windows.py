"""Time windows, count windows and window trimming (evictors).

Count windows follow each key's arrival order.  Positions come from
:func:`eventlens.operators.sequence.keyed_scan`, which spreads a hot key over
many tasks; everything after that is an ordinary grouped aggregation, combined
partially before its shuffle.

Trimming operators drop rows of a window before aggregating, based on a
statistic of the window (its latest time, its last arrival, any user
predicate).  The statistic is a small aggregate joined back to the rows, so a
hot window is handled by the join (adaptive execution splits skewed
partitions) instead of by one window partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.sequence import positions

# ---------------------------------------------------------------- time windows


def tumbling(ts: Column, size: str) -> Column:
    """``struct<start, end>`` of the epoch-aligned tumbling window holding ``ts``."""
    return F.window(ts, size)


def window_bounds(df: DataFrame, ts: Column, size: str, slide: str | None = None,
                  name: str = "w") -> DataFrame:
    """Add ``window_start`` and ``window_end`` (a sliding window repeats the row per window)."""
    w = F.window(ts, size) if slide is None else F.window(ts, size, slide)
    return (df.withColumn(name, w)
            .withColumn("window_start", F.col(f"{name}.start"))
            .withColumn("window_end", F.col(f"{name}.end")).drop(name))


def int_div(expr_sql: str, divisor: int | str) -> Column:
    """Integer division truncating toward zero, as SQL ``div``."""
    return F.expr(f"({expr_sql}) div ({divisor})")


# ---------------------------------------------------------------- count windows

def count_windows(df: DataFrame, keys: Sequence[str], order: Sequence[str], split: Column, n: int,
                  aggs: Sequence[Column]) -> DataFrame:
    """Tumbling count windows of ``n`` arrivals per key; an incomplete last group emits nothing.

    Adds ``group_index`` (from 0) and the given aggregates; ``pos`` is
    available to them as the row's position in the key.
    """
    p = positions(df, keys, order, split)
    g = p.withColumn("group_index", F.floor((F.col("pos") - 1) / F.lit(n)).cast("int"))
    return (g.groupBy(*keys, "group_index").agg(F.count("*").alias("_cnt"), *aggs)
            .where(F.col("_cnt") == n).drop("_cnt"))


def every_nth_running(df: DataFrame, keys: Sequence[str], order: Sequence[str], split: Column, n: int,
                      value: Column) -> DataFrame:
    """A global window firing every ``n`` rows: running count and total, never reset."""
    p = positions(df, keys, order, split, sums={"total": value})
    return p.where(F.col("pos") % n == 0)


def sliding_counts(df: DataFrame, keys: Sequence[str], order: Sequence[str], split: Column,
                   size: int, slide: int, value: Column, ident: str) -> DataFrame:
    """At every ``slide``-th arrival of a key, aggregate its last ``size`` arrivals.

    Each row is copied to the (at most ``ceil(size / slide)``) firing positions
    whose frame holds it, and the copies are summed per firing position: a
    plain grouped aggregation with map-side combining.  A position fires only
    if that row exists.  Returns ``row_count``, ``last_<ident>``, ``rows`` and ``total``.
    """
    p = positions(df, keys, order, split).withColumn("_v", value)
    firsts = F.sequence(
        (F.ceil(F.col("pos") / F.lit(slide)) * slide).cast("long"),
        (F.floor((F.col("pos") + size - 1) / F.lit(slide)) * slide).cast("long"),
        F.lit(slide).cast("long"))
    fired = p.withColumn("_at", F.explode(F.when(
        F.ceil(F.col("pos") / F.lit(slide)) * slide <= F.col("pos") + size - 1, firsts)
        .otherwise(F.array().cast("array<long>"))))
    agg = fired.groupBy(*keys, "_at").agg(
        F.max(F.when(F.col("pos") == F.col("_at"), F.col(ident))).alias(f"last_{ident}"),
        F.count("*").cast("int").alias("rows"),
        F.sum("_v").alias("total"))
    return (agg.where(F.col(f"last_{ident}").isNotNull())
            .withColumnRenamed("_at", "row_count"))


def early_results(df: DataFrame, keys: Sequence[str], order: Sequence[str], split: Column, every: int,
                  value: Column) -> DataFrame:
    """Running totals every ``every``-th arrival of a group plus one final result at its last row."""
    p = positions(df, keys, order, split, sums={"total": value}, total=True)
    last = F.col("pos") == F.col("key_rows")
    return (p.where((F.col("pos") % every == 0) | last)
            .select(*keys, F.col("pos").alias("row_count"), F.col("run_total").alias("running_total"),
                    last.alias("final")))


# ---------------------------------------------------------------- evictors

def _join_stats(df: DataFrame, keys: Sequence[str], stats: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"_r.{k}").eqNullSafe(F.col(f"_w.{k}"))
    joined = df.alias("_r").join(stats.alias("_w"), cond, "inner")
    extra = [F.col(f"_w.`{c}`") for c in stats.columns if c not in keys]
    return joined.select(*[F.col(f"_r.`{c}`") for c in df.columns], *extra)


def keep_last_n(df: DataFrame, keys: Sequence[str], seq: str, n: int) -> DataFrame:
    """Rows among the ``n`` latest arrivals of their group.

    ``row_number() <= n`` is planned as a window group limit, which keeps only
    ``n`` rows per group on each partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(seq).desc())
    return df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= n).drop("_rk")


def keep_recent(df: DataFrame, keys: Sequence[str], ts: str, span: int) -> DataFrame:
    """Rows with ``ts > max(ts) - span`` in their group (strict bound)."""
    stats = df.groupBy(*keys).agg(F.max(ts).alias("_max_ts"))
    return (_join_stats(df, keys, stats).where(F.col(ts) > F.col("_max_ts") - F.lit(span))
            .drop("_max_ts"))


def keep_within_delta(df: DataFrame, keys: Sequence[str], seq: str, value: str, threshold) -> DataFrame:
    """Drop rows with ``last - value >= threshold``, ``last`` being the latest arrival's value.

    The difference is signed, so rows above the last value always stay.
    """
    stats = df.groupBy(*keys).agg(F.max_by(value, seq).alias("_last"))
    return (_join_stats(df, keys, stats)
            .where(~(F.col("_last") - F.col(value) >= F.lit(threshold))).drop("_last"))


def keep_where(df: DataFrame, keys: Sequence[str], value: str,
               predicate: Callable[[], Column]) -> DataFrame:
    """Keep rows satisfying ``predicate`` over the row and its window statistics.

    The statistics ``w_rows``, ``w_sum``, ``w_avg``, ``w_min`` and ``w_max`` of
    ``value`` are available to the predicate by name.
    """
    stats = df.groupBy(*keys).agg(
        F.count("*").alias("w_rows"), F.sum(value).alias("w_sum"), F.avg(value).alias("w_avg"),
        F.min(value).alias("w_min"), F.max(value).alias("w_max"))
    kept = _join_stats(df, keys, stats).where(predicate())
    return kept.drop("w_rows", "w_sum", "w_avg", "w_min", "w_max")


def window_apply(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """Hand all rows of each group to ``fn`` (pandas in, pandas out) and return its rows.

    This is the one window operator that needs a group's rows together, so it
    runs as ``applyInPandas`` with Arrow batches; prefer the aggregate forms
    when the function is a combination of built-in aggregates.  The rows are
    hash-partitioned by the keys into the configured number of shuffle
    partitions first, which the grouping reuses; an explicit count also keeps
    adaptive execution from merging small inputs into a single Python task.
    """
    return apply_per_group(df, keys, fn, schema)


BUCKETS_PER_PARTITION = 4


def apply_per_group(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: str) -> DataFrame:
    """Run ``fn`` on every group of ``keys``, many groups per Python call.

    Spark pays a fixed cost per pandas group, which dominates when groups are
    small.  Groups are therefore hashed into a few buckets per shuffle
    partition; each call receives one bucket (about a quarter of a normal
    partition) and loops over its groups in pandas.  A group still arrives
    whole, so ``fn`` sees exactly the rows of one group.
    """
    keys = list(keys)
    names = [f.name for f in df.sparkSession.createDataFrame([], schema).schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [fn(group) for _, group in pdf.groupby(keys, sort=False, dropna=False)]
        parts = [p for p in parts if len(p)]
        if not parts:
            return pd.DataFrame()
        return pd.concat(parts, ignore_index=True)[names]

    return apply_buckets(df, keys, run, schema)


def apply_buckets(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """Hand ``fn`` whole buckets of groups: every group of ``keys`` lands in exactly one bucket.

    ``fn`` receives a pandas frame holding complete groups (several of them)
    and must handle each group on its own.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(n)))
    return bucketed.repartition(n, "_bucket").groupBy("_bucket").applyInPandas(
        lambda pdf: fn(pdf.drop(columns=["_bucket"])), schema)


def spread_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys`` into ``spark.sql.shuffle.partitions`` partitions."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def ordered_concat(value: Column, seq: Column, prefix: str) -> Column:
    """Aggregate: concatenation, in ``seq`` order, of ``prefix + value`` for each non-null value."""
    items = F.array_sort(F.collect_list(F.struct(seq.alias("s"), value.alias("v"))))
    return F.array_join(F.transform(items, lambda x: F.concat(F.lit(prefix), x["v"])), "")
