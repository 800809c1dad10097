"""Gap sessions: each row opens ``[t, t + gap)``; intervals that overlap or touch merge.

Spark's ``session_window`` merges sessions inside one task per key.  Here the
merge runs in two levels so that a key with a huge, dense history is spread
over many tasks:

1. Rows are cut into time slices (``split_width`` units of ``t``).  Inside each
   ``(key, slice)`` the rows, ordered by start, form *fragments*: a row starts a
   new fragment when it begins after every earlier interval of the slice ended.
2. Fragments are few (one per session per slice at most) and are merged per
   key with the same rule, giving the sessions.

Merging intervals is associative, so the two-level result equals a single pass.
The gap may differ per row (a column), and ``keys`` may be empty for sessions
over the whole table; then level 2 sees only the fragments, whose number is
bounded by the time span divided by the gap plus the number of slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_cond(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def _fragments(df: DataFrame, keys: list[str], t: Column, gap: Column, split_width: int) -> DataFrame:
    d = (df.withColumn("_t0", t).withColumn("_t1", t + gap)
         .withColumn("_slice", F.floor(F.col("_t0") / F.lit(split_width))))
    w = Window.partitionBy(*keys, "_slice").orderBy("_t0", "_t1")
    ended = F.max("_t1").over(w.rowsBetween(Window.unboundedPreceding, -1))
    fresh = (ended.isNull() | (F.col("_t0") > ended)).cast("long")
    d = d.withColumn("_fresh", fresh)
    return d.withColumn("_frag", F.sum("_fresh").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def _merge_fragments(frags: DataFrame, keys: list[str]) -> DataFrame:
    wk = Window.partitionBy(*keys).orderBy("_f0", "_f1")
    ended = F.max("_f1").over(wk.rowsBetween(Window.unboundedPreceding, -1))
    fresh = (ended.isNull() | (F.col("_f0") > ended)).cast("long")
    frags = frags.withColumn("_sfresh", fresh)
    frags = frags.withColumn("_sid", F.sum("_sfresh").over(wk.rowsBetween(Window.unboundedPreceding, 0)))
    ws = Window.partitionBy(*keys, "_sid")
    return (frags.withColumn("session_start", F.min("_f0").over(ws))
            .withColumn("session_end", F.max("_f1").over(ws)))


def assign_sessions(df: DataFrame, keys: Sequence[str], t: Column, gap: Column,
                    split_width: int) -> DataFrame:
    """Every row with the ``session_start`` and ``session_end`` of its session.

    ``session_start`` is the earliest ``t`` and ``session_end`` the largest
    ``t + gap`` of the session, in the units of ``t``.  Rows with a null ``t``
    or ``gap`` should be removed first.
    """
    keys = list(keys)
    source_cols = list(df.columns)
    d = _fragments(df, keys, t, gap, split_width)
    frags = (d.groupBy(*keys, "_slice", "_frag")
             .agg(F.min("_t0").alias("_f0"), F.max("_t1").alias("_f1")))
    frags = _merge_fragments(frags, keys).select(*keys, "_slice", "_frag", "session_start", "session_end")
    joined = d.alias("_d").join(frags.alias("_s"), _key_cond([*keys, "_slice", "_frag"], "_d", "_s"), "left")
    return joined.select(*[F.col(f"_d.`{c}`") for c in source_cols],
                         F.col("_s.session_start"), F.col("_s.session_end"))


def session_totals(df: DataFrame, keys: Sequence[str], t: Column, gap: Column, split_width: int,
                   measures: dict[str, Column] | None = None) -> DataFrame:
    """One row per session with ``rows`` and the sum of each measure.

    Only additive measures are supported here; they are summed per fragment
    and then per session, so no row is joined back.  Use
    :func:`assign_sessions` for anything else (distinct counts, lists).
    """
    keys = list(keys)
    measures = measures or {}
    d = _fragments(df, keys, t, gap, split_width)
    for name, m in measures.items():
        d = d.withColumn(f"_m_{name}", m)
    aggs = [F.min("_t0").alias("_f0"), F.max("_t1").alias("_f1"), F.count("*").alias("_rows")]
    aggs += [F.sum(f"_m_{name}").alias(f"_s_{name}") for name in measures]
    frags = d.groupBy(*keys, "_slice", "_frag").agg(*aggs)
    merged = _merge_fragments(frags, keys)
    out = [F.sum("_rows").alias("rows")] + [F.sum(f"_s_{name}").alias(name) for name in measures]
    return merged.groupBy(*keys, "session_start", "session_end").agg(*out)
