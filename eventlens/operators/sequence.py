"""Order-dependent scans per key, split so that a hot key spreads over tasks.

Many jobs follow a key's rows in a total order (arrival order, change order):
the previous value of a user, the position of a row in its class, a running
total.  A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a
key to one task, and a single load-test user or hot class can hold a large
share of all rows.

:func:`keyed_scan` therefore works in two levels.  ``split`` is a column whose
value never decreases along ``order`` within a key (a time bucket of the
arrival time, or a block of a sequence id).  Rows are first scanned inside
``(key, split)`` slices, each a separate window partition.  A per-slice summary
(row count, totals, last row, running maximum) is small: at most one row per
non-empty slice.  A second, cheap window over those summaries gives each slice
what came before it, and a join on ``(key, slice)`` stitches the two levels
together.  The result equals a single scan over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default slice widths.  A slice should hold at most a few hundred MB of one
# key's rows; these defaults suit data spread over days or weeks.
ARRIVAL_SLICE_US = 60 * 1_000_000          # one minute of arrival time
SEQUENCE_SLICE_ROWS = 1 << 20              # about a million sequence ids


def arrival_slice(ts: Column, width_us: int = ARRIVAL_SLICE_US) -> Column:
    """Bucket of a timestamp, usable as ``split`` for arrival-time order."""
    return F.floor(F.unix_micros(ts) / F.lit(width_us))


def sequence_slice(seq: Column, width: int = SEQUENCE_SLICE_ROWS) -> Column:
    """Block of a monotone sequence id, usable as ``split`` for id order."""
    return F.floor(seq / F.lit(width))


def _key_cond(cols: Sequence[str], left: str = "_d", right: str = "_s") -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], split: Column,
               *, carry: Sequence[str] = (), sums: dict[str, Column] | None = None,
               max_before: dict[str, Column] | None = None, total: bool = False) -> DataFrame:
    """Scan each key's rows in ``order``; see the module notes for the plan.

    Adds these columns:

    ``pos``              1-based position of the row within its key
    ``has_prev``         whether the key has an earlier row
    ``prev_<c>``         for each ``c`` in ``carry``: that column on the previous row
    ``run_<name>``       for each entry of ``sums``: inclusive running sum
    ``before_<name>``    for each entry of ``max_before``: maximum over earlier rows
                         only (null for the first row)
    ``key_rows``         when ``total``: number of rows of the key

    ``keys`` may be empty for one scan over the whole table; the second level
    then sees one summary row per slice.
    """
    keys = list(keys)
    sums = sums or {}
    max_before = max_before or {}
    slice_col = "_slice"
    source_cols = list(df.columns)
    d = df.withColumn(slice_col, split)
    w = Window.partitionBy(*keys, slice_col).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_rn", F.row_number().over(w))
    for c in carry:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))
    for name, c in sums.items():
        d = d.withColumn(f"_rs_{name}", F.sum(c).over(upto))
    for name, c in max_before.items():
        d = d.withColumn(f"_mx_{name}", F.max(c).over(before))
        d = d.withColumn(f"_mi_{name}", F.max(c).over(upto))

    # Per-slice summary, computed from the windowed rows so that it reuses
    # their partitioning instead of scanning and shuffling the input again.
    aggs = [F.max("_rn").alias("_n")]
    if carry:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in carry]), F.col("_rn")).alias("_last"))
    for name in sums:
        aggs.append(F.max_by(F.col(f"_rs_{name}"), F.col("_rn")).alias(f"_t_{name}"))
    for name in max_before:
        aggs.append(F.max(F.col(f"_mi_{name}")).alias(f"_m_{name}"))
    summary = d.groupBy(*keys, slice_col).agg(*aggs)

    ws = Window.partitionBy(*keys).orderBy(slice_col)
    prior = ws.rowsBetween(Window.unboundedPreceding, -1)
    cols = [*keys, slice_col, F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_n_before")]
    if carry:
        cols.append(F.lag("_last").over(ws).alias("_carry_in"))
    for name in sums:
        cols.append(F.coalesce(F.sum(f"_t_{name}").over(prior), F.lit(0)).alias(f"_tb_{name}"))
    for name in max_before:
        cols.append(F.max(f"_m_{name}").over(prior).alias(f"_mb_{name}"))
    if total:
        cols.append(F.sum("_n").over(Window.partitionBy(*keys)).alias("key_rows"))
    summary = summary.select(*cols)

    joined = d.alias("_d").join(summary.alias("_s"), _key_cond([*keys, slice_col]), "left")
    out_cols = [F.col(f"_d.`{c}`") for c in source_cols]
    out_cols.append((F.col("_d._rn") + F.col("_s._n_before")).alias("pos"))
    if carry:
        first = F.col("_d._rn") == 1
        out_cols.append((~first | F.col("_s._carry_in").isNotNull()).alias("has_prev"))
        for c in carry:
            out_cols.append(F.when(first, F.col(f"_s._carry_in.{c}"))
                            .otherwise(F.col(f"_d._lag_{c}")).alias(f"prev_{c}"))
    for name in sums:
        out_cols.append((F.col(f"_d._rs_{name}") + F.col(f"_s._tb_{name}")).alias(f"run_{name}"))
    for name in max_before:
        out_cols.append(F.greatest(F.col(f"_d._mx_{name}"), F.col(f"_s._mb_{name}"))
                        .alias(f"before_{name}"))
    if total:
        out_cols.append(F.col("_s.key_rows"))
    return joined.select(*out_cols)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 carry: Sequence[str], split: Column) -> DataFrame:
    """Each row with ``prev_<c>`` from the previous row of its key, and ``has_prev``.

    Join-free form of the two-level scan.  Inside each ``(key, slice)`` window
    every row but the first takes ``lag``.  The first row of a slice takes the
    last row of the key's previous non-empty slice: the first and last rows of
    all slices (at most two per slice) form a small side table, ordered per
    key by slice, where a plain ``lag`` reaches exactly that row.  The two
    branches are unioned; both need the same columns, so they share one
    exchange and the input is read and shuffled once.
    """
    keys = list(keys)
    source_cols = list(df.columns)
    d = df.withColumn("_slice", split)
    w = Window.partitionBy(*keys, "_slice").orderBy(*order)
    d = (d.withColumn("_rn", F.row_number().over(w))
         .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    for c in carry:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))
    inner = d.where(F.col("_rn") > 1).select(
        *source_cols, F.lit(True).alias("has_prev"), *[F.col(f"_lag_{c}").alias(f"prev_{c}") for c in carry])
    edges = d.where((F.col("_rn") == 1) | F.col("_is_last"))
    wb = Window.partitionBy(*keys).orderBy("_slice", "_rn")
    edges = edges.withColumn("_edge_prev", F.lag(F.struct(F.lit(1).alias("_m"), *carry)).over(wb))
    firsts = edges.where(F.col("_rn") == 1).select(
        *source_cols, F.col("_edge_prev").isNotNull().alias("has_prev"),
        *[F.col(f"_edge_prev.{c}").alias(f"prev_{c}") for c in carry])
    return inner.unionByName(firsts)


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], split: Column,
              sums: dict[str, Column] | None = None, total: bool = False) -> DataFrame:
    """Each row with its 1-based ``pos`` in the key and optional running sums."""
    return keyed_scan(df, keys, order, split, sums=sums, total=total)


def running_max_before(df: DataFrame, order: Sequence[Column | str], value: Column, split: Column,
                       keys: Sequence[str] = (), name: str = "max") -> DataFrame:
    """Each row with ``before_<name>``: the maximum of ``value`` over all earlier rows."""
    return keyed_scan(df, keys, order, split, max_before={name: value})
