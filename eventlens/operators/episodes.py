"""Trailing sums and amount-triggered episodes per key, in ``(ts, seq)`` order."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import apply_buckets


def trailing_sum(df: DataFrame, keys: Sequence[str], ts: str, seq: str, value: str, span: int,
                 slice_width: int) -> DataFrame:
    """For every row, the sum and count of its key's rows in ``(ts - span, ts]`` up to itself.

    Rows with an equal ``ts`` but a larger ``seq`` come later and are left
    out.  Work is split by time slices of ``slice_width`` (at least ``span``):
    a row is scanned in its own slice and, when it lies within ``span`` of the
    next slice, copied there as context.  Each ``(key, slice)`` is then an
    independent range-frame window, so a busy key spreads over many tasks and
    only a ``span / slice_width`` share of rows is copied.
    """
    if slice_width < span:
        raise ValueError("slice_width must be at least span")
    keys = list(keys)
    base = df.withColumn("_b", F.floor(F.col(ts) / F.lit(slice_width)))
    own = base.withColumn("_own", F.lit(True)).withColumn("_slice", F.col("_b"))
    ctx = (base.where(F.col(ts) > (F.col("_b") + 1) * slice_width - span)
           .withColumn("_own", F.lit(False)).withColumn("_slice", F.col("_b") + 1))
    rows = own.unionByName(ctx)
    frame = (Window.partitionBy(*keys, "_slice").orderBy(F.col(ts))
             .rangeBetween(-(span - 1), -1))
    peers = (Window.partitionBy(*keys, "_slice", ts).orderBy(seq)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Earlier times and the peers so far are added; subtracting a huge later peer would lose small values.
    out = (rows.withColumn("_sum", F.coalesce(F.sum(value).over(frame), F.lit(0.0)))
           .withColumn("_cnt", F.count("*").over(frame))
           .withColumn("_peer_sum", F.sum(value).over(peers))
           .withColumn("_peer_cnt", F.count("*").over(peers)))
    return (out.where("_own")
            .withColumn("trailing_sum", F.col("_sum") + F.col("_peer_sum"))
            .withColumn("trailing_rows", F.col("_cnt") + F.col("_peer_cnt"))
            .drop("_b", "_own", "_slice", "_sum", "_cnt", "_peer_sum", "_peer_cnt"))


EPISODE_SCHEMA = "key string, opened_line_id bigint, opened_ts bigint, rows bigint, total double"

_NONE = np.iinfo("int64").min
_SUMMARY_SCHEMA = "key string, _block bigint, skip_upto bigint, exit_ts bigint, exit_line_id bigint"
_ENTRY_SCHEMA = "key string, _block bigint, enter_end bigint, enter_line_id bigint"
_PART_SCHEMA = "key string, opened_line_id bigint, opened_ts bigint, rows bigint, total double"


def _groups(pdf: pd.DataFrame, keys: list[str], order: list[str]):
    """Sort a bucket once and yield ``(first row, start, stop)`` for each group of ``keys``."""
    pdf = pdf.sort_values(keys + order, kind="mergesort").reset_index(drop=True)
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    if n:
        change[0] = True
        for k in keys:
            col = pdf[k].to_numpy()
            change[1:] |= col[1:] != col[:-1]
    starts = np.flatnonzero(change)
    stops = np.append(starts[1:], n)
    return pdf, zip(starts.tolist(), stops.tolist())


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame.from_records(rows, columns=columns) if rows else pd.DataFrame()


def _block_summaries(horizon: int, threshold: float, width: int):
    """Per (key, block): exit state (last opener crossing the edge) for every possible entering state."""
    columns = ["key", "_block", "skip_upto", "exit_ts", "exit_line_id"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, groups = _groups(pdf, ["key", "_block"], ["ts", "line_id"])
        keys, blocks = pdf["key"].to_numpy(), pdf["_block"].to_numpy(dtype="int64")
        ts_all, amount_all = pdf["ts"].to_numpy(dtype="int64"), pdf["amount"].to_numpy(dtype="float64")
        ids_all = pdf["line_id"].to_numpy(dtype="int64")
        out = []
        for a, b in groups:
            key, block = keys[a], int(blocks[a])
            cand = np.flatnonzero(amount_all[a:b] < threshold)
            ct, cid = ts_all[a:b][cand], ids_all[a:b][cand]
            m = len(ct)
            nxt = np.searchsorted(ct, ct + horizon, side="right")
            hop = np.where(nxt < m, nxt, np.arange(m))
            for _ in range(int(np.ceil(np.log2(m + 1))) + 1):
                hop = hop[hop]            # pointer jumping: last opener of each start's chain
            block_end = (block + 1) * width
            skips = [_NONE] + sorted(set(ct[ct < block * width + horizon].tolist()))
            for skip in skips:
                first = 0 if skip == _NONE else int(np.searchsorted(ct, skip, side="right"))
                if first >= m:
                    out.append((key, block, skip, None, None))
                    continue
                last = int(hop[first])
                if ct[last] + horizon >= block_end:
                    out.append((key, block, skip, int(ct[last]), int(cid[last])))
                else:
                    out.append((key, block, skip, None, None))
        return _frame(out, columns)
    return run


def _compose(horizon: int, width: int):
    """Per key: fold the block summaries in order, fixing each block's entering state."""
    columns = ["key", "_block", "enter_end", "enter_line_id"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, groups = _groups(pdf, ["key"], ["_block", "skip_upto"])
        keys, blocks = pdf["key"].to_numpy(), pdf["_block"].to_numpy(dtype="int64")
        skips = pdf["skip_upto"].to_numpy(dtype="int64")
        exit_ts, exit_id = pdf["exit_ts"].to_numpy(dtype="float64"), pdf["exit_line_id"].to_numpy(dtype="float64")
        exit_ts_i = pdf["exit_ts"].astype("Int64").to_numpy(dtype="int64", na_value=0)
        exit_id_i = pdf["exit_line_id"].astype("Int64").to_numpy(dtype="int64", na_value=0)
        out = []
        for a, b in groups:
            end = opener = None
            i = a
            while i < b:
                block = int(blocks[i])
                j = i
                while j < b and blocks[j] == block:
                    j += 1
                if end is not None and end < block * width:
                    end = opener = None
                out.append((keys[a], block, end, opener))
                probe = _NONE if end is None else end
                row = i + int(np.searchsorted(skips[i:j], probe, side="right")) - 1
                if np.isnan(exit_ts[row]):
                    end = opener = None
                else:
                    end, opener = int(exit_ts_i[row]) + horizon, int(exit_id_i[row])
                i = j
        return _frame(out, columns)
    return run


def _block_walks(horizon: int, threshold: float):
    """Per (key, block) from its entering state: the carried part and the block's own episodes."""
    columns = ["key", "opened_line_id", "opened_ts", "rows", "total"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, groups = _groups(pdf, ["key", "_block"], ["ts", "line_id"])
        keys = pdf["key"].to_numpy()
        ts_all, amount_all = pdf["ts"].to_numpy(dtype="int64"), pdf["amount"].to_numpy(dtype="float64")
        ids_all = pdf["line_id"].to_numpy(dtype="int64")
        enter_end, enter_id = pdf["enter_end"].to_numpy(dtype="float64"), pdf["enter_line_id"].to_numpy(dtype="float64")
        enter_end_i = pdf["enter_end"].astype("Int64").to_numpy(dtype="int64", na_value=0)
        enter_id_i = pdf["enter_line_id"].astype("Int64").to_numpy(dtype="int64", na_value=0)
        out = []
        for a, b in groups:
            ts, amount, ids = ts_all[a:b], amount_all[a:b], ids_all[a:b]
            i = 0
            if not np.isnan(enter_end[a]):
                i = int(np.searchsorted(ts, enter_end_i[a], side="right"))
                if i > 0:
                    out.append((keys[a], int(enter_id_i[a]), None, i, float(amount[:i].sum())))
            openers = np.flatnonzero(amount < threshold)
            while True:
                j = int(np.searchsorted(openers, i))
                if j >= len(openers):
                    break
                o = int(openers[j])
                end = int(np.searchsorted(ts, ts[o] + horizon, side="right"))
                out.append((keys[a], int(ids[o]), int(ts[o]), end - o, float(amount[o:end].sum())))
                i = end
        return _frame(out, columns)
    return run


def triggered_sums(df: DataFrame, horizon: int, threshold: float, block_width: int) -> DataFrame:
    """Episodes per ``key``: an amount under ``threshold`` opens one at ``t0`` when none is open.

    The episode takes every following row with ``ts <= t0 + horizon`` and is
    closed by the first row beyond, which may open the next; episodes never
    overlap.  The walk is sequential, but it splits exactly by time blocks of
    ``block_width`` (at least ``horizon``): an episode crosses at most one
    block edge, and the only state a block inherits is when the episode
    carried into it ends.

    1. Per ``(key, block)`` a summary maps each possible entering state to the
       block's exit state (its last opener, if that episode crosses the edge);
       the last opener of every start is found by pointer jumping in numpy.
    2. Per key, the summaries (a few rows per block) are folded in block order
       to fix every block's entering state.
    3. Per ``(key, block)`` the block is walked from its true entering state;
       episode parts from the two sides of an edge are summed per opener.

    Groups are bounded by a block of one key, however busy the key is.  Input
    columns: ``key``, ``ts``, ``line_id``, ``amount``.
    """
    if block_width < horizon:
        raise ValueError("block_width must be at least horizon")
    rows = df.withColumn("_block", F.floor(F.col("ts") / F.lit(block_width)).cast("long"))
    keys = ["key", "_block"]
    summary = apply_buckets(rows, keys, _block_summaries(horizon, threshold, block_width), _SUMMARY_SCHEMA)
    entering = apply_buckets(summary, ["key"], _compose(horizon, block_width), _ENTRY_SCHEMA)
    walked = apply_buckets(rows.join(entering, keys, "left"), keys, _block_walks(horizon, threshold),
                           _PART_SCHEMA)
    return (walked.groupBy("key", "opened_line_id")
            .agg(F.max("opened_ts").alias("opened_ts"), F.sum("rows").alias("rows"), F.sum("total").alias("total"))
            .select("key", "opened_line_id", "opened_ts", "rows", "total"))
