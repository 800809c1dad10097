"""Jobs over timed score rows (``score_rows``).

Columns: ``row_id`` (arrival order), ``class_name`` (the key), ``ts_ms``
(event time, epoch ms), ``gap_ms`` (per-row session gap), ``student`` and
``score``.  Most jobs use the rows with a score; the lateness jobs judge the
watermark from every row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import time_of_ms
from eventlens.operators.lateness import (allowed_lateness_emissions, is_late, lateness_class,
                                          with_watermark_at_arrival)
from eventlens.operators.sequence import SEQUENCE_SLICE_ROWS, sequence_slice
from eventlens.operators.sessions import assign_sessions, session_totals
from eventlens.operators.windows import (count_windows, early_results, every_nth_running, int_div,
                                         keep_last_n, keep_recent, keep_where, keep_within_delta,
                                         ordered_concat, sliding_counts, window_apply, window_bounds)
from eventlens.sources.tables import read_table

HOUR = "1 hour"
# Separator written before each name by the concatenating aggregate: nine dashes and a newline.
NAME_SEPARATOR = "---------\n"


def all_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_rows").select(
        "row_id", "class_name", "ts_ms", "gap_ms", "student", "score")


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows that carry a score."""
    return all_score_rows(spark, folder).where(F.col("score").isNotNull())


def _split(slice_rows: int):
    return sequence_slice(F.col("row_id"), slice_rows)


def _hourly(df: DataFrame) -> DataFrame:
    return window_bounds(df, time_of_ms(F.col("ts_ms")), HOUR)


# ---------------------------------------------------------------- count windows

def count_window_sums(spark: SparkSession, folder: str, n: int = 3,
                      slice_rows: int = SEQUENCE_SLICE_ROWS) -> DataFrame:
    """Score totals per class over tumbling count windows of ``n`` arrivals."""
    return count_windows(score_rows(spark, folder), ["class_name"], ["row_id"], _split(slice_rows), n,
                         [F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id"),
                          F.sum("score").alias("total")])


def class_avg_count_window(spark: SparkSession, folder: str, n: int = 4,
                           slice_rows: int = SEQUENCE_SLICE_ROWS) -> DataFrame:
    """True mean score per class over tumbling count windows of ``n`` arrivals."""
    return count_windows(score_rows(spark, folder), ["class_name"], ["row_id"], _split(slice_rows), n,
                         [F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id"),
                          F.avg("score").alias("avg_score")])


def class_avg_truncated(spark: SparkSession, folder: str, n: int = 3,
                        slice_rows: int = SEQUENCE_SLICE_ROWS) -> DataFrame:
    """Mean score per count window of ``n`` arrivals, integer-divided (toward zero) then as double."""
    out = count_windows(score_rows(spark, folder), ["class_name"], ["row_id"], _split(slice_rows), n,
                        [F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id"),
                         F.sum("score").alias("_sum")])
    return out.withColumn("avg_truncated", int_div("_sum", n).cast("double")).drop("_sum")


def class_sum_keep_first(spark: SparkSession, folder: str, n: int = 6,
                         slice_rows: int = SEQUENCE_SLICE_ROWS) -> DataFrame:
    """Score total per count window of ``n`` arrivals, keeping the first row's student."""
    out = count_windows(score_rows(spark, folder), ["class_name"], ["row_id"], _split(slice_rows), n,
                        [F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id"),
                         F.min_by("student", "pos").alias("student"), F.sum("score").alias("total")])
    return out


def cumulative_every_n(spark: SparkSession, folder: str, n: int = 3,
                       slice_rows: int = SEQUENCE_SLICE_ROWS) -> DataFrame:
    """Each class's running score total after every ``n``-th arrival, never reset."""
    p = every_nth_running(score_rows(spark, folder), ["class_name"], ["row_id"], _split(slice_rows), n,
                          F.col("score"))
    return p.select("class_name", F.col("pos").alias("row_count"), F.col("row_id").alias("last_row_id"),
                    F.col("run_total").alias("running_total"))


def sliding_count_window(spark: SparkSession, folder: str, size: int = 4, slide: int = 2,
                         slice_rows: int = SEQUENCE_SLICE_ROWS) -> DataFrame:
    """Every ``slide``-th arrival of a class, the score total of its last ``size`` arrivals."""
    out = sliding_counts(score_rows(spark, folder), ["class_name"], ["row_id"], _split(slice_rows),
                         size, slide, F.col("score"), "row_id")
    return out.select("class_name", "row_count", "last_row_id", "rows", "total")


def early_window_results(spark: SparkSession, folder: str, every: int = 5,
                         slice_rows: int = SEQUENCE_SLICE_ROWS) -> DataFrame:
    """Per class and hour, running totals every ``every``-th arrival and a final total."""
    rows = _hourly(score_rows(spark, folder))
    out = early_results(rows, ["class_name", "window_start", "window_end"], ["row_id"], _split(slice_rows),
                        every, F.col("score"))
    return out


# ---------------------------------------------------------------- trimmed windows

_WINDOW_KEYS = ["class_name", "window_start", "window_end"]


def _kept_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_WINDOW_KEYS).agg(F.count("*").alias("kept"), F.sum("score").alias("total"))


def keep_last_n_window(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Per class and hour, aggregate only the last ``n`` arrivals of the window."""
    return _kept_totals(keep_last_n(_hourly(score_rows(spark, folder)), _WINDOW_KEYS, "row_id", n))


def keep_recent_window(spark: SparkSession, folder: str, span_ms: int = 5 * 60_000) -> DataFrame:
    """Per class and hour, aggregate rows within ``span_ms`` of the window's latest event time."""
    return _kept_totals(keep_recent(_hourly(score_rows(spark, folder)), _WINDOW_KEYS, "ts_ms", span_ms))


def keep_within_delta_window(spark: SparkSession, folder: str, threshold: int = 50) -> DataFrame:
    """Per class and hour, drop rows scoring ``threshold`` or more below the last arrival's score."""
    return _kept_totals(keep_within_delta(_hourly(score_rows(spark, folder)), _WINDOW_KEYS, "row_id",
                                          "score", threshold))


def keep_where_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per class and hour, keep rows scoring at least the window's mean, then aggregate them.

    The predicate is an ordinary column expression over the row and the
    window statistics, so any user rule of that shape plugs in the same way.
    """
    kept = keep_where(_hourly(score_rows(spark, folder)), _WINDOW_KEYS, "score",
                      lambda: F.col("score") >= F.col("w_avg"))
    return _kept_totals(kept)


def class_student_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Student names per class and hour, each prefixed by a dashed separator line."""
    rows = _hourly(all_score_rows(spark, folder).where(F.col("student").isNotNull()))
    return rows.groupBy(*_WINDOW_KEYS).agg(
        ordered_concat(F.col("student"), F.col("row_id"), NAME_SEPARATOR).alias("names"),
        F.count("*").alias("name_count"))


WINDOW_SUMMARY_SCHEMA = ("class_name string, window_start bigint, window_end bigint, rows bigint, "
                         "median_score double, top_student string, top_score bigint")


def window_summary(pdf: pd.DataFrame) -> pd.DataFrame:
    """User function for :func:`window_rows_apply`: median and best student of one window.

    The best student has the highest score, earliest arrival first on ties.
    """
    score = pdf["score"].to_numpy(dtype="int64")
    best = int(np.lexsort((pdf["row_id"].to_numpy(), -score))[0])
    return pd.DataFrame({
        "class_name": pdf["class_name"].iloc[:1].to_numpy(), "window_start": pdf["window_start"].iloc[:1].to_numpy(),
        "window_end": pdf["window_end"].iloc[:1].to_numpy(), "rows": np.asarray([len(score)], dtype="int64"),
        "median_score": np.asarray([np.median(score)], dtype="float64"),
        "top_student": pdf["student"].iloc[best:best + 1].to_numpy(),
        "top_score": np.asarray([score[best]], dtype="int64"),
    })


def window_rows_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Per class and hourly window, hand all score rows to a user function and return its rows."""
    rows = _hourly(score_rows(spark, folder)).select(
        "class_name", F.unix_millis("window_start").alias("window_start"),
        F.unix_millis("window_end").alias("window_end"), "row_id", "student", "score")
    out = window_apply(rows, _WINDOW_KEYS, window_summary, WINDOW_SUMMARY_SCHEMA)
    return (out.withColumn("window_start", F.timestamp_millis("window_start"))
            .withColumn("window_end", F.timestamp_millis("window_end")))


# ---------------------------------------------------------------- sessions

HOUR_MS = 3_600_000


def _session_columns(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, F.timestamp_millis("session_start").alias("session_start"),
                     F.timestamp_millis("session_end").alias("session_end"), "rows", "total")


def score_session_windows(spark: SparkSession, folder: str, gap_ms: int = 120_000) -> DataFrame:
    """Score totals per class over event-time sessions with a two-minute gap."""
    s = session_totals(score_rows(spark, folder), ["class_name"], F.col("ts_ms"), F.lit(gap_ms),
                       split_width=30 * gap_ms, measures={"total": F.col("score")})
    return _session_columns(s, ["class_name"])


def score_dynamic_gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per class where each row carries its own gap in milliseconds."""
    rows = score_rows(spark, folder).where(F.col("gap_ms").isNotNull())
    s = session_totals(rows, ["class_name"], F.col("ts_ms"), F.col("gap_ms").cast("long"),
                       split_width=HOUR_MS, measures={"total": F.col("score")})
    return _session_columns(s, ["class_name"])


def global_score_sessions(spark: SparkSession, folder: str, gap_ms: int = 120_000) -> DataFrame:
    """Sessions over all score rows together (no key), with a two-minute gap."""
    rows = assign_sessions(score_rows(spark, folder), [], F.col("ts_ms"), F.lit(gap_ms), split_width=30 * gap_ms)
    return (rows.groupBy("session_start", "session_end")
            .agg(F.count("*").alias("rows"), F.sum("score").alias("total"),
                 F.count_distinct("class_name").alias("classes"))
            .select(F.timestamp_millis("session_start").alias("session_start"),
                    F.timestamp_millis("session_end").alias("session_end"), "rows", "total", "classes"))


# ---------------------------------------------------------------- deadlines and lateness

def first_event_deadline(spark: SparkSession, folder: str, after_ms: int = 5) -> DataFrame:
    """Per class, a signal ``after_ms`` after the event time of its first arrival."""
    first = (all_score_rows(spark, folder).groupBy("class_name")
             .agg(F.min_by(F.struct("row_id", "ts_ms"), "row_id").alias("f")))
    return first.select("class_name", F.col("f.row_id").alias("first_row_id"),
                        F.col("f.ts_ms").alias("first_ts_ms"),
                        (F.col("f.ts_ms") + F.lit(after_ms)).alias("deadline_ms"))


def _with_wm(spark: SparkSession, folder: str, slice_rows: int) -> DataFrame:
    return with_watermark_at_arrival(all_score_rows(spark, folder), "ts_ms", ["row_id"], _split(slice_rows))


def lateness_audit(spark: SparkSession, folder: str, slice_rows: int = SEQUENCE_SLICE_ROWS) -> DataFrame:
    """Every score row with the watermark in force at its arrival, across all classes."""
    rows = _with_wm(spark, folder, slice_rows)
    return rows.select("row_id", "class_name", "ts_ms", "wm",
                       F.when(F.col("wm").isNotNull(), F.col("ts_ms") <= F.col("wm")).alias("behind"))


def late_rows(spark: SparkSession, folder: str, slice_rows: int = SEQUENCE_SLICE_ROWS) -> DataFrame:
    """Score rows with their hourly window and ``status`` ``late`` or ``on_time``."""
    rows = _hourly(_with_wm(spark, folder, slice_rows).where(F.col("score").isNotNull()))
    end_ms = F.unix_millis("window_end")
    return rows.withColumn("status", F.when(is_late(F.col("wm"), end_ms), "late").otherwise("on_time"))


def late_row_split(spark: SparkSession, folder: str, slice_rows: int = SEQUENCE_SLICE_ROWS) -> DataFrame:
    """Score rows split into on-time and late (window already closed), with on-time window sums."""
    rows = late_rows(spark, folder, slice_rows)
    sums = (rows.where(F.col("status") == "on_time").groupBy("class_name", "window_start")
            .agg(F.sum("score").alias("window_total")))
    out = rows.join(sums, ["class_name", "window_start"], "left")
    return out.select("row_id", "class_name", "window_start", "status",
                      F.when(F.col("status") == "on_time", F.col("window_total")).alias("window_total"))


def allowed_lateness_windows(spark: SparkSession, folder: str, grace_ms: int = 3_600_000,
                             slice_rows: int = SEQUENCE_SLICE_ROWS) -> DataFrame:
    """Hourly class sums with allowed lateness: an on-time result, then one revision per accepted late row."""
    rows = _hourly(_with_wm(spark, folder, slice_rows).where(F.col("score").isNotNull()))
    rows = rows.withColumn("lateness", lateness_class(F.col("wm"), F.unix_millis("window_end"), grace_ms))
    kept = rows.where(F.col("lateness") != "dropped")
    return allowed_lateness_emissions(kept, _WINDOW_KEYS, "row_id", "score").select(
        "class_name", "window_start", "window_end", "emission", "rows", "total", "revision")
