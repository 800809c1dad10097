"""Continuous jobs over timed score rows: revised hourly sums, count windows and sessions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import time_of_ms
from eventlens.operators.lateness import lateness_class
from eventlens.operators.sequence import keyed_scan, positions, sequence_slice
from eventlens.operators.windows import window_bounds
from eventlens.streaming.carried import END, CarriedStream, Step, raised

WINDOW = ["class_name", "window_start", "window_end"]
EMISSIONS = "class_name string, window_start timestamp, window_end timestamp, emission int, rows long, total long, revision boolean"
DROPPED = "row_id long, class_name string, ts_ms long, score long, window_start timestamp, window_end timestamp"
WINDOW_STATE = ("class_name string, window_start timestamp, window_end timestamp, on_rows long, on_total long, "
                "late_rows long, late_total long, emitted boolean")


def allowed_lateness_job(root: str, grace_ms: int = 3_600_000, size: str = "1 hour") -> CarriedStream:
    """Sums per class and window: one when the window closes, then a revision for each row that comes within the grace period.

    The watermark at a row is the largest time of all earlier rows less a
    millisecond.  Outputs: ``emissions``, and ``dropped`` with the rows that came after the grace period.
    """

    def step(batch: DataFrame, state: DataFrame, marks: dict[str, int], ended: bool) -> Step:
        rows = batch.select("row_id", "class_name", "ts_ms", "score").where(time_of_ms(F.col("ts_ms")).isNotNull())
        seen = keyed_scan(rows, [], ["row_id"], sequence_slice(F.col("row_id")), max_before={"ts": F.col("ts_ms")})
        wm = F.greatest("before_ts", F.lit(marks.get("ts")).cast("long")) - 1
        hourly = window_bounds(seen.withColumn("wm", wm), time_of_ms(F.col("ts_ms")), size)
        judged = hourly.withColumn("lateness", lateness_class(F.col("wm"), F.unix_millis("window_end"), grace_ms)).persist()
        marks = raised(marks, judged.agg(F.max("ts_ms").alias("ts")).first().asDict())
        now = END if ended else marks.get("ts", -END) - 1
        scored = judged.where("score is not null")

        def sums(kind: str, name: str) -> DataFrame:
            found = scored.where(F.col("lateness") == kind).groupBy(*WINDOW)
            return found.agg(F.count("*").alias(f"{name}_rows"), F.sum("score").alias(f"{name}_total"))

        held = state.withColumnsRenamed({"late_rows": "before_rows", "late_total": "before_total"})
        parts = held.unionByName(sums("on_time", "on"), True).unionByName(sums("late_accepted", "late"), True)
        numbers = [f"{kind}_{what}" for kind in ("on", "before", "late") for what in ("rows", "total")]
        windows = (parts.groupBy(*WINDOW).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in numbers),
                                              F.coalesce(F.bool_or("emitted"), F.lit(False)).alias("emitted"))
                   .withColumn("due", ~F.col("emitted") & (F.col("on_rows") > 0) & (F.unix_millis("window_end") - 1 <= F.lit(now)))
                   .persist())
        first = windows.where("due").select(*WINDOW, F.lit(0).alias("emission"), F.col("on_rows").alias("rows"),
                                            F.col("on_total").alias("total"), F.lit(False).alias("revision"))
        order = Window.partitionBy(*WINDOW).orderBy("row_id")
        late = (scored.where("lateness = 'late_accepted'").withColumn("k", F.row_number().over(order))
                .withColumn("upto", F.sum("score").over(order.rowsBetween(Window.unboundedPreceding, 0))))
        number = F.col("before_rows") + F.col("k")
        revised = late.join(windows, WINDOW).select(
            *WINDOW, (number - F.when(F.col("on_rows") > 0, 0).otherwise(1)).cast("int").alias("emission"),
            (F.col("on_rows") + number).alias("rows"), (F.col("on_total") + F.col("before_total") + F.col("upto")).alias("total"),
            F.lit(True).alias("revision"))
        kept = windows.where(F.unix_millis("window_end") - 1 + grace_ms > F.lit(now)).select(
            *WINDOW, "on_rows", "on_total", (F.col("before_rows") + F.col("late_rows")).alias("late_rows"),
            (F.col("before_total") + F.col("late_total")).alias("late_total"), (F.col("emitted") | F.col("due")).alias("emitted"))
        dropped = scored.where("lateness = 'dropped'").select("row_id", "class_name", "ts_ms", "score", "window_start", "window_end")
        return Step({"emissions": first.unionByName(revised), "dropped": dropped}, kept, marks, [judged, windows])

    return CarriedStream(root, step, WINDOW_STATE, {"emissions": EMISSIONS, "dropped": DROPPED})


COUNTED = "class_name string, group_index int, first_row_id long, last_row_id long, total long"


def count_window_job(root: str, n: int = 3) -> CarriedStream:
    """Score totals per class over every ``n`` arrivals; a group may span batches.

    The state has one row per class with the number of finished groups, and the fewer than ``n`` rows of the open one.
    Output: ``sums``.
    """

    def step(batch: DataFrame, state: DataFrame, marks: dict[str, int], ended: bool) -> Step:
        fresh = batch.where("score is not null").select("class_name", "row_id", "score")
        pool = state.where("row_id is not null").select(*fresh.columns).unionByName(fresh)
        done = state.where("row_id is null").select("class_name", "groups")
        placed = (positions(pool, ["class_name"], ["row_id"], sequence_slice(F.col("row_id")), total=True)
                  .join(done, "class_name", "left").withColumn("groups", F.coalesce("groups", F.lit(0).cast("long")))
                  .withColumn("place", F.expr(f"(pos - 1) div {n}")).withColumn("full", F.expr(f"key_rows div {n}")).persist())
        sums = (placed.where("place < full").groupBy("class_name", (F.col("groups") + F.col("place")).cast("int").alias("group_index"))
                .agg(F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id"), F.sum("score").alias("total")))
        left = placed.where("place = full").select("class_name", F.lit(None).cast("long").alias("groups"), "row_id", "score")
        counts = (done.unionByName(placed.select("class_name", (F.col("groups") + F.col("full")).alias("groups")))
                  .groupBy("class_name").agg(F.max("groups").alias("groups")))
        nothing = F.lit(None).cast("long")
        return Step({"sums": sums}, left.unionByName(counts.select("class_name", "groups", nothing.alias("row_id"), nothing.alias("score"))),
                    marks, [placed])

    return CarriedStream(root, step, "class_name string, groups long, row_id long, score long", {"sums": COUNTED})


SESSIONS = "first_row_id long, class_name string, session_start timestamp, session_end timestamp, rows long, total long"
OPEN = "class_name string, row_id long, start_ms long, end_ms long, rows long, total long"


def _follow(gap_ms: int, now: int):
    """Follow the rows of one class through its open sessions; returns sessions and late rows with what became of them."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row_id")
        known = rows["wm"].isna() & rows["held"]
        live = [tuple(r) for r in rows.loc[known, ["row_id", "start_ms", "end_ms", "rows", "total"]].itertuples(index=False)]
        found = []
        for row_id, start, end, n, score, wm in rows.loc[~known, ["row_id", "start_ms", "end_ms", "rows", "total", "wm"]].itertuples(index=False):
            if wm == wm:  # null before the first row
                found += [("closed", *s) for s in live if s[2] - 1 <= wm]
                live = [s for s in live if s[2] - 1 > wm]
            met = [s for s in live if s[1] <= end and s[2] >= start]
            if not met and end - 1 <= wm:
                found.append(("late", row_id, start, end, n, score))
                continue
            live = [s for s in live if s not in met]
            ids, starts, ends, counts, scores = zip((row_id, start, end, n, score), *met)
            live.append((min(ids), min(starts), max(ends), sum(counts), sum(scores)))
        found += [("closed" if s[2] - 1 <= now else "open", *s) for s in live]
        out = pd.DataFrame(found, columns=["fate", "row_id", "start_ms", "end_ms", "rows", "total"])
        out.insert(0, "class_name", rows["class_name"].iloc[0])
        return out

    return run


def score_sessions_job(root: str, gap_ms: int = 120_000) -> CarriedStream:
    """Score totals per class over sessions of event time that close for good once the watermark passes their gap.

    The watermark at a row is the largest time of all earlier rows less the gap
    and a millisecond.  A row joins the open sessions of its class that it touches, never closed ones, so the order
    of arrival matters and a task follows the rows that one class has in a micro-batch.  The trigger bounds those.
    Outputs: ``sessions``, and ``late`` with rows whose own session would be over already.
    """

    def step(batch: DataFrame, state: DataFrame, marks: dict[str, int], ended: bool) -> Step:
        rows = batch.select("row_id", "class_name", "ts_ms", "score").where(time_of_ms(F.col("ts_ms")).isNotNull())
        seen = keyed_scan(rows, [], ["row_id"], sequence_slice(F.col("row_id")), max_before={"ts": F.col("ts_ms")}).persist()
        wm = F.greatest("before_ts", F.lit(marks.get("ts")).cast("long")) - gap_ms - 1
        marks = raised(marks, seen.agg(F.max("ts_ms").alias("ts")).first().asDict())
        now = END if ended else marks.get("ts", -END) - gap_ms - 1
        fresh = seen.where("score is not null").select(
            "class_name", "row_id", F.col("ts_ms").alias("start_ms"), (F.col("ts_ms") + gap_ms).alias("end_ms"),
            F.lit(1).cast("long").alias("rows"), F.col("score").alias("total"), wm.alias("wm"), F.lit(False).alias("held"))
        both = fresh.unionByName(state.withColumns({"wm": F.lit(None).cast("long"), "held": F.lit(True)}))
        done = both.groupBy("class_name").applyInPandas(_follow(gap_ms, now), f"fate string, {OPEN}").persist()
        sessions = done.where("fate = 'closed'").select(
            F.col("row_id").alias("first_row_id"), "class_name", F.timestamp_millis("start_ms").alias("session_start"),
            F.timestamp_millis("end_ms").alias("session_end"), "rows", "total")
        late = done.where("fate = 'late'").select("row_id", "class_name", F.col("start_ms").alias("ts_ms"), F.col("total").alias("score"))
        return Step({"sessions": sessions, "late": late}, done.where("fate = 'open'").select(*state.columns), marks, [seen, done])

    return CarriedStream(root, step, OPEN, {"sessions": SESSIONS, "late": "row_id long, class_name string, ts_ms long, score long"})
