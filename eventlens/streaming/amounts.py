"""Triggered amount episodes over a stream of amount lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.lines import parse_amounts
from eventlens.functions.text import time_of_ms
from eventlens.operators.episodes import triggered_sums
from eventlens.operators.sequence import keyed_scan, sequence_slice
from eventlens.streaming.carried import END, CarriedStream, Step, raised

LINES = "key string, ts long, line_id long, amount double"
EPISODES = "key string, opened_line_id long, opened_ts long, rows long, total double"


def triggered_sums_job(root: str, horizon_ms: int = 120_000, threshold: float = 100.0, delay_ms: int = 7_200_000) -> CarriedStream:
    """Episode sums per key: an amount under ``threshold`` opens one, which takes every amount of the next ``horizon_ms``.

    Lines are held until the watermark, ``delay_ms`` behind the largest time so
    far, has passed them, since an earlier line could still open another episode.
    An episode is written once the watermark has passed its end.  Outputs: ``episodes``, and ``late`` with
    the lines that the watermark had passed on arrival, which count in no episode.
    """

    def step(batch: DataFrame, state: DataFrame, marks: dict[str, int], ended: bool) -> Step:
        lines = parse_amounts(batch).where(F.col("valid") & time_of_ms(F.col("ts")).isNotNull()).select(*state.columns)
        seen = keyed_scan(lines, [], ["line_id"], sequence_slice(F.col("line_id")), max_before={"ts": F.col("ts")})
        wm = F.greatest("before_ts", F.lit(marks.get("ts")).cast("long")) - delay_ms - 1
        judged = seen.withColumn("is_late", F.coalesce(F.col("ts") <= wm, F.lit(False))).persist()
        marks = raised(marks, judged.agg(F.max("ts").alias("ts")).first().asDict())
        settled = END if ended else marks.get("ts", -END) - delay_ms - 1
        pool = state.unionByName(judged.where("not is_late").select(*state.columns)).persist()
        due = pool.where(F.col("ts") <= F.lit(settled))
        episodes = triggered_sums(due, horizon_ms, threshold, 24 * 3_600_000).persist()
        over = F.col("opened_ts") <= F.lit(settled - horizon_ms)
        # A key has one unfinished episode at most; its lines wait with those that the watermark hasn't passed.
        unfinished = episodes.where(~over).select("key", "opened_ts", "opened_line_id")
        waiting = (due.join(unfinished, "key").where("ts > opened_ts or ts = opened_ts and line_id >= opened_line_id")
                   .select(*state.columns))
        return Step({"episodes": episodes if ended else episodes.where(over), "late": judged.where("is_late").select(*state.columns)},
                    pool.where(F.col("ts") > F.lit(settled)).unionByName(waiting), marks, [judged, pool, episodes])

    return CarriedStream(root, step, LINES, {"episodes": EPISODES, "late": LINES})
