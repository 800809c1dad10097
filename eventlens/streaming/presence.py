"""Live sessions of users by the arrival of their messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.sessions import session_totals
from eventlens.streaming.carried import END, CarriedStream, Step, raised

SESSIONS = "msg_key string, session_start timestamp, session_end timestamp, messages long"


def with_clock(messages: DataFrame, spark: SparkSession) -> DataFrame:
    """The stream with a tick per second between its messages: a row without a key that has arrived now.

    Ticks let sessions end while nobody sends anything.  Use them on a live bus, whose arrival times follow the clock.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return messages.select("msg_key", "arrived_at").unionByName(
        ticks.select(F.lit(None).cast("string").alias("msg_key"), F.col("timestamp").alias("arrived_at")))


def arrival_sessions_job(root: str, gap_s: int = 10) -> CarriedStream:
    """Sessions per message key, written once they have been quiet for ``gap_s`` seconds.

    Time is the arrival time of the messages, whoever sent them, so a session ends when
    any message or tick (:func:`with_clock`) arrives after its gap; its user need not send again.  Messages must come in
    arrival order from batch to batch.  Output: ``sessions``.
    """
    gap_us = gap_s * 1_000_000

    def step(batch: DataFrame, state: DataFrame, marks: dict[str, int], ended: bool) -> Step:
        marks = raised(marks, batch.agg(F.max(F.unix_micros("arrived_at")).alias("arrived")).first().asDict())
        now = END if ended else marks.get("arrived", -END)
        at = F.unix_micros("arrived_at")
        fresh = batch.where("msg_key is not null").select("msg_key", at.alias("start_us"), (at + gap_us).alias("end_us"),
                                                          F.lit(1).cast("long").alias("messages"))
        merged = session_totals(state.unionByName(fresh), ["msg_key"], F.col("start_us"), F.col("end_us") - F.col("start_us"),
                                split_width=60 * gap_us, measures={"messages": F.col("messages")}).persist()
        closed = F.col("session_end") < F.lit(now)
        sessions = merged.where(closed).select("msg_key", F.timestamp_micros("session_start").alias("session_start"),
                                               F.timestamp_micros("session_end").alias("session_end"), "messages")
        still = merged.where(~closed).select("msg_key", F.col("session_start").alias("start_us"), F.col("session_end").alias("end_us"),
                                             "messages")
        return Step({"sessions": sessions}, still, marks, [merged])

    return CarriedStream(root, step, "msg_key string, start_us long, end_us long, messages long", {"sessions": SESSIONS})
