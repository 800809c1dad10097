"""Continuous matching and one-to-one pairing of big and small orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.orders import is_big, is_small, parse_orders
from eventlens.operators.joins import pair_once
from eventlens.operators.sequence import arrival_slice, keyed_scan
from eventlens.streaming.carried import END, CarriedStream, Step, raised

PAIRED = "order_id string, status string, big_record_id long, small_record_id long, big_ts long, small_ts long"
WAITING = "order_id string, side string, ts long, arrived_at timestamp, record_id long"
DELAYS_MS = {"big": 60_000, "small": 10_000}


def order_sides(messages: DataFrame) -> DataFrame:
    """Orders of both topics with a time and an id, and the side each is on."""
    side = F.when(is_big(F.col("topic")), "big").when(is_small(F.col("topic")), "small")
    return (parse_orders(messages).withColumn("side", side).where("ts is not null and order_id is not null and side is not null")
            .select("order_id", "side", "ts", "arrived_at", "record_id"))


def _watermark(marks: dict[str, int], delays: dict[str, int]) -> int | None:
    return min(marks[side] - delays[side] - 1 for side in delays) if marks.keys() >= delays.keys() else None


def _judge(batch: DataFrame, marks: dict[str, int], delays: dict[str, int]) -> tuple[DataFrame, dict[str, int]]:
    """The orders of a batch with ``is_late``, judged by what arrived before each, and the marks after the batch."""
    seen = keyed_scan(order_sides(batch), [], ["arrived_at", "record_id"], arrival_slice(F.col("arrived_at")),
                      max_before={side: F.when(F.col("side") == side, F.col("ts")) for side in delays})
    reached = [F.greatest(f"before_{side}", F.lit(marks.get(side)).cast("long")) - delay - 1 for side, delay in delays.items()]
    passed = reached[0].isNotNull() & reached[1].isNotNull() & (F.col("ts") <= F.least(*reached))
    judged = seen.withColumn("is_late", passed).persist()
    tops = judged.agg(*(F.max(F.when(F.col("side") == side, F.col("ts"))).alias(side) for side in delays)).first()
    return judged, raised(marks, tops.asDict())


def _one_sided(orders: DataFrame, status: Column) -> DataFrame:
    """Single orders with the columns of their own side filled."""
    def own(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column)).alias(f"{side}_{column}")

    return orders.select("order_id", status.alias("status"), own("big", "record_id"), own("small", "record_id"), own("big", "ts"), own("small", "ts"))


def pair_once_job(root: str, within_ms: int = 60_000, delays_ms: dict[str, int] | None = None) -> CarriedStream:
    """Pair orders by id as they arrive; a new order replaces a waiting one of its own side.

    Each side has a watermark: its largest time so far less its delay and a
    millisecond.  The lower of the two holds for both, as soon as both exist.  An order
    whose time it has reached on arrival is late and takes no part.  The others are
    paired in the order of their times, which is settled up to the watermark: an order waits
    until then, and up to ``within_ms`` longer for its partner.

    Outputs: ``matched``, ``unmatched``, ``replaced`` and ``late``, all with the same columns.
    """
    delays = delays_ms or DELAYS_MS

    def step(batch: DataFrame, state: DataFrame, marks: dict[str, int], ended: bool) -> Step:
        judged, marks = _judge(batch, marks, delays)
        settled = END if ended else _watermark(marks, delays)

        pool = state.unionByName(judged.where(~F.col("is_late")).select(*state.columns))
        due = pool.where(F.col("ts") <= F.lit(settled)) if settled is not None else pool.limit(0)
        paired = pair_once(due, within_ms).persist()
        alone, at = F.col("status").isin("big_only", "small_only"), F.coalesce("big_ts", "small_ts")
        waits = alone & (at > F.lit((settled or 0) - within_ms))
        waiting = paired.where(waits).select(
            "order_id", F.when(F.col("status") == "big_only", "big").otherwise("small").alias("side"), at.alias("ts"),
            F.lit(None).cast("timestamp").alias("arrived_at"), F.coalesce("big_record_id", "small_record_id").alias("record_id"))
        later = pool.where(F.col("ts") > F.lit(settled)) if settled is not None else pool
        final = paired if ended else paired.where(~waits)

        return Step({"matched": final.where("status = 'matched'"), "unmatched": final.where(alone),
                     "replaced": final.where("status = 'replaced'"),
                     "late": _one_sided(judged.where("is_late"), F.lit("late"))},
                    later.unionByName(waiting), marks, [judged, paired])

    return CarriedStream(root, step, WAITING, dict.fromkeys(("matched", "unmatched", "replaced", "late"), PAIRED))


def order_match_job(root: str, within_ms: int = 60_000, delays_ms: dict[str, int] | None = None) -> CarriedStream:
    """Match each big order with every small one of its id within ``within_ms``, as they arrive.

    A pair is written with the later of its two messages.  An order that found
    no partner is written once the watermark (see :func:`pair_once_job`) has passed its wait; late orders
    take no part.  Outputs: ``matched``, ``unmatched`` and ``late``.
    """
    delays = delays_ms or DELAYS_MS

    def step(batch: DataFrame, state: DataFrame, marks: dict[str, int], ended: bool) -> Step:
        judged, marks = _judge(batch, marks, delays)
        settled = END if ended else _watermark(marks, delays)
        fresh = judged.where("not is_late").select("order_id", "side", "ts", "record_id", F.lit(False).alias("met"), F.lit(True).alias("new"))
        pool = state.withColumn("new", F.lit(False)).unionByName(fresh).persist()
        big, small = (pool.where(F.col("side") == side).select(
            "order_id", F.col("record_id").alias(f"{side}_record_id"), F.col("ts").alias(f"{side}_ts"), F.col("new").alias(f"{side}_new"))
            for side in ("big", "small"))
        near = (F.col("big_ts") - F.col("small_ts")).between(-within_ms, within_ms)
        pairs = big.join(small, "order_id").where(near & (F.col("big_new") | F.col("small_new"))).persist()
        partners = pairs.select(F.explode(F.array("big_record_id", "small_record_id")).alias("record_id")).distinct().withColumn("now", F.lit(True))
        left = (pool.join(partners, "record_id", "left").withColumn("met", F.col("met") | F.coalesce("now", F.lit(False)))
                .withColumn("over", F.lit(settled is not None) & (F.col("ts") <= F.lit((settled or 0) - within_ms))))
        alone = left.where("over and not met")
        return Step({"matched": pairs.select("order_id", F.lit("matched").alias("status"), "big_record_id", "small_record_id", "big_ts", "small_ts"),
                     "unmatched": _one_sided(alone, F.concat("side", F.lit("_only"))),
                     "late": _one_sided(judged.where("is_late"), F.lit("late"))},
                    left.where("not over").select("order_id", "side", "ts", "record_id", "met"), marks, [judged, pool, pairs])

    return CarriedStream(root, step, "order_id string, side string, ts long, record_id long, met boolean",
                         dict.fromkeys(("matched", "unmatched", "late"), PAIRED))
