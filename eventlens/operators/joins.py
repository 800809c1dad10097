"""Enrichment and matching joins: dimension snapshots, as-of lookups, interval matching.

No operator hints a broadcast.  The dimension sides are usually small, and
adaptive execution measures them at runtime and turns the join into a
broadcast hash join when they fit under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, keeping the sort-merge
join (with skewed partitions split) when they do not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dimension_snapshot(changes: DataFrame, key: str, order: Sequence[str], payload: Sequence[str],
                       removed: str) -> DataFrame:
    """Apply an upsert/delete change log: the last change per key wins, deletes drop the key.

    The last change is a ``max_by`` aggregate (combined before the shuffle),
    and the delete filter runs after it, so a removal hides older names.
    """
    last = (changes.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*payload, removed), F.struct(*order)).alias("_last")))
    return (last.where(~F.col(f"_last.{removed}"))
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in payload]))


def broadcast_enrich(facts: DataFrame, dim: DataFrame, on: str, cols: Sequence[str]) -> DataFrame:
    """Left lookup of ``cols`` from ``dim``; facts with no match keep nulls and are never dropped."""
    d = dim.select(F.col(on).alias("_dk"), *cols)
    return facts.join(d, facts[on] == d["_dk"], "left").drop("_dk")


def change_intervals(changes: DataFrame, key: str, at: str, seq: str) -> DataFrame:
    """Each change with the arrival time of the key's next change (``_valid_to``), null for the last."""
    w = Window.partitionBy(key).orderBy(at, seq)
    return changes.withColumn("_valid_to", F.lead(at).over(w))


def asof_enrich(facts: DataFrame, changes: DataFrame, key: str, at: str, seq: str,
                value: Column, cols_out: str) -> DataFrame:
    """Attach to each fact the value of the last change of its key that arrived before it.

    A change arriving at the same instant as a fact counts as before it.  The
    change log becomes validity intervals ``[arrived, next change arrived)``,
    and each fact joins the one interval holding its own arrival time: an
    equi-join on the key plus a range test, never revised by later changes.
    """
    iv = change_intervals(changes.where(F.col(key).isNotNull()), key, at, seq)
    iv = iv.select(F.col(key).alias("_ck"), F.col(at).alias("_from"), "_valid_to", value.alias(cols_out))
    cond = ((facts[key] == iv["_ck"]) & (iv["_from"] <= facts[at])
            & (iv["_valid_to"].isNull() | (facts[at] < iv["_valid_to"])))
    return facts.join(iv, cond, "left").drop("_ck", "_from", "_valid_to")


def interval_match(big: DataFrame, small: DataFrame, within_ms: int) -> DataFrame:
    """Pair big and small rows with an equal id whose times differ by at most ``within_ms``.

    Inputs carry ``order_id``, ``record_id`` and ``ts``.  A full outer join
    with the time condition yields every matching pair (``matched``) and each
    row that matches nothing (``big_only`` / ``small_only``) in one shuffle.
    """
    b = big.select(F.col("order_id").alias("_bid"), F.col("record_id").alias("big_record_id"),
                   F.col("ts").alias("big_ts"))
    s = small.select(F.col("order_id").alias("_sid"), F.col("record_id").alias("small_record_id"),
                     F.col("ts").alias("small_ts"))
    cond = (b["_bid"] == s["_sid"]) & (F.abs(b["big_ts"] - s["small_ts"]) <= F.lit(within_ms))
    j = b.join(s, cond, "full_outer")
    status = (F.when(F.col("big_record_id").isNotNull() & F.col("small_record_id").isNotNull(), "matched")
              .when(F.col("small_record_id").isNull(), "big_only").otherwise("small_only"))
    return j.select(F.coalesce("_bid", "_sid").alias("order_id"), status.alias("status"),
                    "big_record_id", "small_record_id", "big_ts", "small_ts")


def pair_once(rows: DataFrame, within_ms: int) -> DataFrame:
    """One-to-one pairing per id with a single waiting slot (a new row replaces a waiting one).

    ``rows`` carries ``order_id``, ``side`` (``big``/``small``), ``ts``,
    ``arrived_at`` and ``record_id``.  Walking an id's rows in
    ``(ts, arrived_at, record_id)`` order, the slot always holds the previous
    row unless that row completed a match.  So row *i* completes a match
    exactly when it pairs with row *i-1* (other side, within the timeout) and
    sits at an odd place in the run of consecutive pairable rows; every other
    row waits, and its fate (matched, replaced or timed out) is decided by the
    next row.  All of this is lag/lead and running counts over one window, so
    no per-row Python is needed.
    """
    w = Window.partitionBy("order_id").orderBy("ts", "arrived_at", "record_id")
    r = (rows.withColumn("_p_side", F.lag("side").over(w)).withColumn("_p_ts", F.lag("ts").over(w))
         .withColumn("_p_rec", F.lag("record_id").over(w)))
    pairable = (F.col("_p_side").isNotNull() & (F.col("side") != F.col("_p_side"))
                & (F.col("ts") <= F.col("_p_ts") + F.lit(within_ms)))
    r = r.withColumn("_c", F.coalesce(pairable, F.lit(False)))
    r = r.withColumn("_run", F.sum(F.when(F.col("_c"), 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    wr = Window.partitionBy("order_id", "_run").orderBy("ts", "arrived_at", "record_id")
    r = r.withColumn("_m", F.col("_c") & ((F.row_number().over(wr) - 1) % 2 == 1))
    r = (r.withColumn("_n_m", F.lead("_m").over(w)).withColumn("_n_ts", F.lead("ts").over(w)))
    is_big = F.col("side") == "big"
    matched = r.where("_m").select(
        "order_id", F.lit("matched").alias("status"),
        F.when(is_big, F.col("record_id")).otherwise(F.col("_p_rec")).alias("big_record_id"),
        F.when(is_big, F.col("_p_rec")).otherwise(F.col("record_id")).alias("small_record_id"),
        F.when(is_big, F.col("ts")).otherwise(F.col("_p_ts")).alias("big_ts"),
        F.when(is_big, F.col("_p_ts")).otherwise(F.col("ts")).alias("small_ts"))
    only = F.concat(F.col("side"), F.lit("_only"))
    fate = (F.when(F.col("_n_ts").isNull(), only)
            .when(F.col("_n_m"), F.lit(None))
            .when(F.col("_n_ts") > F.col("ts") + F.lit(within_ms), only)
            .otherwise(F.lit("replaced")))
    waiting = r.where(~F.col("_m")).withColumn("status", fate).where(F.col("status").isNotNull())
    single = waiting.select(
        "order_id", "status",
        F.when(is_big, F.col("record_id")).alias("big_record_id"),
        F.when(~is_big, F.col("record_id")).alias("small_record_id"),
        F.when(is_big, F.col("ts")).alias("big_ts"),
        F.when(~is_big, F.col("ts")).alias("small_ts"))
    return matched.unionByName(single)
