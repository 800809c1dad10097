"""Exact user cohorts: id sets from tracking events and segment change logs.

Tracking members are the user ids of valid tracking messages that read as
plain non-negative integers; segments come from ``cohort_changes`` (add,
remove and clear actions in change order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.tracking import parse_tracking
from eventlens.operators.idsets import (IDX, WORD, idset_build, idset_cardinality, idset_contains,
                                        idset_intersect, idset_members, idset_stats, idset_update, idset_xor)
from eventlens.plans.tracking import track_msgs
from eventlens.sources.tables import read_table


def tracking_members(spark: SparkSession, folder: str) -> DataFrame:
    """Valid tracking messages with ``event_code``, ``at_date``, ``user_text`` and ``member_id``.

    ``member_id`` is null when the user id is present but not a non-negative
    integer (such messages are counted as rejected).
    """
    p = parse_tracking(track_msgs(spark, folder), basic=["event_code", "user_id", "_date"],
                       props=["_app_version"]).where(F.col("_parts_ok"))
    user = F.col("bp.user_id")
    member = F.when(user.rlike(r"^[0-9]+\z"), user.try_cast("bigint"))
    return p.select(F.col("bp.event_code").alias("event_code"), F.col("bp._date").alias("at_date"),
                    user.alias("user_text"), member.alias("member_id"))


def cohort_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Bitmap family of user ids per ``event_code|at_date``."""
    m = tracking_members(spark, folder).withColumn(
        "set_key", F.concat_ws("|", F.coalesce("event_code", F.lit("null")), F.coalesce("at_date", F.lit("null"))))
    return idset_build(m, ["set_key"], "member_id")


def cohort_sets_build(spark: SparkSession, folder: str) -> DataFrame:
    """Exact user-id sets per event code and day, with size, bounds, checksum and rejected ids."""
    m = tracking_members(spark, folder).withColumn(
        "set_key", F.concat_ws("|", F.coalesce("event_code", F.lit("null")), F.coalesce("at_date", F.lit("null"))))
    stats = idset_stats(idset_build(m, ["set_key"], "member_id"), ["set_key"])
    rejected = (m.where(F.col("user_text").isNotNull() & F.col("member_id").isNull())
                .groupBy("set_key").agg(F.count("*").alias("rejected")))
    out = stats.join(rejected, "set_key", "full_outer")
    return out.select("set_key", F.coalesce("cardinality", F.lit(0)).cast("long").alias("cardinality"),
                      "min_member", "max_member", F.coalesce("checksum", F.lit(0)).cast("long").alias("checksum"),
                      F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"))


def _day_sets(spark: SparkSession, folder: str, codes: list[str] | None = None) -> DataFrame:
    m = tracking_members(spark, folder)
    if codes is not None:
        m = m.where(F.col("event_code").isin(codes))
    return m


def daily_view_click_intersect(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, users who both viewed and clicked (exact set intersection)."""
    m = _day_sets(spark, folder, ["_AppView", "_AppClick"])
    viewed = idset_build(m.where(F.col("event_code") == "_AppView"), ["at_date"], "member_id")
    clicked = idset_build(m.where(F.col("event_code") == "_AppClick"), ["at_date"], "member_id")
    return idset_members(idset_intersect(viewed, clicked, ["at_date"]), ["at_date"])


def daily_active_union(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active users: the union of all event-code sets of each day."""
    by_code = idset_build(_day_sets(spark, folder), ["at_date", "event_code"], "member_id")
    daily = by_code.groupBy("at_date", IDX).agg(F.bit_or(WORD).alias(WORD))
    stats = idset_stats(daily, ["at_date"])
    return stats.select("at_date", F.col("cardinality").alias("users"), "checksum", "min_member", "max_member")


def daily_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's active users who are active again the next day."""
    m = _day_sets(spark, folder).withColumn("day", F.try_to_date(F.col("at_date"), "yyyyMMdd"))
    active = idset_build(m.where(F.col("day").isNotNull()), ["day"], "member_id")
    sizes = idset_cardinality(active, ["day"], "active")
    nxt = active.select(F.date_sub("day", 1).alias("day"), IDX, WORD)
    retained = idset_cardinality(idset_intersect(active, nxt, ["day"]), ["day"], "retained")
    out = sizes.join(retained, "day", "left")
    return out.select("day", "active", F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
                      (F.coalesce("retained", F.lit(0)) / F.col("active")).alias("rate"))


# ---------------------------------------------------------------- segments

def cohort_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cohort_changes").select("change_id", "set_key", "member_id", "action")


def segment_family(spark: SparkSession, folder: str) -> DataFrame:
    """Final segment bitmaps after applying the whole change log to empty sets."""
    return idset_update(None, cohort_changes(spark, folder),
                        "set_key", "member_id", "action", "change_id")


def segment_sets_update(spark: SparkSession, folder: str) -> DataFrame:
    """Final members of every segment."""
    return idset_members(segment_family(spark, folder), ["set_key"])


def segment_membership(spark: SparkSession, folder: str) -> DataFrame:
    """For every change row with a member id, whether that member is in its segment's final state."""
    probes = cohort_changes(spark, folder).where(F.col("member_id").isNotNull()).select("change_id", "set_key", "member_id")
    return idset_contains(segment_family(spark, folder), probes, ["set_key"], "member_id")


def segment_xor(spark: SparkSession, folder: str, a: str = "segment:campaign_a",
                b: str = "segment:campaign_b") -> DataFrame:
    """Members in exactly one of two segments, with the side holding them."""
    fam = segment_family(spark, folder)
    sa = fam.where(F.col("set_key") == a).drop("set_key")
    sb = fam.where(F.col("set_key") == b).drop("set_key")
    only = idset_members(idset_xor(sa, sb, []), [])
    in_a = idset_contains(sa.withColumn("_k", F.lit(1)), only.withColumn("_k", F.lit(1)), ["_k"], "member_id", "_in_a")
    return in_a.select("member_id", F.when(F.col("_in_a"), "a").otherwise("b").alias("side"))


def segment_equality(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of segments compared for exact equality, with the sizes of both differences.

    The output has one row per pair, so it is quadratic in the number of
    segments by definition.  Intersection sizes come from an equi-join on the
    word index (only word positions both sets use meet), and the pairs
    themselves from numbering the distinct segment names and joining each to
    the names ranked after it.
    """
    fam = segment_family(spark, folder)
    keys = cohort_changes(spark, folder).select("set_key").distinct()
    everything = Window.orderBy("set_key").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = (keys.withColumn("_r", F.row_number().over(Window.orderBy("set_key")))
                .withColumn("_n", F.count("*").over(everything)))
    later_ranks = F.when(F.col("_r") < F.col("_n"), F.sequence(F.col("_r") + 1, F.col("_n").cast("int")))
    pairs = (numbered.select(F.col("set_key").alias("set_a"), F.explode(later_ranks).alias("_rb"))
             .join(numbered.select(F.col("set_key").alias("set_b"), F.col("_r").alias("_rb")), "_rb")
             .select("set_a", "set_b"))
    sizes = idset_cardinality(fam, ["set_key"], "_size")
    fa = fam.select(F.col("set_key").alias("set_a"), IDX, F.col(WORD).alias("_wa"))
    fb = fam.select(F.col("set_key").alias("set_b"), IDX, F.col(WORD).alias("_wb"))
    inter = (fa.join(fb, IDX).where(F.col("set_a") < F.col("set_b"))
             .groupBy("set_a", "set_b").agg(F.sum(F.bit_count(F.col("_wa").bitwiseAND(F.col("_wb")))).alias("_both")))
    out = (pairs.join(inter, ["set_a", "set_b"], "left")
           .join(sizes.select(F.col("set_key").alias("set_a"), F.col("_size").alias("_sa")), "set_a", "left")
           .join(sizes.select(F.col("set_key").alias("set_b"), F.col("_size").alias("_sb")), "set_b", "left"))
    both = F.coalesce("_both", F.lit(0))
    only_a = (F.coalesce("_sa", F.lit(0)) - both).cast("long")
    only_b = (F.coalesce("_sb", F.lit(0)) - both).cast("long")
    return out.select("set_a", "set_b", ((only_a == 0) & (only_b == 0)).alias("equal"),
                      only_a.alias("only_a"), only_b.alias("only_b"))

