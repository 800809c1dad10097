"""What users do in a row or over time: funnels within sessions, adoption of versions, items viewed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.tracking import parse_tracking
from eventlens.operators.ranking import top_n_per_group
from eventlens.operators.sessions import assign_sessions
from eventlens.plans.behavior import behavior, views
from eventlens.plans.tracking import flatten, track_msgs


def session_funnel_daily(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Per day and app, users who started the app, then viewed, then clicked within one session.

    A chain counts for the day of its start.  Per session and app only three
    times matter: that of a start, the last view, and the last view that a click
    follows.  They are plain maxima, so a user with very many events is combined before the shuffle.
    """
    flat = flatten(track_msgs(spark, folder)).where("user_id is not null and event_time is not null")
    gap = gap_minutes * 60_000
    events = (assign_sessions(flat.select("user_id", "app_id", "at_date", "event_code", "event_ms"), ["user_id"], F.col("event_ms"),
                              F.lit(gap), split_width=8 * gap)
              .where(F.col("event_code").isin("_AppStart", "_AppView", "_AppClick"))
              .withColumn("session", F.struct("user_id", "session_start", "app_id")))
    view, click = F.col("event_code") == "_AppView", F.col("event_code") == "_AppClick"
    clicks = events.where(click).groupBy("session").agg(F.max("event_ms").alias("last_click"))
    viewed = (events.where(view).join(clicks, "session", "left").groupBy("session")
              .agg(F.max("event_ms").alias("last_view"),
                   F.max(F.when(F.col("event_ms") < F.col("last_click"), F.col("event_ms"))).alias("last_view_clicked")))
    starts = (events.where("event_code = '_AppStart'").groupBy("session", "at_date").agg(F.min("event_ms").alias("start"))
              .join(viewed, "session", "left"))
    users = starts.groupBy("at_date", "session.app_id", "session.user_id").agg(
        F.max(F.coalesce(F.col("last_view") > F.col("start"), F.lit(False))).alias("viewed"),
        F.max(F.coalesce(F.col("last_view_clicked") > F.col("start"), F.lit(False))).alias("clicked"))
    return users.groupBy("at_date", "app_id").agg(F.count("*").alias("started"), F.count_if("viewed").alias("viewed"),
                                                  F.count_if("clicked").alias("clicked"))


def version_adoption_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per app version and day since it was first seen, the share of the app's active users who have used it.

    A user becomes active for a version on their first day with the app since
    the version's first day.  That is their active day which has it between the active day before and itself, so users
    are counted once per first day, not once per day.
    """
    p = parse_tracking(track_msgs(spark, folder), basic=["user_id", "_date"], props=["_app_version", "_app_name"]).where("status = 'ok'")
    seen = p.select(F.struct(F.col("pr._app_name").alias("app_id")).alias("app"), F.col("pr._app_version").alias("app_version"),
                    F.col("bp.user_id").alias("user_id"),
                    F.when(F.col("bp._date").rlike("^[0-9]{8}$"), F.try_to_date("bp._date", "yyyyMMdd")).alias("day")
                    ).where("day is not null").distinct()
    first_use = seen.groupBy("app", "app_version", "user_id").agg(F.min("day").alias("day"))
    versions = first_use.groupBy("app", "app_version").agg(F.min("day").alias("first_day"))
    adopted = first_use.groupBy("app", "app_version", "day").agg(F.count("*").alias("n"))
    active = seen.select("app", "user_id", "day").distinct().withColumn(
        "before", F.lag("day").over(Window.partitionBy("app", "user_id").orderBy("day")))
    firsts = versions.select("app", "first_day").distinct()
    joined = (active.join(firsts, "app").where("first_day <= day and (before is null or before < first_day)")
              .groupBy("app", "first_day", "day").agg(F.count("*").alias("n_active")))
    days = active.select("app", "day").distinct()
    curve = (versions.join(days, "app").where("day >= first_day").join(adopted, ["app", "app_version", "day"], "left")
             .join(joined, ["app", "first_day", "day"], "left"))
    upto = Window.partitionBy("app", "app_version").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    curve = curve.withColumns({"adopters": F.sum(F.coalesce("n", F.lit(0))).over(upto),
                               "active_users": F.sum(F.coalesce("n_active", F.lit(0))).over(upto)})
    return curve.select("app.app_id", "app_version", "day", F.date_diff("day", "first_day").alias("day_number"), "adopters",
                        "active_users", (F.col("adopters") / F.col("active_users")).alias("share"))


def item_co_views(spark: SparkSession, folder: str, n: int = 10, block: int = 500) -> DataFrame:
    """For each item, the ``n`` other items that most of its viewers viewed too."""
    return viewed_together(views(behavior(spark, folder)).select("user_id", "item_id"), n, block)


def viewed_together(viewed: DataFrame, n: int = 10, block: int = 500) -> DataFrame:
    """Rank items by the number of users they share, from (user_id, item_id) rows.

    Every two items of a user make a pair.  A user's items are dealt into blocks of about ``block``, and each
    block is paired with all items of the user apart, so a very active user is spread over many tasks.
    """
    items = viewed.distinct()
    blocks = items.groupBy("user_id").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = items.join(blocks, "user_id")
    one = dealt.select("user_id", F.pmod(F.xxhash64("item_id"), "blocks").alias("part"), F.col("item_id").alias("one"))
    two = dealt.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"), F.col("item_id").alias("two"))
    pairs = one.join(two, ["user_id", "part"]).where("one < two").groupBy("one", "two").agg(F.count("*").alias("users"))
    both = F.array(F.struct(F.col("one").alias("item_id"), F.col("two").alias("other_item_id")),
                   F.struct(F.col("two").alias("item_id"), F.col("one").alias("other_item_id")))
    ranked = top_n_per_group(pairs.select("users", F.inline(both)), ["item_id"], [F.col("users").desc(), F.col("other_item_id").asc()], n)
    return ranked.select("item_id", "rank", "other_item_id", "users")
