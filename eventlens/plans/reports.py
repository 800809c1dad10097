"""Reports that bring several sources together: revenue, arrival delays, crashes after an update, user profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.orders import is_big
from eventlens.functions.text import MS_PER_DAY, digits_to_long, time_of_ms, utc_day_of_ms
from eventlens.functions.tracking import parse_tracking
from eventlens.operators.joins import asof_enrich
from eventlens.operators.sequence import keyed_scan
from eventlens.operators.windows import window_bounds
from eventlens.plans.behavior import behavior, views
from eventlens.plans.cohorts import segment_sets_update
from eventlens.plans.loads import unique_events
from eventlens.plans.orders import RAW, goods_changes, orders
from eventlens.plans.tracking import flatten, track_msgs, version_changes
from eventlens.sources.tables import read_table

HOUR_US = 3_600_000_000


# ---------------------------------------------------------------- revenue

def counted_orders(parsed: DataFrame, needed: list[str]) -> DataFrame:
    """Big orders that have an id, a time and all ``needed`` columns, each id once: the first to arrive."""
    known = parsed.where(is_big(F.col("topic")) & time_of_ms(F.col("ts")).isNotNull()).na.drop(subset=["order_id", *needed])
    first = F.min_by(F.struct("record_id", "arrived_at", "ts", *needed), F.struct("arrived_at", "record_id"))
    return known.groupBy("order_id").agg(first.alias("first")).select("order_id", "first.*")


def goods_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per day and good, under the name the good had when the order arrived."""
    counted = counted_orders(orders(spark, folder), ["goods_id", "price"])
    name = F.when(~F.col("removed"), F.col("goods_name"))
    named = asof_enrich(counted, goods_changes(spark, folder), "goods_id", "arrived_at", "record_id", name, "goods_name")
    return (named.groupBy(utc_day_of_ms(F.col("ts")).alias("day"), "goods_id", "goods_name")
            .agg(F.count("*").alias("orders"), F.try_sum("price").alias("revenue")))


def membership_periods(changes: DataFrame, slice_us: int = HOUR_US) -> DataFrame:
    """When each member was in each set: ``set_key``, ``member_id``, ``from_us`` and ``to_us`` (null if still in).

    An add starts a period, which the member's next change or the set's next
    clear ends.  Scanning a set backwards turns its next clear into a running
    maximum, so that a set with very many changes is spread over slices of time.
    """
    back = F.col("back_us")
    c = changes.select("set_key", "member_id", "change_id", F.lower("action").alias("act"), (-F.unix_micros("changed_at")).alias("back_us"))
    scanned = keyed_scan(c, ["set_key"], ["back_us", F.desc("change_id")], F.floor(back / slice_us),
                         max_before={"clear": F.when(F.col("act") == "clear", back)})
    edits = scanned.where("act in ('add', 'remove') and member_id >= 0")
    later = F.lag("back_us").over(Window.partitionBy("set_key", "member_id").orderBy("back_us", F.desc("change_id")))
    return (edits.withColumn("to_us", F.least(-later, -F.col("before_clear"))).where("act = 'add'")
            .select("set_key", "member_id", (-back).alias("from_us"), "to_us").where("to_us is null or from_us < to_us"))


def segment_revenue_daily(spark: SparkSession, folder: str, slice_us: int = HOUR_US) -> DataFrame:
    """Orders, buyers and revenue per day and segment, by the segments each buyer was in when ordering.

    Orders of buyers in no segment count under a null segment.
    """
    counted = counted_orders(orders(spark, folder), ["user_id", "price"])
    periods = (membership_periods(read_table(spark, folder, "cohort_changes"), slice_us)
               .withColumn("member", F.col("member_id").cast("string")))
    at = F.col("ts") * 1000
    inside = (F.col("user_id") == F.col("member")) & (F.col("from_us") <= at) & (F.col("to_us").isNull() | (at < F.col("to_us")))
    return (counted.join(periods, inside, "left").groupBy(utc_day_of_ms(F.col("ts")).alias("day"), "set_key")
            .agg(F.count("*").alias("orders"), F.count_distinct("user_id").alias("buyers"), F.try_sum("price").alias("revenue")))


# ---------------------------------------------------------------- arrival delays

def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and hour of arrival, the share of messages that arrived more than an hour after their event time."""
    def timed(messages: DataFrame, ms: Column) -> DataFrame:
        return messages.select("topic", "arrived_at", time_of_ms(ms).alias("event_time"))

    tracking = parse_tracking(read_table(spark, folder, "track_msgs").select("topic", "arrived_at", "value"),
                              basic=["_datetime"], props=["_app_version"])
    both = timed(tracking, F.when(F.col("_parts_ok"), digits_to_long(F.col("bp._datetime")))).unionByName(
        timed(read_table(spark, folder, "order_msgs").select(*RAW), F.from_json("value", "ts BIGINT")["ts"]))
    late = F.unix_micros("arrived_at") - F.unix_micros("event_time") > HOUR_US
    hours = (window_bounds(both, F.col("arrived_at"), "1 hour").groupBy("topic", F.col("window_start").alias("hour_start"))
             .agg(F.count("*").alias("messages"), F.count("event_time").alias("timed"), F.count_if(late).alias("late")))
    return hours.withColumn("late_share", F.try_divide("late", "timed"))


# ---------------------------------------------------------------- crashes after an update

def version_change_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Per app version, users' changes to it, and how many had a crash in the day before and in the day after."""
    raw = track_msgs(spark, folder)
    app = F.struct("user_id", "app_id").alias("app")
    changes = version_changes(raw).where(time_of_ms(F.col("event_ms")).isNotNull()).select(app, "app_version", "event_ms")
    crashes = (flatten(raw).where("event_code = '_Crash' and user_id is not null and event_time is not null")
               .select(app, F.col("event_ms").alias("crash_ms")).distinct())
    return crashes_around(changes, crashes)


def crashes_around(changes: DataFrame, crashes: DataFrame) -> DataFrame:
    """Count the changes (``app``, ``app_version``, ``event_ms``) with a crash (``app``, ``crash_ms``) within a day.

    A crash can only matter to changes of its own day and the days beside it,
    so it is put into all three, and a user's days are looked at apart.
    """
    day = F.floor(F.col("event_ms") / MS_PER_DAY)
    around = F.explode(F.array(*[F.floor(F.col("crash_ms") / MS_PER_DAY) + d for d in (-1, 0, 1)]))
    rows = (changes.withColumn("day", day).unionByName(
        crashes.select("app", "crash_ms", around.alias("day")).withColumn("event_ms", F.col("crash_ms")), allowMissingColumns=True)
        .withColumn("is_change", F.col("crash_ms").isNull()))
    days = Window.partitionBy("app", "day")
    last = F.max("crash_ms").over(days.orderBy("event_ms").rangeBetween(Window.unboundedPreceding, -1))
    following = F.min("crash_ms").over(days.orderBy(F.desc("event_ms")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    judged = rows.withColumns({"last": last, "following": following}).where("is_change")
    return judged.groupBy("app.app_id", "app_version").agg(
        F.count("*").alias("changes"), F.count_if(F.col("last") >= F.col("event_ms") - MS_PER_DAY).alias("crashed_before"),
        F.count_if(F.col("following") < F.col("event_ms") + MS_PER_DAY).alias("crashed_after"))


# ---------------------------------------------------------------- user profiles

def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user over all sources: activity, app version, orders, spend, item views and segments.

    Each source is summed up per user before they meet.
    """
    arrival = F.struct("arrived_at", "record_id")
    tracked = unique_events(track_msgs(spark, folder), ["arrived_at"]).groupBy("user_id").agg(
        F.count("*").alias("events"), F.max("event_time").alias("last_seen"),
        F.max_by("app_version", F.when(F.col("app_version") != "", arrival)).alias("app_version"))
    bought = counted_orders(orders(spark, folder), ["user_id", "price"]).groupBy("user_id").agg(
        F.count("*").alias("orders"), F.try_sum("price").alias("spend"))
    viewed = views(behavior(spark, folder)).groupBy(F.col("user_id").cast("string").alias("user_id")).agg(F.count("*").alias("views"))
    grouped = segment_sets_update(spark, folder).groupBy(F.col("member_id").cast("string").alias("user_id")).agg(F.count("*").alias("segments"))
    parts = tracked
    for part in (bought, viewed, grouped):
        parts = parts.unionByName(part, allowMissingColumns=True)

    def only(name: str) -> Column:  # a user has one row per source
        return F.max(name).alias(name)

    def number(name: str) -> Column:
        return F.coalesce(F.max(name), F.lit(0).cast("long")).alias(name)

    return parts.where("user_id <> ''").groupBy("user_id").agg(
        number("events"), only("last_seen"), only("app_version"), number("orders"), number("spend"), number("views"), number("segments"))
