"""Jobs that keep stored tables up to date: events by day, the goods dimension and user segments."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import time_of_ms, utc_day
from eventlens.functions.tracking import event_ms, parse_tracking
from eventlens.operators.idsets import IDX, WORD, idset_update
from eventlens.plans.orders import goods_changes
from eventlens.plans.tracking import track_msgs
from eventlens.session import checkpoint_root
from eventlens.sources.stored import StoredTable
from eventlens.sources.tables import read_table

EVENTS = ("record_id long, event_id string, event_time timestamp, user_id string, event_code string, app_id string, "
          "app_version string, load_day date, event_day date")


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


# ---------------------------------------------------------------- events by day

def unique_events(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid messages with one row per event id, the first to arrive; those without an id are events of their own.

    ``keep`` names raw columns to carry along.
    """
    p = parse_tracking(raw, basic=["id", "event_code", "user_id", "_datetime"], props=["_app_version", "_app_name"]).where("_parts_ok")
    time = time_of_ms(event_ms(F.col("bp._datetime")))
    event = F.struct("record_id", *(keep or []), F.col("bp.id").alias("event_id"), time.alias("event_time"), F.col("bp.user_id").alias("user_id"),
                     F.col("bp.event_code").alias("event_code"), F.col("pr._app_name").alias("app_id"),
                     F.col("pr._app_version").alias("app_version"))
    own = F.struct("bp.id", F.when(F.col("bp.id").isNull(), F.col("record_id")).alias("record"))
    first = p.groupBy(own.alias("own")).agg(F.min_by(event, F.struct("arrived_at", "record_id")).alias("event"))
    return first.select("event.*").withColumn("event_day", utc_day(F.col("event_time")))


def load_event_day(raw: DataFrame, path: str, day: date) -> None:
    """Load the messages that arrived on one UTC day into the event table at ``path``.

    The table has a folder per load with one per event day below it, so a
    late event lands in the day it happened.  Events that an earlier day
    brought are left out.  A day's load replaces what the same day loaded before, so
    it can be repeated.  Load days in order.
    """
    spark = raw.sparkSession
    fresh = unique_events(raw.where(utc_day(F.col("arrived_at")) == F.lit(day)))
    known = read_events(spark, path).where(F.col("load_day") < F.lit(day)).select("event_id")
    fresh.join(known, "event_id", "left_anti").write.mode("overwrite").partitionBy("event_day").parquet(f"{path}/load_day={day}")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENTS).option("basePath", path).parquet(path)


def tracking_events_load(spark: SparkSession, folder: str) -> DataFrame:
    """All tracking messages, loaded one arrival day after another into a new table of unique events."""
    raw, path = track_msgs(spark, folder), _new_folder(spark, "events")
    spark.createDataFrame([], EVENTS).write.partitionBy("load_day", "event_day").parquet(path)
    for row in raw.select(utc_day(F.col("arrived_at")).alias("day")).distinct().orderBy("day").collect():
        load_event_day(raw, path, row["day"])
    return read_events(spark, path).select("record_id", "event_id", "event_day", "event_time", "user_id", "event_code",
                                           "app_id", "app_version")


# ---------------------------------------------------------------- goods dimension

GOODS = "goods_id int, goods_name string, last_record_id long"


def merge_goods(table: StoredTable, changes: DataFrame) -> DataFrame:
    """Update, insert and delete goods by the last change of each; merging the same changes again alters nothing."""
    last = (changes.where("goods_id is not null").groupBy("goods_id")
            .agg(F.max_by(F.struct("goods_name", "removed", "record_id"), F.struct("arrived_at", "record_id")).alias("last")))
    kept = table.read(changes.sparkSession).join(last, "goods_id", "left_anti")
    current = last.where("not last.removed").select("goods_id", "last.goods_name", F.col("last.record_id").alias("last_record_id"))
    return table.publish(kept.unionByName(current))


def goods_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The goods change log merged into a new goods dimension table."""
    return merge_goods(StoredTable(_new_folder(spark, "goods"), GOODS), goods_changes(spark, folder))


# ---------------------------------------------------------------- segments

SEGMENTS = f"set_key string, {IDX} long, {WORD} long"
SIZES = "day date, set_key string, members long, joined long, left_members long"


def apply_segment_day(table: StoredTable, changes: DataFrame) -> DataFrame:
    """Apply one day's changes to the stored segments; returns size, joiners and leavers of the segments they name."""
    before = table.read(changes.sparkSession)
    after = table.publish(idset_update(before, changes, "set_key", "member_id", "action", "change_id"))
    words = (before.withColumn("old", F.col(WORD)).unionByName(after.withColumn("new", F.col(WORD)), True)
             .groupBy("set_key", IDX).agg(F.coalesce(F.max("old"), F.lit(0)).alias("old"), F.coalesce(F.max("new"), F.lit(0)).alias("new")))

    def size(word: str) -> Column:
        return F.coalesce(F.sum(F.expr(f"bit_count({word})")), F.lit(0)).cast("long")

    return (changes.select("set_key").distinct().join(words, "set_key", "left").groupBy("set_key")
            .agg(size("new").alias("members"), size("new & ~old").alias("joined"), size("old & ~new").alias("left_members")))


def segment_size_history(spark: SparkSession, folder: str) -> DataFrame:
    """Size, joiners and leavers of each changed segment per UTC day, with the segments stored between days."""
    changes = read_table(spark, folder, "cohort_changes").withColumn("day", utc_day(F.col("changed_at")))
    root = _new_folder(spark, "segments")
    table = StoredTable(f"{root}/sets", SEGMENTS)
    spark.createDataFrame([], SIZES).write.partitionBy("day").parquet(f"{root}/sizes")
    for row in changes.select("day").distinct().orderBy("day").collect():
        sizes = apply_segment_day(table, changes.where(F.col("day") == F.lit(row["day"])))
        sizes.write.mode("overwrite").parquet(f"{root}/sizes/day={row['day']}")
    return spark.read.schema(SIZES).parquet(f"{root}/sizes").select("day", "set_key", "members", "joined", "left_members")
