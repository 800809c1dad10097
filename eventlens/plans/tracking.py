"""Jobs over the app tracking topic (``track_msgs``).

Raw records carry ``record_id``, bus position, ``arrived_at``, ``msg_key``
(the user id as text) and a JSON ``value``.  Arrival order is
``(arrived_at, record_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import delimited, fill_unknown, time_of_ms, utc_day, utc_hour
from eventlens.functions.tracking import event_ms, parse_tracking
from eventlens.functions.versions import is_downgrade
from eventlens.operators.sequence import arrival_slice, previous_row
from eventlens.operators.sessions import session_totals
from eventlens.sources.tables import read_table, spread_input

ARRIVAL = ["arrived_at", "record_id"]
TRACK_COLUMNS = ["record_id", "arrived_at", "msg_key", "value"]


def track_msgs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tracking messages, spread over all cores before their JSON is parsed."""
    return spread_input(read_table(spark, folder, "track_msgs").select(*TRACK_COLUMNS))


# ---------------------------------------------------------------- ingest

def ingest(raw: DataFrame) -> DataFrame:
    """Classify every message and extract the fields its checks reach."""
    p = parse_tracking(raw, basic=["event_code", "user_id", "_datetime"], props=["_app_version"])
    return p.select("record_id", "status", F.col("bp.user_id").alias("user_id"),
                    F.col("bp.event_code").alias("event_code"),
                    F.col("pr._app_version").alias("app_version"),
                    event_ms(F.col("bp._datetime")).alias("event_ms"))


def tracking_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every tracking message with its validation ``status`` and key fields."""
    return ingest(track_msgs(spark, folder))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rejected messages with their raw text and reason, for a quarantine table."""
    p = parse_tracking(raw, basic=["user_id"], props=["_app_version"])
    return p.where(F.col("status") != "ok").select("record_id", "arrived_at", "value",
                                                   F.col("status").alias("reason"))


def quality_daily(raw: DataFrame) -> DataFrame:
    """Messages and distinct raw values per UTC arrival day and validation outcome."""
    p = parse_tracking(raw, basic=["user_id"], props=["_app_version"])
    return (p.groupBy(utc_day(F.col("arrived_at")).alias("day"), "status")
            .agg(F.count("*").alias("messages"), F.count_distinct("value").alias("distinct_values")))


def tracking_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality_daily(track_msgs(spark, folder))


# ---------------------------------------------------------------- flat events

FLAT_BASIC = ["event_code", "user_id", "_datetime", "_date"]
FLAT_PROPS = ["_app_version", "_app_name", "_country", "_province", "_model", "_os"]


def flatten(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flat, typed rows of every valid message (both sub-objects present).

    Unknown country, province, model and OS become ``未知``; ``event_time``
    and the two-digit UTC ``hour`` come from ``_datetime``.  ``keep`` names raw
    columns to carry along (for example ``arrived_at``).
    """
    p = parse_tracking(raw, basic=FLAT_BASIC, props=FLAT_PROPS).where(F.col("_parts_ok"))
    ms = event_ms(F.col("bp._datetime"))
    return p.select(
        "record_id", *(keep or []),
        F.col("bp.user_id").alias("user_id"),
        F.col("bp.event_code").alias("event_code"),
        time_of_ms(ms).alias("event_time"),
        F.col("bp._date").alias("at_date"),
        utc_hour(ms).alias("hour"),
        F.col("pr._app_name").alias("app_id"),
        F.col("pr._app_version").alias("app_version"),
        fill_unknown(F.col("pr._country")).alias("country"),
        fill_unknown(F.col("pr._province")).alias("province"),
        fill_unknown(F.col("pr._model")).alias("model"),
        fill_unknown(F.col("pr._os")).alias("os"),
        ms.alias("event_ms"),
    )


def flatten_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Flat table of valid tracking events with unknowns filled and time buckets."""
    return flatten(track_msgs(spark, folder)).drop("event_ms")


def event_code_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per day, app and event code."""
    flat = flatten(track_msgs(spark, folder))
    return (flat.groupBy("at_date", "app_id", "event_code")
            .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users")))


# Routes for event codes; any other or missing code goes to ``other``.
EVENT_ROUTES = {"_AppView": "views", "_PageView": "views", "_AppClick": "clicks", "_Crash": "crashes"}


def route_column(code: F.Column, routes: dict[str, str], default: str = "other"):
    """A ``when`` chain mapping exact values to route names."""
    expr = None
    for value, route in routes.items():
        expr = (F.when(code == value, F.lit(route)) if expr is None
                else expr.when(code == value, F.lit(route)))
    return expr.otherwise(F.lit(default))


def split_by_event_code(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events tagged with the output route of their event code."""
    flat = flatten(track_msgs(spark, folder))
    return flat.select("record_id", "event_code", route_column(F.col("event_code"), EVENT_ROUTES)
                       .alias("route"), "user_id")


def keyed_json(flat: DataFrame) -> DataFrame:
    """``(key, JSON value)`` records of flat events, keyed by user id."""
    payload = F.struct(
        "user_id", "event_code", F.col("event_ms").alias("event_time_ms"), "at_date", "app_id",
        "app_version", "country", "province", "model", "os")
    return flat.select("record_id", F.col("user_id").alias("key"), F.to_json(payload).alias("value"))


def keyed_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Flat tracking events as keyed JSON records for downstream consumers."""
    return keyed_json(flatten(track_msgs(spark, folder)))


# ---------------------------------------------------------------- version changes

CHANGE_FIELDS = ["at_date", "hour", "app_id", "app_version", "country", "province", "user_id"]


def version_changes(raw: DataFrame, slice_us: int | None = None) -> DataFrame:
    """One fact per message whose app version differs from the same user's previous one.

    Kept messages are those with status ``ok`` (a user and a non-empty
    version).  Users are compared across all apps, in arrival order; a user's
    first message is silent, and a downgrade or a return to an older version
    counts as a change.  ``prev_version`` is kept for downstream counts,
    ``event_ms`` for the time of the message.
    """
    split = arrival_slice(F.col("arrived_at")) if slice_us is None else arrival_slice(F.col("arrived_at"), slice_us)
    return changed_versions(versioned_messages(raw), split)


def versioned_messages(raw: DataFrame) -> DataFrame:
    """Messages with a user and a version, as :func:`changed_versions` takes them."""
    p = parse_tracking(raw, basic=FLAT_BASIC, props=["_app_version", "_app_name", "_country", "_province"])
    return p.where(F.col("status") == "ok").select(
        "record_id", "arrived_at",
        F.col("bp.user_id").alias("user_id"),
        F.col("bp._date").alias("at_date"),
        event_ms(F.col("bp._datetime")).alias("event_ms"),
        F.col("pr._app_name").alias("app_id"),
        F.col("pr._app_version").alias("app_version"),
        fill_unknown(F.col("pr._country")).alias("country"),
        fill_unknown(F.col("pr._province")).alias("province"),
    ).withColumn("hour", utc_hour(F.col("event_ms")))


def changed_versions(kept: DataFrame, split: Column) -> DataFrame:
    """The messages whose version differs from that of their user's previous message; ``split`` never falls in that order."""
    scanned = previous_row(kept, ["user_id"], ARRIVAL, ["app_version"], split)
    changed = scanned.where(F.col("has_prev") & (F.col("app_version") != F.col("prev_app_version")))
    return changed.select("record_id", *CHANGE_FIELDS,
                          delimited([F.col(c) for c in CHANGE_FIELDS]).alias("line"),
                          F.col("prev_app_version").alias("prev_version"), "event_ms")


def app_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: a fact each time a user's app version differs from the previous one."""
    return version_changes(track_msgs(spark, folder)).drop("prev_version", "event_ms")


def version_change_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Changes, distinct users and downgrades per day, app and new version."""
    ch = version_changes(track_msgs(spark, folder))
    return (ch.groupBy("at_date", "app_id", "app_version")
            .agg(F.count("*").alias("changes"), F.count_distinct("user_id").alias("users"),
                 F.count_if(is_downgrade(F.col("app_version"), F.col("prev_version"))).alias("downgrades")))


# ---------------------------------------------------------------- dimension and first-seen

def model_dimension(raw: DataFrame) -> DataFrame:
    """Every device model once, with the first message that carried it.

    A message counts when its value is an object holding a ``properties``
    object.  Models are taken as written, only null or empty becomes ``未知``.
    The first message is found with a ``min_by`` aggregate, which combines
    partially before the shuffle, so a popular model costs no more than a rare one.
    """
    p = parse_tracking(raw, basic=["event_code"], props=["_model"]).where(F.col("pr").isNotNull())
    models = p.select("record_id", "arrived_at", fill_unknown(F.col("pr._model")).alias("model"))
    first = (models.groupBy("model")
             .agg(F.min_by(F.struct("record_id", "arrived_at"), F.struct("arrived_at", "record_id")).alias("f")))
    return first.select(F.col("model").alias("model_id"), F.col("model").alias("model_name"),
                        F.concat_ws("&", "model", "model").alias("line"),
                        F.col("f.record_id").alias("first_record_id"),
                        F.col("f.arrived_at").alias("first_arrived_at"))


def device_model_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The device-model dimension: each model once, as id and name."""
    return model_dimension(track_msgs(spark, folder))


def new_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Users counted by the day and app of their first valid message (no expiry)."""
    p = parse_tracking(track_msgs(spark, folder), basic=["user_id", "_date"],
                       props=["_app_version", "_app_name"]).where(F.col("status") == "ok")
    first = (p.groupBy(F.col("bp.user_id").alias("user_id"))
             .agg(F.min_by(F.struct(F.col("bp._date").alias("at_date"), F.col("pr._app_name").alias("app_id")),
                           F.struct("arrived_at", "record_id")).alias("f")))
    return (first.groupBy(F.col("f.at_date").alias("at_date"), F.col("f.app_id").alias("app_id"))
            .agg(F.count("*").alias("new_users")))


def idle_returns(raw: DataFrame, idle_us: int = 3_600_000_000) -> DataFrame:
    """Visit starts per message key: its first message, or one after more than ``idle_us`` of silence."""
    keyed = raw.where(F.col("msg_key").isNotNull()).select("record_id", "msg_key", "arrived_at")
    scanned = previous_row(keyed, ["msg_key"], ARRIVAL, ["arrived_at"], arrival_slice(F.col("arrived_at")))
    idle_us_col = F.unix_micros("arrived_at") - F.unix_micros("prev_arrived_at")
    starts = scanned.where(~F.col("has_prev") | (idle_us_col > F.lit(idle_us)))
    return starts.select("record_id", "msg_key", "arrived_at",
                         F.floor(idle_us_col / F.lit(1_000_000)).cast("bigint").alias("idle_seconds"))


def idle_return_visits(spark: SparkSession, folder: str) -> DataFrame:
    """A user counts as new again after an hour without messages; list those visit starts."""
    return idle_returns(track_msgs(spark, folder))


# ---------------------------------------------------------------- windows and sessions

def arrival_time_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per ten-minute window of arrival time, ignoring event time."""
    raw = track_msgs(spark, folder)
    return (raw.groupBy(F.window("arrived_at", "10 minutes").alias("w"))
            .agg(F.count("*").alias("messages"), F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.count_distinct("msg_key").alias("distinct_keys"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "messages", "null_values", "distinct_keys"))


def arrival_sessions(spark: SparkSession, folder: str, gap_s: int = 10) -> DataFrame:
    """Per message key, sessions of arrival time with a ten-second gap."""
    raw = track_msgs(spark, folder).where(F.col("msg_key").isNotNull())
    gap_us = gap_s * 1_000_000
    s = session_totals(raw, ["msg_key"], F.unix_micros("arrived_at"), F.lit(gap_us), split_width=60 * gap_us)
    return s.select("msg_key", F.timestamp_micros("session_start").alias("session_start"),
                    F.timestamp_micros("session_end").alias("session_end"), F.col("rows").alias("messages"))


def user_event_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Per user, sessions of event time with a thirty-minute inactivity gap."""
    flat = flatten(track_msgs(spark, folder)).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    gap = gap_minutes * 60_000
    s = session_totals(flat, ["user_id"], F.col("event_ms"), F.lit(gap), split_width=8 * gap)
    return s.select("user_id", F.timestamp_millis("session_start").alias("session_start"),
                    F.timestamp_millis("session_end").alias("session_end"),
                    F.col("rows").alias("events"),
                    (F.col("session_end") - F.lit(gap) - F.col("session_start")).alias("duration_ms"))

