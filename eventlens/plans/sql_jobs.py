"""ETL written as Spark SQL statements, run in order.

A job is an ordered list of ``CREATE`` / ``INSERT`` / ``SELECT`` statements.
``{name}`` in a statement stands for a DataFrame passed in (Spark registers it
as a view for that statement), and ``$name`` for an identifier or path (table
names, locations).  Each statement finishes before the next starts, so an
``INSERT`` sees the tables created before it.
"""

from __future__ import annotations

import uuid
from string import Template

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.tracking import flatten, track_msgs
from eventlens.session import checkpoint_root


def run_statements(spark: SparkSession, statements: list[str], frames: dict[str, DataFrame] | None = None,
                   names: dict[str, str] | None = None) -> DataFrame | None:
    """Run ``statements`` in order; return the result of the last one."""
    result = None
    for statement in statements:
        text = Template(statement).substitute(names or {})
        result = spark.sql(text, **(frames or {}))
    return result


# Event counts and time span per day, app and event code.
EVENT_TIMES_DURATION = [
    """
    SELECT at_date, app_id, event_code,
           count(*) AS events,
           count(DISTINCT user_id) AS users,
           min(event_time) AS first_event_time,
           max(event_time) AS last_event_time,
           (max(event_ms) - min(event_ms)) DIV 1000 AS span_seconds
    FROM {events}
    GROUP BY at_date, app_id, event_code
    """,
]


def event_times_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking events and their time span per day, app and event code, as a SQL job."""
    events = flatten(track_msgs(spark, folder))
    return run_statements(spark, EVENT_TIMES_DURATION, frames={"events": events})


# A daily-activity ETL: create a parquet table, fill it from the flat events, read it back.
DAILY_ACTIVITY_ETL = [
    """
    CREATE TABLE $table (at_date STRING, app_id STRING, events BIGINT, users BIGINT, crashes BIGINT)
    USING parquet LOCATION '$location'
    """,
    """
    INSERT INTO $table
    SELECT at_date, app_id, count(*), count(DISTINCT user_id), count_if(event_code = '_Crash')
    FROM {events}
    GROUP BY at_date, app_id
    """,
    "SELECT * FROM $table",
]


def sql_statements_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily-activity ETL statements in order over the tracking messages.

    The table lives in a fresh folder under the shared checkpoint folder.
    """
    run_id = uuid.uuid4().hex[:12]
    names = {"table": f"daily_activity_{run_id}",
             "location": f"{checkpoint_root(spark)}/sql-jobs/daily_activity_{run_id}"}
    return run_statements(spark, DAILY_ACTIVITY_ETL, frames={"events": flatten(track_msgs(spark, folder))},
                          names=names)
