"""Continuous tracking jobs: raw landing, version changes and the model dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import utc_day
from eventlens.operators.sequence import arrival_slice
from eventlens.plans.tracking import CHANGE_FIELDS, changed_versions, model_dimension, versioned_messages
from eventlens.sources.sinks import start_file_sink
from eventlens.streaming.carried import END, CarriedStream, Step

LANDING_COLUMNS = ["record_id", "kafka_partition", "kafka_offset", "arrived_at", "msg_key", "value"]


def land_raw(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Land every message unchanged, partitioned by UTC arrival day, exactly once."""
    out = stream.select(*LANDING_COLUMNS, utc_day(F.col("arrived_at")).alias("arrival_day"))
    return start_file_sink(out, path, checkpoint, partition_by=["arrival_day"], query_name=None)


def version_changes_job(root: str) -> CarriedStream:
    """Version-change facts over a tracking stream; the state holds the last version of every user.

    No watermark: every message counts however late it is.  A user's messages are
    compared in arrival order inside a micro-batch, the first of them with the state.  Output: ``changes``.
    """
    def step(batch: DataFrame, state: DataFrame, marks: dict[str, int], ended: bool) -> Step:
        fresh = versioned_messages(batch).persist()
        rows = fresh.unionByName(state, allowMissingColumns=True)  # rows of the state have no arrival and come first
        changes = changed_versions(rows, F.coalesce(arrival_slice(F.col("arrived_at")), F.lit(-END)))
        last = rows.groupBy("user_id").agg(F.max_by("app_version", F.struct("arrived_at", "record_id")).alias("app_version"))
        return Step({"changes": changes.drop("prev_version", "event_ms")}, last, marks, [fresh])

    facts = ", ".join(f"{name} string" for name in [*CHANGE_FIELDS, "line"])
    return CarriedStream(root, step, "user_id string, app_version string", {"changes": f"record_id long, {facts}"})


def model_dimension_job(root: str) -> CarriedStream:
    """New device models as they appear, each once; seen models are kept in the state with no expiry.  Output: ``models``."""
    def step(batch: DataFrame, state: DataFrame, marks: dict[str, int], ended: bool) -> Step:
        new = model_dimension(batch).join(state, "model_id", "left_anti").persist()
        return Step({"models": new}, state.unionByName(new.select("model_id")), marks, [new])

    return CarriedStream(root, step, "model_id string", {
        "models": "model_id string, model_name string, line string, first_record_id long, first_arrived_at timestamp"})
