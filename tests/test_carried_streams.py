"""Continuous jobs in micro-batches cut at random places, each by a job object of its own as after a restart,
against one pass over the same rows."""

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.joins import interval_match, pair_once
from eventlens.plans import scores, tracking
from eventlens.sources.tables import read_table
from eventlens.streaming.classes import allowed_lateness_job, count_window_job, score_sessions_job
from eventlens.streaming.pairing import order_match_job, order_sides, pair_once_job
from eventlens.streaming.presence import arrival_sessions_job
from eventlens.streaming.tracking import model_dimension_job, version_changes_job


def run_in_batches(spark, make_job, rows, order, cuts, seed):
    """Deal the rows, in order, into ``cuts`` + 1 batches; one batch in the middle runs twice, as after a failure."""
    r = random.Random(seed)
    held = rows.orderBy(*order).collect()
    places = sorted(r.randrange(len(held) + 1) for _ in range(cuts))
    for k, (start, end) in enumerate(zip([0, *places], [*places, len(held)])):
        part = spark.createDataFrame(held[start:end], rows.schema)
        for _ in range(1 + (k == cuts // 2)):
            make_job().process(part, k)
    job = make_job()
    job.finish(spark, cuts, rows.schema)
    return job


def rows_of(df, columns=None):
    return sorted(map(repr, df.select(*(columns or df.columns)).collect()))


@pytest.mark.parametrize("cuts,seed", [(0, 1), (4, 2)])
def test_hourly_sums_with_revisions(spark, sf0001, scratch_dir, cuts, seed):
    rows = read_table(spark, sf0001, "score_rows")
    job = run_in_batches(spark, lambda: allowed_lateness_job(scratch_dir), rows, ["row_id"], cuts, seed)
    expected = scores.allowed_lateness_windows(spark, sf0001)
    assert rows_of(job.read(spark, "emissions")) == rows_of(expected)
    accepted = expected.groupBy("class_name", "window_start").agg(F.max("rows").alias("n")).agg(F.sum("n")).first()[0]
    assert job.read(spark, "dropped").count() == rows.where("score is not null").count() - accepted > 0


@pytest.mark.parametrize("cuts,seed", [(0, 1), (5, 3)])
def test_count_windows(spark, sf0001, scratch_dir, cuts, seed):
    rows = read_table(spark, sf0001, "score_rows")
    job = run_in_batches(spark, lambda: count_window_job(scratch_dir), rows, ["row_id"], cuts, seed)
    assert rows_of(job.read(spark, "sums")) == rows_of(scores.count_window_sums(spark, sf0001))


@pytest.mark.parametrize("cuts,seed", [(0, 1), (4, 4)])
def test_sessions_by_arrival(spark, sf0001, scratch_dir, cuts, seed):
    rows = read_table(spark, sf0001, "track_msgs").select("record_id", "msg_key", "arrived_at")
    job = run_in_batches(spark, lambda: arrival_sessions_job(scratch_dir), rows, ["arrived_at", "record_id"], cuts, seed)
    assert rows_of(job.read(spark, "sessions")) == rows_of(tracking.arrival_sessions(spark, sf0001))


def test_a_quiet_session_closes_without_another_message_of_its_user(spark, scratch_dir):
    schema = "msg_key string, arrived_at timestamp"
    times = spark.range(1).select(*(F.timestamp_seconds(F.lit(s)).alias(f"t{s}") for s in (0, 5, 30))).first()
    job = arrival_sessions_job(scratch_dir)
    job.process(spark.createDataFrame([("a", times[0]), ("a", times[1])], schema), 0)
    assert job.read(spark, "sessions").count() == 0
    job.process(spark.createDataFrame([(None, times[2])], schema), 1)  # a tick of the clock
    assert [(r["msg_key"], r["messages"]) for r in job.read(spark, "sessions").collect()] == [("a", 2)]


def plain_late_orders(rows):
    """Record ids of orders that come after the watermark, by walking the arrivals."""
    tops, late = {}, set()
    for r in rows:
        if len(tops) == 2 and r["ts"] <= min(tops["big"] - 60_001, tops["small"] - 10_001):
            late.add(r["record_id"])
        tops[r["side"]] = max(r["ts"], tops.get(r["side"], r["ts"]))
    return late


@pytest.mark.parametrize("make,plain", [(pair_once_job, pair_once), (order_match_job, None)])
def test_orders_of_both_sides(spark, sf001, scratch_dir, make, plain):
    rows = read_table(spark, sf001, "order_msgs").where("crc32(encode(get_json_object(value, '$.orderId'), 'UTF-8')) % 4 = 0")
    job = run_in_batches(spark, lambda: make(scratch_dir), rows, ["arrived_at", "record_id"], 3, 5)
    sides = order_sides(rows)
    late = plain_late_orders(sides.orderBy("arrived_at", "record_id").collect())
    on_time = sides.where(~F.col("record_id").isin(list(late)))
    expected = plain(on_time, 60_000) if plain else interval_match(*(on_time.where(F.col("side") == x) for x in ("big", "small")), 60_000)
    for name, statuses in (("matched", ["matched"]), ("unmatched", ["big_only", "small_only"]), ("replaced", ["replaced"])):
        if name in job.outputs:
            found = job.read(spark, name)
            assert rows_of(found) == rows_of(expected.where(F.col("status").isin(statuses)), found.columns)
    assert late and {r["big_record_id"] or r["small_record_id"] for r in job.read(spark, "late").collect()} == late


def plain_sessions(rows, gap=120_000):
    """Sessions and late rows, by walking the arrivals of all classes."""
    top, live, closed, late = None, [], [], set()
    for r in rows:
        wm = None if top is None else top - gap - 1
        top = r["ts_ms"] if top is None else max(top, r["ts_ms"])
        if wm is not None:
            closed += [s for s in live if s[3] - 1 <= wm]
            live = [s for s in live if s[3] - 1 > wm]
        if r["score"] is None:
            continue
        new = (r["row_id"], r["class_name"], r["ts_ms"], r["ts_ms"] + gap, 1, r["score"])
        met = [s for s in live if s[1] == new[1] and s[2] <= new[3] and s[3] >= new[2]]
        if not met and wm is not None and new[3] - 1 <= wm:
            late.add(r["row_id"])
            continue
        live = [s for s in live if s not in met]
        ids, names, starts, ends, counts, totals = zip(new, *met)
        live.append((min(ids), names[0], min(starts), max(ends), sum(counts), sum(totals)))
    return sorted(closed + live), late


@pytest.mark.parametrize("cuts,seed", [(0, 1), (4, 7)])
def test_score_sessions(spark, sf0001, scratch_dir, cuts, seed):
    rows = read_table(spark, sf0001, "score_rows")
    job = run_in_batches(spark, lambda: score_sessions_job(scratch_dir), rows, ["row_id"], cuts, seed)
    sessions, late = plain_sessions(rows.orderBy("row_id").collect())
    found = job.read(spark, "sessions").select("first_row_id", "class_name", F.unix_millis("session_start"), F.unix_millis("session_end"),
                                               "rows", "total")
    assert sorted(map(tuple, found.collect())) == sessions
    assert late and {r["row_id"] for r in job.read(spark, "late").collect()} == late


@pytest.mark.parametrize("make_job,output,batch", [(version_changes_job, "changes", tracking.app_version_changes),
                                                   (model_dimension_job, "models", tracking.device_model_dimension)])
def test_tracking_jobs_equal_one_pass(spark, sf0001, scratch_dir, make_job, output, batch):
    rows = read_table(spark, sf0001, "track_msgs")
    job = run_in_batches(spark, lambda: make_job(scratch_dir), rows, ["arrived_at", "record_id"], 3, 5)
    expected = batch(spark, sf0001)
    assert rows_of(job.read(spark, output), expected.columns) == rows_of(expected) != []
