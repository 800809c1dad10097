"""Sinks and exports, and the shape of the physical plans."""

import json

from eventlens.plans import scores, tracking
from eventlens.sources.sinks import read_batches, write_batch, write_routes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_json_round_trip(spark, sf001):
    flat = {r["record_id"]: r.asDict() for r in tracking.flatten(tracking.track_msgs(spark, sf001)).collect()}
    exported = tracking.keyed_json_export(spark, sf001).collect()
    assert len(exported) == len(flat)
    for r in exported:
        value = json.loads(r["value"])
        source = flat[r["record_id"]]
        assert r["key"] == source["user_id"]
        for field in ("user_id", "event_code", "at_date", "app_id", "app_version", "country", "province", "model", "os"):
            assert value.get(field) == source[field]
        assert value.get("event_time_ms") == source["event_ms"]


def test_routes_are_written_to_their_own_folders(spark, sf001, scratch_dir):
    routed = tracking.split_by_event_code(spark, sf001)
    write_routes(routed, f"{scratch_dir}/routes")
    back = spark.read.parquet(f"{scratch_dir}/routes")
    assert back.count() == routed.count()
    assert {r["route"] for r in back.select("route").distinct().collect()} <= {"views", "clicks", "crashes", "other"}


def test_batch_outputs_are_idempotent(spark, scratch_dir):
    df = spark.range(5).withColumnRenamed("id", "x")
    write_batch(df, f"{scratch_dir}/out", 0)
    write_batch(df, f"{scratch_dir}/out", 0)  # a replayed batch replaces its own output
    write_batch(df.limit(2), f"{scratch_dir}/out", 1)
    assert read_batches(spark, f"{scratch_dir}/out", "x long").count() == 7
    assert read_batches(spark, f"{scratch_dir}/missing", "x long").count() == 0


def test_repartitioning_changes_no_result(spark, sf001):
    a = {tuple(r) for r in scores.cumulative_every_n(spark, sf001).collect()}
    b = {tuple(r) for r in scores.cumulative_every_n(spark, sf001, slice_rows=5).collect()}
    assert a == b


def test_text_lines_read_with_their_file(spark, scratch_dir):
    from eventlens.sources.lines import read_lines
    with open(f"{scratch_dir}/a.csv", "w") as f:
        f.write("1,2,3,pv,10\n\n1,2,3,buy,11\n")
    lines = read_lines(spark, f"{scratch_dir}/a.csv").collect()
    assert [r["line"] for r in lines] == ["1,2,3,pv,10", "", "1,2,3,buy,11"]
    assert all(r["file_name"].endswith("a.csv") for r in lines)
