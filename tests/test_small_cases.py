"""Small hand-built cases with known answers, run through the jobs on tiny tables."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from eventlens.functions.orders import parse_orders_strict
from eventlens.functions.tracking import parse_tracking
from eventlens.plans import amounts, cohorts, orders, scores, tracking
from eventlens.streaming.orders import GoodsAsofJob

BASE = 1_638_761_400_000  # epoch ms; every small time below is an offset from it
T0 = datetime(2021, 12, 6, 3, 30, tzinfo=timezone.utc)
T0_NAIVE = T0.replace(tzinfo=None)  # collected timestamps come back as naive UTC
MIN = 60_000


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


SCORE_SCHEMA = "row_id long, class_name string, ts_ms long, gap_ms int, student string, score long"


def scores_table(spark, folder, rows):
    """rows: (class, ts offset ms, score) or (class, ts offset, score, student, gap)."""
    full = []
    for i, r in enumerate(rows):
        cls, off, score = r[0], r[1], r[2]
        student = r[3] if len(r) > 3 else f"s{i}"
        gap = r[4] if len(r) > 4 else None
        full.append((i + 1, cls, BASE + off, gap, student, score))
    write(spark, folder, "score_rows", full, SCORE_SCHEMA)


def test_count_windows_drop_the_short_tail(spark, scratch_dir):
    scores_table(spark, scratch_dir, [("c", i, 100) for i in range(7)] + [("c", 9, None)])
    got = [r["total"] for r in scores.count_window_sums(spark, scratch_dir).orderBy("group_index").collect()]
    assert got == [300, 300]


def test_running_totals_and_truncated_means(spark, scratch_dir):
    rows = [("class1", 0, 100), ("class1", 1, 78), ("class1", 2, 99),
            ("class2", 3, 81), ("class2", 4, 59), ("class2", 5, 97)]
    scores_table(spark, scratch_dir, rows)
    totals = {r["class_name"]: r["running_total"] for r in scores.cumulative_every_n(spark, scratch_dir).collect()}
    assert totals == {"class1": 277, "class2": 237}
    means = {r["class_name"]: r["avg_truncated"] for r in scores.class_avg_truncated(spark, scratch_dir).collect()}
    assert means == {"class1": 92.0, "class2": 79.0}


def test_true_mean_and_first_row_carry(spark, scratch_dir):
    rows = [("class1", 0, 100), ("class1", 1, 40), ("class1", 2, 60), ("class1", 3, 20),
            ("class2", 4, 60), ("class2", 5, 20), ("class2", 6, 30), ("class2", 7, 50)]
    scores_table(spark, scratch_dir, rows)
    avg = {r["class_name"]: r["avg_score"] for r in scores.class_avg_count_window(spark, scratch_dir).collect()}
    assert avg == {"class1": 55.0, "class2": 40.0}
    rows = [("class1", i, s, "张三" if i == 0 else None) for i, s in enumerate([100, 30, 70, 50, 40, 10])]
    rows += [("class2", 10 + i, 10) for i in range(4)]
    scores_table(spark, scratch_dir, rows)
    got = [tuple(r) for r in scores.class_sum_keep_first(spark, scratch_dir).select("class_name", "student", "total").collect()]
    assert got == [("class1", "张三", 300)]


def test_evictors(spark, scratch_dir):
    scores_table(spark, scratch_dir, [("k", t, 100) for t in (0, 1, 4, 5, 3_600_000)])
    last2 = scores.keep_last_n_window(spark, scratch_dir).orderBy("window_start").first()
    assert (last2["kept"], last2["total"]) == (2, 200)
    recent = scores.keep_recent_window(spark, scratch_dir, span_ms=2).orderBy("window_start").first()
    assert (recent["kept"], recent["total"]) == (2, 200)
    scores_table(spark, scratch_dir, [("k", t, v) for t, v in [(0, 101), (1, 100), (3, 90), (4, 110), (5, 200), (3_600_000, 100)]])
    delta = scores.keep_within_delta_window(spark, scratch_dir, threshold=100).orderBy("window_start").first()
    assert (delta["kept"], delta["total"]) == (3, 411)


def test_sessions_fixed_dynamic_and_keyless(spark, scratch_dir):
    minutes = [0, 1, 2, 5, 6, 7, 8, 10, 13]
    scores_table(spark, scratch_dir, [("k", m * MIN, 100) for m in minutes])
    got = [(r["session_start"], r["session_end"], r["total"])
           for r in scores.score_session_windows(spark, scratch_dir).orderBy("session_start").collect()]
    assert [(int((s - T0_NAIVE).total_seconds() // 60), int((e - T0_NAIVE).total_seconds() // 60), t) for s, e, t in got] == \
        [(0, 4, 300), (5, 12, 500), (13, 15, 100)]
    keyless = [r["total"] for r in scores.global_score_sessions(spark, scratch_dir).orderBy("session_start").collect()]
    assert keyless == [300, 500, 100]
    rows = [("k", m * MIN, 100, "s", 2 * MIN) for m in (0, 1, 2)] + [("k", m * MIN, 100, "s", 4 * MIN) for m in (5, 8, 10, 13)]
    rows.append(("k", 30 * MIN, 100, "s", None))  # a row without a gap is left out
    scores_table(spark, scratch_dir, rows)
    dyn = [(int((r["session_start"] - T0_NAIVE).total_seconds() // 60), int((r["session_end"] - T0_NAIVE).total_seconds() // 60), r["total"])
           for r in scores.score_dynamic_gap_sessions(spark, scratch_dir).orderBy("session_start").collect()]
    assert dyn == [(0, 4, 300), (5, 17, 400)]


def test_watermark_lateness_and_revisions(spark, scratch_dir):
    scores_table(spark, scratch_dir, [("a", t, 100) for t in range(5)] + [("b", 5, 100), ("b", 6, 100)])
    wm = [r["wm"] for r in scores.lateness_audit(spark, scratch_dir, slice_rows=2).orderBy("row_id").collect()]
    assert wm == [None] + [BASE + t - 1 for t in range(6)]
    hour = 3_600_000
    order = [0, 1, 2, 3, 4, 5, 10, 11, 5, 12, 7, 4]
    scores_table(spark, scratch_dir, [("k", t * hour // 10 - BASE % hour, 100) for t in order])
    em = [(r["emission"], r["total"], r["revision"])
          for r in scores.allowed_lateness_windows(spark, scratch_dir, grace_ms=hour // 5, slice_rows=3)
          .orderBy("window_start", "emission").collect()]
    assert em[:2] == [(0, 600, False), (1, 700, True)]
    order = [0, 1, 5, 10, 2, 3, 4]
    scores_table(spark, scratch_dir, [("k", t * hour // 10 - BASE % hour, 100) for t in order])
    split = {r["row_id"]: (r["status"], r["window_total"]) for r in scores.late_row_split(spark, scratch_dir).collect()}
    assert [split[i][0] for i in range(1, 8)] == ["on_time"] * 4 + ["late"] * 3
    assert split[1][1] == 300


def test_trailing_sum_counts_equal_times_once(spark, scratch_dir):
    lines = [(i + 1, f"acct,{BASE + t},n,100") for i, t in enumerate([0, 1, 2, 5, 6, 7, 10])]
    lines += [(8, "acct,  12,n,1"), (9, ""), (10, "acct,20,n,NaN")]  # made-up malformed lines, left out
    write(spark, scratch_dir, "amount_lines", lines, "line_id long, line string")
    got = [r["trailing_sum"] for r in amounts.trailing_amount_sum(spark, scratch_dir, span_ms=2, slice_ms=3).orderBy("line_id").collect()]
    assert got == [100, 200, 200, 100, 200, 200, 100]


def test_triggered_episodes(spark, scratch_dir):
    s = 1000
    lines = [(i + 1, f"acct,{BASE + t * s},n,{a}") for i, (t, a) in enumerate([(0, 500), (10, 50), (60, 300), (130, 20), (131, 40)])]
    write(spark, scratch_dir, "amount_lines", lines, "line_id long, line string")
    got = [(r["opened_line_id"], r["total"]) for r in amounts.triggered_amount_sum(spark, scratch_dir).orderBy("opened_ts").collect()]
    assert got == [(2, 370.0), (5, 40.0)]


def test_top_k_amounts(spark, scratch_dir):
    vals = [2, 3, 1, 7, 9, 10, 6, 8, 5, 11]
    write(spark, scratch_dir, "amount_lines", [(i + 1, f"k,{BASE},n,{v}") for i, v in enumerate(vals)], "line_id long, line string")
    got = [r["amount"] for r in amounts.top_k_amounts(spark, scratch_dir, k=5).orderBy("rank").collect()]
    assert got == [11, 10, 9, 8, 7]


def _track(record_id, minute, user, version, model="x", date="20211206"):
    value = json.dumps({"basicProp": {"user_id": user, "event_code": "_AppView", "_date": date,
                                      "_datetime": BASE + minute * MIN},
                        "properties": {"_app_version": version, "_app_name": "app", "_model": model}},
                       ensure_ascii=False)
    return (record_id, "app_track", 0, record_id, T0 + timedelta(minutes=minute), str(user), value)


TRACK_SCHEMA = ("record_id long, topic string, kafka_partition int, kafka_offset long, arrived_at timestamp, "
                "msg_key string, value string")


def test_version_changes_and_models(spark, scratch_dir):
    rows = [_track(1, 0, 7, "A", "x"), _track(2, 1, "7", "A", "x"), _track(3, 2, 7, "", None),
            _track(4, 3, 7, "B", None), _track(5, 4, 7, "A", "y")]
    rows += [(6, "app_track", 0, 6, T0, "7", '{"basicProp":{"user_id":'), (7, "app_track", 0, 7, T0, "7", "{}"),
             (8, "app_track", 0, 8, T0, None, None), (9, "app_track", 0, 9, T0, None, "[1,2]")]
    write(spark, scratch_dir, "track_msgs", rows, TRACK_SCHEMA)
    facts = [(r["record_id"], r["app_version"]) for r in tracking.app_version_changes(spark, scratch_dir).orderBy("record_id").collect()]
    assert facts == [(4, "B"), (5, "A")]
    status = {r["record_id"]: r["status"] for r in tracking.tracking_ingest(spark, scratch_dir).collect()}
    assert (status[3], status[6], status[7], status[8], status[9]) == ("no_version", "malformed", "missing_part",
                                                                       "null_message", "malformed")
    models = sorted(r["line"] for r in tracking.device_model_dimension(spark, scratch_dir).collect())
    assert models == ["x&x", "y&y", "未知&未知"]


def test_goods_asof_and_snapshot(spark, scratch_dir):
    def order(rid, minute):
        return (rid, "big_orders", 0, rid, T0 + timedelta(minutes=minute),
                json.dumps({"ts": BASE + minute * MIN, "orderId": f"o{rid}", "userId": "1", "goodsId": 5, "price": 10, "cityId": 1}))

    def goods(rid, minute, name, removed, flag="isRemove"):
        return (rid, "goods_changes", 0, rid, T0 + timedelta(minutes=minute),
                json.dumps({"goodsId": 5, "goodsName": name, flag: removed}))

    schema = "record_id long, topic string, kafka_partition int, kafka_offset long, arrived_at timestamp, value string"
    write(spark, scratch_dir, "order_msgs", [order(1, 0), order(3, 2), order(5, 4), order(7, 5), order(8, 6)], schema)
    write(spark, scratch_dir, "goods_msgs", [goods(2, 1, "a", False), goods(4, 3, "b", False, "remove"),
                                             goods(6, 5, "b", True), goods(9, 6, "c", False)], schema)
    got = [r["goods_name"] for r in orders.order_goods_asof(spark, scratch_dir).orderBy("record_id").collect()]
    assert got == [None, "a", "b", None, "c"]
    snap = [tuple(r) for r in orders.goods_snapshot(spark, scratch_dir).collect()]
    assert snap == [(5, "c", 9)]


def test_matching_and_pairing(spark, scratch_dir):
    schema = "record_id long, topic string, kafka_partition int, kafka_offset long, arrived_at timestamp, value string"

    def msg(rid, topic, oid, sec):
        return (rid, topic, 0, rid, T0 + timedelta(seconds=sec),
                json.dumps({"ts": BASE + sec * 1000, "orderId": oid, "userId": "u", "goodsId": 1, "price": 1, "cityId": 1}))

    write(spark, scratch_dir, "order_msgs", [msg(1, "big_orders", "p", 0), msg(2, "small_orders", "p", 0),
                                             msg(3, "big_orders", "q", 0), msg(4, "small_orders", "q", 60),
                                             msg(5, "big_orders", "r", 0), msg(6, "small_orders", "r", 61),
                                             (7, "big_orders", 0, 7, T0, None)], schema)
    status = sorted(r["status"] for r in orders.order_match(spark, scratch_dir).collect())
    assert status == ["big_only", "matched", "matched", "small_only"]
    write(spark, scratch_dir, "order_msgs", [msg(1, "big_orders", "s", 0), msg(2, "big_orders", "s", 10),
                                             msg(3, "small_orders", "s", 20), msg(4, "small_orders", "s", 30)], schema)
    got = sorted((r["status"], r["big_record_id"], r["small_record_id"]) for r in orders.order_pair_once(spark, scratch_dir).collect())
    assert got == [("matched", 2, 3), ("replaced", 1, None), ("small_only", None, 4)]


def test_segments(spark, scratch_dir):
    rows = [(1, "s:a", 11, "add"), (2, "s:a", 12, "ADD"), (3, "s:a", 12, "remove"), (4, "s:b", 11, "add"),
            (5, "s:b", None, "add"), (6, "s:b", -3, "add"), (7, "s:c", 99, "add"), (8, "s:c", None, "clear"),
            (9, "s:a", 12, "remove"), (10, "s:d", 11, "add")]
    write(spark, scratch_dir, "cohort_changes", [(c, k, m, a, T0) for c, k, m, a in rows],
          "change_id long, set_key string, member_id long, action string, changed_at timestamp")
    members = sorted(tuple(r) for r in cohorts.segment_sets_update(spark, scratch_dir).collect())
    assert members == [("s:a", 11), ("s:b", 11), ("s:d", 11)]
    eq = {(r["set_a"], r["set_b"]): (r["equal"], r["only_a"], r["only_b"]) for r in cohorts.segment_equality(spark, scratch_dir).collect()}
    assert eq[("s:a", "s:b")] == (True, 0, 0)
    assert eq[("s:a", "s:c")] == (False, 1, 0)
    assert len(eq) == 6
    present = {r["change_id"]: r["present"] for r in cohorts.segment_membership(spark, scratch_dir).collect()}
    assert present[1] and not present[2] and not present[6] and not present[7]


def test_id_sets_hold_every_member(spark, scratch_dir):
    from eventlens.operators.idsets import idset_build, idset_contains, idset_stats
    ids = spark.createDataFrame([("k", i) for i in range(100)] + [("k", 63), ("k", -1), ("k", None)], "key string, m long")
    sets = idset_build(ids, ["key"], "m")
    stats = idset_stats(sets, ["key"]).first()
    assert (stats["cardinality"], stats["min_member"], stats["max_member"], stats["checksum"]) == (100, 0, 99, 4950)
    probes = spark.createDataFrame([("k", 11), ("k", 100), ("k", -1)], "key string, m long")
    got = {r["m"]: r["present"] for r in idset_contains(sets, probes, ["key"], "m").collect()}
    assert got == {11: True, 100: False, -1: False}


def test_id_sets_know_their_bounds(spark):
    from eventlens.operators.idsets import idset_build, idset_stats
    cases = {"last bit alone": [63], "last bits": [62, 63, 191], "first bit": [64, 127], "all": list(range(64))}
    rows = spark.createDataFrame([(key, i) for key, held in cases.items() for i in held], "key string, m long")
    found = {r["key"]: tuple(r)[1:] for r in idset_stats(idset_build(rows, ["key"], "m"), ["key"]).collect()}
    assert found == {key: (len(held), min(held), max(held), sum(held)) for key, held in cases.items()}


def test_active_users_of_a_day_with_one_user(spark, scratch_dir):
    # A tracking message made up for this test; its user is the last one of a 64-bit word.
    value = json.dumps({"basicProp": {"event_code": "_AppView", "user_id": 127, "_date": "20240304"}, "properties": {}})
    at = datetime(2024, 3, 4, tzinfo=timezone.utc)
    write(spark, scratch_dir, "track_msgs", [(1, "app_track", at, "127", value)],
          "record_id long, topic string, arrived_at timestamp, msg_key string, value string")
    assert [tuple(r) for r in cohorts.daily_active_union(spark, scratch_dir).collect()] == [("20240304", 1, 127, 127, 127)]


def test_lost_state_stops_the_job(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        GoodsAsofJob(scratch_dir)._state(spark, 3)


def test_tracking_messages_hold_exactly_one_object_with_two_parts(spark):
    # Messages made up for this test, most of them damaged on purpose.
    good = '{"basicProp":{"user_id":7},"properties":{"_app_version":"1.2"}}'
    cases = {good: "ok", f" {good} ": "ok", f"{good} x": "malformed", good + good: "malformed", f"{good},{good}": "malformed",
             good + "]": "malformed", good + "}": "malformed", good[:-1]: "malformed", "ping": "malformed", " ": "malformed",
             "null": "malformed", "[]": "malformed", f"[{good}]": "malformed", "{}": "missing_part",
             '{"basicProp":"{\\"user_id\\":7}","properties":{"_app_version":"1.2"}}': "missing_part",
             '{"basicProp":{"user_id":7},"properties":[1]}': "missing_part",
             '{"basicProp":3,"properties":{"_app_version":"1.2"}}': "missing_part",
             '{"basicProp":{},"properties":{"_app_version":"1.2"}}': "no_user",
             '{"basicProp":{"user_id":"7"},"properties":{"_app_version":""}}': "no_version"}
    rows = parse_tracking(spark.createDataFrame([(v,) for v in cases], "value string")).collect()
    assert {r["value"]: r["status"] for r in rows} == cases
    assert {r["bp"]["user_id"] for r in rows if r["status"] == "ok"} == {"7"}


@pytest.mark.parametrize("after", [" x", "{}", ",{}", "]", "}"])
def test_strict_orders_fail_on_text_after_the_object(spark, after):
    order = '{"ts":5,"orderId":"a","userId":9,"price":3}'
    good = parse_orders_strict(spark.createDataFrame([(order,), (None,)], "value string")).collect()
    assert [(r["ts"], r["order_id"], r["user_id"], r["goods_id"], r["price"]) for r in good] == [(5, "a", "9", None, 3)]
    with pytest.raises((PySparkException, Py4JJavaError), match="(?i)malformed"):
        parse_orders_strict(spark.createDataFrame([(order + after,)], "value string")).collect()


def test_huge_amounts_neither_end_a_run_nor_swallow_small_ones(spark, scratch_dir):
    lines = ["a,1000,x,0.25", "a,1000,x,1e18", "b,1000,x,-0.05", "b,1001,x,-0.1", "c,5,x,1e300"]
    write(spark, scratch_dir, "amount_lines", list(enumerate(lines, 1)), "line_id long, line string")
    sums = {r["line_id"]: (r["trailing_sum"], r["trailing_rows"])
            for r in amounts.trailing_amount_sum(spark, scratch_dir).collect()}
    assert sums == {1: (0.25, 1), 2: (1e18, 2), 3: (-0.05, 1), 4: (pytest.approx(-0.15), 2), 5: (1e300, 1)}
    means = {r["key"]: r["avg_truncated"] for r in amounts.tumbling_amount_sums(spark, scratch_dir).collect()}
    assert means == {"a": 5e17, "b": -0.07, "c": None}


def test_oversized_values_leave_other_rows_alone(spark, scratch_dir):
    # Times and prices made up to be far too large.
    huge = 99_999_999_999_999_999
    write(spark, scratch_dir, "amount_lines", [(1, "a,1000,x,2"), (2, f"a,{huge},x,3")], "line_id long, line string")
    assert [r["total"] for r in amounts.tumbling_amount_sums(spark, scratch_dir).collect()] == [2]
    assert [r["total"] for r in amounts.sliding_amount_sums(spark, scratch_dir).collect()] == [2] * 4
    at = datetime(2024, 3, 4, tzinfo=timezone.utc)
    values = [{"ts": ts, "orderId": "o", "userId": user, "price": price, "cityId": 1}
              for ts, user, price in ((1000, "u", 5), (huge, "u", 7), (1000, "v", 2**63 - 1), (1000, "v", 2**63 - 1))]
    write(spark, scratch_dir, "order_msgs", [(i, "big_orders", at, json.dumps(v)) for i, v in enumerate(values)],
          "record_id long, topic string, arrived_at timestamp, value string")
    assert [(r["user_id"], r["cost"]) for r in orders.top_city_spenders(spark, scratch_dir).collect()] == [("u", 5), ("v", None)]
    assert [(r["spend"], r["orders"]) for r in orders.city_window_spend(spark, scratch_dir).collect()] == [(None, 3)]


def test_no_episode_at_all(spark, scratch_dir):
    write(spark, scratch_dir, "amount_lines", [(1, "a,1000,x,500")], "line_id long, line string")
    assert amounts.triggered_amount_sum(spark, scratch_dir).collect() == []
