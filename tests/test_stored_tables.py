"""Stored tables that are kept up to date, against plain folds over the same rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.plans import loads
from eventlens.plans.orders import goods_changes
from eventlens.plans.tracking import track_msgs
from eventlens.sources.stored import StoredTable
from eventlens.sources.tables import read_table


def test_a_version_is_published_whole(spark, scratch_dir):
    table = StoredTable(f"{scratch_dir}/t", "n long")
    assert table.read(spark).count() == 0
    old = table.publish(spark.range(3).withColumnRenamed("id", "n"))
    with pytest.raises(Exception, match="stop"):
        table.publish(old.select(F.raise_error(F.lit("stop")).cast("long").alias("n")))
    assert table.read(spark).count() == 3
    assert table.publish(old.unionByName(old)).count() == 6 and old.count() == 3


def test_goods_merge_in_parts(spark, odd, scratch_dir):
    changes, table = goods_changes(spark, odd), StoredTable(f"{scratch_dir}/goods", loads.GOODS)
    middle = changes.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
    early = F.unix_micros("arrived_at") <= middle
    for part in (changes.where(early), changes.where(~early), changes.where(~early)):
        merged = loads.merge_goods(table, part)
    assert sorted(merged.collect()) == sorted(loads.goods_snapshot(spark, odd).collect())


def test_an_event_day_can_be_loaded_again(spark, sf0001, scratch_dir):
    raw = track_msgs(spark, sf0001)
    days = sorted(r[0] for r in raw.select(F.to_date("arrived_at")).distinct().collect())[:3]
    spark.createDataFrame([], loads.EVENTS).write.partitionBy("load_day", "event_day").parquet(f"{scratch_dir}/events")
    seen = []
    for day in (*days, days[1]):
        loads.load_event_day(raw, f"{scratch_dir}/events", day)
        seen.append(sorted(map(repr, loads.read_events(spark, f"{scratch_dir}/events").collect())))
    assert seen[2] == seen[3] and len(seen[1]) < len(seen[2])


def test_segment_sizes_day_by_day(spark, odd):
    rows = read_table(spark, odd, "cohort_changes").withColumn("day", F.to_date("changed_at")).orderBy("change_id").collect()
    held, start, expected = defaultdict(set), {}, {}
    for r in rows:
        if (r["day"], r["set_key"]) not in expected:
            start[r["day"], r["set_key"]] = set(held[r["set_key"]])
        members, action = held[r["set_key"]], r["action"].lower()
        if action == "clear" and (r["member_id"] is None or r["member_id"] >= 0):
            members.clear()
        elif r["member_id"] is not None and r["member_id"] >= 0:
            (members.add if action == "add" else members.discard)(r["member_id"])
        before = start[r["day"], r["set_key"]]
        expected[r["day"], r["set_key"]] = (len(members), len(members - before), len(before - members))
    found = {(r["day"], r["set_key"]): tuple(r)[2:] for r in loads.segment_size_history(spark, odd).collect()}
    assert found == expected
