"""Scalar helpers: unknown filling, UTC buckets, delimited text, version order."""

from pyspark.sql import functions as F

from eventlens.functions.text import delimited, fill_unknown, format_local, utc_hour, utc_timestamp_text
from eventlens.functions.versions import is_downgrade

MS = 1_709_729_255_492  # 2024-03-06 12:47:35.492 UTC


def test_time_buckets(spark):
    row = spark.range(1).select(
        utc_hour(F.lit(MS)).alias("h"), utc_timestamp_text(F.lit(MS)).alias("t"),
        format_local(F.lit(MS), "yyyyMMdd HH", "Asia/Shanghai").alias("sh"),
        utc_hour(F.lit(-1)).alias("before_epoch")).first()
    assert (row["h"], row["t"], row["sh"], row["before_epoch"]) == ("12", "2024-03-06 12:47:35.492", "20240306 20", "23")


def test_fill_and_delimit(spark):
    df = spark.createDataFrame([(None, "", " ", "x")], "a string, b string, c string, d string")
    row = df.select(*[fill_unknown(F.col(c)).alias(c) for c in "abcd"],
                    delimited([F.col("a"), F.col("d"), F.lit(7)]).alias("line"),
                    delimited([F.col("a"), F.col("d")], "&").alias("amp")).first()
    assert (row["a"], row["b"], row["c"], row["d"]) == ("未知", "未知", " ", "x")
    assert (row["line"], row["amp"]) == ("null,x,7", "null&x")


def test_version_order(spark):
    pairs = [("2.1.3", "2.1.4", True), ("2.1.10", "2.1.9", False), ("2.1", "2.1.0", True), ("2.1.3", "2.1.3", False),
             ("2.2.0-rc1", "2.3", False), (" 2.1.3", "2.1.4", False), ("10.0", "9.9", False)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "new string, old string")
    got = [r[0] for r in df.select(is_downgrade(F.col("new"), F.col("old"))).collect()]
    assert got == [p[2] for p in pairs]
