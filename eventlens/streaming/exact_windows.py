"""Tumbling-window streams with a row-exact watermark, emitted once per closed window.

Spark's streaming watermark moves once per micro-batch, so a row can be kept
or dropped depending on how the input was batched.  These jobs judge every
row against the watermark it would see arriving alone:

``wm = (largest event time of earlier rows) - lag``, and a row is late when
``wm >= window_end - 1 ms``.

Each micro-batch (``foreachBatch``):

1. computes ``wm`` per row from the high-water mark of earlier batches and a
   running maximum over the batch's arrival order (two-level, see
   :mod:`eventlens.operators.sequence`);
2. writes late rows to the ``late`` side output;
3. adds the on-time rows' partial aggregates to the open-window state;
4. moves windows the new watermark has closed to the output, ranked, and
   keeps the rest as state.

State is a versioned table (``state/v=<batch>``) and every output folder is
keyed by batch id, so a replayed batch rewrites exactly what it wrote before.
:meth:`ExactWindowJob.flush` closes the remaining windows when a bounded
input has been fully read, as an end-of-input watermark would.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import time_of_ms
from eventlens.operators.sequence import keyed_scan
from eventlens.sources.sinks import write_batch


@dataclass
class ExactWindowJob:
    """One windowed ranking stream.

    ``prepare`` turns raw batch rows into rows with ``ts_ms`` (event time),
    the ``order`` columns (arrival order) and the ``groups`` and ``measure``
    columns; only those rows move the watermark.  ``split`` never falls along ``order`` and
    spreads a batch over tasks.  ``rank`` turns closed
    window aggregates (``window_start``, ``window_end``, groups, ``value``)
    into output rows.
    """

    root: str
    prepare: Callable[[DataFrame], DataFrame]
    order: Sequence[str]
    groups: Sequence[str]
    measure: Column
    split: Column
    size_ms: int
    lag_ms: int
    rank: Callable[[DataFrame], DataFrame]
    state_schema: str

    @property
    def out_path(self) -> str:
        return f"{self.root}/out"

    @property
    def late_path(self) -> str:
        return f"{self.root}/late"

    def _state_path(self, version: int) -> str:
        return f"{self.root}/state/v={version}"

    def _read_state(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame, int | None]:
        if batch_id > 0:
            # Every batch writes its state; if it can't be read, the job must stop rather than lose open windows.
            windows = spark.read.schema(self.state_schema).parquet(f"{self._state_path(batch_id - 1)}/windows")
            return windows, spark.read.parquet(f"{self._state_path(batch_id - 1)}/mark").first()["mark"]
        return spark.createDataFrame([], self.state_schema), None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        windows, mark = self._read_state(spark, batch_id)
        rows = self.prepare(batch).where(time_of_ms(F.col("ts_ms")).isNotNull()).withColumn("_v", self.measure)
        scanned = keyed_scan(rows, [], list(self.order), self.split, max_before={"ts": F.col("ts_ms")})
        prior = F.greatest(F.col("before_ts"), F.lit(mark).cast("long"))
        start = F.floor(F.col("ts_ms") / F.lit(self.size_ms)) * self.size_ms
        judged = (scanned.withColumn("_start", start.cast("long"))
                  .withColumn("_late", F.coalesce(prior - F.lit(self.lag_ms) >= F.col("_start") + self.size_ms - 1,
                                                  F.lit(False))))
        judged = judged.persist()
        write_batch(judged.where("_late").drop("_late", "before_ts", "_start", "_v"), self.late_path, batch_id)
        fresh = (judged.where(~F.col("_late"))
                 .groupBy(F.timestamp_millis("_start").alias("window_start"),
                          F.timestamp_millis(F.col("_start") + self.size_ms).alias("window_end"), *self.groups)
                 .agg(F.try_sum("_v").alias("value")))
        merged = (windows.unionByName(fresh).groupBy("window_start", "window_end", *self.groups)
                  .agg(F.try_sum("value").alias("value")))
        top = judged.agg(F.max("ts_ms").alias("m")).first()["m"]
        new_mark = max(v for v in (mark, top) if v is not None) if (mark is not None or top is not None) else None
        if new_mark is None:
            closed_cond = F.lit(False)
        else:
            closed_cond = F.lit(new_mark - self.lag_ms) >= F.unix_millis("window_end") - 1
        merged = merged.withColumn("_closed", closed_cond).persist()
        state_dir = self._state_path(batch_id)
        merged.where(~F.col("_closed")).drop("_closed").write.mode("overwrite").parquet(f"{state_dir}/windows")
        spark.createDataFrame([(new_mark,)], "mark long").write.mode("overwrite").parquet(f"{state_dir}/mark")
        write_batch(self.rank(merged.where("_closed").drop("_closed")), self.out_path, batch_id)
        merged.unpersist()
        judged.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Run over the present input and stop, or as ``trigger`` says, such as ``{"processingTime": "1 minute"}``."""
        return (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())

    def flush(self, spark: SparkSession, last_batch_id: int) -> None:
        """Emit every still-open window (end of a bounded input), as batch ``last_batch_id + 1``."""
        windows, _ = self._read_state(spark, last_batch_id + 1)
        write_batch(self.rank(windows), self.out_path, last_batch_id + 1)
