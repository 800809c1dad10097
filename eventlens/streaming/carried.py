"""Streams whose state is a table, with results that don't depend on where micro-batches are cut.

Spark's own watermark moves once per micro-batch, so what counts as late
depends on batching.  Jobs built on :class:`CarriedStream` judge every row by
the rows that arrived before it, and hold back whatever a later row could
still change.  A job is one function, the step.  It gets the new rows, the
state that the previous batch left and the highest values seen so far, and
returns finished rows by output, the new state and the new highest values.

State and outputs are written under the batch's number.  A batch that runs
again after a failure or a restart therefore replaces what it wrote before.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlens.sources.sinks import read_batches, write_batch

END = (1 << 62) - 1  # a watermark that every row has passed


@dataclass
class Step:
    """What a batch leaves: finished rows by output name, the state and the marks for the next batch."""

    outputs: dict[str, DataFrame]
    state: DataFrame
    marks: dict[str, int]
    cached: list[DataFrame] = field(default_factory=list)


@dataclass
class CarriedStream:
    """A continuous job below the folder ``root``.

    ``step(rows, state, marks, ended)`` does the work of one batch; ``ended`` tells
    that no more rows will come.  ``outputs`` gives the schema of each output.
    """

    root: str
    step: Callable[[DataFrame, DataFrame, dict[str, int], bool], Step]
    state_schema: str
    outputs: dict[str, str]

    def _advance(self, rows: DataFrame, batch_id: int, ended: bool) -> None:
        spark, state, marks = rows.sparkSession, None, {}
        if batch_id > 0:
            # Every batch writes its state; if it can't be read, the job must stop rather than lose rows.
            before = f"{self.root}/state/v={batch_id - 1}"
            state = spark.read.schema(self.state_schema).parquet(f"{before}/rows")
            marks = json.loads(spark.read.parquet(f"{before}/marks").first()["marks"])
        else:
            state = spark.createDataFrame([], self.state_schema)
        done = self.step(rows, state, marks, ended)
        if not ended:
            held = f"{self.root}/state/v={batch_id}"
            done.state.write.mode("overwrite").parquet(f"{held}/rows")
            spark.createDataFrame([(json.dumps(done.marks),)], "marks string").write.mode("overwrite").parquet(f"{held}/marks")
        for name, found in done.outputs.items():
            write_batch(found, f"{self.root}/{name}", batch_id)
        for df in done.cached:
            df.unpersist()

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Do one micro-batch; the function that ``foreachBatch`` calls."""
        self._advance(rows, batch_id, False)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Run over the present input and stop, or as ``trigger`` says, such as ``{"processingTime": "1 minute"}``."""
        return (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())

    def finish(self, spark: SparkSession, last_batch_id: int, schema: StructType) -> None:
        """Emit what still waits at the end of a bounded input, as the batch after ``last_batch_id``.

        The state stays as it was: if the job goes on later after all, the next batch replaces this output.
        """
        self._advance(spark.createDataFrame([], schema), last_batch_id + 1, True)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """All rows written to an output so far."""
        return read_batches(spark, f"{self.root}/{name}", self.outputs[name])


def raised(marks: dict[str, int], found: dict[str, int | None]) -> dict[str, int]:
    """The marks, each raised to a higher value where a batch had one."""
    known = {name: value for name, value in found.items() if value is not None}
    return marks | {name: max(value, marks.get(name, value)) for name, value in known.items()}
