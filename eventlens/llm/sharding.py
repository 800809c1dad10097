"""Shards of documents along a Hilbert curve through their metadata.

Each metadata dimension is quantised to 16 steps of about equally many rows.
A Hilbert curve visits the cells of that grid so that neighbours on the curve
are neighbours in every dimension; documents sorted by their place on it and
cut into runs give files with narrow ranges of all dimensions at once, which
readers can skip by their minimum and maximum.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.texts import free_name
from eventlens.session import saved

BITS = 4  # of each dimension's quantised value


def hilbert_index(point: tuple[int, ...], bits: int = BITS) -> int:
    """Place of a grid cell on the Hilbert curve (coordinates to their transposed index, after Skilling 2004)."""
    x, top = list(point), 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                swap = (x[0] ^ x[i]) & (q - 1)
                x[0] ^= swap
                x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = 0, top
    while q > 1:
        if x[-1] & q:
            flip ^= q - 1
        q >>= 1
    x = [value ^ flip for value in x]
    return int("".join(str(value >> b & 1) for b in range(bits - 1, -1, -1) for value in x), 2)


def _number(name: str) -> Column:
    """A numeric column with null before all else."""
    return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))


def _text_cuts(df: DataFrame, name: str) -> list[str | None]:
    """The values at which the steps of a text column end, by whole strings; null comes before all else."""
    values = df.groupBy(F.col(name).cast("string").alias("value")).count()
    # A saved order: the same parts are summed and ranked.
    values = saved(values.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "value-counts")
    parts = values.groupBy("part").agg(F.sum("count").alias("rows"))
    parts = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"),
                         F.sum("rows").over(Window.partitionBy()).alias("total"))
    up_to = F.sum("count").over(Window.partitionBy("part").orderBy("value")) + F.col("before")
    ranked = values.join(F.broadcast(parts), "part").withColumn("up_to", up_to)
    steps = 1 << BITS
    cuts = ranked.agg(*[F.min(F.when(F.col("up_to") * steps >= F.col("total") * i, F.struct("value")))
                        for i in range(1, steps)]).first()
    return [cut and cut["value"] for cut in cuts]


def curve_position(df: DataFrame, dimensions: list[str]) -> Column:
    """Each row's place on the curve through ``dimensions`` (two or three columns)."""
    steps = 1 << BITS
    numbers = [d for d in dimensions if isinstance(df.schema[d].dataType, T.NumericType)]
    cuts = dict(zip(numbers, df.agg(*[F.percentile_approx(_number(d), [i / steps for i in range(1, steps)], 10_000)
                                      for d in numbers]).first())) if numbers else {}
    cells = []
    for name in dimensions:
        if name in numbers:
            above = [_number(name) > F.lit(bound) for bound in cuts[name] or []]
        else:
            text = F.col(name).cast("string")
            above = [text.isNotNull() if bound is None else F.coalesce(text > F.lit(bound), F.lit(False))
                     for bound in _text_cuts(df, name)]
        cells.append(reduce(lambda a, b: a + b, [x.cast("int") for x in above], F.lit(0)))
    cell = reduce(lambda a, b: a * steps + b, cells)
    grid = product(range(steps), repeat=len(dimensions))
    return F.get(F.lit([hilbert_index(point) for point in grid]), cell)


def hilbert_shards(df: DataFrame, shards: int, dimensions: list[str], tie: str = "doc_id") -> DataFrame:
    """Cut ``df``, sorted along the curve, into ``shards`` runs whose row counts differ by one at most.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, without
    gaps); input columns with those names are replaced.  Rows in one cell follow
    ``tie``.  Null metadata sorts first.  With fewer rows than shards some
    shards stay empty.
    """
    at, part, row, before, total = (free_name(df, x) for x in ("at", "part", "row", "before", "total"))
    placed = df.withColumn(at, curve_position(df, dimensions))
    # A saved order: the same parts are counted and numbered.
    ranged = placed.repartitionByRange(at, tie).sortWithinPartitions(at, tie).withColumn(part, F.spark_partition_id())
    ranged = saved(ranged.withColumn(row, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))), "curve-order")
    # One row for each part of the sorted table.
    parts = ranged.groupBy(part).count()
    parts = parts.select(part, (F.sum("count").over(Window.orderBy(part)) - F.col("count")).alias(before),
                         F.sum("count").over(Window.partitionBy()).alias(total))
    numbered = ranged.join(F.broadcast(parts), part).withColumn(row, F.col(row) + F.col(before))
    shard = F.expr(f"int({row} * {shards} div {total})")
    # Shard s starts at the first row r with r * shards >= s * total.
    return (numbered.withColumn("shard", shard)
            .withColumn("slot", F.col(row) - F.expr(f"(shard * {total} + {shards - 1}) div {shards}"))
            .drop(at, part, row, before, total))
