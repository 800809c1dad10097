"""Comparison of all members of a group within tasks, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import saved


def in_blocks(members: DataFrame, key: str, most: int) -> DataFrame:
    """Deal the members of each ``key`` into blocks of about ``most`` rows and bring every two blocks together.

    ``members`` has a saved table's columns, ``id`` among them.  Adds ``block``, a row's own
    block, and ``one`` and ``two``, the pair it is sent for; rows are
    sorted by key and pair within their partition.  A group that fits one block is sent once.
    """
    long = saved(members.groupBy(key).count().where(F.col("count") > most)
                 .select(key, F.ceil(F.col("count") / most).alias("blocks")), "long-groups")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (members.join(long, key, "left").withColumn("block", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}))
    return (dealt.drop("blocks", "other").repartition(key, "one", "two").sortWithinPartitions(key, "one", "two"))


def block_pairs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, pa.Table | None]]:
    """The pairs of blocks in a partition made by :func:`in_blocks`; a block's pair with itself has no second table."""

    def pair(table: pa.Table) -> tuple[pa.Table, pa.Table | None]:
        one, two = table.column("one")[0], table.column("two")[0]
        if one.equals(two):
            return table, None
        mine = table.column("block").to_numpy() == one.as_py()
        return table.filter(pa.array(mine)), table.filter(pa.array(~mine))

    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = np.stack([held.column(c).to_numpy() for c in (key, "one", "two")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts[:-1]], cuts):
            if end - start > 1:
                yield pair(held.slice(start, end - start))
        held = held.slice(cuts[-1]) if len(cuts) else held
    if held is not None and held.num_rows > 1:
        yield pair(held)
