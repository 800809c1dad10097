"""A bitmap of keys: it finds most rows that a join would drop before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.texts import free_name
from eventlens.session import saved

BITS = 1 << 25  # sent to every executor as 524,288 rows of 64 bits at most, however many keys there are


def split_by_keys(rows: DataFrame, key: str | Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two parts of ``rows``: those whose ``key`` may be in the only column of ``keys``, and those whose key is not.

    Keys are compared as long integers.  Some rows of the first part are false alarms, so an
    exact join has to follow; the second part needs none.  Rows without a key may be in either.
    """
    at, held = free_name(rows, "key_at"), free_name(rows, "key_bits")

    def place(value: str | Column) -> Column:
        number = F.col(value) if isinstance(value, str) else value
        return F.xxhash64(number.cast("long")).bitwiseAND(F.lit(BITS - 1))

    def bit(value: str | Column) -> Column:
        return place(value).bitwiseAND(F.lit(63)).cast("int")

    name = F.col(keys.columns[0])
    bits = saved(keys.groupBy(F.shiftright(place(name), 6).alias(at))
                 .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(name))).alias(held)), "key-bits")
    marked = rows.join(F.broadcast(bits), F.shiftright(place(key), 6) == F.col(at), "left")
    found = F.coalesce(F.getbit(F.col(held), bit(key)), F.lit(0)) == 1
    return marked.where(found).drop(at, held), marked.where(~found).drop(at, held)
