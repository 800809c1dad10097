"""Exact sets of non-negative integer ids as distributed bitmaps.

A set family is a table ``(<keys>, word_idx, word)``: member ``m`` is bit
``m % 64`` of the 64-bit ``word`` at ``word_idx = m div 64``.  Zero words are
never stored, so sets are sparse and have no capacity limit.  Building a set
is a ``bit_or`` aggregate (combined map-side, so a huge set costs a shuffle of
its words, not of its raw rows); union, intersection and symmetric difference
are aggregates or equi-joins on ``word_idx``; sizes are ``bit_count`` sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "word"
IDX = "word_idx"


def _bit(member: str) -> Column:
    return F.expr(f"shiftleft(1L, CAST(`{member}` % 64 AS INT))")


def idset_build(df: DataFrame, keys: Sequence[str], member: str) -> DataFrame:
    """Sets of ``member`` per ``keys``; null and negative ids are rejected (left out)."""
    ok = df.where(F.col(member).isNotNull() & (F.col(member) >= 0))
    return (ok.groupBy(*keys, F.shiftright(F.col(member), 6).alias(IDX))
            .agg(F.bit_or(_bit(member)).alias(WORD)))


# Bit j of a position index p (0..63) is set exactly for the positions in mask j,
# so the sum of set positions is the sum over j of 2^j * popcount(word & mask_j).
_POSITION_MASKS = [
    -0x5555555555555556,  # 0xAAAAAAAAAAAAAAAA: positions with bit 0 set
    -0x3333333333333334,  # 0xCCCCCCCCCCCCCCCC: positions with bit 1 set
    -0x0F0F0F0F0F0F0F10,  # 0xF0F0F0F0F0F0F0F0: positions with bit 2 set
    -0x00FF00FF00FF0100,  # 0xFF00FF00FF00FF00: positions with bit 3 set
    -0x0000FFFF00010000,  # 0xFFFF0000FFFF0000: positions with bit 4 set
    -0x0000000100000000,  # 0xFFFFFFFF00000000: positions with bit 5 set
]


def _bit_positions_sum(word: Column) -> Column:
    total = F.lit(0).cast("long")
    for j, mask in enumerate(_POSITION_MASKS):
        total = total + F.lit(1 << j).cast("long") * F.bit_count(word.bitwiseAND(F.lit(mask).cast("long")))
    return total


def _highest_bit(word: Column) -> Column:
    smeared = word
    for shift in (1, 2, 4, 8, 16, 32):
        smeared = smeared.bitwiseOR(F.shiftrightunsigned(smeared, shift))
    return F.bit_count(smeared) - 1


def _lowest_bit(word: Column) -> Column:
    smeared = word  # shifts can't overflow, as the negation of a word that holds bit 63 alone would
    for shift in (1, 2, 4, 8, 16, 32):
        smeared = smeared.bitwiseOR(F.shiftleft(smeared, shift))
    return 64 - F.bit_count(smeared)


def idset_stats(sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per set: ``cardinality``, ``min_member``, ``max_member`` and ``checksum`` (sum of members)."""
    w, i = F.col(WORD), F.col(IDX)
    per_word = sets.select(
        *keys, F.bit_count(w).cast("long").alias("_n"),
        (i * 64 + _lowest_bit(w)).alias("_lo"), (i * 64 + _highest_bit(w)).alias("_hi"),
        (i * 64 * F.bit_count(w) + _bit_positions_sum(w)).alias("_sum"))
    return per_word.groupBy(*keys).agg(
        F.sum("_n").alias("cardinality"), F.min("_lo").alias("min_member"), F.max("_hi").alias("max_member"),
        F.sum("_sum").alias("checksum"))


def idset_cardinality(sets: DataFrame, keys: Sequence[str], name: str = "cardinality") -> DataFrame:
    return sets.groupBy(*keys).agg(F.sum(F.bit_count(WORD)).cast("long").alias(name))


def idset_members(sets: DataFrame, keys: Sequence[str], member: str = "member_id") -> DataFrame:
    """The members of each set, one row each."""
    bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit(F.col(WORD), b) == 1)
    exploded = sets.select(*keys, IDX, F.explode(bits).alias("_bit"))
    return exploded.select(*keys, (F.col(IDX) * 64 + F.col("_bit")).alias(member))


def idset_contains(sets: DataFrame, probes: DataFrame, keys: Sequence[str], member: str,
                   out: str = "present") -> DataFrame:
    """Each probe row with ``out``: whether ``member`` is in its set (false for null or negative ids)."""
    p = probes.withColumn("_pidx", F.when(F.col(member) >= 0, F.shiftright(F.col(member), 6)))
    s = sets.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col(IDX).alias("_sidx"), F.col(WORD).alias("_sword"))
    cond = F.col("_pidx") == F.col("_sidx")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_s_{k}"))
    j = p.join(s, cond, "left")
    present = F.coalesce(F.getbit(F.col("_sword"), (F.col(member) % 64).cast("int")) == 1, F.lit(False))
    return j.select(*probes.columns, present.alias(out))


def _nonzero(df: DataFrame) -> DataFrame:
    return df.where(F.col(WORD) != 0)


def idset_union(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    return a.unionByName(b).groupBy(*keys, IDX).agg(F.bit_or(WORD).alias(WORD))


def idset_xor(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _nonzero(a.unionByName(b).groupBy(*keys, IDX).agg(F.bit_xor(WORD).alias(WORD)))


def _same_word(keys: Sequence[str]) -> Column:
    cond = F.col(f"_a.{IDX}") == F.col(f"_b.{IDX}")
    for k in keys:
        cond = cond & F.col(f"_a.{k}").eqNullSafe(F.col(f"_b.{k}"))
    return cond


def idset_intersect(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Members in both families, set by set (keys compare null-safely)."""
    j = a.alias("_a").join(b.alias("_b"), _same_word(keys), "inner")
    both = F.col(f"_a.{WORD}").bitwiseAND(F.col(f"_b.{WORD}"))
    return _nonzero(j.select(*[F.col(f"_a.{k}").alias(k) for k in keys], F.col(f"_a.{IDX}").alias(IDX),
                             both.alias(WORD)))


def idset_difference(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Members of ``a`` not in ``b``, set by set."""
    j = a.alias("_a").join(b.alias("_b"), _same_word(keys), "left")
    kept = F.col(f"_a.{WORD}").bitwiseAND(F.bitwise_not(F.coalesce(F.col(f"_b.{WORD}"), F.lit(0).cast("long"))))
    return _nonzero(j.select(*[F.col(f"_a.{k}").alias(k) for k in keys], F.col(f"_a.{IDX}").alias(IDX),
                             kept.alias(WORD)))


def idset_equals(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key present in either family: ``equal`` when the symmetric difference is empty."""
    present = a.select(*keys).unionByName(b.select(*keys)).distinct()
    diff = idset_xor(a, b, keys).select(*keys).distinct().withColumn("_differs", F.lit(True))
    return present.join(diff, list(keys), "left").select(*keys, F.col("_differs").isNull().alias("equal"))


def idset_update(sets: DataFrame | None, changes: DataFrame, key: str, member: str, action: str,
                 seq: str) -> DataFrame:
    """Apply ``add``/``remove``/``clear`` changes in ``seq`` order to a set family.

    A ``clear`` empties its set at that point; for every member the last add or
    remove after the set's last clear decides.  Changes with a negative id, or
    with no id on an add or remove, are rejected.  Old members survive unless
    their set was cleared or they were removed.  ``sets=None`` starts from
    empty sets.
    """
    act = F.lower(F.col(action))
    c = changes.withColumn("_act", act)
    clears = c.where(F.col("_act") == "clear").groupBy(key).agg(F.max(seq).alias("_cleared_at"))
    edits = c.where(F.col("_act").isin("add", "remove") & F.col(member).isNotNull() & (F.col(member) >= 0))
    edits = edits.join(clears, key, "left").where(F.col("_cleared_at").isNull() | (F.col(seq) > F.col("_cleared_at")))
    last = edits.groupBy(key, member).agg(F.max_by("_act", seq).alias("_last"))
    adds = idset_build(last.where(F.col("_last") == "add"), [key], member)
    if sets is None:
        return adds
    removes = idset_build(last.where(F.col("_last") == "remove"), [key], member)
    if sets is None:
        return adds
    kept = sets.join(clears.select(key), key, "left_anti")
    return idset_union(idset_difference(kept, removes, [key]), adds, [key])


def empty_family(spark, key: str) -> DataFrame:
    return spark.createDataFrame([], f"{key} string, {IDX} long, {WORD} long")
