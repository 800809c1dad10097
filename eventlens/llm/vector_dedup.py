"""Near-duplicate vectors through a pivot-permutation index.

Reference vectors, the pivots, are drawn from the table.  Each vector is
described by its nearest pivots in order of nearness; close vectors see the
same pivots first.  An inverted list is kept for every pair of pivots, so two
vectors meet in a list exactly if they share at least two of their nearest
pivots.  Those that meet are verified by their cosine in double precision.
Vectors of different lengths have pivots and lists of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.blocks import block_pairs, in_blocks
from eventlens.llm.components import components
from eventlens.session import saved

MOST_PIVOTS = 4096
LIST_BLOCK = 2048  # longer lists are compared block by block


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


def _spread(units: np.ndarray, least: float) -> np.ndarray:
    """Leave out every vector within twice the linking angle of an earlier one.

    A group of near copies then has one pivot at most.  With several, its
    members would see them in no common order.
    """
    chosen, free = [], np.ones(len(units), bool)
    for k in range(len(units)):
        if free[k]:
            chosen.append(k)
            free &= units @ units[k] < 2 * least * least - 1
    return units[chosen]


def nearest_pivots(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivots that describe each vector, by ascending index.

    The more pivots there are, the closer they lie and the less two near vectors
    agree on the first few, so their number grows with the logarithm of the pivots'.
    With fewer than two pivots, all vectors are described alike and meet in one list.
    """
    if len(pivots) < 2:
        return np.tile(np.arange(2, dtype=np.int32), (len(units), 1))
    most = max(6, ceil(0.8 * log2(len(pivots))))
    near = np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :most].astype(np.int32)
    near.sort(axis=1)
    return near


def _described(distinct: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """A row for each vector and each pair of its nearest pivots: the list's key, the vector and its pivots.

    ``pivots`` holds those of each length; the key begins with the length.
    """
    shared = distinct.sparkSession.sparkContext.broadcast(pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                alike = np.flatnonzero(sizes == size)
                for at in range(0, len(alike), 1024):
                    part = batch.take(pa.array(alike[at:at + 1024]))
                    near = nearest_pivots(_matrix(part.column("unit"), size), shared.value.get(size, ()))
                    first, second = np.triu_indices(near.shape[1], 1)
                    keys = size * MOST_PIVOTS ** 2 + near[:, first].astype(np.int64) * MOST_PIVOTS + near[:, second]
                    rows = np.repeat(np.arange(part.num_rows), len(first))
                    taken = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel()), taken.column("id"), taken.column("copies"), taken.column("unit"),
                         pa.array([near[r].tobytes() for r in rows], pa.binary())], ["list", "id", "copies", "unit", "near"])

    return distinct.mapInArrow(describe, "list long, id long, copies long, unit binary, near binary")


def _compare(left, right, key: int, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links between two blocks of a list: ids, their links counted here, and a smaller id each is connected to.

    Two vectors may meet in several lists; their link is counted in the list of their two smallest common pivots.
    """
    (ids, copies, units, near), (other_ids, other_copies, other_units, other_near) = left, right
    linked = units @ other_units.T >= least
    if same:
        np.fill_diagonal(linked, False)
    i, j = np.nonzero(linked)
    if not len(i):
        return
    below = near < key % MOST_PIVOTS
    first = np.zeros(len(i), bool)
    for at in range(0, len(i), 1 << 17):
        a, b = i[at:at + (1 << 17)], j[at:at + (1 << 17)]
        common = (near[a][:, :, None] == other_near[b][:, None, :]) & below[a][:, :, None]
        first[at:at + (1 << 17)] = common.sum(axis=(1, 2)) == 1
    label, other_label = ids.copy(), other_ids.copy()
    while True:  # the smallest id that each vector reaches within the two blocks
        before = label.sum(dtype=object), other_label.sum(dtype=object)
        np.minimum.at(label, i, other_label[j])
        np.minimum.at(other_label, j, label[i])
        if same:
            label = other_label = np.minimum(label, other_label)
        if (label.sum(dtype=object), other_label.sum(dtype=object)) == before:
            break
    yield ids, np.bincount(i, other_copies[j] * first, len(ids)).astype(np.int64), label
    if not same:
        yield other_ids, np.bincount(j, copies[i] * first, len(other_ids)).astype(np.int64), other_label


def _compare_lists(least: float):
    """Compare the lists of a partition; only one pair of blocks is held at a time."""

    def side(table: pa.Table, size: int):
        near = np.frombuffer(b"".join(table.column("near").to_pylist()), np.int32).reshape(table.num_rows, -1)
        return table.column("id").to_numpy(), table.column("copies").to_numpy(), _matrix(table.column("unit"), size), near

    def compare(batches):
        for one, two in block_pairs(batches, "list"):
            if not one.num_rows or two is not None and not two.num_rows:
                continue
            key = one.column("list")[0].as_py()
            size = key // MOST_PIVOTS ** 2
            left = side(one, size)
            for found in _compare(left, left if two is None else side(two, size), key, least, two is None):
                some = (found[2] < found[0]) | (found[1] > 0)
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in found], ["id", "links", "root"])

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding",
                 most_pivots: int = MOST_PIVOTS) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more and group what is linked.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest id reachable) and kept (whether that is
    its own).  No link is reported below ``least``; a few may be missed, where
    two vectors share fewer than two of their nearest pivots.  Null, empty and zero
    vectors and those with null or non-finite components are linked with
    nothing; others are linked with vectors of their own length only.  Ids are
    integers; rows without an id are left out.  Equal vectors are compared
    once and counted as often as they occur.  The number of pivots follows the square root of
    the number of vectors of a length, up to ``most_pivots`` (4096 at most), which keeps lists short.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    source = source.where("id is not null")

    def unit_vectors(batches):
        for batch in batches:
            units, digests = [], []
            for v in batch.column("v"):
                v = np.array(v.as_py() if v.is_valid else [], float)
                top = np.abs(v).max(initial=0)
                v = v / top if 0 < top < np.inf else v * np.nan  # so that no square is too large or small
                good = len(v) and np.isfinite(v).all()
                units.append((v / np.sqrt(v @ v)).tobytes() if good else None)
                digests.append(xxhash.xxh3_128_digest(units[-1]) if good else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(units, pa.binary()), pa.array(digests, pa.binary())],
                                             ["id", "unit", "digest"])

    units = saved(source.mapInArrow(unit_vectors, "id long, unit binary, digest binary"), "unit-vectors")
    # Vectors are told apart by their content, so different ones may share an id.
    equal = saved(units.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                  .withColumn("node", F.monotonically_increasing_id()), "equal-vectors")
    distinct = saved(units.join(equal, (units["digest"] == equal["digest"]) & (units["id"] == equal["first"]))
                     .select(F.col("node").alias("id"), "copies", "unit", (F.octet_length("unit") / 8).cast("int").alias("size"))
                     .dropDuplicates(["id"]), "distinct-vectors")
    pivots = {}
    for size, count in distinct.groupBy("size").count().collect():
        wanted = min(most_pivots, MOST_PIVOTS, max(32, 4 * isqrt(count)))
        drawn = distinct.where(F.col("size") == size).orderBy(F.xxhash64("unit"), "unit").limit(wanted).select("unit").collect()
        pivots[size] = _spread(np.frombuffer(b"".join(r[0] for r in drawn), np.float64).reshape(-1, size), least)

    filed = saved(_described(distinct, pivots), "pivot-lists")
    ordered = in_blocks(filed, "list", LIST_BLOCK)
    found = saved(ordered.mapInArrow(_compare_lists(least), "id long, links long, root long"), "vector-links")

    links = found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    classes = saved(equal.join(links, "node", "left").join(components(found.select("id", "root")), "node", "left")
                    .withColumn("group", F.coalesce("component", "node")).drop("component"), "vector-classes")
    smallest = classes.groupBy("group").agg(F.min("first").alias("component"))
    classes = saved(classes.join(smallest, "group"), "vector-groups")
    component = F.coalesce("component", "id")
    return (units.join(classes, "digest", "left")
            .select(F.col("id").alias(vec_id), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
