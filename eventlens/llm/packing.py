"""Packing of documents into training sequences with a grouping genetic algorithm.

Documents of equal length are interchangeable, so the packing problem is the
histogram of their lengths: at most ``capacity`` numbers, however large the
corpus.  A solution is a list of bins (which lengths share a sequence), each
with the number of times it is used.  Islands evolve such solutions in
parallel tasks: a crossover injects the well-filled bins of one parent whole
into the other, drops the bins that now repeat documents, and puts displaced
documents where they fit best.  After each epoch the best solutions migrate to
all islands.  Spark then hands out the places of the best solution to the
documents by their rank among those of equal length.
"""

from __future__ import annotations

import json
import random
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.texts import free_name
from eventlens.session import saved

Bins = dict[tuple[int, ...], int]  # lengths in a bin, longest first, and the number of such bins


def best_fit(left: dict[int, int], capacity: int, noise: random.Random | None = None) -> Bins:
    """Pack what is left: open a bin with the longest document, then add the longest that still fits, and so on.

    The bin is used as often as its documents last.  ``noise`` at times opens
    bins with another length, which gives different solutions.
    """
    left = {length: n for length, n in left.items() if n}
    lengths, bins = sorted(left), {}
    while lengths:
        first = lengths[-1] if noise is None or noise.random() < 0.9 else noise.choice(lengths)
        used, room = {first: 1}, capacity - first
        k = bisect_right(lengths, room)
        while k:
            length = lengths[k - 1]
            fits = min(room // length, left[length] - used.get(length, 0))
            if fits:
                used[length] = used.get(length, 0) + fits
                room -= fits * length
            k = min(k - 1, bisect_right(lengths, room))
        times = min(left[length] // n for length, n in used.items())
        held = tuple(length for length in sorted(used, reverse=True) for _ in range(used[length]))
        bins[held] = bins.get(held, 0) + times
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                lengths.remove(length)
    return bins


def crossover(one: Bins, other: Bins, counts: dict[int, int], capacity: int, noise: random.Random) -> Bins:
    """Inject well-filled bins of ``one`` whole, keep those of ``other`` that the documents allow, repack the rest."""
    left, child = dict(counts), {}
    full = sorted(one, key=lambda held: (-sum(held), held))
    injected = full[:max(1, int(len(full) * noise.uniform(0.2, 0.8)))]
    for parent, chosen in ((one, injected), (other, sorted(other, key=lambda held: (-sum(held), held)))):
        for held in chosen:
            if sum(held) < 0.98 * capacity:
                break  # loosely filled bins are dissolved
            need = {length: held.count(length) for length in set(held)}
            times = min(parent[held], *(left[length] // n for length, n in need.items()))
            if times:
                child[held] = child.get(held, 0) + times
                for length, n in need.items():
                    left[length] -= n * times
    for held, times in best_fit(left, capacity, noise).items():
        child[held] = child.get(held, 0) + times
    return child


def cost(bins: Bins) -> tuple[int, int]:
    """Sequences used; among equals, the better has fewer kinds of bins."""
    return sum(bins.values()), len(bins)


def evolve(seed: int, counts: dict[int, int], elites: list[Bins], capacity: int, population: int,
           generations: int) -> Bins:
    """One epoch of one island: from the elites and new solutions to the best one found."""
    noise = random.Random(seed)
    pool = [*elites, best_fit(counts, capacity)]
    pool += [best_fit(counts, capacity, noise) for _ in range(population - len(pool))]
    fewest = -(-sum(length * n for length, n in counts.items()) // capacity)
    for _ in range(generations):
        pool.sort(key=cost)
        if cost(pool[0])[0] == fewest:
            break
        pool = pool[:population]
        a, b = noise.sample(range(len(pool)), 2)
        pool.append(crossover(pool[a], pool[b], counts, capacity, noise))
    return min(pool, key=cost)


def pack_lengths(spark, counts: dict[int, int], capacity: int, islands: int = 6, epochs: int = 2,
                 population: int = 6, generations: int = 12) -> Bins:
    """Evolve a packing of the histogram ``counts`` on ``islands`` parallel tasks with migration after each epoch."""
    elites: list[Bins] = []
    for epoch in range(epochs):
        known = elites

        def island(frames):
            for frame in frames:
                for seed in frame["id"]:
                    bins = evolve(int(seed), counts, known, capacity, population, generations)
                    yield pd.DataFrame({"bins": [json.dumps(list(bins.items()))]})

        seeds = spark.range(epoch * islands, (epoch + 1) * islands, numPartitions=islands)
        found = seeds.mapInPandas(island, "bins string").collect()
        elites = sorted(({tuple(held): n for held, n in json.loads(r["bins"])} for r in found), key=cost)[:3]
    return elites[0]


def pack_sequences(pieces: DataFrame, capacity: int, length: str = "length", order: tuple[str, ...] = ("doc_id",),
                   **search: int) -> DataFrame:
    """Assign every row of ``pieces`` a sequence of at most ``capacity`` tokens and its place there.

    Adds ``sequence_id`` and ``offset`` (input columns with those names are
    replaced); the rows of a sequence fill it from 0 without gaps.  ``order``
    decides which of several pieces of equal length comes first, so a rerun
    gives the same packing as far as it tells rows apart.  Rows without a length or with one that is
    not in 1 to ``capacity`` raise an error.  ``search`` takes the sizes of :func:`pack_lengths`.
    """
    spark = pieces.sparkSession
    size, block, rank, place = (free_name(pieces, x) for x in ("size", "block", "rank", "place"))
    checked = F.when(F.col(length).between(1, capacity), F.col(length).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("no sequence can hold a piece of length "), F.coalesce(F.col(length).cast("string"), F.lit("null")))))
    # Pieces of one length may be very many: they are ranked within blocks, whose sizes are then added up.
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = pieces.withColumn(size, checked).withColumn(block, F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    tally = sized.groupBy(size, block).count()
    counts = {r[0]: r[1] for r in tally.groupBy(size).agg(F.sum("count")).collect()}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    bins = sorted(pack_lengths(spark, counts, capacity, **search).items())

    # Places by length: the first rank that each (bin, position) serves, the sequence and offset there.
    places: dict[int, list[tuple[int, int, int]]] = {n: [] for n in counts}
    served, sequence = dict.fromkeys(counts, 0), 0
    for held, times in bins:
        offset = 0
        for n in held:
            places[n].append((served[n], sequence, offset))
            served[n] += times
            offset += n
        sequence += times
    tables = spark.sparkContext.broadcast({n: np.array(x).T for n, x in places.items()})

    @F.pandas_udf("sequence_id long, offset long")
    def placed(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(sizes), 2), np.int64)
        for n, at in sizes.groupby(sizes).indices.items():
            first, sequence, offset = tables.value[n]
            mine = ranks.to_numpy()[at]
            k = np.searchsorted(first, mine, side="right") - 1
            out[at, 0], out[at, 1] = sequence[k] + mine - first[k], offset[k]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    by_length = Window.partitionBy(size).orderBy(block)
    starts = tally.select(F.col(size), F.col(block), (F.sum("count").over(by_length) - F.col("count")).alias(rank))
    ranked = sized.withColumn(place, F.row_number().over(Window.partitionBy(size, block).orderBy(*order)) - 1)
    return (ranked.join(starts, [size, block]).withColumn(place, placed(F.col(size), F.col(rank) + F.col(place)))
            .withColumns({"sequence_id": F.col(f"{place}.sequence_id"), "offset": F.col(f"{place}.offset")})
            .drop(size, block, rank, place))
