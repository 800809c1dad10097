"""Near-duplicate documents by word shingles, sketched with fast similarity sketching.

Each document's set of shingles is sketched into a fixed number of coordinates
(Dahlgaard, Knudsen and Thorup 2017): in each round, all shingles are thrown
into the coordinates by a fresh hash, and a coordinate keeps the smallest value
of the first round that reached it; after as many rounds as there are
coordinates, every shingle is offered to one coordinate after the other, which
fills them all.  The share of equal coordinates is concentrated around the
Jaccard similarity as tightly as with full MinHash, at the cost of a few passes.

Documents that agree in a whole band of coordinates are candidates.  Candidates
are compared on their full shingle sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.blocks import block_pairs, in_blocks
from eventlens.llm.components import components
from eventlens.llm.key_bits import split_by_keys
from eventlens.llm.texts import free_name, raw, slices, words
from eventlens.session import saved

COORDINATES = 240
MOST_ROWS = 6  # coordinates of a band
MISSED = 1e-5  # share of the pairs at the wanted similarity that may have no band in common
BUCKET_BLOCK = 1024  # members of a bucket that are held at a time, twice
MOST_WORDS = 500_000  # word hashes that a worker keeps


def _mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, computed once for each."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``size`` words.

    A text with fewer words, but at least one, is a single shingle.
    """
    found = words(text)
    ids = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    size = min(size, len(ids))
    if not size:
        return ids
    total = np.zeros(len(ids) - size + 1, np.uint64)
    for k in range(size):
        total = _mix(total + ids[k:len(ids) - size + 1 + k])
    return np.unique(total)


def sketch(shingles: np.ndarray, t: int = COORDINATES) -> np.ndarray:
    """The similarity sketch of a non-empty set of shingle hashes: ``t`` 64-bit coordinates (256 at most).

    Round r < t throws each shingle into a random coordinate; round t + k offers
    all to coordinate k.  Several rounds are done at once while sets are small.
    """
    values, empty, first = np.zeros(t, np.uint64), np.ones(t, bool), 0
    while empty.any():
        rounds = np.arange(first, min(2 * t, first + 7 * t // len(shingles) + 1), dtype=np.uint64)
        h = _mix(shingles[None, :] + _mix(rounds + np.uint64(1))[:, None])
        bins = (h >> np.uint64(32)) % np.uint64(t)
        bins = np.where(rounds[:, None] < t, bins, rounds[:, None] % np.uint64(t))
        # Sorting by coordinate, round and value puts what each coordinate keeps first.
        order = np.sort(bins << np.uint64(56) | rounds[:, None] << np.uint64(47) | h & np.uint64((1 << 47) - 1), axis=None)
        at = order >> np.uint64(56)
        where = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        at = at[where]
        new = empty[at]
        values[at[new]] = order[where[new]]
        empty[at] = False
        first += len(rounds)
    return values


def band_rows(percent: float) -> int:
    """Coordinates of a band for pairs of similarity ``percent`` or more.

    Longer bands give fewer candidates that are not similar, shorter ones miss fewer
    that are.  For 80 percent, with 40 bands of 6 coordinates, 5 in a million pairs share no band, and fewer
    above it; of pairs of similarity 0.2, as a passage in common gives, 3 in a thousand share one.
    """
    for rows in range(MOST_ROWS, 0, -1):
        if percent <= 100 and (1 - (percent / 100) ** rows) ** (COORDINATES // rows) <= MISSED:
            return rows
    raise ValueError(f"percent must be from 5 to 100, not {percent}")


def band_keys(sketched: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` coordinates of a sketch."""
    keys = np.arange(len(sketched) // rows, dtype=np.uint64)
    for column in sketched.reshape(-1, rows).T:
        keys = _mix(keys + column)
    return keys.view(np.int64)


def _sketched(texts: DataFrame, size: int, rows: int) -> DataFrame:
    """Of each (id, text): the number of its shingles, a digest of the set and its band keys."""

    def of_batches(batches):
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            sets = [shingle_hashes(text.as_py(), size, hashes) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([band_keys(sketch(s), rows) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["id", "n", "digest", "bands"])

    return saved(texts.mapInArrow(of_batches, "id long, n long, digest binary, bands array<long>"), "sketches")


def shingles(text: bytes | None, size: int) -> set[tuple[bytes, ...]]:
    """The full set of a text's shingles."""
    found = words(text)
    size = min(size, len(found))
    return set(zip(*(found[k:] for k in range(size)))) if size else set()


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare pairs (a, b) on their full sets: adds ``linked``."""

    def compare(batches):
        of = lru_cache(64)(lambda text: shingles(text, size))
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("text_a"), batch.column("text_b")):
                x, y = of(x.as_py()), of(y.as_py())
                shared = len(x & y)
                linked.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked)], ["a", "b", "linked"])

    first, second = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    held = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return saved(held.mapInArrow(compare, "a long, b long, linked boolean"), "compared-pairs")


def _not_yet_compared(members: DataFrame) -> DataFrame:
    """The members of buckets that still hold pairs to compare.

    The two members of a bucket of two met when one of them was its lead; of buckets with
    the same members, one is enough.
    """
    sums = [F.sum(F.xxhash64("id", F.lit(k)).cast("decimal(20)")).alias(f"sum_{k}") for k in range(2)]
    held = members.select("bucket", "id").distinct().groupBy("bucket").agg(F.count("*").alias("size"), *sums)
    first = held.where("size > 2").groupBy("size", "sum_0", "sum_1").agg(F.min("bucket").alias("bucket"))
    return members.join(first.select("bucket"), "bucket")


def _across_groups(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) that link different groups within a bucket.

    Every two members of different groups are compared, on the hashes of their full
    sets, inside the tasks; of the links found, those that join two more groups are returned.
    """

    def hashed(batches):
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            sets = [shingle_hashes(text.as_py(), size, hashes).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    def compare(batches):
        for one, two in block_pairs(batches, "bucket"):
            ids, group = (np.concatenate([t.column(c).to_numpy() for t in (one, two) if t]) for c in ("id", "component"))
            second = np.arange(len(ids)) >= one.num_rows
            sets = [np.frombuffer(s, np.uint64) for t in (one, two) if t for s in t.column("shingles").to_pylist()]
            counts = np.array([len(s) for s in sets])
            known, flat = np.unique(np.concatenate(sets), return_inverse=True)
            starts, mark = np.concatenate([[0], np.cumsum(counts)[:-1]]), np.zeros(len(known), np.int64)
            groups, members_of = np.unique(group, return_counts=True)
            largest, links = groups[members_of.argmax()], []
            for i in np.flatnonzero(group != largest):  # all pairs but those within the largest group
                mine = flat[starts[i]:starts[i] + counts[i]]
                mark[mine] = 1
                shared = np.add.reduceat(mark[flat], starts)
                mark[mine] = 0
                linked = 100 * shared >= percent * (counts + counts[i] - shared)
                if two is not None:
                    linked &= second != second[i]
                for j in np.flatnonzero(linked & (group != group[i])):
                    if group[j] != group[i]:
                        links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                        group[group == group[j]] = group[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    sets = saved(texts.join(members.select("id").distinct(), "id", "left_semi")
                 .mapInArrow(hashed, "id long, shingles binary"), "full-sets")
    held = members.join(sets, "id").select("bucket", "id", "component", "shingles")
    return in_blocks(saved(held, "unsettled-sets"), "bucket", BUCKET_BLOCK).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or through others.

    Words are cut at ASCII white space, A-Z lower-cased.  Returns one row for
    each id: doc_id, n_shingles, component_id (smallest id of its group) and
    kept (whether that is its own).  Null, empty and blank texts have no
    shingles and are linked with nothing.  Ids are integers; rows without one
    are left out, and rows that share one belong together (the largest of their counts is returned).
    ``percent`` is 5 at least; the lower it is, the more pairs are compared.

    Equal sets are first reduced to one document.  The members of a bucket are
    then compared with one of them: in the first turn with a random one, in the second with the
    one that had most links so far.  That joins most groups without comparing
    all pairs.  Where members of a bucket are still apart, every pair of them from
    different groups is compared, so no link between groups is lost.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("id"), raw(text).alias("text")).where("id is not null")
    sets = _sketched(source, shingle, band_rows(percent))
    equal = saved(sets.where("n > 0").groupBy("digest").agg(F.min("id").alias("first")), "equal-sets")
    alone = sets.join(equal, (sets["id"] == equal["first"]) & (sets["digest"] == equal["digest"]), "left_semi")
    filed = alone.select("id", "n", F.explode("bands").alias("bucket"))
    shared = saved(filed.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    # Few documents share a bucket, so the joins get only rows that probably do.
    likely, _ = split_by_keys(filed, "bucket", shared)
    members = saved(likely.join(shared, "bucket").select("bucket", "id", "n"), "bucket-members")
    likely, _ = split_by_keys(source, "id", members.select("id"))
    texts = saved(likely.join(members.select("id").distinct(), "id", "left_semi"), "candidate-texts")

    same_id = sets.join(equal, "digest").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    compared = None
    grouped = members.withColumn("component", F.col("id")).withColumn("links", F.lit(0))
    for turn in ("random", "most linked", "all pairs"):
        apart = grouped.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.max_by("id", F.xxhash64("id", "bucket") if turn == "random" else F.col("links")).alias("lead"),
            F.max_by("component", F.xxhash64("id", "bucket") if turn == "random" else F.col("links")).alias("lead_component"))
        apart = saved(apart.where("low < high").select("bucket", "lead", "lead_component"), "unsettled-buckets")
        open_members = grouped.join(apart, "bucket")
        if turn == "all pairs":
            unsettled = _not_yet_compared(open_members.select("bucket", "id", "component"))
            pairs = _across_groups(saved(unsettled, "unsettled-members"), texts, shingle, percent)
        else:
            pairs = open_members.where("component != lead_component").select(
                F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b"))
        pairs = pairs.distinct()
        if compared is not None:
            pairs = pairs.join(compared.select("a", "b"), ["a", "b"], "left_anti")
        new = _confirmed(saved(pairs, "candidate-pairs"), texts, shingle, percent)
        compared = new if compared is None else compared.unionByName(new)
        linked = compared.where("linked").select("a", "b")
        if turn == "all pairs":
            break
        found = components(linked)
        degree = linked.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
        state = saved(found.join(degree, "node", "left"), "groups")
        grouped = saved(members.join(state.withColumnRenamed("node", "id"), "id", "left")
                        .select("bucket", "id", "n", F.coalesce("component", "id").alias("component"),
                                F.coalesce("links", F.lit(0)).alias("links")), "grouped-members")
    found = components(linked.unionByName(same_id))
    counts = sets.groupBy("id").agg(F.max("n").alias("n_shingles"))
    component = F.coalesce("component", "id")
    return (counts.join(found.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Keep one document of each group that :func:`near_duplicates` finds: the one with the smallest id.

    Of rows that share an id, the one with the smallest text stays.  Rows
    without an id stay.  Besides a few false alarms, only rows that are dropped or
    share an id are shuffled with their texts.
    """
    mine, rank = free_name(docs, "mine"), free_name(docs, "rank")
    number = F.col(doc_id).cast("long")
    groups = near_duplicates(docs, shingle, percent, doc_id, text)
    dropped = saved(groups.where("not kept").select(F.col(doc_id).alias(mine)), "dropped-ids")
    shared = saved(docs.groupBy(number.alias(mine)).agg(F.count("*").alias(rank)).where(F.col(rank) > 1).select(mine),
                   "shared-ids")
    touched, others = split_by_keys(docs, number, dropped.union(shared))
    left = touched.join(dropped, number == F.col(mine), "left_anti")
    first = F.row_number().over(Window.partitionBy(number).orderBy(text))
    several = left.join(shared, number == F.col(mine), "left_semi").withColumn(rank, first).where(F.col(rank) == 1)
    return others.union(left.join(shared, number == F.col(mine), "left_anti")).union(several.drop(rank))
