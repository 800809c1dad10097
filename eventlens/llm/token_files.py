"""Token-id files in a word-aligned integer code, written and read by Spark.

The ids are packed with Simple-8b: each 64-bit word holds a selector in its top
four bits and as many ids as fit beside it in equal widths, from 240 zeros to a
single id of up to 60 bits.  Larger ids escape: the last selector announces
that the next word is the id itself.

A file is Parquet without further compression.  Each row is one block: the
packed words of about ``BLOCK_IDS`` ids with the documents they belong to, the
place of the block within its file part, and the offset of each word's first
id, so that all words of one selector are decoded in one vectorised step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.texts import slices
from eventlens.llm.tokens import text_encoder

#: Ids in a word and bits of each, by selector.  Selector 15 is the escape.
PACKINGS = [(240, 0), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10),
            (5, 12), (4, 15), (3, 20), (2, 30), (1, 60), (1, 64)]
# The 120-zero packing gives its selector to the escape: only 240 or fewer zeros with padding use selector 0.
PACKINGS.remove((120, 0))
ESCAPE = len(PACKINGS) - 1
COUNTS = np.array([n for n, _ in PACKINGS])
BLOCK_IDS = 1 << 16


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned integers; returns the words and, for each word, the offset of its first id.

    Each word takes the most ids that fit.  The word after an escape has the
    offset of the escape itself.
    """
    n = len(ids)
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(COUNTS[0], np.uint64)])
    selector = np.full(n, ESCAPE, np.int8)
    for count, bits in PACKINGS[:ESCAPE]:  # ids that fit a packing also fit all later ones, which hold fewer and wider ids
        fits, span = padded < np.uint64(1 << bits), 1
        while span < count:  # whether the next ``span`` ids fit
            step = min(span, count - span)
            fits, span = fits[:-step] & fits[step:], span + step
        selector -= fits[:n]
    steps, starts, at = COUNTS[selector].astype(np.uint8).tobytes(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts] if n else np.empty(0, np.int8)
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(chosen == ESCAPE)])[:len(starts)]
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    offsets = np.zeros(len(words), np.int64)
    for s in np.unique(chosen):
        (count, bits), mine = PACKINGS[s], chosen == s
        held = np.full(int(mine.sum()), int(s) << 60, np.uint64)
        if s != ESCAPE and bits:
            for k in range(count):
                held |= padded[starts[mine] + k] << np.uint64(bits * k)
        words[place[mine]], offsets[place[mine]] = held, starts[mine]
        if s == ESCAPE:
            words[place[mine] + 1], offsets[place[mine] + 1] = padded[starts[mine]], starts[mine]
    return words, offsets


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` has put into ``words``, one step for each selector."""
    ids = np.zeros(n + COUNTS[0], np.uint64)
    plain = np.ones(len(words), bool)
    plain[1:] = offsets[1:] != offsets[:-1]  # not the second word of an escape
    selectors = (words >> np.uint64(60)).astype(np.int8)
    for s in np.unique(selectors[plain]):
        (count, bits), at = PACKINGS[s], np.flatnonzero(plain & (selectors == s))
        if s == ESCAPE:
            ids[offsets[at]] = words[at + 1]
        elif bits:
            for k in range(count):
                ids[offsets[at] + k] = words[at] >> np.uint64(bits * k) & np.uint64((1 << bits) - 1)
    return ids[:n]


def _blocks(encoded: Iterator[tuple[int, bytes]], part: int) -> Iterator[pa.RecordBatch]:
    """One row for each block of documents; a document is never split."""
    names = ["part", "block", "start", "doc_ids", "lengths", "words", "offsets"]
    doc_ids, held, size, start, block = [], [], 0, 0, 0

    def row():
        words, offsets = pack(np.frombuffer(b"".join(held), "<u4"))
        steps = np.diff(offsets, prepend=0).astype("<u1")  # a word holds 240 ids at most
        values = part, block, start, doc_ids, [len(x) // 4 for x in held], words.astype("<u8").tobytes(), steps.tobytes()
        types = pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    for doc_id, ids in encoded:
        doc_ids.append(doc_id)
        held.append(ids)
        size += len(ids) // 4
        if size >= BLOCK_IDS:
            yield row()
            doc_ids, held, size, start, block = [], [], 0, start + size, block + 1
    if held:
        yield row()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode whole texts with the tokenizer file ``tokenizer`` and write their ids to ``path``.

    Documents follow each other in ascending order of their id within and
    across the parts; rows with equal ids are ordered by text.  ``end_id`` closes each
    document; null and empty texts consist of it alone.  Rows without an id are left out, since nothing
    could find them again.  ``path`` must not exist yet.
    """
    end = int(end_id).to_bytes(4, "little")

    def encode(batches):
        encoder = text_encoder(tokenizer)

        def encoded():
            for batch in slices(batches, "text"):
                ids = encoder.encode(batch.column("text"))
                yield from zip(batch.column("doc_id").to_pylist(), (x + end for x in ids))

        yield from _blocks(encoded(), TaskContext.get().partitionId())

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    blocks = ordered.mapInArrow(encode, "part int, block long, start long, doc_ids array<long>, lengths array<long>, "
                                        "words binary, offsets binary")
    blocks.write.option("compression", "none").parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = list(accumulate(row["lengths"]))
            words, steps = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["offsets"], "<u1")
            ids = unpack(words, np.cumsum(steps, dtype=np.int64), ends[-1]).astype("<u4").tobytes()
            starts = [0, *ends[:-1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array([row["start"] + s for s in starts], pa.int64()),
                 pa.array(row["lengths"], pa.int64()),
                 pa.array([ids[4 * s:4 * e] for s, e in zip(starts, ends)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    # One row for each part; the parts before it give where a part starts.
    parts = (blocks.groupBy("part").agg(F.sum(size).alias("size"))
             .select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before")))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.select("start", "doc_ids", "lengths", "words", "offsets").mapInArrow(
        _decode, "doc_id long, start long, n_tokens long, ids binary")


def ids_crc32(ids: str | Column) -> Column:
    """Unsigned CRC-32 of a document's ids as they lie in the files."""
    return F.crc32(ids)
