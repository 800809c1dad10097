"""Removal of lines that several documents share, led by a pair of Bloom filters.

A first pass over the documents fills two filters: one holds every line key
seen once, the other those seen a second time.  A second pass tests each line
against the second filter, so only suspected repeats are shuffled.  There an
exact grouping confirms them and picks the first document of each line; false
alarms of the filters never change the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.texts import ASCII_LOWER, ASCII_SPACE, free_name, raw, slices
from eventlens.session import saved

SHORTEST_KEY = 10  # code points; shorter lines never count as repeats
FILTER_BITS = 1 << 26  # of each filter: 8 MB, whatever the input's size
PROBES = 4
PIECES = 64  # rows in which a filter travels


def line_key(line: bytes) -> bytes | None:
    """What makes two lines equal: ASCII white space stripped, A-Z lower-cased; null for short lines."""
    key = line.strip(ASCII_SPACE).translate(ASCII_LOWER)
    if len(key) < SHORTEST_KEY or len(key) < 4 * SHORTEST_KEY and len(key.decode(errors="replace")) < SHORTEST_KEY:
        return None
    return key


def _digests(text: bytes | None) -> set[bytes]:
    keys = {line_key(line) for line in set((text or b"").split(b"\n"))}
    return {xxhash.xxh3_128_digest(key) for key in keys if key is not None}


def _probes(digests: list[bytes], bits: int) -> np.ndarray:
    """Filter positions of each digest, one row each."""
    halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return ((halves[:, :1] + halves[:, 1:] * np.arange(PROBES, dtype="<u8")) % np.uint64(bits)).astype(np.int64)


class SeenTwice:
    """Two Bloom filters over digests: ``once`` for all of them, ``twice`` for those that came again."""

    def __init__(self, bits: int = FILTER_BITS):
        self.bits = bits
        self.once, self.twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    @staticmethod
    def _set(bits: np.ndarray, at: np.ndarray) -> None:
        np.bitwise_or.at(bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))

    def add(self, digests: set[bytes]) -> None:
        """Add the distinct digests of one document."""
        if digests:
            at = _probes(list(digests), self.bits)
            seen = (self.once[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1)
            self._set(self.twice, at[seen].ravel())
            self._set(self.once, at[~seen].ravel())


def _partial_filters(bits: int):
    def fill(batches):
        seen = SeenTwice(bits)
        for batch in batches:
            for text in batch.column(0):
                seen.add(_digests(text.as_py()))
        pack = zstandard.ZstdCompressor(level=1).compress
        both = zip(seen.once.reshape(PIECES, -1), seen.twice.reshape(PIECES, -1))
        rows = [(k, pack(once.tobytes()), pack(twice.tobytes())) for k, (once, twice) in enumerate(both)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["piece", "once", "twice"])

    return fill


def _merge_pieces(parts: pd.DataFrame) -> pd.DataFrame:
    """What two partial filters have both seen once has been seen twice."""
    unpack = zstandard.ZstdDecompressor().decompress
    once = twice = np.uint8(0)
    for a, b in zip(parts["once"], parts["twice"]):
        a, b = np.frombuffer(unpack(a), np.uint8), np.frombuffer(unpack(b), np.uint8)
        once, twice = once | a, twice | b | once & a
    return pd.DataFrame({"piece": parts["piece"][:1], "twice": [zstandard.compress(twice.tobytes(), 1)]})


def repeated_lines_filter(texts: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of line digests that at least two rows of the one-column ``texts`` hold.

    Each task fills filters of its own; they are merged piece by piece across
    the cluster, and the driver receives ``bits`` bits however large the input is.
    """
    parts = texts.mapInArrow(_partial_filters(bits), "piece long, once binary, twice binary")
    rows = parts.groupBy("piece").applyInPandas(_merge_pieces, "piece long, twice binary").collect()
    filled = b"".join(zstandard.decompress(r["twice"]) for r in sorted(rows, key=lambda r: r["piece"]))
    return np.frombuffer(filled or bytes(bits // 8), np.uint8)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        filter_bits: int = FILTER_BITS) -> DataFrame:
    """Remove every line that a document with a smaller id holds too.

    Texts are split at line feeds; a null or empty text is one empty line.
    Lines are equal if their keys are (:func:`line_key`); keys under ten code
    points are left alone.  The document with the smallest id keeps all its
    lines with that key, the others lose all of theirs.  Returns ``docs`` with
    the remaining text and two more columns, ``n_lines`` (before) and
    ``n_dropped``; input columns with those names are replaced.  Rows that
    share an id count as one document; rows without an id keep all their lines.
    Empty texts stay as they are, null included.
    """
    spark = docs.sparkSession
    pairs = docs.select(F.col(doc_id).alias("doc"), raw(text).alias("text")).where("doc is not null")
    repeated = spark.sparkContext.broadcast(repeated_lines_filter(pairs.select("text"), filter_bits))

    def suspects(batches):
        for batch in slices(batches, "text"):
            ids, found = [], []
            for doc, value in zip(batch.column("doc"), batch.column("text")):
                digests = list(_digests(value.as_py()))
                ids += [doc] * len(digests)
                found += digests
            if found:
                at, bits = _probes(found, filter_bits), repeated.value
                keep = pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array([x.as_py() for x in ids], batch.schema.field("doc").type),
                                                  pa.array(found)], ["doc", "line"]).filter(keep)

    kind = pairs.schema["doc"].dataType.simpleString()
    suspected = saved(pairs.mapInArrow(suspects, f"doc {kind}, line binary"), "suspected-lines")
    owners = saved(suspected.groupBy("line").agg(F.min("doc").alias("owner"), F.max("doc").alias("last"))
                   .where("owner < last").select("line", "owner"), "repeated-lines")
    lost = (suspected.join(owners, "line").where("doc > owner").groupBy("doc")
            .agg(F.collect_set("line").alias("lost")))

    @F.pandas_udf("text binary, n_lines long, n_dropped long")
    def kept(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for value, gone in zip(texts, lost):
            lines = (value or b"").split(b"\n")
            if gone is None:
                rows.append((value, len(lines), 0))
                continue
            gone = set(gone)
            keys = [line_key(line) for line in lines]
            stay = [line for line, key in zip(lines, keys) if key is None or xxhash.xxh3_128_digest(key) not in gone]
            rows.append((b"\n".join(stay), len(lines), len(lines) - len(stay)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    mine, theirs, out = (free_name(docs, x) for x in ("doc", "lost", "kept"))
    joined = (docs.join(lost.select(F.col("doc").alias(mine), F.col("lost").alias(theirs)),
                        F.col(doc_id) == F.col(mine), "left")
              .withColumn(out, kept(raw(text), F.col(theirs))))
    return joined.withColumns({text: F.col(f"{out}.text").cast("string"), "n_lines": F.col(f"{out}.n_lines"),
                               "n_dropped": F.col(f"{out}.n_dropped")}).drop(mine, theirs, out)
