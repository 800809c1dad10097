"""A quality score from compression with dictionaries of good and of bad text.

Two zstandard dictionaries are trained, one on blocks of good documents and
one on blocks of bad ones.  A text like the good ones compresses better with
the first.  The normalised difference of the compressed sizes, together with
how well the text compresses at all, is calibrated to a probability on
labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.texts import raw
from eventlens.llm.tokens import forget_words

BLOCK = 1024  # bytes compressed at a time, so that a dictionary matters in long texts too
DICTIONARY = 110_000  # bytes
BLOCKS_OF_ONE = 8  # blocks that a document gives to a dictionary; long ones give evenly spaced blocks
MOST_LABELLED = 8_000  # labelled documents that a model learns from


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float  # score of every text if only one label, or none, was there to learn from


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)] or [b""]


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary over these texts; too few or too short ones serve as they are."""
    blocks = [b for text in texts for b in (_blocks(text) if len(text) <= BLOCKS_OF_ONE * BLOCK
                                            else _blocks(text)[::-(-len(text) // (BLOCKS_OF_ONE * BLOCK))])]
    try:
        return zstandard.train_dictionary(DICTIONARY, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY]


class Sizes:
    """What the score is made from: compressed sizes of a whole text, and its length."""

    def __init__(self, good: bytes, bad: bytes):
        quiet = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.by_label = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=1)
            self.by_label.append(zstandard.ZstdCompressor(level=1, dict_data=dictionary, **quiet).compress)
        self.plain = zstandard.ZstdCompressor(level=3, **quiet).compress

    def __call__(self, text: bytes | None) -> tuple[float, ...]:
        text = text or b""
        blocks = _blocks(text)
        good, bad = (sum(len(compress(b)) for b in blocks) for compress in self.by_label)
        length = max(len(text), 40)
        base = (bad - good) / (bad + good), good / length, len(self.plain(text)) / length, np.log1p(len(text))
        return *base, *(base[i] * base[j] for i in range(4) for j in range(i, 4))


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method with halved steps where a full one overshoots."""
    x = np.column_stack([x, np.ones(len(x))])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - y @ z + ridge / 2 * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
                most: int = MOST_LABELLED) -> QualityModel:
    """Learn from up to ``most`` documents that ``labels`` (``key`` and ``label``) marks, chosen by a hash of ``key``.

    Rows whose label is neither 0 nor 1 are left out; a key with both counts as good.
    Every other document teaches the dictionaries, the rest the calibration.
    Without documents of both labels in both halves, every text gets the share
    of good ones (half, if there are none).
    """
    spark = docs.sparkSession
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    marked = usable.groupBy(F.col(key).alias("marked")).agg(F.max(label).cast("int").alias("value"))
    chosen = marked.orderBy(F.xxhash64("marked"), "marked").limit(most)
    # At most ``most`` rows go to the tasks, so the texts are read where they lie.
    few = F.broadcast(spark.createDataFrame(chosen.collect(), chosen.schema))
    rows = docs.join(few, F.col(key) == F.col("marked")).select("marked", "value", raw(text)).collect()
    rows = [r[1:] for r in sorted(rows, key=lambda r: (crc32(str(r[0]).encode()), r[0], r[2] or b""))][:most]
    taught, held = rows[::2], rows[1::2]
    if any(len({r[0] for r in half}) < 2 for half in (taught, held)):
        share = sum(r[0] for r in rows) / len(rows) if rows else 0.5
        return QualityModel(b"", b"", np.zeros(0), np.zeros(0), np.zeros(0), share)
    good, bad = (_dictionary([r[1] or b"" for r in taught if r[0] == value]) for value in (1, 0))
    sizes = Sizes(good, bad)
    x = np.array([sizes(r[1]) for r in held])
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = _calibrate((x - centre) / spread, np.array([r[0] for r in held], float))
    return QualityModel(good, bad, centre, spread, weights, 0.0)


def quality_score(model: QualityModel, text: str | Column) -> Column:
    """Probability from 0 to 1 that a text is good; null and empty texts are scored as the empty text."""

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_words()
        sizes = Sizes(model.good, model.bad) if len(model.weights) else None
        for texts in batches:
            if sizes is None or texts.empty:
                yield pd.Series(model.prior, index=texts.index, dtype=float)
                continue
            x = (np.array([sizes(t) for t in texts]) - model.centre) / model.spread
            z = np.clip(x @ model.weights[:-1] + model.weights[-1], -500, 500)
            yield pd.Series(1 / (1 + np.exp(-z)))

    return score(raw(text))
