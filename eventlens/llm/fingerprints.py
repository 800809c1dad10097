"""Document fingerprints from content-defined chunks.

A rolling gear hash over the bytes of a text decides where chunks end, so an
insertion or a deletion only changes the chunks around it.  The cut is
normalised: short of the usual chunk size a rare hash value is needed, beyond
it a common one, which keeps sizes close together.  The fingerprint is the set
of chunk digests with their lengths, and two texts are alike as far as the
smaller set is contained in the other, weighted by length.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.texts import raw

# A chunk has 16 to 128 bytes.  Up to USUAL bytes one hash value in 64 ends it, then one in 12.
SHORTEST, USUAL, LONGEST = 16, 40, 128
RARE, COMMON = (1 << 16) // 64, (1 << 16) // 12
GEAR = np.frombuffer(hashlib.shake_128(b"gear table").digest(512), "<u2")
ENTRY = 10  # hex digits of one chunk: eight of its digest, two of its length
_LENGTHS = [f"{n:02x}" for n in range(LONGEST + 1)]


def gear_hashes(data: bytes) -> np.ndarray:
    """The 16-bit gear hash after each byte: h = 2 h + GEAR[byte], so it depends on the last 16 bytes."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):
        shifted = h[:-width] << np.uint16(width)
        h = h.copy()
        h[width:] += shifted
    return h


def fingerprint_texts(texts: list[bytes]) -> list[str]:
    """Fingerprints of texts; each is the sorted set of its chunks' entries, and that of an empty text is empty.

    All texts are hashed in one go.  As no chunk is shorter than the hash's
    window, what precedes a text never reaches its cuts.
    """
    data = b"".join(texts)
    h = gear_hashes(data)
    rare, common = ((np.flatnonzero(h < most) + 1).tolist() for most in (RARE, COMMON))
    rare.append(len(data) + LONGEST)
    common.append(len(data) + LONGEST)
    found, start, i, j = [], 0, 0, 0
    for text in texts:
        end, entries = start + len(text), set()
        while start < end:
            i = bisect_left(rare, start + SHORTEST, i)
            cut = rare[i]
            if cut >= start + USUAL:
                j = bisect_left(common, start + USUAL, j)
                cut = min(common[j], start + LONGEST)
            cut = min(cut, end)
            entries.add(xxhash.xxh32_hexdigest(data[start:cut]) + _LENGTHS[cut - start])
            start = cut
        found.append("".join(sorted(entries)))
    return found


def _in_slices(texts: pd.Series, most_bytes: int = 4 << 20):
    held, size = [], 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1])
        if size > most_bytes:
            yield held
            held, size = [], 0
    yield held


@F.pandas_udf(T.StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([x for held in _in_slices(texts) for x in fingerprint_texts(held)], dtype=object)


def containment(a: str, b: str) -> float:
    """Bytes of the chunks that both have, as a share of the smaller fingerprint's; 1 for equal ones."""
    if a == b:
        return 1.0
    sets = [{x[i:i + ENTRY] for i in range(0, len(x), ENTRY)} for x in (a or "", b or "")]
    weights = [sum(int(e[-2:], 16) for e in s) for s in (*sets, sets[0] & sets[1])]
    return weights[2] / min(weights[:2]) if min(weights[:2]) else 0.0


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([containment(x, y) for x, y in zip(a, b)], dtype=float)


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text column.

    Equal texts have equal fingerprints; null counts as the empty text, whose
    fingerprint is the empty string.
    """
    return _fingerprint(raw(text))


def likeness(a: str | Column, b: str | Column) -> Column:
    """How far the smaller of two fingerprints is contained in the other, from 0 to 1.

    An empty fingerprint is like another empty one (1) and unlike all others (0).
    """
    return _likeness(a, b)
