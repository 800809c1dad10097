"""Helpers that the document operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_SPACE = b" \t\n\x0b\x0c\r"
ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def words(text: bytes | None) -> list[bytes]:
    """Words of a text: A-Z lower-cased, cut at ASCII white space; null and blank texts have none."""
    return (text or b"").translate(ASCII_LOWER).split()


def raw(column: str | Column) -> Column:
    """A text column as UTF-8 bytes, which Python then reads without decoding."""
    return (F.col(column) if isinstance(column, str) else column).cast("binary")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece take about ``most_bytes`` (one text at least)."""
    for batch in batches:
        first, held = 0, 0
        for i, value in enumerate(batch.column(column)):
            size = len(value.as_buffer()) if value.is_valid else 0
            if held and held + size > most_bytes:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += size
        if first < batch.num_rows:
            yield batch.slice(first)
