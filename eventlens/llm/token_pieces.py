"""Documents as token pieces that fit a training sequence."""

from __future__ import annotations

from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.texts import slices
from eventlens.llm.tokens import text_encoder
from eventlens.session import saved


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode whole texts and cut those of over ``capacity`` ids into pieces of that size, the last one shorter.

    Returns one row per piece: doc_id, piece (from 0), start (the document's ids
    before it), length and ids_crc32, the unsigned CRC-32 of its ids as
    little-endian unsigned 32-bit integers.  ``end_id`` closes each document,
    so null and empty texts give one piece of length 1.  The table is saved, since
    packing reads it more than once.
    """
    end = int(end_id).to_bytes(4, "little")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches):
        encoder = text_encoder(tokenizer)
        for batch in slices(batches, "text"):
            rows = []
            encoded = encoder.encode(batch.column("text"))
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    held = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(held) // 4, crc32(held)))
            types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return saved(source.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"), "token-pieces")
