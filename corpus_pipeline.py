"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the one before kept and returns a table,
which is written as Parquet and read again for the next stage.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.line_dedup import drop_repeated_lines
from eventlens.llm.near_dedup import drop_near_duplicates
from eventlens.llm.packing import pack_sequences
from eventlens.llm.quality import quality_score
from eventlens.llm.queries import GOOD_ENOUGH, learned_quality
from eventlens.llm.token_pieces import token_pieces
from eventlens.session import saved

SEQUENCE = 2048  # tokens


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is too low."""
    return docs.where(quality_score(learned_quality(spark, sf_dir), "text") >= GOOD_ENOUGH)


def keep_lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds; ``n_chars`` follows the remaining text."""
    kept = drop_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (shingles of five words, similarity 0.8)."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences: one row per piece of a document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(token_pieces(docs, tokenizer, SEQUENCE), SEQUENCE, order=("doc_id", "piece"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", keep_lines_once),
    ("near-duplicate removal", keep_one_copy),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
