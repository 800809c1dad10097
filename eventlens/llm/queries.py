"""Jobs over the ``documents`` and ``embeddings`` tables: each applies one operator to its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from eventlens.llm.divergence import source_divergence
from eventlens.llm.licenses import scan_licenses
from eventlens.llm.line_dedup import drop_repeated_lines
from eventlens.llm.near_dedup import near_duplicates
from eventlens.llm.packing import pack_sequences
from eventlens.llm.phrases import collocations
from eventlens.llm.quality import QualityModel, fit_quality, quality_score
from eventlens.llm.sharding import hilbert_shards
from eventlens.llm.token_files import ids_crc32, read_token_files, write_token_files
from eventlens.llm.token_pieces import token_pieces
from eventlens.llm.vector_dedup import near_vectors
from eventlens.llm.web_archive import header_field, page_of, read_archive, write_archive
from eventlens.session import checkpoint_root
from eventlens.sources.tables import read_table

GOOD_ENOUGH = 0.3  # documents with a lower quality score are rejected


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lines_kept_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents hold, as digests of the remaining texts."""
    kept = drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents to token files, read them back, and return each document's place and checksum."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, sf_dir, "documents"), path, _vocabulary("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def shards_along_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, sorted along a Hilbert curve of language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = hilbert_shards(docs, 8, ["lang", "source", "n_chars"])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "lang", "source", "n_chars")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of 2,048; only longer documents are cut."""
    pieces = token_pieces(read_table(spark, sf_dir, "documents"), _vocabulary("word_bpe_49k.json"), 2048)
    packed = pack_sequences(pieces, 2048, order=("doc_id", "piece"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

def learned_quality(spark: SparkSession, sf_dir: str) -> QualityModel:
    """The quality model of these tables; a fifth of the documents, by the checksum of their id, is held out."""
    labels = read_table(spark, sf_dir, "labels").select(F.col("doc_id"), F.col("quality").alias("label"))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return fit_quality(docs, labels.where(~held_out("doc_id")))


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", quality_score(learned_quality(spark, sf_dir), "text"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by shingles of two words."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle=2)


def near_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each embedding belongs to, at a cosine of 0.9."""
    return near_vectors(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"))


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents with a multilingual byte-level vocabulary and decode them again, as digests."""
    ranks = read_ranks(spark, _vocabulary("byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(decode_ids("ids", ranks), 256).alias("decoded_sha256"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names or quotes, with the sentences that show it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses", "license_sentences")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages with each payload stored once, read the records back, and tell how each page is held."""
    path = f"{checkpoint_root(spark)}/web-archive-{uuid.uuid4().hex}"
    write_archive(read_table(spark, sf_dir, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", F.col("size").alias("payload_bytes"), F.col("sha1").alias("payload_digest"),
        header_field("header", "WARC-Type").alias("record_type"), page_of(header_field("header", "WARC-Refers-To")).alias("refers_to"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words per language whose words keep together most."""
    return collocations(read_table(spark, sf_dir, "documents").select("lang", "text"))


def diverging_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ from one another, and the terms that each one overuses."""
    return source_divergence(read_table(spark, sf_dir, "documents").select("lang", "source", "text"))
