"""A content-addressed web archive: equal payloads are stored once, record headers one by one.

An archive is a folder of two tables.  ``payloads`` holds every distinct
payload under its SHA-256; ``records`` holds the exact WARC header of every
record with the address of its payload.  Reading joins them to the original
records and checks each stored payload against its address.  Everything runs
as Spark expressions, and no step gathers the records of one payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import saved

LINE = "\r\n"
HTTP_HEADER = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE * 2}"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:uuid:00000000-0000-4000-%s-%s>"  # the last 16 digits are the page id
HEX_32, BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: str | Column) -> Column:
    """SHA-1 in upper-case base32: five hexadecimal digits at a time are four of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX_32, BASE_32)


def record_id(page_id: str | Column) -> Column:
    """The WARC-Record-ID of a page; :func:`page_of` takes the page id out again."""
    digits = F.lpad(F.lower(F.hex(page_id)), 16, "0")
    return F.format_string(RECORD_ID, F.substring(digits, 1, 4), F.substring(digits, 5, 12))


def page_of(record: Column) -> Column:
    """The page id in a record id, null for null."""
    digits = F.right(F.regexp_replace(record, "[->]", ""), F.lit(16))
    high, low = (F.conv(F.substring(digits, at, 8), 16, 10).cast("long") for at in (1, 9))
    return F.shiftleft(high, 32).bitwiseOR(low)


def header_field(header: str, name: str) -> Column:
    """The value of one field of a WARC header, null where the header lacks it."""
    return F.nullif(F.regexp_extract(header, rf"(?md)^{name}: ([^\r\n]*)", 1), F.lit(""))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(LINE))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, page_id: str = "page_id", url: str = "url",
                  payload: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive one record per row of ``pages``; its payload is the text in UTF-8.

    Of the records with equal payloads of at least ``least_bytes``, the one
    with the largest page id is a response and the others revisit it; smaller
    payloads are all responses.  Null texts count as empty, null addresses as
    ``about:blank``; line breaks in an address are percent-encoded.  Rows that
    repeat the largest id are responses too; rows without an id revisit any that has one.
    ``date`` is the WARC-Date of all records.  Other columns are left out.
    """
    source = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                          F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    found = saved(source.select("page_id", "url", F.sha2("payload", 256).alias("address"), sha1_base32("payload").alias("sha1"),
                                F.octet_length("payload").cast("long").alias("size")), "page-digests")
    # Combined before the shuffle, so a payload of very many pages costs one row per task.
    alike = found.groupBy("address").agg(F.max("page_id").alias("owner"), F.max("size").alias("most"), F.count("*").alias("held"),
                                         (F.count_distinct("size", "sha1") > 1).alias("clash"))
    clash = F.raise_error(F.concat(F.lit("different payloads have the SHA-256 "), "address")).cast("long")
    shared = (alike.where((F.col("held") > 1) & (F.col("most") >= least_bytes))
              .select("address", F.when(F.col("clash"), clash).otherwise(F.col("owner")).alias("owner")))
    revisits = F.col("owner").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("owner"))
    safe_url = F.replace(F.replace(F.coalesce("url", F.lit("about:blank")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _field("WARC-Type", F.when(revisits, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", F.coalesce(record_id("page_id"), F.lit("<urn:uuid:none>"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", safe_url),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisits, F.concat(_field("WARC-Refers-To", record_id("owner")), _field("WARC-Profile", F.lit(PROFILE))))
        .otherwise(F.lit("")),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", (F.lit(len(HTTP_HEADER)) + F.when(revisits, 0).otherwise(F.col("size"))).cast("string")),
        F.lit(LINE))
    found.join(shared, "address", "left").select("page_id", header.alias("header"), "address").write.parquet(f"{path}/records")
    (source.select(F.sha2("payload", 256).alias("address"), "payload").dropDuplicates(["address"])
     .write.parquet(f"{path}/payloads"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: page_id, header, payload, its size and SHA-1 in base32, and record, the whole WARC record.

    ``payload`` is the full one for revisits too, while their ``record`` ends after the HTTP header, as the
    format has it.  A payload that is missing, or that no longer matches its address, ends the run.
    """
    wrong = F.raise_error(F.concat(F.lit("damaged payload "), "address"))
    stored = (spark.read.parquet(f"{path}/payloads")
              .select("address", F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload"))
                      .otherwise(wrong.cast("binary")).alias("payload"))
              .select("address", "payload", F.octet_length("payload").cast("long").alias("size"), sha1_base32("payload").alias("sha1")))
    size = F.coalesce("size", F.raise_error(F.concat(F.lit("missing payload "), "address")).cast("long"))
    block = F.when(header_field("header", "WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(F.encode("header", "UTF-8"), F.lit(HTTP_HEADER.encode()), block, F.lit((LINE * 2).encode()))
    return (spark.read.parquet(f"{path}/records").join(stored, "address", "left")
            .select("page_id", "header", "payload", size.alias("size"), "sha1", record.alias("record")))


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the ``record`` column of :func:`read_archive` as WARC files, one per task, for other tools to read."""
    end = LINE * 2
    body = F.expr(f"substring(record, 1, octet_length(record) - {len(end)})").cast("string")
    records.select(body).write.option("lineSep", end).text(path)
