"""Newline-delimited text files as tables or streams of ``(file_name, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with the file it came from."""
    return spark.read.text(path, lineSep="\n").select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of text files as they are dropped into ``path``."""
    raw = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(path, lineSep="\n")
    return raw.select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
