"""Helpers for a Parquet corpus directory: documents, pages, labels, a benchmark and embeddings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.storage.files import Location


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `corpus_dir`."""
    return spark.read.parquet((Location(spark, corpus_dir) / f"{name}.parquet").path)


def read_tokenizer_file(
    spark: SparkSession, name: str, directory: str | None = None
) -> bytes:
    """Read a file from `directory`, which defaults to the local path in `TOKENIZER_DIR`."""
    directory = directory or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return (Location(spark, directory) / name).read_bytes()


def in_fold(fold: int, of: int) -> Column:
    """Return whether a row is in `fold`, assigned by CRC-32 of the `doc_id` string modulo `of`."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
