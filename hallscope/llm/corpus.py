"""Shared column expressions and helpers for document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    xxhash64,
)

KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text``, with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty().cast("binary").alias("text")


def document_key() -> Column:
    """Return the join key for per-document results. It sorts by id and distinguishes texts with duplicate or null ids."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def get_corpus_size(documents: DataFrame) -> tuple[int, int]:
    """Return the row count and total text bytes, which jobs use to size their units of work."""
    n_rows, n_bytes = documents.agg(
        count("*"), F.sum(octet_length(text_or_empty()))
    ).first()
    return n_rows, n_bytes or 0
