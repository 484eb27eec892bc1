"""Corpus pipeline from raw documents to training sequences: filter, deduplicate, remove repeated passages, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the input table directory. Every stage except the last returns the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from hallscope.llm.corpus import read_table
from hallscope.llm.packing import pack_documents
from hallscope.llm.passages import drop_repeated_passages
from hallscope.llm.quality import drop_low_quality
from hallscope.llm.queries import BYTE_TOKENIZER, END_ID
from hallscope.llm.simhash import drop_near_duplicates
from hallscope.llm.steps import Step
from hallscope.llm.tokenizing import resolve_tokenizer_path
from hallscope.storage import ScratchFolder, short_lived_steps


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base checks and the per-language rules calibrated on ``labels``.

    Null and empty texts are dropped. Other rows are evaluated independently, regardless of id or extra columns.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates (SimHash Hamming distance of at most 2).

    Null texts and texts without words form a single group, as do duplicate rows. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null, empty and short texts are left unchanged.
    """
    deduped_df = drop_repeated_passages(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per segment with its token ids and their checksum.

    A null or empty text yields only the end-of-document token. Empty input produces no rows.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch_dir = None
    for _, stage in STAGES:
        scratch_dir = ScratchFolder(spark)
        with short_lived_steps():
            docs = Step(stage(spark, docs, sf_dir), folder=scratch_dir).rows
        if previous_scratch_dir:
            previous_scratch_dir.drop()
        previous_scratch_dir = scratch_dir
    return docs
