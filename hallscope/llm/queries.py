"""Queries that run each operator on a full input table with production parameters and return a compact report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from hallscope.llm.bpe import decode_documents, encode_documents
from hallscope.llm.chat import render_dialogues_per_speaker
from hallscope.llm.corpus import read_table
from hallscope.llm.cross_polytope import find_near_duplicate_vectors
from hallscope.llm.exact_repeats import remove_exact_repeats
from hallscope.llm.language_model import score_documents
from hallscope.llm.packing import pack_documents
from hallscope.llm.passages import remove_repeated_passages
from hallscope.llm.quality import evaluate_document_quality
from hallscope.llm.simhash import find_simhash_groups
from hallscope.llm.token_shards import write_token_shards
from hallscope.llm.tokenizing import resolve_tokenizer_path
from hallscope.operators.skew import ensure_min_partitions
from hallscope.storage import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss masks."""
    return render_dialogues_per_speaker(
        read_table(spark, sf_dir, "conversations")
    ).drop("messages")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_simhash_groups(
        _read_documents(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def pitman_yor_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a model trained on six sevenths of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(_read_documents(spark, sf_dir), is_held_out)


def suffix_array_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes, and report removal counts and a digest of the remaining text."""
    return remove_exact_repeats(_read_documents(spark, sf_dir), min_bytes=400).select(
        *(
            "doc_id",
            "n_bytes",
            "n_removed",
            size("spans").cast("bigint").alias("n_spans"),
        ),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that occur in an earlier document, and report the text and removed spans."""
    return remove_repeated_passages(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        "spans",
        "text",
    )


def wavelet_shards(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read them back to report each document's offset and checksum."""
    folder = resolve_output_folder(spark, out_dir)
    shards = write_token_shards(
        _read_documents(spark, sf_dir),
        folder,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, and report each chunk's position, checksum and cost."""
    chunks = pack_documents(
        _read_documents(spark, sf_dir), resolve_tokenizer_path(BYTE_TOKENIZER), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether it is kept."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.98
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, with thresholds calibrated per language on ``labels``."""
    quality_df = evaluate_document_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        array_join("failed_rules", ",").alias("failed_rules"),
        "risk_bound",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, and report digests of the token ids and the decoded text."""
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = encode_documents(_read_documents(spark, sf_dir), path).withColumn(
        "ids_sha256", sha2("ids", 256)
    )
    decoded_digest = sha2("text", 256).alias("decoded_sha256")
    return decode_documents(encoded, path).select(
        "doc_id", "n_tokens", "ids_sha256", decoded_digest
    )
