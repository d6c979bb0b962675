"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.llm import (
    bpe,
    chat,
    embedding_dedup,
    licenses,
    packing,
    quality,
    simhash,
    substring_dedup,
    token_counts,
)
from biograft.llm.documents import WORD_PATTERN
from biograft.llm.license_rules import PHRASE_PRIORITY
from biograft.llm.tokenizer import get_tokenizer_path
from biograft.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 1


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its cluster, linking at Hamming distance 2 or less."""
    # Lowercase the six hex letters with translate to avoid loading Unicode case tables on each executor.
    hex_fingerprint = F.translate(
        F.lpad(F.hex("fingerprint"), 16, "0"), "ABCDEF", "abcdef"
    )
    return simhash.near_duplicates(_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity 0.9 or more, its cluster, and whether it is kept."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    chunks = packing.pack_documents(
        _documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER), SEPARATOR_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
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


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        _documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions and labels of each document's plain license phrase matches, plus all detected labels."""
    scanned = licenses.scan_licenses(_documents(spark, data_dir))
    phrase_matches = scanned.withColumn(
        "base", F.filter("matches", lambda match: match.priority == PHRASE_PRIORITY)
    )
    return phrase_matches.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").cast("long").alias("first_word"),
        F.array_max("base.first_word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_union("base.label", "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its distances from a language profile, and whether it is kept."""
    return quality.evaluate_quality(
        _documents(spark, data_dir).select("doc_id", "text", "lang")
    ).select(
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
        *("reference_language", "character_distance", "word_distance"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a digest of the remaining words."""
    kept_words = F.regexp_extract_all(
        F.coalesce("kept_text", F.lit("")), F.lit(WORD_PATTERN), 0
    )
    return substring_dedup.annotate_duplicate_spans(
        _documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(kept_words, " "), 256).alias("kept_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, excluding those that another conversation continues."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(
        _documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")
