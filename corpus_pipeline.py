"""Build training sequences from raw documents: quality filtering, SimHash and substring deduplication, and packing.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograft.llm import packing, quality, simhash, substring_dedup
from biograft.llm.queries import SEPARATOR_ID, WORD_TOKENIZER
from biograft.llm.tokenizer import get_tokenizer_path
from biograft.runtime.scratch import new_scratch_path
from biograft.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the prose quality rules for their language."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster (3-word shingles, linked at Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, radius=2, shingle_words=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that also appear in an earlier document."""
    return substring_dedup.remove_duplicate_spans(docs, window=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its token IDs and their checksum."""
    segments_df = packing.pack_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), SEPARATOR_ID, capacity=2048
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    never causes an earlier stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
