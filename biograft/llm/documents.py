"""Helpers for the document schema that operators expect: an integer ``doc_id`` and a ``text`` column.

Both columns are nullable, and ids need not be unique. Unless an operator specifies otherwise, a word is
a run of characters other than ASCII whitespace, exactly as returned by ``bytes.split``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return ``text``, converting null to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_bytes() -> Column:
    """Return ``text`` as binary, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a join key that distinguishes rows even with duplicate or null ids. Exact duplicates share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_document_key(documents_df: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct alongside its ``identity`` key to avoid column name conflicts in joins."""
    return documents_df.select(
        document_key().alias("identity"), F.struct("*").alias("document")
    )
