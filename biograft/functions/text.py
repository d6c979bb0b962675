"""Column expressions for plain text: blank checks, tokenization and name normalization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
WORD = f"[{WORD_CHARACTERS}]++"


def is_empty(value: Column | str) -> Column:
    """Check whether a value is null, empty or only ASCII spaces. Tabs and non-breaking spaces count as content."""
    return F.coalesce(F.trim(value), F.lit("")) == ""


def null_if_blank(value: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(value, F.lit(""))


def normalize_text(value: Column | str) -> Column:
    """Lowercase and trim a value for use as a grouping key, returning null if the result is empty."""
    return null_if_blank(F.lower(F.trim(value)))


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercased search terms (runs of letters, marks and numbers), preserving order.

    Lowercasing a capital sigma is context-sensitive, even across punctuation, so text containing
    one is split into words first.
    """
    text = F.col(text) if isinstance(text, str) else text
    separated = F.when(
        text.contains("Σ"), F.regexp_replace(text, f"[^{WORD_CHARACTERS}]", " ")
    ).otherwise(text)
    return F.regexp_extract_all(F.lower(separated), F.lit(WORD), 0)


def distinct_terms(*texts: Column | str) -> Column:
    """Return the distinct terms across the given text columns, ignoring nulls."""
    return F.array_distinct(terms(F.concat_ws(" ", *texts)))


def folded(text: Column | str) -> Column:
    """Normalize a name to lowercase words separated by single spaces, without accents or punctuation."""

    @F.arrow_udf(StringType())
    def normalize_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, form="NFD")

    unaccented = F.lower(F.regexp_replace(normalize_nfd(text), r"\p{M}+", ""))
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))
