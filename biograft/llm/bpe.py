"""BPE encoding and decoding with a compiled tokenization automaton. Neither requires a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame

from biograft.llm.batches import with_arrow_columns
from biograft.llm.documents import sanitized_text
from biograft.llm.tokenizer import load_tokenizer, decode_ids


def encode(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column that matches the output of the ``tokenizers`` library.

    Text is split into words, and each word is encoded with the ``merge_automaton`` transition table. No
    special tokens are added and nothing is truncated. Null or empty text produces no ids. Rows are encoded
    independently, so duplicates are retained. Other columns are preserved; an existing ``ids`` is replaced.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    return with_arrow_columns(
        documents_df,
        lambda texts: [tokenizer.encode(texts.to_pylist())],
        [sanitized_text()],
        "ids array<int>",
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column by concatenating their arc labels, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. If the vocabulary marks end-of-word tokens, they decode with a trailing space.
    Other columns are preserved; an existing ``decoded`` is replaced.
    """
    labels = load_tokenizer(tokenizer_path).labels
    return with_arrow_columns(
        df, lambda ids: [decode_ids(labels, ids)], ["ids"], "decoded string"
    )


def round_trip(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one Python worker per task. Chaining ``encode`` and ``decode`` would use two."""
    tokenizer = load_tokenizer(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, list[str]]:
        ids = tokenizer.encode(texts.to_pylist())
        return ids, decode_ids(tokenizer.labels, ids)

    return with_arrow_columns(
        documents_df,
        encode_and_decode,
        [sanitized_text()],
        "ids array<int>, decoded string",
    )
