"""Exact token counting with finite-state transducers, without building token lists.

Three compiled transducers process each text. The first marks word starts, the second finds the token
that ends at each byte, and the third records the number of tokens emitted on each transition. The
text is split into chunks regardless of word boundaries, and the chunks' state maps are composed by a
parallel prefix scan (``transducer``). A document's count is the difference of two prefix sums.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograft.llm.batches import with_arrow_columns
from biograft.llm.documents import text_bytes, sanitized_text
from biograft.llm.tokenizer import load_tokenizer


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 512
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full ``text``, and an ``over_limit`` flag for ``n_tokens > limit``.

    Counts match the ``tokenizers`` library with no special tokens added; a special token in the text
    counts as one. Null and empty texts have 0 bytes and tokens. Rows are counted independently with no
    shuffle, so duplicates are kept. Input columns are preserved unless an output column has the same name.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    with_byte_counts = documents.drop("n_bytes", "over_limit").withColumn(
        "n_bytes", F.length(text_bytes()).cast("long")
    )
    with_token_counts = with_arrow_columns(
        with_byte_counts,
        lambda texts: [tokenizer.count(texts.to_pylist())],
        [sanitized_text()],
        "n_tokens long",
    )
    return with_token_counts.withColumn("over_limit", F.col("n_tokens") > limit)
