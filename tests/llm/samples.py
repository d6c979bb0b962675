"""Builders for small test DataFrames. All text is synthetic."""

import random

import pyarrow as pa

from biograft.llm.batches import ddl_to_arrow_schema

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
COMMON_WORDS = "the of and to a in is that it for was on with as be by".split()


def make_df(spark, schema, rows):
    arrow_schema = ddl_to_arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def make_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs or plain texts, which use their index as the ID."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)],
    )


def add_conflicting_columns(df, *column_names):
    """Add placeholder columns to test for name collisions with an operator's own columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in column_names))


def words(count, seed):
    """Generate distinct synthetic words that never overlap between seeds."""
    return [f"w{seed}x{i}" for i in range(count)]


def generate_prose(n_words, seed, common_words=COMMON_WORDS):
    """Generate synthetic sentences with about a third of the words drawn from ``common_words``."""
    rng, tokens = random.Random(seed), []
    for i in range(n_words):
        word = (
            rng.choice(common_words)
            if rng.random() < 0.35
            else "".join(rng.choices("aeiourstnlm", k=7))
        )
        tokens.append({0: word.capitalize(), 11: f"{word}."}.get(i % 12, word))
    return " ".join(tokens)
