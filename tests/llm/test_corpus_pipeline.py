"""Tests for the corpus pipeline, in which each stage consumes the full output of the previous one."""

import os

import pytest

import corpus_pipeline
from biograft.llm.queries import WORD_TOKENIZER
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.samples import generate_prose, make_df, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_applies_all_stages_to_edge_case_rows(spark, tmp_path):
    texts = {doc_id: generate_prose(300, doc_id) for doc_id in range(12)} | {
        12: generate_prose(30_000, 12)
    }
    unique_prefix = generate_prose(80, 20)
    dropped_texts = {
        13: None,
        14: "",
        15: texts[0].upper(),
        16: texts[1],
        17: f"{texts[12]} End.",
        18: generate_prose(60, 3),
    }
    rows = [
        (doc_id, text, "en", None, None)
        for doc_id, text in (
            texts | dropped_texts | {20: f"{unique_prefix} {texts[2]}"}
        ).items()
    ]
    rows += [rows[5], (None, generate_prose(90, 21), None, "src", 1)]
    documents_df = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "kept",
        "identity",
        "spans",
        "n_words",
        "ids",
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))

    expected = texts | {20: unique_prefix, None: generate_prose(90, 21)}
    token_counts = [
        len(ids) + 1
        for ids in brute_force.token_ids(WORD_TOKENIZER, list(expected.values()))
    ]
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length"),
        zip(expected, token_counts),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_document_schema(spark, name, stage):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    result_df = stage(spark, documents_df, sf_dir)
    assert (
        result_df.dtypes == documents_df.dtypes
        and 0.7 * documents_df.count() < result_df.count() < documents_df.count()
    )
