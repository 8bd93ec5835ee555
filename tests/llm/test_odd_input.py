"""Edge-case tests for every operator and pipeline stage.

Covers nulls, duplicate IDs, duplicate rows, very long text, column name conflicts and empty input.
"""

import os

import pytest
from pyspark.sql.functions import col, create_map, lit

import corpus_pipeline
from skyledger.llm import bpe
from skyledger.llm.fingerprints import with_fingerprints
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.line_dedup import remove_repeated_chunks
from skyledger.llm.near_dedup import near_duplicate_classes
from skyledger.llm.quality import assess_quality, train_quality_model
from skyledger.llm.substring_dedup import remove_repeated_phrases
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from skyledger.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, TextGenerator
from tests.support import collect_sorted_rows

# The operators' internal and output column names, plus one name that requires quoting.
CONFLICTING_COLUMNS = [
    *"row doc variant data result cut spans removed lines tokens node group n_rows n_words n_removed".split(),
    *"removed_spans removed_chunks fingerprint kept toxicity token_ids".split(),
    "odd.name `here`",
]

LONG_TEXT = TextGenerator(13).lines(12_000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, LONG_TEXT),
    (21, "x" * 50_000),
    (22, "one of two texts with this id"),
    (22, "the other one"),
    *[(23, "a repeated row"), (None, None)] * 2,
    (None, "no id"),
]


def make_labels(docs):
    return docs.select(
        "doc_id", *((col("doc_id") % 2).alias(name) for name in ("quality", "toxic"))
    )


def round_trip(docs):
    vocabulary = bpe.Vocabulary(
        docs.sparkSession, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


# Row-preserving operators, each paired with the conflicting columns it is expected to overwrite.
PASSTHROUGH_OPERATORS = {
    "bytes": (remove_repeated_bytes, {"removed_spans"}),
    "phrases": (remove_repeated_phrases, {"removed_spans", "n_words", "n_removed"}),
    "chunks": (remove_repeated_chunks, {"removed_chunks"}),
    "fingerprints": (with_fingerprints, {"fingerprint"}),
    "quality": (
        lambda docs: assess_quality(docs, train_quality_model(docs, make_labels(docs))),
        {"n_words", "kept"},
    ),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, train_toxicity_model(docs, make_labels(docs))
        ),
        {"toxicity"},
    ),
    "bpe": (round_trip, {"token_ids"}),
}


@pytest.fixture
def docs(table):
    extra_columns = {
        "n_chars": lit(None).cast("long"),
        "tags": create_map(lit("a"), lit(1)),
    }
    return table(ROWS, DOCUMENTS_SCHEMA).withColumns(
        extra_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


def find_overwritten_columns(rows) -> set[str]:
    return {name for row in rows for name in CONFLICTING_COLUMNS if row[name] != "mine"}


def assert_empty_input_preserves_schema(operator, docs, result_df):
    empty_result_df = operator(docs.limit(0))
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )


@pytest.mark.parametrize("name", PASSTHROUGH_OPERATORS)
def test_operators_preserve_rows_and_overwrite_only_output_columns(docs, name):
    operator, output_columns = PASSTHROUGH_OPERATORS[name]
    result_df = operator(docs)
    rows = result_df.collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(doc_id) for doc_id, _ in ROWS
    )
    assert find_overwritten_columns(rows) == output_columns
    first, second = (row for row in rows if row.doc_id == 23)
    assert first == second and first.text == "a repeated row"
    assert_empty_input_preserves_schema(operator, docs, result_df)


@pytest.mark.parametrize("operator", [near_duplicate_classes, scan_licenses])
def test_reports_have_one_row_per_input_row(docs, operator):
    result_df = operator(docs)
    assert collect_sorted_rows(result_df, "doc_id") == collect_sorted_rows(
        docs, "doc_id"
    )
    assert_empty_input_preserves_schema(operator, docs, result_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_clean_edge_case_documents(
    spark, docs, corpus_dir, name, stage
):
    result_df = stage(spark, docs, corpus_dir)
    rows = result_df.collect()
    if name == "packing":
        assert sum(row.n_tokens for row in rows) == sum(
            len((text or "").encode().split()) for _, text in ROWS
        )
    else:
        assert result_df.dtypes == docs.dtypes and not find_overwritten_columns(rows)
        assert {row[:2] for row in rows} == set(ROWS)
        assert len(rows) == len(set(ROWS) if name == "near_dedup" else ROWS)
    assert_empty_input_preserves_schema(
        lambda df: stage(spark, df, corpus_dir), docs, result_df
    )
