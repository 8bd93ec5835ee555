"""Tests for multiset hash fingerprints: computation, incremental updates and Tanimoto similarity."""

from hashlib import sha256, sha512
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, lit

from skyledger.llm.fingerprints import (
    delete_paragraphs,
    fingerprint,
    from_hex,
    insert_paragraphs,
    tanimoto_similarity,
    to_hex,
)
from skyledger.llm.neighbours import with_next_row
from skyledger.llm.queries import multiset_fingerprints
from skyledger.llm.tables import read_documents
from tests.llm.corpora import DOCUMENTS_SCHEMA, TextGenerator
from tests.llm.support import uses_python_worker
from tests.support import get_physical_plan, collect_sorted_rows


def compute_fingerprint_vector(text: str) -> np.ndarray:
    paragraphs = [line for line in text.encode().split(b"\n") if line.split()]
    return sum(
        (np.array(list(sha512(line).digest())) * 2 - 255 for line in paragraphs),
        np.zeros(64, int),
    )


def tanimoto(a: np.ndarray, b: np.ndarray) -> float:
    return 1.0 if (a == b).all() else max(a @ b, 0) / (a @ a + b @ b - a @ b)


def test_fingerprint_ignores_paragraph_order_but_not_multiplicity(table):
    pairs = [
        ("a\nb\nc", "c\n\na\nb\n"),
        (None, " \n"),
        ("a\nb", "a\nb\nb"),
        ("a\nb", "a b"),
        ("a\na", ""),
    ]
    result_df = table(pairs, "one string, other string").select(
        fingerprint(col("one")) == fingerprint(col("other"))
    )
    assert [row[0] for row in result_df.collect()] == [True, True, False, False, False]


def test_stored_fingerprint_supports_incremental_updates(table):
    stored_df = table([("a\nb\nc\nb",)], "text string").select(
        to_hex(fingerprint(col("text"))).alias("digits")
    )
    updated_col = delete_paragraphs(
        insert_paragraphs(from_hex(col("digits")), lit("é\nd")), lit("b\na")
    )
    assert (
        stored_df.select(updated_col).first()[0]
        == compute_fingerprint_vector("b\nc\nd\né").tolist()
    )


def test_fingerprint_components_wrap_on_integer_overflow(spark):
    max_vector = array_repeat(lit(2**31 - 1), 64)
    assert (
        spark.range(1)
        .select(
            delete_paragraphs(insert_paragraphs(max_vector, lit("a")), lit("a"))
            == max_vector
        )
        .first()[0]
    )


def test_tanimoto_approximates_paragraph_jaccard_similarity(table):
    lines = TextGenerator(7).lines(200).split("\n")
    offsets = range(0, 101, 10)
    pairs_df = table(
        [("\n".join(lines[:100]), "\n".join(lines[i : i + 100])) for i in offsets],
        "a string, b string",
    )
    actual = [
        row[0]
        for row in pairs_df.select(
            tanimoto_similarity(fingerprint(col("a")), fingerprint(col("b")))
        ).collect()
    ]
    assert actual == pytest.approx([(100 - i) / (100 + i) for i in offsets], abs=0.2)


def test_with_next_row_handles_duplicate_ids_null_ids_and_small_inputs(table):
    rows = [
        (2**62, "top"),
        (5, "tie a"),
        (5, "tie b"),
        (5, "tie b"),
        (-(2**63), "low"),
        (None, "nil"),
    ]
    pairs = collect_sorted_rows(
        with_next_row(table(rows, DOCUMENTS_SCHEMA), "text"), "text", "next.text"
    )
    assert sorted(next_text for _, next_text in pairs) == sorted(
        text for _, text in rows
    )
    expected_cycle = ["nil", "top", "tie", "tie", "tie", "low", "nil"]
    assert sorted((text[:3], next_text[:3]) for text, next_text in pairs) == sorted(
        pairwise(expected_cycle)
    )
    assert with_next_row(table([], DOCUMENTS_SCHEMA), "text").isEmpty()
    assert collect_sorted_rows(
        with_next_row(table([(3, "alone")], DOCUMENTS_SCHEMA), "text"), "next.text"
    ) == [("alone",)]


def test_query_matches_brute_force_with_one_shuffle_and_no_python_worker(
    spark, corpus_dir
):
    rows = [
        (doc_id, text or "")
        for doc_id, text in collect_sorted_rows(
            read_documents(spark, corpus_dir), "doc_id", "text"
        )
    ]
    expected = []
    for (doc_id, text), (_, next_text) in zip(rows, [rows[-1], *rows]):
        edited_text = text[: len(text) - len(text) // 3] + next_text[: len(text) // 3]
        original_vector, edited_vector = compute_fingerprint_vector(
            text
        ), compute_fingerprint_vector(edited_text)
        hex_digests = [
            vector.astype(">i4").tobytes().hex()
            for vector in (original_vector, edited_vector)
        ]
        similarities = [
            pytest.approx(tanimoto(original_vector, vector))
            for vector in (edited_vector, compute_fingerprint_vector(next_text))
        ]
        expected.append(
            (
                doc_id,
                len(text),
                sha256(edited_text.encode()).hexdigest(),
                *hex_digests,
                *similarities,
            )
        )
    result_df = multiset_fingerprints(spark, corpus_dir)
    assert get_physical_plan(result_df).count(
        "Exchange"
    ) == 1 and not uses_python_worker(result_df)
    assert collect_sorted_rows(result_df) == expected
