"""Tests comparing the license containment join with brute force, and phrase matching with reference SQL."""

from itertools import pairwise

import pytest

from skyledger.llm.licenses import scan_licenses
from skyledger.llm.queries import LICENSE_PHRASES_SQL, license_template_scan
from tests.llm.corpora import DOCUMENTS_SCHEMA, TextGenerator
from tests.llm.support import assert_matches_sql
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("percent", [35, 80, 100])
def test_containment_join_matches_brute_force(table, percent):
    generator = TextGenerator(12, vocabulary=7)
    templates = [
        (f"label{i}", generator.words(generator.random.randint(2, 14)))
        for i in range(25)
    ]
    docs = [
        [generator.words(generator.random.randint(1, 45)) for _ in range(4)]
        for _ in range(30)
    ]
    expected = []
    for doc_id, blocks in enumerate(docs):
        for block_index, block in enumerate(blocks):
            for template_id, (_, template) in enumerate(templates):
                template_bigrams = set(pairwise(template.split()))
                n_shared = len(template_bigrams & set(pairwise(block.split())))
                if 100 * n_shared >= percent * len(template_bigrams):
                    expected.append(
                        (
                            doc_id,
                            len(" ".join(blocks[:block_index]).split()),
                            template_id,
                            n_shared / len(template_bigrams),
                        )
                    )
    scanned_df = scan_licenses(
        table(list(enumerate(map(".\n".join, docs))), DOCUMENTS_SCHEMA),
        templates,
        percent,
    )
    matches_df = scanned_df.selectExpr("doc_id", "inline(matches)")
    assert (
        expected
        and collect_sorted_rows(
            matches_df, "doc_id", "first_word", "template", "containment"
        )
        == expected
    )


def test_notices_match_across_wrapped_lines_but_not_across_blocks_or_documents(table):
    rows = [
        (
            1,
            "Hi.\n * Permission is hereby granted, free of\r\n * charge, to any person obtaining a copy of this code",
        ),
        (2, "Licensed under CC BY-NC 4.0. ALL RIGHTS\n\nreserved"),
        (3, "It lay under the\n\nMIT License, or under the Apache License. cc"),
        (4, "by all rights"),
        (4, "Released under the MIT License."),
        (None, None),
    ]
    assert collect_sorted_rows(
        scan_licenses(table(rows, DOCUMENTS_SCHEMA)),
        "doc_id",
        "phrase_labels",
        "labels",
        "score",
    ) == [
        (1, "", "mit", 14 / 15),
        (2, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (3, "", "", 0.0),
        (4, "", "", 0.0),
        (4, "", "mit", 1.0),
        (None, "", "", 0.0),
    ]


def test_license_phrases_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        license_template_scan(spark, corpus_dir), corpus_dir, LICENSE_PHRASES_SQL
    )
