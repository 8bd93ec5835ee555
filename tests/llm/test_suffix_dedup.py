"""Tests for suffix-array substring deduplication against a brute-force sliding-window reference."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.queries import suffix_array_dedup
from skyledger.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_bytes,
    build_suffix_array,
)
from skyledger.llm.tables import read_documents
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    make_corpus_with_duplicates,
)
from tests.support import collect_sorted_rows, get_sample_dir


def brute_force(
    rows: list[tuple], window_size: int, keep_first: bool
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document by checking every window."""
    texts = {doc_id: (text or "").encode() for doc_id, text in sorted(rows)}
    counts = Counter(
        text[i : i + window_size]
        for text in texts.values()
        for i in range(len(text) - window_size + 1)
    )
    seen, results = set(), {}
    for doc_id, text in texts.items():
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            window = text[i : i + window_size]
            if window in seen or (counts[window] > 1 and not keep_first):
                removed[i : i + window_size] = True
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 97, 255]), min_size=12, max_size=80).map(bytes),
    st.integers(1, 12),
)
def test_each_factor_is_longest_previous_match(text, depth):
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text, np.uint8), np.arange(len(text) - depth + 1), depth
    )
    suffixes = [text[pos : pos + depth] for pos in suffix_array]
    assert suffixes == sorted(suffixes)
    for pos, suffix, length, source in zip(
        suffix_array, suffixes, *longest_previous_factors(suffix_array, lcp)
    ):
        assert length == max(
            (len(commonprefix([suffix, text[prev_pos:]])) for prev_pos in range(pos)),
            default=0,
        )
        assert length == 0 or (
            source < pos and text[source : source + length] == suffix[:length]
        )


@pytest.mark.parametrize(
    ("size", "keep_first", "shard_pieces"),
    [(200, True, 2048), (200, False, 8), (37, True, 8)],
)
def test_matches_brute_force_even_when_shards_overflow(
    table, size, keep_first, shard_pieces
):
    rows = make_corpus_with_duplicates(1)
    deduped_rows = remove_repeated_bytes(
        table(rows, DOCUMENTS_SCHEMA), size, keep_first, shard_pieces
    ).collect()
    actual = {
        row.doc_id: (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in deduped_rows
    }
    assert actual == brute_force(rows, size, keep_first)


def test_split_multibyte_character_yields_valid_text_and_matches_do_not_span_documents(
    table,
):
    rows = [
        (1, "abcdé"),
        (2, "-abcdè!"),
        (3, "vwx"),
        (4, "yz"),
        (5, "vwxyz"),
        (6, None),
    ]
    assert collect_sorted_rows(
        remove_repeated_bytes(table(rows, DOCUMENTS_SCHEMA), 5),
        "doc_id",
        "text",
        "kept_bytes",
    ) == [
        (1, "abcdé", "abcdé".encode()),
        (2, "-!", b"-\xa8!"),
        (3, "vwx", b"vwx"),
        (4, "yz", b"yz"),
        (5, "vwxyz", b"vwxyz"),
        (6, None, b""),
    ]


def test_null_id_sorts_last_and_identical_rows_are_not_deduplicated(table):
    shared_text = TextGenerator(2).words(60)
    repeated_text = TextGenerator(3).words(60)
    rows = [
        (None, shared_text),
        (9, shared_text),
        (1, repeated_text),
        (1, repeated_text),
    ]
    deduped_df = remove_repeated_bytes(table(rows, DOCUMENTS_SCHEMA))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, repeated_text),
        (1, repeated_text),
        (9, shared_text),
        (None, ""),
    ]


def test_query_returns_dedup_stats_for_every_sample_document(spark):
    rows = collect_sorted_rows(
        read_documents(spark, get_sample_dir("sf0.001")), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, brute_force(rows, 200, keep_first=False).values()
        )
    ]
    assert (
        collect_sorted_rows(suffix_array_dedup(spark, get_sample_dir("sf0.001")))
        == expected
    )
