"""Tests comparing cross-document phrase deduplication with a brute-force sliding window and reference SQL."""

import pytest

from skyledger.llm.queries import PHRASE_AUTOMATON_DEDUP_SQL, phrase_automaton_dedup
from skyledger.llm.substring_dedup import remove_repeated_phrases
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_corpus_with_duplicates
from tests.llm.support import assert_matches_sql
from tests.support import collect_sorted_rows


def brute_force(
    rows: list[tuple], size: int
) -> dict[int, tuple[int, int, list[bytes]]]:
    """Remove phrases seen in earlier documents and return ``{doc_id: (n_words, n_removed, remaining_words)}``."""
    seen_phrases, results = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        phrases = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        removed_indices = {
            i + offset
            for i, phrase in enumerate(phrases)
            if phrase in seen_phrases
            for offset in range(size)
        }
        results[doc_id] = (
            len(words),
            len(removed_indices),
            [word for i, word in enumerate(words) if i not in removed_indices],
        )
        seen_phrases.update(phrases)
    return results


@pytest.mark.parametrize(("size", "shard_pieces"), [(13, 2048), (13, 8), (1, 2048)])
def test_dedup_matches_brute_force_despite_shard_overflow(table, size, shard_pieces):
    rows = make_corpus_with_duplicates(4)
    deduped_rows = remove_repeated_phrases(
        table(rows, DOCUMENTS_SCHEMA), size, shard_pieces
    ).collect()
    actual = {
        row.doc_id: (row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in deduped_rows
    }
    assert actual == brute_force(rows, size)
    assert all(
        row.text == dict(rows)[row.doc_id] for row in deduped_rows if not row.n_removed
    )


def test_preserves_layout_and_removes_only_phrases_seen_in_lower_doc_ids(table):
    rows = [(1, "a b c a b c"), (2, "x\na b\tc y\nz"), (3, "w a b c\n")]
    rows += [(4, "p q r"), (4, "p q r s"), (None, "p q r t")]
    assert collect_sorted_rows(
        remove_repeated_phrases(table(rows, DOCUMENTS_SCHEMA), 3), "doc_id", "text"
    ) == [
        (1, "a b c a b c"),
        (2, "x\ny\nz"),
        (3, "w"),
        (4, "p q r"),
        (4, "p q r s"),
        (None, "t"),
    ]


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        phrase_automaton_dedup(spark, corpus_dir),
        corpus_dir,
        PHRASE_AUTOMATON_DEDUP_SQL,
    )
