"""Tests that length buckets minimise padding and batches preserve all tokens within the token budget."""

from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.packing import optimal_bucket_boundaries, pack_batches
from skyledger.session import settings_applied
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, TextGenerator
from tests.support import collect_sorted_rows


def count_padded_tokens(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


def min_padded_tokens(histogram: dict[int, int], n_buckets: int) -> int:
    candidates = combinations(histogram, min(n_buckets, len(histogram)) - 1)
    return min(
        count_padded_tokens(histogram, [*boundaries, max(histogram)])
        for boundaries in candidates
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimise_padding(histogram, n_buckets):
    boundaries = optimal_bucket_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert count_padded_tokens(histogram, boundaries) == min_padded_tokens(
        histogram, n_buckets
    )


def test_batches_are_full_lossless_and_independent_of_partitioning(spark, table):
    generator = TextGenerator(8)
    rows = generator.numbered(
        [
            *EDGE_CASE_TEXTS,
            *(generator.words(generator.random.randint(1, 70)) for _ in range(300)),
        ]
    )
    packed_df = pack_batches(
        table(rows, DOCUMENTS_SCHEMA), max_length=32, buckets=3, batch_tokens=100
    )
    sequences = packed_df.orderBy("doc_id", "sequence_no").collect()

    words_by_id = defaultdict(list)
    batches = defaultdict(list)
    for sequence in sequences:
        words_by_id[sequence.doc_id] += sequence.text.encode().split()
        batches[sequence.batch_id].append(sequence)
    assert words_by_id == {
        doc_id: (text or "").encode().split() for doc_id, text in rows
    }
    assert [sequence.n_tokens for sequence in batches.pop(None)] == [0, 0, 0]
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (padded_length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert max(row.n_tokens for row in batch) <= padded_length <= 100 / len(batch)
    assert (
        sum(len(batch) < 100 // batch[0].padded_length for batch in batches.values())
        <= 3
    )
    histogram = Counter(
        sequence.n_tokens for sequence in sequences if sequence.n_tokens
    )
    assert sum(
        sequence.padded_length or 0 for sequence in sequences
    ) == min_padded_tokens(histogram, 3)

    with settings_applied(spark, {"spark.sql.shuffle.partitions": "37"}):
        repacked_df = pack_batches(
            table(rows[::-1], DOCUMENTS_SCHEMA),
            max_length=32,
            buckets=3,
            batch_tokens=100,
        )
        assert collect_sorted_rows(repacked_df) == list(map(tuple, sequences))


def test_packs_token_ids_unchanged_with_duplicate_or_null_doc_ids(table):
    rows = [(1, [7, 8, 9]), (1, [7, 8, 9]), (None, [5]), (2, None)]
    packed_df = pack_batches(
        table(rows, "doc_id long, ids array<int>"),
        max_length=2,
        batch_tokens=4,
        tokens="ids",
    )
    assert collect_sorted_rows(packed_df, "doc_id", "tokens", "batch_id") == [
        (1, [7, 8], 1),
        (1, [7, 8], 1),
        (1, [9], 0),
        (1, [9], 0),
        (2, [], None),
        (None, [5], 0),
    ]
