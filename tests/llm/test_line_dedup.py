"""Tests for content-defined chunking of lines and chunk deduplication."""

import pytest
from pyspark.sql.functions import length
from xxhash import xxh64_intdigest

from skyledger.llm import line_dedup
from skyledger.llm.line_dedup import split_line_chunks, remove_repeated_chunks
from skyledger.llm.queries import line_chunk_dedup
from skyledger.llm.tables import read_documents
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, TextGenerator
from tests.llm.support import uses_python_worker
from tests.support import collect_sorted_rows


def n_worded(lines: list[str]) -> int:
    return sum(bool(line.encode().split()) for line in lines)


def split_into_chunks(text: str, min_lines: int = 2) -> list[list[str]]:
    chunks, previous_hash = [[]], 0
    for line in text.split("\n"):
        chunks[-1].append(line)
        current_hash = xxh64_intdigest(line.encode(), seed=42)
        rolling_hash = current_hash ^ (previous_hash << 1 | previous_hash >> 63) % 2**64
        if (
            int.from_bytes(rolling_hash.to_bytes(8), signed=True) % 3 == 0
            and n_worded(chunks[-1]) >= min_lines
        ):
            chunks.append([])
        previous_hash = current_hash
    if len(chunks) > 1 and n_worded(chunks[-1]) < min_lines:
        chunks[-2:] = [chunks[-2] + chunks[-1]]
    return chunks


def brute_force(rows: list[tuple]) -> list[tuple]:
    seen_chunks, results = [], []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for chunk in split_into_chunks(text or ""):
            if chunk not in seen_chunks or n_worded(chunk) < 2:
                retained_lines += chunk
            seen_chunks.append(chunk)
        results.append((doc_id, text and "\n".join(retained_lines)))
    return results


@pytest.mark.parametrize("colliding", [False, True])
def test_dedup_matches_brute_force_despite_hash_collisions(
    table, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(line_dedup, "_digest", lambda chunk: length(chunk) * 0)
    generator = TextGenerator(5)
    footer = generator.lines(12)
    texts = [
        f"{generator.lines(count)}\n{footer}\n{generator.lines(count % 3)}"
        for count in range(1, 15)
    ]
    rows = generator.numbered(
        [
            *EDGE_CASE_TEXTS * 2,
            *texts,
            f"{footer}\n" * 3,
            "same\n" * 40,
            "same\n" * 40,
            "\n" * 40,
        ]
    )
    assert collect_sorted_rows(
        remove_repeated_chunks(table(rows, DOCUMENTS_SCHEMA)), "doc_id", "text"
    ) == brute_force(rows)


def test_deduplicates_block_at_any_offset_and_keeps_first_occurrence(table):
    generator = TextGenerator(6)
    block = generator.lines(60)
    rows = [(offset, f"{generator.lines(offset)}\n{block}") for offset in range(1, 9)]
    text_by_id = dict(
        collect_sorted_rows(
            remove_repeated_chunks(
                table([*rows, rows[0], (None, block)], DOCUMENTS_SCHEMA)
            ),
            "doc_id",
            "text",
        )
    )
    assert text_by_id.pop(1) == rows[0][1]
    assert all(
        len(set(text.split("\n")) & set(block.split("\n"))) < 20
        for text in text_by_id.values()
    )
    assert all(
        text_by_id[offset].split("\n")[:offset] == text.split("\n")[:offset]
        for offset, text in rows[1:]
    )


def test_removes_multiline_duplicates_and_keeps_single_line_duplicates(table):
    generator = TextGenerator(7)
    blocks = [generator.lines(count) for count in range(2, 20)]
    blocks += [
        "\n" + generator.lines(count).replace("\n", "\n \n") + "\n\n"
        for count in range(2, 20)
    ]
    single_lines = [generator.lines(1), f"\n{generator.lines(1)}\n\n"]
    deduped_df = remove_repeated_chunks(
        table(list(enumerate([*blocks, *single_lines] * 2)), DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        enumerate([*blocks, *single_lines, *[""] * len(blocks), *single_lines])
    )


@pytest.mark.parametrize("min_lines", [1, 2, 3, 7])
def test_chunks_cover_each_line_once_and_respect_min_lines(table, min_lines):
    generator = TextGenerator(8)
    doc_lines = [
        [
            generator.random.choice(["", " ", "same", generator.words(3)])
            for _ in range(count)
        ]
        for count in range(60)
    ]
    rows = list(
        enumerate(
            "\n".join(lines) for lines in doc_lines if n_worded(lines) >= min_lines
        )
    )
    chunk_rows = collect_sorted_rows(
        split_line_chunks(table(rows, DOCUMENTS_SCHEMA), min_lines=min_lines),
        "doc",
        "start",
        "chunk",
    )
    for doc_id, text in rows:
        chunks = [
            chunk.split("\n")
            for chunk_doc_id, _, chunk in chunk_rows
            if chunk_doc_id == doc_id
        ]
        assert [line for chunk in chunks for line in chunk] == text.split("\n")
        assert min(map(n_worded, chunks)) >= min_lines
        assert chunks == split_into_chunks(text, min_lines)


def test_query_matches_brute_force_without_python_worker(spark, corpus_dir):
    deduped_df = line_chunk_dedup(spark, corpus_dir)
    assert not uses_python_worker(deduped_df)
    rows = collect_sorted_rows(read_documents(spark, corpus_dir), "doc_id", "text")
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == brute_force(rows)
