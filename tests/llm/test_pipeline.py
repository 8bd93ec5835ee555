"""End-to-end pipeline tests on the sample dataset, with a synthetic case injected for each stage."""

import shutil
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import DOCUMENTS_SCHEMA, TextGenerator
from tests.support import collect_sorted_rows, get_sample_dir


def test_pipeline_filters_injected_cases_and_packs_clean_documents_intact(
    spark, tmp_path
):
    # All injected documents, including the toxic one, are synthetic test data.
    generator = TextGenerator(14)
    original = generator.words(400)
    passage = generator.words(60)
    footer = "\n".join(generator.words(2) for _ in range(6))
    prefix = generator.words(100)
    suffix = generator.words(100)
    clean_text = generator.words(5000)
    injected_docs = {
        9001: original,
        9002: original,
        9003: generator.edited(original, 3),
        9004: f"{generator.words(80)} {passage}",
        9005: f"{prefix} {passage} {suffix}",
        9006: f"{generator.words(30)}. You stupid, worthless idiot and pathetic loser.",
        9007: clean_text,
        9008: footer,
        9009: footer,
    }
    sample = pq.read_table(f"{get_sample_dir('sf0.01')}/documents.parquet")
    injected_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()],
        sample.schema,
    )
    pq.write_table(
        pa.concat_tables([sample, injected_table]), tmp_path / "documents.parquet"
    )
    shutil.copyfile(
        f"{get_sample_dir('sf0.01')}/labels.parquet", tmp_path / "labels.parquet"
    )

    words_by_id = defaultdict(list)
    for doc_id, _, text in collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "sequence_no", "text"
    ):
        words_by_id[doc_id] += text.split()
    expected = {
        doc_id: injected_docs[doc_id] for doc_id in (9001, 9004, 9007, 9008)
    } | {9005: f"{prefix} {suffix}"}
    assert {
        doc_id: words
        for doc_id, words in words_by_id.items()
        if doc_id in injected_docs
    } == {doc_id: text.split() for doc_id, text in expected.items()}
    assert 0.7 * len(sample) < len(words_by_id) < 0.9 * len(sample)


def test_substring_dedup_updates_n_chars_and_drops_emptied_documents(spark, table):
    passage = TextGenerator(15).words(13)
    docs = table(
        [(1, passage, -1), (2, f"é {passage}", -1), (3, passage, -1)],
        f"{DOCUMENTS_SCHEMA}, n_chars long",
    )
    assert collect_sorted_rows(corpus_pipeline.substring_dedup(spark, docs, "")) == [
        (1, passage, -1),
        (2, "é", 1),
    ]
