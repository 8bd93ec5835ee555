"""Tests for the quality and toxicity classifiers on held-out and synthetic documents."""

from zlib import crc32

import numpy as np
import pytest

from skyledger.llm.quality import assess_quality, platt_scaling, train_quality_model
from skyledger.llm.queries import (
    QUALITY_MEASURES_SQL,
    ngram_quality_filter,
    noisy_or_toxicity,
)
from skyledger.llm.shuffles import intermediate_tables
from skyledger.llm.tables import read_labels
from skyledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from skyledger.llm.training import SampleLimit, held_out, sample_labelled_docs, sigmoid
from tests.llm.corpora import DOCUMENTS_SCHEMA, TextGenerator
from tests.llm.support import assert_matches_sql
from tests.support import get_physical_plan, collect_sorted_rows, get_sample_dir

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_sampling_respects_limits_and_ignores_invalid_labels(spark, table):
    docs = table(
        [
            *((doc_id, f"{doc_id:10}") for doc_id in range(100)),
            (0, "tied id"),
            (None, "no id"),
        ],
        DOCUMENTS_SCHEMA,
    )
    labels = [(doc_id, 0, int(doc_id < 6)) for doc_id in range(96)]
    labels += [
        (0, 0, 1),
        (4, 0, 0),
        (5, 0, 0),
        (96, 0, None),
        (97, 0, 2),
        (None, 0, 1),
        (500, 0, 1),
    ]
    with intermediate_tables(spark) as store:
        sample_df = sample_labelled_docs(
            docs,
            table(labels, LABELS_SCHEMA),
            "toxic",
            SampleLimit(rows=12, text_bytes=100),
            store,
        )
        assert (
            collect_sorted_rows(sample_df, "label", "weight")
            == [(0, 9.0)] * 10 + [(1, 1.0)] * 4
        )


def test_platt_scaling_recovers_coefficients_from_imbalanced_sample():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 5, 40_000)
    labels = (rng.random(len(margins)) < sigmoid(0.4 * margins + 1)).astype(int)
    sample_mask = (labels == 0) | (rng.random(len(margins)) < 0.25)
    coefficients = platt_scaling(
        margins[sample_mask], labels[sample_mask], 1 + 3 * labels[sample_mask]
    )
    assert coefficients == pytest.approx((0.4, 1), abs=0.06)


def test_quality_measures_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        ngram_quality_filter(spark, corpus_dir), corpus_dir, QUALITY_MEASURES_SQL
    )


def test_quality_scores_are_accurate_and_calibrated_on_held_out_documents(spark):
    scored_df = ngram_quality_filter(spark, get_sample_dir("sf0.1"))
    assert "Exchange" not in get_physical_plan(scored_df)
    pdf = (
        scored_df.join(read_labels(spark, get_sample_dir("sf0.1")), "doc_id")
        .where(held_out())
        .toPandas()
    )
    assert ((pdf.quality_score >= 0.5) == pdf.quality).mean() > 0.98
    assert ((pdf.quality_score - pdf.quality) ** 2).mean() < 0.02
    assert (pdf.kept == (~pdf.base_failed & (pdf.quality_tier != "low"))).all()


def test_toxicity_has_high_recall_and_few_false_positives_on_held_out_documents(spark):
    scored_df = noisy_or_toxicity(spark, get_sample_dir("sf0.1")).drop(
        "offending_sentences"
    )
    pdf = scored_df.join(
        read_labels(spark, get_sample_dir("sf0.1")), "doc_id"
    ).toPandas()
    assert list(pdf.held_out) == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in pdf.doc_id
    ]
    held_out_pdf = pdf[pdf.held_out]
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.01
    # Some low-quality sample documents are labelled toxic even though garbling removed all their insults.
    assert (
        held_out_pdf[
            (held_out_pdf.toxic == 1) & (held_out_pdf.quality == 1)
        ].predicted.mean()
        > 0.95
    )
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.9


def test_locates_toxic_sentences_from_document_level_labels(table):
    # The insults are nonsense words made up for this test.
    generator = TextGenerator(10, vocabulary=300)
    insults = ["grobnik", "zlurfhead", "vexmule"]
    texts = [
        f"{generator.lines(3)} {generator.words(4)} {insults[i % 3] * (i < 45)}."
        for i in range(300)
    ]
    labels = table([(i, 1, int(i < 45)) for i in range(300)], LABELS_SCHEMA)
    model = train_toxicity_model(
        table(list(enumerate(texts)), DOCUMENTS_SCHEMA), labels
    )

    toxic_text = (
        f"{generator.lines(2)}\nÜ, you Grobnik! {generator.words(5)}? Such a vexmule"
    )
    docs = table(
        [(1, toxic_text), (2, generator.lines(30_000)), (3, None), (None, toxic_text)],
        DOCUMENTS_SCHEMA,
    )
    (
        (_, toxic_score, toxic_spans),
        (_, clean_score, clean_spans),
        (_, null_text_score, _),
        (_, null_id_score, _),
    ) = collect_sorted_rows(score_toxicity(docs, model).drop("text"))
    assert [
        toxic_text.encode()[span.start : span.end].decode() for span in toxic_spans
    ] == ["Ü, you Grobnik!", "Such a vexmule"]
    assert (
        toxic_score == null_id_score > 0.9
        and clean_score < 0.5
        and clean_spans == []
        and null_text_score == pytest.approx(0.001, abs=1e-5)
    )
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id") == [(2,), (3,)]


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_models_keep_documents_when_trained_without_low_quality_or_toxic_examples(
    table, labels
):
    docs = table([(1, TextGenerator(11).words(50))], DOCUMENTS_SCHEMA)
    labels = table(labels, LABELS_SCHEMA)
    assert assess_quality(docs, train_quality_model(docs, labels)).first().kept
    assert drop_toxic(docs, train_toxicity_model(docs, labels)).count() == 1
