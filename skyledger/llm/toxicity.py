"""Detects toxic documents and their offending sentences, using only document-level labels.

This is multiple-instance learning. A logistic model scores each sentence by its *cues* (word and word-stem
features), and a document is toxic if any sentence is (a noisy-or, as in Viola, Platt and Zhang, 2005).
Cues can only raise a score and a sentence without any scores zero, so length alone never makes a document toxic.

Scores are computed as hazards, -log(1 - probability), which are additive under the noisy-or.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer

from skyledger.llm.arrays import (
    ALPHANUMERIC,
    NOT_SPACE,
    TextBatch,
    WordSequence,
    to_list_array,
    byte_class,
    mix64,
    run_start_mask,
)
from skyledger.llm.rows import struct_udf, text_bytes, with_struct_fields
from skyledger.llm.shuffles import intermediate_tables
from skyledger.llm.training import SampleLimit, sample_labelled_docs, sigmoid

SAMPLE_LIMIT = SampleLimit(rows=4000, text_bytes=16 * 2**20)
TOXICITY_THRESHOLD = 0.5
MAX_CUES = 2**16

_STEM_BYTES = 4
_MIN_TOXIC_DOCUMENTS, _MIN_ENRICHMENT = 2, 3
_BIAS, _LEAK = -4.0, 1e-3
_STEPS, _STEP, _L1, _L2 = 300, 0.15, 0.02, 0.01
_SENTENCE_TERMINATOR = byte_class(r"[.!?]")


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes in ascending order, and their weights."""

    cues: np.ndarray
    weights: np.ndarray


class _SentenceBatch:
    """A batch of texts split into sentences at newlines and at any full stop, ! or ? followed by whitespace."""

    def __init__(self, batch: pa.Array):
        self.texts = texts = TextBatch(batch, lower=True)
        self.words = words = WordSequence(texts, ALPHANUMERIC)
        is_sentence_end = texts.data == ord("\n")
        is_sentence_end[1:] |= (
            texts.where(_SENTENCE_TERMINATOR)[:-1] & ~texts.where(NOT_SPACE)[1:]
        )
        self.ends = np.flatnonzero(is_sentence_end)
        stem_hashes = texts.span_hashes(
            words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
        )
        self.features = np.column_stack([words.values(), mix64(stem_hashes)]).view(
            np.int64
        )

    def find(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, cue index) matches as two parallel arrays."""
        cue_idx = (
            pc.index_in(self.features.ravel(), pa.array(cues)).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(cue_idx >= 0)
        sentence_idx = np.searchsorted(
            self.ends, self.words.starts[matches // self.features.shape[1]]
        )
        return np.divmod(
            np.unique(sentence_idx * MAX_CUES + cue_idx[matches]), MAX_CUES
        )

    def count_each(self, sentence_idx: np.ndarray) -> np.ndarray:
        """Count the given sentence indices per text. The indices must be in ascending order."""
        return self.texts.count_each(self.ends[sentence_idx])


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's hazard from the sum of its cue weights."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _distinct_features(batch: pa.Array) -> list:
    sentences = _SentenceBatch(batch)
    return [
        [
            np.unique(doc_features)
            for doc_features in np.split(
                sentences.features, sentences.words.first[1:-1]
            )
        ]
    ]


def _select_cues(sample: DataFrame) -> np.ndarray:
    """Select the features that are several times more frequent in toxic documents than in non-toxic ones."""
    class_counts = dict(sample.groupBy("label").count().collect())
    features = struct_udf(_distinct_features, "features array<long>")("data").features
    enrichment = (
        col("toxic")
        / (col("clean") + 1)
        * (class_counts.get(0, 0) + 1)
        / class_counts.get(1, 1)
    )
    top_cues = (
        sample.repartition("lot")
        .select("label", explode_outer(features).alias("cue"))
        .groupBy("cue")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
        .where(
            col("cue").isNotNull()
            & (col("toxic") >= _MIN_TOXIC_DOCUMENTS)
            & (enrichment >= _MIN_ENRICHMENT)
        )
        .orderBy(enrichment.desc(), "cue")
        .limit(MAX_CUES)
    )
    return np.sort(top_cues.toArrow()["cue"].to_numpy())


def _build_instances(cues: np.ndarray, batch: pa.Array) -> list:
    sentences = _SentenceBatch(batch)
    sentence_idx, cue_idx = sentences.find(cues)
    counts = sentences.count_each(sentence_idx)
    return [
        to_list_array(run_start_mask(sentence_idx), counts),
        to_list_array(cue_idx.astype(np.int32), counts),
    ]


def _fit_weights(bags: pa.Table, n_cues: int) -> np.ndarray:
    """Maximise the likelihood of the document labels with elastic net regularisation, using projected Adam."""
    is_first_cue, cue_idx = (
        bags[name].combine_chunks() for name in ("opens_sentence", "cues")
    )
    bag_idx = is_first_cue.value_parent_indices().to_numpy()
    is_first_cue = is_first_cue.flatten().to_numpy(zero_copy_only=False)
    cue_idx = cue_idx.flatten().to_numpy()
    sentence_idx = np.cumsum(is_first_cue) - 1
    doc_idx = bag_idx[is_first_cue]
    is_toxic = bags["label"].to_numpy() == 1
    sample_weights = bags["weight"].to_numpy() / np.min(bags["weight"])
    weights, momentum, second_moment = np.zeros((3, n_cues))
    for step in range(_STEPS):
        weight_sums = np.bincount(sentence_idx, weights[cue_idx])
        doc_hazards = _LEAK + np.bincount(
            doc_idx, _compute_hazards(weight_sums), len(is_toxic)
        )
        hazard_gradient = sample_weights * np.where(
            is_toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1
        )
        gradient = np.bincount(
            cue_idx,
            (hazard_gradient[doc_idx] * sigmoid(_BIAS + weight_sums))[sentence_idx],
            n_cues,
        )
        gradient += _L1 + _L2 * weights
        momentum = 0.8 * momentum + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights = np.maximum(
            weights
            - _STEP * (1 - step / _STEPS) * momentum / (np.sqrt(second_moment) + 1e-9),
            0,
        )
    return weights


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = SAMPLE_LIMIT
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` on a sample from ``sample_labelled_docs``, capped by ``limit``.

    Without toxic examples the model has no cues and classifies every document as non-toxic.
    """
    with intermediate_tables(docs.sparkSession) as store:
        sample = sample_labelled_docs(docs, labels, "toxic", limit, store)
        cues = _select_cues(sample)
        if not len(cues):
            return ToxicityModel(cues, np.zeros(0))
        instances_udf = struct_udf(
            partial(_build_instances, cues),
            "opens_sentence array<boolean>, cues array<int>",
        )
        bags = (
            sample.withColumn("bag", instances_udf("data"))
            .select("lot", "label", "weight", "bag.*")
            .toArrow()
        )
    weights = _fit_weights(bags.sort_by("lot"), len(cues))
    return ToxicityModel(cues[weights > 0], weights[weights > 0])


def _score_batch(model: ToxicityModel, batch: pa.Array) -> list:
    sentences = _SentenceBatch(batch)
    sentence_idx, cue_idx = sentences.find(model.cues)
    is_first_cue = run_start_mask(sentence_idx)
    sentence_idx = sentence_idx[is_first_cue]
    hazards = _compute_hazards(
        np.bincount(np.cumsum(is_first_cue) - 1, model.weights[cue_idx])
    )
    doc_idx = np.repeat(np.arange(len(batch)), sentences.count_each(sentence_idx))
    doc_scores = -np.expm1(-_LEAK - np.bincount(doc_idx, hazards, len(batch)))
    sentence_scores = -np.expm1(-hazards)
    # If no single sentence of a toxic document reaches the threshold, flag the highest-scoring one.
    max_scores = np.zeros(len(batch))
    np.maximum.at(max_scores, doc_idx, sentence_scores)
    flagged = (doc_scores[doc_idx] >= TOXICITY_THRESHOLD) & (
        sentence_scores >= np.minimum(max_scores[doc_idx], TOXICITY_THRESHOLD)
    )
    sentence_idx = sentence_idx[flagged]
    doc_offsets = sentences.texts.offsets[doc_idx[flagged]]
    start = np.append(0, sentences.ends + 1)[sentence_idx] - doc_offsets
    end = sentences.ends[sentence_idx] - doc_offsets
    offending_spans = pa.StructArray.from_arrays(
        [start, end, sentence_scores[flagged]], ["start", "end", "score"]
    )
    return [
        doc_scores,
        to_list_array(offending_spans, sentences.count_each(sentence_idx)),
    ]


def _toxicity_column(model: ToxicityModel) -> Column:
    schema = "toxicity double, offending_sentences array<struct<start: long, end: long, score: double>>"
    return struct_udf(partial(_score_batch, model), schema)(text_bytes())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, and the ``offending_sentences`` of rows that score at least 0.5.

    Each sentence is a UTF-8 byte range (end exclusive) with its own score. A null or empty text scores 0.001, like
    any text without cues. Scores depend only on the text, so null, tied and duplicate ids need no special handling.
    Other columns and empty tables follow the package conventions.
    """
    return with_struct_fields(docs, _toxicity_column(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the input rows that ``score_toxicity`` scores below 0.5, unchanged."""
    return docs.where(_toxicity_column(model).toxicity < TOXICITY_THRESHOLD)
