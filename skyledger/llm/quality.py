"""Scores document quality with two heuristic rules and a calibrated logistic regression on hashed n-grams."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import (
    TextBatch,
    WordSequence,
    byte_class,
    expand_group_indices,
    hash_ngrams,
    mix64,
    run_start_mask,
)
from skyledger.llm.rows import iter_slices, struct_udf, text_bytes, with_struct_fields
from skyledger.llm.shuffles import intermediate_tables
from skyledger.llm.training import FOLDS, SampleLimit, sample_labelled_docs, sigmoid

SAMPLE_LIMIT = SampleLimit(rows=2000, text_bytes=6 * 2**20)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_NGRAM_SIZE = 8
KEEP_THRESHOLD = 0.5
HIGH_QUALITY_THRESHOLD = 0.9

_FEATURE_BITS = 18
_WORD_GRAMS, _CHARACTER_GRAMS = (1, 2), (3, 4)
_EPOCHS, _STEP, _DECAY = 8, 0.5, 0.02
_SYMBOL = byte_class(r"[#*$%&|<>]")
_UTF8_CONTINUATION = byte_class(r"[\x80-\xBF]")
_NOT_NEWLINE = byte_class(r"[^\n]")


@dataclass(frozen=True)
class QualityModel:
    """Calibrated logistic regression parameters: a weight for each hashed n-gram, and the bias."""

    weights: np.ndarray
    bias: float


def _extract_ngram_features(
    words: WordSequence, word_hashes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return sparse (text index, feature index, value) arrays for each n-gram type, sorted by text index.

    The n-grams are of words, characters and word shapes. A shape encodes a word's length and whether it repeats
    the previous word, which generalizes to out-of-vocabulary words. A value is the square root of the n-gram's
    relative frequency in its text, so rows have unit L2 norm regardless of text length.
    """
    decoded = [
        words.texts.raw[a : b - 1].decode(errors="replace")
        for a, b in pairwise(words.texts.offsets)
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    shapes = mix64(
        (words.ends - words.starts)
        * run_start_mask(word_hashes + mix64(expand_group_indices(words.counts)[0]))
    )
    ngram_specs = [
        (units, words.counts, size)
        for units in (word_hashes, shapes)
        for size in _WORD_GRAMS
    ]
    ngram_specs += [
        (code_points, np.array(list(map(len, decoded))), size)
        for size in _CHARACTER_GRAMS
    ]
    features = []
    for units, counts, size in ngram_specs:
        totals = np.maximum(counts - size + 1, 0)
        in_bounds = np.repeat(
            np.tile([True, False], len(counts)),
            np.column_stack([totals, counts - totals]).ravel(),
        )
        hashes = hash_ngrams(units, size)
        flat_idx = (hashes[in_bounds[: len(hashes)]] >> (64 - _FEATURE_BITS)).view(
            np.int64
        )
        flat_idx += np.repeat(np.arange(len(counts)) << _FEATURE_BITS, totals)
        flat_idx = np.sort(
            flat_idx.astype(np.min_scalar_type(len(counts) << _FEATURE_BITS))
        )
        run_starts = np.flatnonzero(run_start_mask(flat_idx))
        text_idx = flat_idx[run_starts] >> _FEATURE_BITS
        feature_idx = flat_idx[run_starts] & (2**_FEATURE_BITS - 1)
        features.append(
            (
                text_idx,
                feature_idx,
                np.sqrt(
                    np.diff(run_starts, append=len(flat_idx)) / totals[text_idx],
                    dtype=np.float32,
                ),
            )
        )
    return features


def _build_sparse_rows(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the feature indices and values for each text."""
    words = WordSequence(TextBatch(texts))
    text_idx, feature_idx, values = map(
        np.concatenate, zip(*_extract_ngram_features(words, words.values()))
    )
    order = np.argsort(text_idx, kind="stable")
    split_points = np.searchsorted(text_idx[order], np.arange(1, len(texts)))
    return list(
        zip(
            np.split(feature_idx[order], split_points),
            np.split(values[order], split_points),
        )
    )


def _fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by stochastic gradient descent, with weight decay between epochs."""
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    bias = 0.0
    for epoch in range(_EPOCHS):
        weights *= 1 - _DECAY
        for (feature_idx, values), label in zip(rows, labels.tolist()):
            step = (
                _STEP
                / (1 + epoch) ** 0.5
                * (label - float(sigmoid(weights[feature_idx] @ values + bias)))
            )
            np.add.at(weights, feature_idx, step * values)
            bias += step
    return weights


def platt_scaling(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds (Platt, 1999), using damped Newton steps.

    Labels are smoothed with a pseudocount of one, so that perfectly separable data does not cause overconfidence.
    """
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(60):
        probabilities = sigmoid(design @ coefficients)
        hessian = design.T * (
            sample_weights * probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        coefficients -= (
            np.linalg.solve(
                hessian, design.T @ (sample_weights * (probabilities - targets))
            )
            / 2
        )
    return float(coefficients[0]), float(coefficients[1])


def train_quality_model(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = SAMPLE_LIMIT
) -> QualityModel:
    """Train a classifier for ``labels.quality`` on a sample from ``sample_labelled_docs``, capped by ``limit``.

    Four fifths of the sample fit the weights. The rest calibrates them, reweighted to the true class distribution.
    With no labels, the model scores every text 0.5.
    """
    with intermediate_tables(docs.sparkSession) as store:
        sample = (
            sample_labelled_docs(docs, labels, "quality", limit, store)
            .toArrow()
            .sort_by("lot")
        )
    if not sample.num_rows:
        return QualityModel(np.zeros(2**_FEATURE_BITS, np.float32), 0.0)
    texts = sample["data"].combine_chunks()
    targets = sample["label"].to_numpy()
    sample_weights = sample["weight"].to_numpy()
    rows = [
        row
        for row_slice in iter_slices(texts)
        for row in _build_sparse_rows(texts[row_slice])
    ]
    rank_in_class = np.where(targets == 1, np.cumsum(targets), np.cumsum(1 - targets))
    is_calibration = rank_in_class % FOLDS == 1
    weights = _fit_weights(
        [rows[i] for i in np.flatnonzero(~is_calibration)], targets[~is_calibration]
    )
    margins = np.array([weights[feature_idx] @ values for feature_idx, values in rows])
    slope, intercept = platt_scaling(
        margins[is_calibration], targets[is_calibration], sample_weights[is_calibration]
    )
    return QualityModel(weights * slope, intercept)


def _count_duplicate_lines(words: WordSequence) -> np.ndarray:
    lines = WordSequence(words.texts, _NOT_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    text_idx = expand_group_indices(lines.counts)[0][has_words]
    first_occurrences = np.unique(
        lines.values()[has_words] + mix64(text_idx), return_index=True
    )[1]
    return np.bincount(
        np.delete(text_idx, first_occurrences), minlength=len(words.texts)
    )


def _count_repeated_words(words: WordSequence, word_hashes: np.ndarray) -> np.ndarray:
    text_idx, starts = words.windows(REPEAT_NGRAM_SIZE)
    hashes = hash_ngrams(word_hashes, REPEAT_NGRAM_SIZE)[starts] + text_idx.view(
        np.uint64
    )
    order = np.argsort(hashes)
    duplicate_idx = np.flatnonzero(~run_start_mask(hashes[order]))
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[order[duplicate_idx]] = is_repeated[order[duplicate_idx - 1]] = True
    newly_covered = np.minimum(
        np.diff(starts[is_repeated], prepend=-REPEAT_NGRAM_SIZE), REPEAT_NGRAM_SIZE
    )
    return np.bincount(text_idx[is_repeated], newly_covered, len(words.texts)).astype(
        np.int64
    )


def _assess_batch(model: QualityModel, batch: pa.Array) -> list:
    texts = TextBatch(batch)
    words = WordSequence(texts)
    word_hashes = words.values()
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.first]
    )
    word_chars = word_bytes - texts.count_each(
        np.flatnonzero(texts.where(_UTF8_CONTINUATION))
    )
    n_symbols = texts.count_each(np.flatnonzero(texts.where(_SYMBOL)))
    n_repeated = _count_repeated_words(words, word_hashes)
    failed = (words.counts < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * words.counts
    )
    margins = sum(
        np.bincount(text_idx, model.weights[feature_idx] * values, len(texts))
        for text_idx, feature_idx, values in _extract_ngram_features(words, word_hashes)
    )
    score = sigmoid(margins + model.bias)
    tier = np.select(
        [score >= HIGH_QUALITY_THRESHOLD, score >= KEEP_THRESHOLD],
        ["high", "medium"],
        "low",
    )
    keep_mask = ~failed & (score >= KEEP_THRESHOLD)
    return [
        words.counts,
        word_chars,
        n_symbols,
        _count_duplicate_lines(words),
        n_repeated,
        failed,
        keep_mask,
        score,
        tier,
    ]


def assess_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality metrics and a filter decision to each row, in one pass and without a shuffle.

    - ``n_words``, split on ASCII whitespace, and ``word_chars``, the code points in them
    - ``n_symbols``, the characters among ``#*$%&|<>``
    - ``n_dup_lines``, the non-blank lines that duplicate an earlier line
    - ``n_repeat_words``, the words covered by 8-grams that occur more than once in the text
    - ``base_failed``, true for fewer than 20 words or more than 30% repeated words
    - ``quality_score``, the model's probability of good quality, and its ``quality_tier``: low, medium or high
    - ``kept``, true if the base rules pass and the score is at least 0.5

    A null or empty text has zero counts and fails. Ids are not used, so null, tied and duplicate ids need no special
    handling; other columns and empty tables follow the package's rules.
    """
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, quality_score double, quality_tier string"
    )
    return with_struct_fields(
        docs, struct_udf(partial(_assess_batch, model), schema)(text_bytes())
    )
