"""Batched HyperMinHash sketches of shingle sets (Yu and Weber, 2017). These functions run on executors.

Each shingle is hashed into one of ``BUCKETS`` buckets. A bucket keeps its minimum hash in floating-point form, as a
16-bit register: the count of leading zeros plus one, then the ten bits after the first set bit. Zero means empty.
"""

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    TextBatch,
    WordSequence,
    hash_ngrams,
    mix64,
    run_start_mask,
)

BUCKETS = 256

_MANTISSA_BITS = 10
_FRACTION_BITS = 52
_MAX_FALSE_NEGATIVE_RATE = 1e-5
_MARGIN_STD_ERRORS = 5


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text that has words, but fewer than ``shingle_size``, produces a single shingle.
    """
    words = WordSequence(TextBatch(texts, lower=True))
    word_values = words.values()
    shingles = hash_ngrams(word_values, shingle_size)
    sets = []
    for start, n_words in zip(words.first.tolist(), words.counts.tolist()):
        if n_words < shingle_size:
            sets.append(
                hash_ngrams(word_values[start : start + n_words], max(n_words, 1))
            )
        else:
            text_shingles = np.sort(
                shingles[start : start + n_words - shingle_size + 1]
            )
            sets.append(text_shingles[run_start_mask(text_shingles)])
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Compute HyperMinHash sketches, returning one row of registers per shingle set."""
    hashes = np.concatenate(sets)
    indices = np.repeat(np.arange(len(sets)) * BUCKETS, list(map(len, sets))) + (
        hashes & (BUCKETS - 1)
    ).view(np.int64)
    min_hashes = np.full(len(sets) * BUCKETS, 2**_FRACTION_BITS, np.uint64)
    np.minimum.at(min_hashes, indices, hashes >> (64 - _FRACTION_BITS) | 1)
    # Scaled to [0, 1], a hash with z leading zeros has exponent -z; an empty bucket has exponent 1.
    mantissa, exponent = np.frexp(min_hashes / 2**_FRACTION_BITS)
    registers = (1 - exponent) << _MANTISSA_BITS | (
        (2 * mantissa - 1) * 2**_MANTISSA_BITS
    ).astype(np.int32)
    return registers.astype("<u2").reshape(-1, BUCKETS)


def _build_collision_table() -> tuple[np.ndarray, np.ndarray]:
    """Build a lookup table from bucket load to the expected width of the hash range sharing its register value."""
    loads = 2.0 ** np.arange(-10, 32, 0.25)
    upper_bounds = 2.0 ** -np.arange(_FRACTION_BITS)
    probabilities = np.exp(-np.outer(loads, upper_bounds / 2)) - np.exp(
        -np.outer(loads, upper_bounds)
    )
    return loads, probabilities @ (upper_bounds / 2 ** (_MANTISSA_BITS + 1))


_LOADS, _WIDTHS = _build_collision_table()


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Estimate how many registers collide for disjoint sets of these sizes, due to limited register precision."""
    left_load = left_sizes / BUCKETS
    right_load = right_sizes / BUCKETS
    return (
        BUCKETS
        * left_load
        * right_load
        / (left_load + right_load)
        * np.interp(left_load + right_load, _LOADS, _WIDTHS)
    )


def estimate_jaccard(
    left_registers: np.ndarray,
    right_registers: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the occupied bucket count for each pair of sketches."""
    n_occupied = np.count_nonzero(left_registers | right_registers, axis=1)
    n_matching = np.count_nonzero(left_registers == right_registers, axis=1) - (
        BUCKETS - n_occupied
    )
    return (
        n_matching - expected_collisions(left_sizes, right_sizes)
    ) / n_occupied, n_occupied


def may_reach_threshold(
    estimates: np.ndarray, n_occupied: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the estimates that are above ``threshold`` or within five standard errors of it."""
    return estimates >= threshold - _MARGIN_STD_ERRORS * np.sqrt(
        threshold * (1 - threshold) / n_occupied
    )


def choose_band_width(threshold: float) -> int:
    """Return the largest LSH band width with a false negative rate below 1e-5 at ``threshold``, or 1 if none has."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) < _MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def _build_probe_orders() -> np.ndarray:
    return np.argsort(
        mix64(np.arange(BUCKETS * BUCKETS)).reshape(BUCKETS, BUCKETS), axis=0
    ).astype(np.uint8)


_PROBE_ORDERS = _build_probe_orders()


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band of ``band_width`` registers to an LSH key.

    Sketches are densified first: each empty bucket copies a non-empty register, found using its own probe order
    (Shrivastava, 2017). Otherwise all short texts would collide on their empty bands.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for probe in _PROBE_ORDERS:
        densified[rows, buckets] = probed_values = registers[rows, probe[buckets]]
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
        if not len(rows):
            break
    n_bands = BUCKETS // band_width
    keys = mix64(np.arange(n_bands))
    for offset in range(band_width):
        keys = mix64(keys + densified[:, offset * n_bands : (offset + 1) * n_bands])
    return keys.view(np.int64)
