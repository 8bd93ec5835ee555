"""Removes repeated byte strings with suffix arrays and their longest-previous-factor (LPF) arrays.

A suffix's longest earlier match is with one of just two candidates: the nearest suffixes before and after it in
suffix order that have a smaller position (Crochemore and Ilie, 2008). No global suffix array is built for the
corpus. ``repeats`` partitions the suffixes so that possible matches share a shard, and each shard is sorted
independently.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, size, when

from skyledger.llm.arrays import ByteSequence
from skyledger.llm.repeats import (
    PIECES_PER_SHARD,
    RepeatSearchConfig,
    split_around_spans,
    with_repeated_spans,
)
from skyledger.llm.rows import struct_udf, unwrap_rows

MIN_BYTES = 200

_COMPARISON_BATCH_SIZE = 2048


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, prefix_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``prefix_len`` bytes. Each must be at least that long.

    Returns the sorted positions and the longest-common-prefix (LCP) array, capped at ``prefix_len``.
    """
    prefixes = sliding_window_view(data, prefix_len)
    # Presorting by the first eight bytes as an integer does most of the work and gives the string sort long runs.
    sort_keys = np.ndarray(len(data), ">u8", data.tobytes() + bytes(8), strides=(1,))
    suffix_array = starts[np.argsort(sort_keys[starts].astype(np.uint64))]
    suffix_array = suffix_array[
        np.argsort(prefixes[suffix_array].view(f"V{prefix_len}").ravel(), kind="stable")
    ]
    lcp = np.zeros(len(suffix_array), np.int64)
    for batch_start in range(1, len(suffix_array), _COMPARISON_BATCH_SIZE):
        batch = prefixes[
            suffix_array[batch_start - 1 : batch_start + _COMPARISON_BATCH_SIZE]
        ]
        mismatches = np.ones((len(batch) - 1, prefix_len + 1), bool)
        np.not_equal(batch[1:], batch[:-1], out=mismatches[:, :prefix_len])
        lcp[batch_start : batch_start + _COMPARISON_BATCH_SIZE] = mismatches.argmax(
            axis=1
        )
    return suffix_array, lcp


def _previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, return its LCP with the nearest preceding suffix of smaller position, and that position.

    Uses vectorised pointer jumping. A suffix stops early once its common prefix is empty.
    """
    match_lengths = lcp.copy()
    pointers = np.arange(len(suffix_array)) - 1
    active = np.flatnonzero(
        (match_lengths > 0) & (suffix_array[pointers] > suffix_array)
    )
    while len(active):
        skipped = pointers[active]
        new_lengths = np.minimum(match_lengths[active], match_lengths[skipped])
        new_pointers = pointers[skipped]
        match_lengths[active], pointers[active] = new_lengths, new_pointers
        active = active[
            (new_lengths > 0) & (suffix_array[new_pointers] > suffix_array[active])
        ]
    return match_lengths, suffix_array[pointers]


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and position of each suffix's longest earlier match, if any.

    Takes the output of ``build_suffix_array``.
    """
    prev_len, prev_pos = _previous_smaller(suffix_array, lcp)
    next_len, next_pos = (
        values[::-1]
        for values in _previous_smaller(suffix_array[::-1], np.roll(lcp, -1)[::-1])
    )
    return np.maximum(prev_len, next_len), np.where(
        prev_len >= next_len, prev_pos, next_pos
    )


def _find_duplicate_windows(
    min_bytes: int, keep_first: bool, pieces: ByteSequence, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    suffix_array, lcp = build_suffix_array(
        pieces.texts.data, pieces.windows(min_bytes)[1], min_bytes
    )
    lpf, sources = longest_previous_factors(suffix_array, lcp)
    is_duplicate = lpf >= min_bytes
    duplicate_starts = suffix_array[is_duplicate]
    return (
        duplicate_starts
        if keep_first
        else np.concatenate([duplicate_starts, sources[is_duplicate]])
    ), duplicate_starts


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    parts_by_text = list(split_around_spans(texts, spans))
    decoded_texts = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in parts_by_text
    ]
    return [[b"".join(parts) for parts in parts_by_text], decoded_texts]


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Substrings may
    overlap but never cross documents, and all matching uses the original text. If ``keep_first`` is false, first
    occurrences are removed too.

    Returns every input row, with ``removed_spans`` (maximal byte ranges, end exclusive), ``kept_bytes`` (the exact
    remaining bytes), and ``text`` (those bytes decoded, dropping partially removed characters). Null, empty and
    short texts are unchanged. Duplicate rows count as one document and are not deduplicated against each other.
    Null and tied ids, other columns and empty tables follow the package conventions.
    """
    find_duplicates = partial(_find_duplicate_windows, min_bytes, keep_first)
    config = RepeatSearchConfig(
        ByteSequence,
        find_duplicates,
        min_bytes,
        -(-min_bytes // 4),
        within_documents=True,
        shard_pieces=shard_pieces,
    )
    docs_with_spans = with_repeated_spans(docs, config)
    has_spans = size("spans") > 0
    deduplicated = struct_udf(_remove_spans, "kept_bytes binary, text string")(
        when(has_spans, col("data")), "spans"
    )
    return unwrap_rows(
        docs_with_spans.withColumn("cut", deduplicated),
        text=when(has_spans, col("cut.text")).otherwise(col("row.text")),
        removed_spans=col("spans"),
        kept_bytes=coalesce(when(~has_spans, col("data")), "cut.kept_bytes"),
    )
