"""Removes passages that already appear in an earlier document, using Aho-Corasick multi-pattern matching.

The number of recurring phrases grows with the corpus, so they cannot fit in a single automaton, and scanning every
document in every shard would take quadratic time. ``repeats`` therefore routes each piece of each document to the
one shard that could contain its phrases. The shard verifies which phrases recur, compiles them into its automaton,
and finds their occurrences in all the text it received.
"""

from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from skyledger.llm.arrays import (
    TextBatch,
    WordSequence,
    hash_ngrams,
    mix64,
    run_start_mask,
)
from skyledger.llm.repeats import (
    PIECES_PER_SHARD,
    RepeatSearchConfig,
    split_around_spans,
    with_repeated_spans,
)
from skyledger.llm.rows import struct_udf, unwrap_rows

PHRASE_WORDS = 13

# For the automaton, each distinct word in a shard is encoded as one character from Unicode's supplementary planes.
_FIRST_SYMBOL, _SYMBOLS = 0x10000, 0x100000


def _find_recurring_phrases(
    word_ids: np.ndarray, starts: np.ndarray, docs: np.ndarray, size: int
) -> np.ndarray:
    """For each phrase that appears verbatim in multiple documents, return a window index from the earliest one."""
    hashes = hash_ngrams(mix64(word_ids), size)[starts]
    order = np.argsort(hashes, kind="stable")
    hashes, docs = hashes[order], docs[order]
    candidates = np.flatnonzero((hashes[:-1] == hashes[1:]) & (docs[:-1] != docs[1:]))
    phrases = sliding_window_view(word_ids, size)
    confirmed = candidates[
        (
            phrases[starts[order[candidates]]] == phrases[starts[order[candidates + 1]]]
        ).all(axis=1)
    ]
    return order[confirmed[run_start_mask(hashes[confirmed])]]


def _find_occurrences(
    stream: str, phrase_starts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search ``stream`` for the phrases at ``phrase_starts`` and return each match's start and phrase index."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_idx, start in enumerate(phrase_starts.tolist()):
        automaton.add_word(stream[start : start + size], phrase_idx)
    automaton.make_automaton()
    matches = np.fromiter(
        chain.from_iterable(automaton.iter(stream) if len(automaton) else ()), np.int64
    )
    return matches[::2] - size + 1, matches[1::2]


def _find_duplicate_windows(
    size: int, pieces: WordSequence, docs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    word_ids = pieces.spellings().dictionary_encode().indices.to_numpy()
    piece_idx, starts = pieces.windows(size)
    docs = docs[piece_idx]
    phrase_windows = _find_recurring_phrases(word_ids, starts, docs, size)
    stream = (word_ids + _FIRST_SYMBOL).astype("<u4").tobytes().decode("utf-32-le")
    match_starts, phrase_idx = _find_occurrences(stream, starts[phrase_windows], size)
    # A match that crosses a piece boundary is not at a window start, so the sentinel document id filters it out.
    doc_by_position = np.full(len(word_ids), np.iinfo(np.int64).min)
    doc_by_position[starts] = docs
    duplicate_starts = match_starts[
        doc_by_position[match_starts] > docs[phrase_windows[phrase_idx]]
    ]
    return duplicate_starts, duplicate_starts


def _join_remaining_parts(parts: list[bytes]) -> str | None:
    """Join the parts, keeping whitespace before each removed span but not after. Return None if nothing was removed."""
    if len(parts) == 1:
        return None
    text = parts[0] + b"".join(part.lstrip() for part in parts[1:])
    return (text if parts[-1].strip() else text.rstrip()).decode(errors="replace")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    words = WordSequence(TextBatch(texts))
    flat_spans = spans.flatten()
    text_idx = np.repeat(np.arange(len(texts)), spans.value_lengths())
    start, end = (
        np.searchsorted(words.starts, words.texts.offsets[text_idx] + boundary)
        for boundary in flat_spans.flatten()
    )
    n_removed = np.bincount(text_idx, end - start, len(texts)).astype(np.int64)
    return [
        [_join_remaining_parts(parts) for parts in split_around_spans(texts, spans)],
        words.counts,
        n_removed,
    ]


def remove_repeated_phrases(
    docs: DataFrame,
    phrase_words: int = PHRASE_WORDS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Remove every sequence of ``phrase_words`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. All matching uses the original text.

    Returns every input row, with ``text`` (the remaining text, formatting preserved), ``removed_spans`` (UTF-8 byte
    offsets into the original text, end exclusive), ``n_words`` (before removal) and ``n_removed``. Null, empty and
    short texts are unchanged. Rows with the same id, or both with a null id, are not deduplicated against each
    other. Other columns and empty tables follow the package conventions.
    """
    if 4 * phrase_words * max(shard_pieces, PIECES_PER_SHARD // 2) > _SYMBOLS:
        raise ValueError(
            "a shard could hold more words than an automaton has symbols; use smaller phrases or shards"
        )
    find_duplicates = partial(_find_duplicate_windows, phrase_words)
    ngram_size = -(-phrase_words // 3)
    config = RepeatSearchConfig(
        WordSequence,
        find_duplicates,
        phrase_words,
        ngram_size,
        within_documents=False,
        shard_pieces=shard_pieces,
    )
    deduplicated = struct_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )("data", "spans")
    return unwrap_rows(
        with_repeated_spans(docs, config).withColumn("cut", deduplicated),
        text=coalesce("cut.text", "row.text"),
        removed_spans=col("spans"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
    )
