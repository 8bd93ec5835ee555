"""Detect license notices with an exact set-similarity join between text blocks and notice templates.

Blocks and templates are sets of tokens, where a token is a word bigram. A block matches a template if it
contains a given percentage of the template's tokens. With tokens sorted by ascending corpus frequency, three
filters from Xiao et al. (2008) prune nearly all candidate pairs with no false negatives:

- prefix: the block must contain one of the template's few rarest tokens;
- length: the block must have at least as many tokens as the required overlap;
- position: that many tokens must remain, counting from the first shared token.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from skyledger.llm.arrays import (
    ALPHANUMERIC,
    NOT_SPACE,
    TextBatch,
    WordSequence,
    to_list_array,
    run_start_mask,
    find_true_runs,
)
from skyledger.llm.rows import struct_udf, text_bytes
from skyledger.llm.shuffles import materialize
from skyledger.operators.joins import hint_sort_merge
from skyledger.sources.inputs import small_table

# Maps phrases to labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs. The text is a common way to name the license or a sentence from its published notice.
TEMPLATES = (
    ("agpl", "under the GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "under the BSD License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "terms of the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "under the GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("reserved", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

CONTAINMENT_PERCENT = 80

# Limit total template length because templates are broadcast.
MAX_TEMPLATE_WORDS = 2**20

_BLOCK_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_SCAN_SCHEMA = (
    "n_words long, phrases array<struct<first_word: long, label: string>>, "
    "blocks array<struct<first_word: long, n_words: long, tokens: array<int>>>"
)


def _tokenize(texts: pa.Array) -> WordSequence:
    return WordSequence(TextBatch(texts, lower=True), ALPHANUMERIC)


class _Lexicon:
    """Assigns integer IDs to phrase and template words and to template tokens. No others can affect a match."""

    def __init__(
        self, phrases: Mapping[str, str], templates: Sequence[tuple[str, str]]
    ):
        words = _tokenize(
            pa.array([*phrases, *(text for _, text in templates)], pa.string())
        )
        too_short = (words.counts[: len(phrases)] < 1).any() or (
            words.counts[len(phrases) :] < 2
        ).any()
        if too_short or len(words) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"a phrase needs a word, a template two, and all at most {MAX_TEMPLATE_WORDS:,}"
            )
        self.words = words.spellings().unique()
        encoded_texts = np.split(self.word_numbers(words), words.first[1:])[:-1]
        self.phrases = list(zip(phrases.values(), encoded_texts))
        bigrams = [
            self.pair_codes(word_ids[:-1], word_ids[1:]).tolist()
            for word_ids in encoded_texts[len(phrases) :]
        ]
        self.tokens = pa.array(
            sorted({code for codes in bigrams for code in codes}), pa.int64()
        )
        self.templates = [
            np.unique(np.searchsorted(self.tokens, codes)) for codes in bigrams
        ]

    def word_numbers(self, words: WordSequence) -> np.ndarray:
        """Return each word's ID, or -1 if it is out of vocabulary."""
        return pc.index_in(words.spellings(), self.words).fill_null(-1).to_numpy()

    def pair_codes(self, first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
        """Encode each pair of word IDs as a single integer."""
        return first_ids.astype(np.int64) * len(self.words) + second_ids


def _find_phrases(
    lexicon: _Lexicon, words: WordSequence, word_ids: np.ndarray
) -> pa.Array:
    matches = []
    for label, phrase in lexicon.phrases:
        starts = np.flatnonzero(word_ids == phrase[0])
        starts = starts[starts + len(phrase) <= words.first[words.text_of(starts) + 1]]
        for offset, word_id in enumerate(phrase):
            starts = starts[word_ids[starts + offset] == word_id]
        matches += [(start, label) for start in starts.tolist()]
    matches.sort()
    starts = np.array([start for start, _ in matches], np.int64)
    text_ids = words.text_of(starts)
    labels = pa.array([label for _, label in matches], pa.string())
    match_structs = pa.StructArray.from_arrays(
        [starts - words.first[text_ids], labels], ["first_word", "label"]
    )
    return to_list_array(
        match_structs, np.bincount(text_ids, minlength=len(words.texts))
    )


def _find_block_boundaries(words: WordSequence) -> np.ndarray:
    """Return the word offset at which each block starts, followed by the final end offset.

    A block ends at a line that is blank or ends a sentence.
    """
    texts = words.texts
    line_ends = np.flatnonzero(texts.data == ord("\n"))
    non_space_ends = np.append(0, find_true_runs(texts.where(NOT_SPACE))[1])
    trimmed_ends = non_space_ends[
        np.searchsorted(non_space_ends, line_ends, "right") - 1
    ]
    block_ends = line_ends[
        np.isin(texts.data[trimmed_ends - 1], _BLOCK_TERMINATORS)
        | ~run_start_mask(trimmed_ends)
    ]
    return np.union1d(np.searchsorted(words.starts, block_ends), words.first)


def _find_blocks(
    lexicon: _Lexicon, words: WordSequence, word_ids: np.ndarray
) -> pa.Array:
    """Return the blocks that contain template tokens, each with its distinct token IDs."""
    boundaries = _find_block_boundaries(words)
    starts = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
    codes = lexicon.pair_codes(word_ids[starts], word_ids[starts + 1])
    token_ids = pc.index_in(codes, lexicon.tokens).fill_null(-1).to_numpy()
    block_ids = np.searchsorted(boundaries, starts, "right") - 1
    valid = (token_ids >= 0) & (starts + 1 < boundaries[block_ids + 1])
    block_ids, token_ids = np.divmod(
        np.unique(block_ids[valid] * MAX_TEMPLATE_WORDS + token_ids[valid]),
        MAX_TEMPLATE_WORDS,
    )
    block_ids, sizes = np.unique(block_ids, return_counts=True)
    text_ids = words.text_of(boundaries[block_ids])
    columns = [
        boundaries[block_ids] - words.first[text_ids],
        np.diff(boundaries)[block_ids],
        to_list_array(token_ids.astype(np.int32), sizes),
    ]
    blocks = pa.StructArray.from_arrays(columns, ["first_word", "n_words", "tokens"])
    return to_list_array(blocks, np.bincount(text_ids, minlength=len(words.texts)))


def _scan_texts(lexicon: _Lexicon, texts: pa.Array) -> list:
    words = _tokenize(texts)
    word_ids = lexicon.word_numbers(words)
    return [
        words.counts,
        _find_phrases(lexicon, words, word_ids),
        _find_blocks(lexicon, words, word_ids),
    ]


def _frequency_ranks(blocks: DataFrame, n_tokens: int) -> np.ndarray:
    """Rank tokens by the number of blocks that contain them across the corpus, rarest first."""
    token_counts = blocks.select(explode("tokens")).groupBy("col").count().toArrow()
    frequencies = np.zeros(n_tokens)
    frequencies[token_counts["col"].to_numpy()] = token_counts["count"].to_numpy()
    return np.argsort(np.argsort(frequencies, kind="stable"))


def _containment_join(
    blocks: DataFrame, labels: list[str], lexicon: _Lexicon, percent: int
) -> DataFrame:
    """Return the matching (block, template) pairs with their ``containment`` scores."""
    spark = blocks.sparkSession
    ranks = _frequency_ranks(blocks, len(lexicon.tokens))
    template_rows, prefix_rows = [], []
    for template_id, (label, tokens) in enumerate(zip(labels, lexicon.templates)):
        sorted_ranks, min_overlap = sorted(ranks[tokens].tolist()), -(
            -percent * len(tokens) // 100
        )
        template_rows.append((template_id, label, sorted_ranks))
        prefix_rows += [
            (rank, template_id, min_overlap)
            for rank in sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
        ]
    rank_lookup = from_json(lit(str(ranks.tolist())), "array<int>")
    return (
        blocks.where(
            size("tokens")
            >= min((min_overlap for _, _, min_overlap in prefix_rows), default=1)
        )
        .withColumn(
            "tokens", sort_array(transform("tokens", lambda token: rank_lookup[token]))
        )
        .select("*", posexplode("tokens").alias("position", "token"))
        .join(
            broadcast(
                small_table(spark, prefix_rows, "token int, template int, needed int")
            ),
            "token",
        )
        .where(size("tokens") - col("position") >= col("needed"))
        .join(
            broadcast(
                small_table(
                    spark,
                    template_rows,
                    "template int, label string, wanted array<int>",
                )
            ),
            "template",
        )
        .withColumn("shared", array_intersect("wanted", "tokens"))
        # Emit each pair only for its first shared token, which avoids a shuffle to deduplicate.
        .where(
            (array_min("shared") == col("token")) & (size("shared") >= col("needed"))
        )
        .withColumn("containment", size("shared") / size("wanted"))
    )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = CONTAINMENT_PERCENT,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return one row per input row, with the license notices found in its text.

    Words are runs of ASCII letters, digits and characters of any other script, with A-Z lowercased. Word positions
    are zero-based. In addition to ``doc_id`` and ``n_words``, the output columns are:

    - ``phrases``: every occurrence of one of ``phrases``, in order, with their labels in ``phrase_labels``
    - ``matches``: every block that contains at least ``percent`` percent of a template's tokens
    - ``score``: the highest containment among the matches, or 0 if there are none
    - ``labels``: the distinct phrase and template labels, sorted and comma-separated

    Null or empty text has no words and no labels. Each row is scanned independently, even if its ID is null, tied
    or duplicated. Other columns are dropped, and empty input produces no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    lexicon = _Lexicon(phrases, templates)
    scanned = docs.select(
        "doc_id",
        struct_udf(partial(_scan_texts, lexicon), _SCAN_SCHEMA)(text_bytes()).alias(
            "scan"
        ),
    )
    with_row_ids = scanned.select(
        monotonically_increasing_id().alias("row_no"), "doc_id", "scan.*"
    )
    scanned = materialize(with_row_ids, repeatable=False)
    blocks = scanned.select("row_no", inline("blocks"))
    pairs = _containment_join(
        blocks, [label for label, _ in templates], lexicon, percent
    )
    match = struct("first_word", "n_words", "template", "label", "containment")
    matches = pairs.groupBy("row_no").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    return (
        scanned.join(hint_sort_merge(matches), "row_no", "left")
        .select(
            "doc_id",
            "n_words",
            "phrases",
            coalesce("matches", array()).alias("matches"),
        )
        .withColumn("phrase_labels", _join_distinct_labels(col("phrases.label")))
        .withColumn(
            "labels", _join_distinct_labels(concat("phrases.label", "matches.label"))
        )
        .withColumn("score", coalesce(array_max("matches.containment"), lit(0.0)))
    )
