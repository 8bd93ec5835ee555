"""Encodes and decodes whole texts with a BPE vocabulary, using its ``TokenAutomaton``.

The vocabulary is a ``tokenizers`` JSON file, and the token ids match that library's output. Each batch of texts is
split into space-delimited segments, which are deduplicated and split into words, so the automaton runs only on
distinct words. The library itself only pre-tokenizes segments with non-Latin characters, where the result depends
on its Unicode version.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from skyledger.llm.arrays import to_list_array
from skyledger.llm.rows import struct_udf, text_or_empty, with_struct_fields
from skyledger.llm.token_automaton import TokenAutomaton, compile_automaton

# Larger slices contain more duplicate words, so they benefit more from deduplication.
_SLICE_BYTES = 2**23
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Default word pattern for byte-level tokenizers whose config does not specify one.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_PATTERN = r"[^\t\n\r\x20-\x7E\xA0-\x{24F}]"


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: printable non-space bytes map to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _get_word_pattern(config: dict) -> str:
    match _get_stage_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return _BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "only byte-level tokenizers with one pattern for words are supported"
    )


def _is_lowercasing(config: dict, drops_spaces: bool) -> bool:
    """Return whether the normalizer lowercases. Raise if it otherwise alters Latin words or on unsupported tokens."""
    normalizers = _get_stage_steps(config["normalizer"], "normalizers")
    normalizer_types = {
        step["type"]
        for step in normalizers
        if not (step == _WHITESPACE_NORMALIZER and drops_spaces)
    }
    flags = (
        (*_UNSUPPORTED_ADDED_TOKEN_OPTIONS, "normalized")
        if normalizers
        else _UNSUPPORTED_ADDED_TOKEN_OPTIONS
    )
    has_unsupported = any(
        " " in token["content"] or any(map(token.get, flags))
        for token in config["added_tokens"]
    )
    if has_unsupported or not normalizer_types <= {"NFC", "Lowercase"}:
        raise ValueError("the tokenizer's normalizer or added tokens are not supported")
    return "Lowercase" in normalizer_types


class _PreTokenizer:
    """Splits texts into segments at word boundaries, and segments into words, according to the tokenizer config."""

    def __init__(self, config: dict, tokenizer: Tokenizer):
        self._words = regex.compile(_get_word_pattern(config))
        self._drops_spaces = not self._words.search(" ")
        self._lower = str.lower if _is_lowercasing(config, self._drops_spaces) else str
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_patterns = [
            regex.escape(content)
            for content in sorted(self._added, key=len, reverse=True)
        ]

    def stretches(self, texts: pa.Array) -> pa.Array:
        """Split each text into a list of space-delimited segments."""
        if self._drops_spaces:
            return pc.split_pattern(texts, " ")
        segments = (regex.split(r"(?<=\S)(?= )", text) for text in texts.to_pylist())
        return pa.array(segments, pa.list_(pa.string()))

    def words(self, segments: pa.Array) -> tuple[pa.Array, list[int]]:
        """Return each segment's words, with null placeholders for added tokens, and those tokens' ids in order."""
        fallback_mask = pc.match_substring_regex(
            segments, "|".join([_NON_LATIN_PATTERN, *self._added_patterns])
        )
        find_words = self._words.findall
        lower = self._lower
        added_ids = []
        words = (
            (
                list(self._split_by_library(segment, added_ids))
                if needs_fallback
                else find_words(lower(segment))
            )
            for segment, needs_fallback in zip(
                np.array(segments).tolist(), np.array(fallback_mask).tolist()
            )
        )
        return pa.array(words, pa.list_(pa.string())), added_ids

    def _split_by_library(
        self, segment: str, added_ids: list[int]
    ) -> Iterator[str | None]:
        for part in regex.split(
            f"({'|'.join(self._added_patterns) or '(?!)'})", segment
        ):
            if part in self._added:
                added_ids.append(self._added[part])
                yield None
            else:
                part = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                yield from (
                    part[start:end]
                    for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(part)
                )


def _compile_tokenizer(config: dict) -> dict:
    """Compile a tokenizer config into lookup tables of plain values that can be broadcast."""
    model = config["model"]
    if model.get("type", "BPE") != "BPE" or any(
        map(model.get, _UNSUPPORTED_MODEL_OPTIONS)
    ):
        raise ValueError(
            f"only BPE models without {', '.join(_UNSUPPORTED_MODEL_OPTIONS)} are supported"
        )
    token_to_id = model["vocab"] | {
        token["content"]: token["id"] for token in config["added_tokens"]
    }
    id_to_token = dict(zip(token_to_id.values(), token_to_id))
    word_suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    return {
        "automaton": tuple(compile_automaton(max(id_to_token) + 1, merges)),
        "labels": pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        ),
        "symbols": np.array([token_to_id[char] for char in _bytes_to_unicode()]),
        "last_symbols": np.array(
            [token_to_id[char + word_suffix] for char in _bytes_to_unicode()]
        ),
    }


def _concat_by_group(sublists: pa.Array, groups: pa.Array) -> pa.Array:
    """Concatenate ``sublists`` within each group. There is one sublist per element of the flattened ``groups``."""
    return pa.ListArray.from_arrays(
        sublists.offsets.take(groups.offsets), sublists.values
    )


class Vocabulary:
    """A tokenizer loaded from a driver-local file, compiled once and broadcast. Its methods run on executors."""

    def __init__(self, spark: SparkSession, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        self._splitter = _PreTokenizer(config, tokenizer)
        self._decoder = tokenizer.decoder
        self._shared = spark.sparkContext.broadcast(_compile_tokenizer(config))

    def _walk(self, words: pa.Array) -> pa.Array:
        tables, (_, offsets, data) = self._shared.value, words.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(words) + 1)
        data = np.frombuffer(data or b"", np.uint8, offsets[-1])
        symbols = tables["symbols"][data]
        symbols[offsets[1:] - 1] = tables["last_symbols"][data[offsets[1:] - 1]]
        return TokenAutomaton(*tables["automaton"]).encode(symbols, offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        segments = self._splitter.stretches(texts)
        distinct_segments = segments.values.dictionary_encode()
        words, added_ids = self._splitter.words(distinct_segments.dictionary)
        distinct_words = words.values.dictionary_encode()
        encoded = self._walk(distinct_words.dictionary)
        word_idx = distinct_words.indices.fill_null(-1).to_numpy().copy()
        word_idx[word_idx < 0] = len(encoded) + np.arange(len(added_ids))
        word_tokens = pa.concat_arrays(
            [encoded, pa.array([[token] for token in added_ids], encoded.type)]
        ).take(word_idx)
        return _concat_by_group(
            _concat_by_group(word_tokens, words).take(distinct_segments.indices),
            segments,
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Map ids to tokens, skipping null and unknown ids, and join them according to the tokenizer config."""
        id_to_token = self._shared.value["labels"]
        decoder = self._decoder
        token_ids = sequences.flatten().fill_null(-1).to_numpy()
        tokens = id_to_token.take(
            pa.array(token_ids, mask=(token_ids < 0) | (token_ids >= len(id_to_token)))
        )
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            sequence_idx = np.repeat(np.arange(len(lengths)), lengths)[
                tokens.is_valid().to_numpy(zero_copy_only=False)
            ]
            tokens = tokens.drop_null()
            lengths = np.bincount(sequence_idx, minlength=len(lengths))
        if decoder is None:
            return pc.binary_join(to_list_array(tokens, lengths), " ")
        return pa.array(
            map(decoder.decode, to_list_array(tokens, lengths).to_pylist()), pa.string()
        )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's text into a ``token_ids`` column, without a shuffle.

    No special tokens are added, but those that appear in the text are recognised. A null or empty text yields no
    tokens. Only the text is read, so null or duplicate document ids and duplicate rows need no special handling;
    other columns and empty tables follow the package conventions.
    """
    encode_udf = struct_udf(
        lambda texts: [vocabulary.encode(texts)], "token_ids array<int>", _SLICE_BYTES
    )
    return with_struct_fields(docs, encode_udf(_valid_utf8_text()))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode the array column ``ids_col`` into ``decoded``. Skip null and unknown ids; treat null arrays as empty."""
    return with_struct_fields(
        df,
        struct_udf(lambda ids: [vocabulary.decode(ids)], "decoded string")(
            col(ids_col)
        ),
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, storing the ids in ``token_bytes`` as little-endian 32-bit integers."""

    def encode_and_decode(texts: pa.Array) -> list:
        token_ids = vocabulary.encode(texts)
        packed = np.split(
            token_ids.values.to_numpy().astype("<u4"),
            token_ids.offsets.to_numpy()[1:-1],
        )
        return [list(map(bytes, packed)), vocabulary.decode(token_ids)]

    return with_struct_fields(
        docs,
        struct_udf(
            encode_and_decode, "token_bytes binary, decoded string", _SLICE_BYTES
        )(_valid_utf8_text()),
    )
