"""Byte- and word-level NumPy views of text batches, with hashing utilities. These run on executors."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.rows import WORD_PATTERN

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def byte_class(pattern: str) -> bytes:
    """Build a lookup table for ``TextBatch.where``, with 1 for each single byte that matches ``pattern``."""
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))


NOT_SPACE = byte_class(WORD_PATTERN)
ALPHANUMERIC = byte_class(r"[0-9A-Za-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def expand_group_indices(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its offset within that group."""
    group_idx = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(group_sizes) - group_sizes)[group_idx],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive values in O(log ``ngram_size``) passes."""
    if len(values) < ngram_size:
        return np.empty(0, np.uint64)
    hashes = values.astype(np.uint64, copy=False)
    width = 1
    for bit in f"{ngram_size:b}"[1:]:
        hashes = hashes[:-width] * pow(_GOLDEN, width, 2**64) + hashes[width:]
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * _GOLDEN + values[width:]
            width += 1
    return mix64(hashes)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


class TextBatch:
    """A batch of texts in one buffer. Each is newline-terminated, so no word or line crosses a text boundary."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.binary()).fill_null(b"")
        joined = b"\n".join([*texts.to_pylist(), b""])
        self.raw = joined.lower() if lower else joined
        self.data = np.frombuffer(self.raw, np.uint8)
        self.lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
        self.offsets = np.append(0, np.cumsum(self.lengths + 1))

    def __len__(self) -> int:
        return len(self.lengths)

    def where(self, lookup_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that match a ``byte_class`` lookup table."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def count_each(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte ``positions`` that fall in each text. Positions must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading it in 8-byte blocks."""
        blocks = np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))
        lengths = ends - starts
        hashes = mix64(
            blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        multi_block_spans = np.flatnonzero(lengths > 8)
        span_idx, block_idx = expand_group_indices(
            (lengths[multi_block_spans] - 1) // 8
        )
        span_idx = multi_block_spans[span_idx]
        offsets = 8 * (block_idx + 1)
        tail_blocks = (
            blocks[starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        np.add.at(hashes, span_idx, mix64(tail_blocks ^ mix64(offsets)))
        return mix64(hashes)


class UnitSequence:
    """A flat sequence of text units (bytes or words). Text ``t`` has ``counts[t]`` units, starting at ``first[t]``."""

    texts: TextBatch
    first: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return int(self.first[-1])

    def values(self) -> np.ndarray:
        """Return an unsigned integer for each unit. Equal units map to equal values."""
        raise NotImplementedError

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the unit ranges ``[start, end)`` to byte ranges in the buffer."""
        raise NotImplementedError

    def text_of(self, unit_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each unit."""
        return np.searchsorted(self.first, unit_idx, "right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first unit index of every sliding window of ``size`` units within a text."""
        text_idx, offsets = expand_group_indices(np.maximum(self.counts - size + 1, 0))
        return text_idx, self.first[text_idx] + offsets


class ByteSequence(UnitSequence):
    """A byte-level view of a text batch."""

    def __init__(self, texts: TextBatch):
        self.texts = texts
        self.first = texts.offsets
        self.counts = texts.lengths

    def values(self) -> np.ndarray:
        return self.texts.data

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return start, end


class WordSequence(UnitSequence):
    """A word-level view of a text batch, where a word is a run of bytes in ``word_byte_class``."""

    def __init__(self, texts: TextBatch, word_byte_class: bytes = NOT_SPACE):
        self.texts = texts
        self.inside = texts.where(word_byte_class)
        self.starts, self.ends = find_true_runs(self.inside)
        self.first = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.first)

    def values(self) -> np.ndarray:
        return self.texts.span_hashes(self.starts, self.ends)

    def byte_range(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[start], self.ends[end - 1]

    def spellings(self) -> pa.Array:
        """Return the raw bytes of each word, for exact comparisons."""
        offsets = np.append(0, np.cumsum(self.ends - self.starts))
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.texts.data[self.inside]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
