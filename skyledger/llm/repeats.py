"""Co-locates identical text windows in small shards, for the operators that deduplicate passages.

One row per window would be many times the size of the corpus. Instead each window gets an *anchor*, the minimum
hash of the shorter n-grams inside it (winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows have
the same anchor, and adjacent windows usually do too, so a text splits into few *pieces*, each a run of windows
with one anchor. Only pieces whose anchor recurs are extracted and shuffled. Hashes determine a piece's shard,
never whether it matches.

A hot anchor with too many pieces is salted across several shards. Each shard resolves its local duplicates and
forwards its first occurrences to another pass with longer n-grams, which separates windows that only share a phrase.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.arrays import (
    TextBatch,
    UnitSequence,
    expand_group_indices,
    hash_ngrams,
    run_start_mask,
    find_true_runs,
)
from skyledger.llm.rows import DOC_KEY, key_columns, iter_slices, text_bytes, wrap_rows
from skyledger.llm.shuffles import (
    Store,
    intermediate_tables,
    join_totals,
    map_groups,
    materialize,
)
from skyledger.operators.joins import hint_sort_merge

PIECES_PER_SHARD = 2048

_PIECES_PER_BLOCK = 512
_MAX_PASSES = 64
_FRAGMENT_KEY = [*DOC_KEY, "offset"]
_PIECE_SCHEMA = "doc long, variant long, offset int, skip int, length int, anchor long, periodic boolean"
_MATCH_SCHEMA = "doc long, variant long, start int, end int, unsettled binary"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeats of ``window`` units, initially anchored by n-grams of ``gram`` units.

    ``judge`` receives a shard's pieces in corpus order, with their document ids. It returns the start indices of
    the windows to remove, and of the windows that duplicate an earlier one.
    """

    units: Callable[[TextBatch], UnitSequence]
    judge: Callable[[UnitSequence, np.ndarray], tuple[np.ndarray, np.ndarray]]
    window: int
    gram: int
    within_documents: bool
    shard_pieces: int = PIECES_PER_SHARD

    def __post_init__(self):
        if self.window < 1 or self.shard_pieces < 2:
            raise ValueError(
                "a window needs at least one unit, and a shard at least two pieces"
            )

    def gram_of_pass(self, pass_idx: int) -> int:
        """Return the n-gram size for a pass: ``gram`` first, then nearly the window, then the whole window."""
        return (self.gram, self.window - (self.window - self.gram) // 8, self.window)[
            min(pass_idx, 2)
        ]


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _find_pieces(
    search: RepeatSearchConfig, ngram_size: int, fragments: pa.RecordBatch
) -> pa.RecordBatch:
    """Find runs of windows that share an anchor, split so that each piece is shorter than two windows.

    A piece is ``periodic``, and may repeat itself, if its anchor stays the same after an n-gram with that hash
    leaves the window.
    """
    units = search.units(TextBatch(fragments["data"]))
    window = search.window
    ngram_hashes = hash_ngrams(units.values(), ngram_size)
    anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)
    anchor_changed = run_start_mask(anchors)
    anchor_repeats = np.flatnonzero(
        (ngram_hashes[: len(anchors)] == anchors)[:-1] & ~anchor_changed[1:]
    )
    limits = units.first[:-1] + np.maximum(units.counts - window + 1, 0)
    boundaries = np.sort(
        np.concatenate([np.flatnonzero(anchor_changed), units.first, limits])
    )
    boundaries = boundaries[run_start_mask(boundaries)]
    text_idx = units.text_of(boundaries[:-1])
    run_idx, split_idx = expand_group_indices(
        np.where(
            boundaries[:-1] < limits[text_idx], -(-np.diff(boundaries) // window), 0
        )
    )
    text_idx, start = text_idx[run_idx], boundaries[run_idx] + split_idx * window
    end = np.minimum(start + window, boundaries[run_idx + 1])
    byte_start, byte_end = units.byte_range(start, end + window - 1)
    piece_columns = {
        "skip": (byte_start - units.texts.offsets[text_idx]).astype(np.int32),
        "length": (byte_end - byte_start).astype(np.int32),
        "anchor": anchors[start].view(np.int64),
        "periodic": np.searchsorted(anchor_repeats, start)
        < np.searchsorted(anchor_repeats, end),
    }
    return pa.record_batch(
        {name: fragments[name].take(text_idx) for name in _FRAGMENT_KEY} | piece_columns
    )


def _find_recurring_pieces(
    fragments: DataFrame, search: RepeatSearchConfig, pass_idx: int, store: Store
) -> DataFrame:
    """Return the location and shard (``group``) of each piece whose anchor recurs."""

    def find_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["data"]):
                yield _find_pieces(
                    search, search.gram_of_pass(pass_idx), batch[row_slice]
                )

    with intermediate_tables(fragments.sparkSession) as store_temp:
        pieces = store_temp(fragments.mapInArrow(find_pieces, _PIECE_SCHEMA))
        recurs = (
            (count("*") > 1) | F.max("periodic")
            if search.within_documents
            else F.min("doc") < F.max("doc")
        )
        anchor_counts = pieces.groupBy("anchor").agg(
            count("*").alias("n_rows"), recurs.alias("recurs")
        )
        recurring = join_totals(
            pieces, store_temp(anchor_counts.where("recurs").drop("recurs")), ["anchor"]
        )
        n_shards = ceil(col("n_rows") / search.shard_pieces)
        salt = pmod(xxhash64(*_FRAGMENT_KEY, "skip", lit(pass_idx)), n_shards)
        shard_columns = [
            xxhash64("anchor", salt).alias("group"),
            (n_shards > 1).alias("divided"),
        ]
        return store(recurring.select(*_FRAGMENT_KEY, "skip", "length", *shard_columns))


def _match_block(search: RepeatSearchConfig, block: pa.RecordBatch) -> Iterator[list]:
    """Yield the ranges to remove, then the ranges of salted anchors that may have duplicates in another shard."""
    block = block.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
    units = search.units(TextBatch(block["data"]))
    removed, duplicates = search.judge(units, block["doc"].to_numpy())
    shift = block["start"].to_numpy() - units.texts.offsets[:-1]

    def build_ranges(window_starts: np.ndarray, with_bytes: bool) -> list:
        mask = np.zeros(len(units), bool)
        mask[window_starts] = True
        # A False sentinel after each piece keeps runs of one-unit windows from crossing into the next piece.
        start, end = find_true_runs(np.insert(mask, units.first[1:], False))
        piece_idx = (
            np.searchsorted(units.first + np.arange(len(units.first)), start, "right")
            - 1
        )
        byte_start, byte_end = units.byte_range(
            start - piece_idx, end - piece_idx + search.window - 1
        )
        data = (
            [units.texts.raw[a:b] for a, b in zip(byte_start, byte_end)]
            if with_bytes
            else pa.nulls(len(byte_start), pa.binary())
        )
        return [
            *block.select(DOC_KEY).take(piece_idx).columns,
            byte_start + shift[piece_idx],
            byte_end + shift[piece_idx],
            data,
        ]

    yield build_ranges(removed, with_bytes=False)
    is_salted = block["divided"].to_numpy(zero_copy_only=False)
    if is_salted.any():
        piece_idx, window_starts = units.windows(search.window)
        yield build_ranges(
            np.setdiff1d(
                window_starts[is_salted[piece_idx]], duplicates, assume_unique=True
            ),
            with_bytes=True,
        )


def _run_match_pass(
    fragments: DataFrame, search: RepeatSearchConfig, pass_idx: int, store: Store
) -> DataFrame:
    """Extract the recurring pieces from their fragments and find the duplicates within each shard."""
    # Whole documents have a constant offset. Spark would constant-fold it out of the join and shuffle the texts twice.
    join_key = _FRAGMENT_KEY if pass_idx else DOC_KEY
    locations = (
        _find_recurring_pieces(fragments, search, pass_idx, store)
        .repartition(*join_key)
        .distinct()
    )
    pieces = (
        fragments.select(*join_key, "data")
        .dropDuplicates(join_key)
        .join(hint_sort_merge(locations), join_key)
    )
    start = (col("offset") + col("skip")).alias("start")
    data = substring("data", col("skip") + 1, col("length")).alias("data")
    pieces = pieces.select("group", "divided", *DOC_KEY, start, data)
    return map_groups(
        pieces, partial(_match_block, search), _MATCH_SCHEMA, _PIECES_PER_BLOCK
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent byte ranges into a sorted array of spans."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(col("start") > col("reach"), struct("start", "reach"))
    runs = (
        ranges.withColumn("reach", coalesce(previous_max_end, lit(-1)))
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list(run_start)).alias("openings"),
            F.max("end").alias("last"),
        )
    )
    # A run ends at the maximum end offset seen before the next run starts.
    spans = transform(
        "openings",
        lambda run, i: struct(
            run.start, coalesce(get("openings", i + 1).reach, "last")
        ),
    )
    return runs.select(*DOC_KEY, spans.cast(_SPANS_TYPE).alias("spans"))


def with_repeated_spans(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the wrapped documents with their bytes (``data``) and the byte ranges to remove (``spans``)."""
    fragments = docs.select(
        *key_columns(), lit(0).alias("offset"), text_bytes().alias("data")
    )
    with intermediate_tables(docs.sparkSession) as store:
        ranges = []
        for pass_idx in range(_MAX_PASSES):
            matches = store(_run_match_pass(fragments, search, pass_idx, store))
            ranges.append(matches.where("unsettled IS NULL").drop("unsettled"))
            fragments = matches.where("unsettled IS NOT NULL").selectExpr(
                *DOC_KEY, "start AS offset", "unsettled AS data"
            )
            if fragments.isEmpty():
                break
        else:
            raise RuntimeError(
                f"repeats were still unsettled after {_MAX_PASSES} passes; raise shard_pieces"
            )
        spans = materialize(_merge_ranges(reduce(DataFrame.unionByName, ranges)))
    joined = wrap_rows(docs, *key_columns()).join(
        hint_sort_merge(spans), DOC_KEY, "left"
    )
    data = col("row.text").cast("string").cast("binary")
    return joined.select(
        "row",
        data.alias("data"),
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
    )


def split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield each text's segments before, between and after its spans. Runs on executors."""
    for text, removed_spans in zip(texts.fill_null(b"").to_pylist(), spans.to_pylist()):
        boundaries = [
            0,
            *(boundary for span in removed_spans for boundary in span.values()),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
