"""Packs documents into training batches, minimizing padding for a given number of length buckets.

Documents are split into sequences of bounded length. Dynamic programming over the length histogram picks the
bucket boundaries, every sequence is padded to its bucket's boundary, and each bucket is divided into batches of
as many sequences as fit the token budget.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.neighbours import search_sorted
from skyledger.llm.rows import WORD_PATTERN, text_or_empty
from skyledger.llm.shuffles import intermediate_tables
from skyledger.sources.inputs import small_table

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 2**16

_SHARDS_PER_PARTITION, _MAX_SHARD_BITS = 16, 14


def optimal_bucket_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` padded lengths that minimize total padding for a histogram of lengths."""
    lengths = np.array(sorted(histogram), np.int64)
    if len(lengths) <= buckets:
        return lengths.tolist()
    cumulative_counts = np.append(
        0, np.cumsum([histogram[length] for length in lengths])
    )
    # cost[k, n]: the minimum token count, including padding, for the n shortest lengths in k buckets.
    cost = np.full((buckets + 1, len(lengths) + 1), 2**62)
    cost[:, 0] = 0
    backpointers = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], backpointers[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = backpointers[buckets + 1 - len(boundaries), end]
    return boundaries[::-1]


def _split_into_sequences(
    docs: DataFrame, tokens: Column, max_length: int
) -> DataFrame:
    """Split each row's tokens into sequences. ``lot`` is a hash that gives a deterministic pseudorandom order."""

    def slice_sequence(index: Column) -> Column:
        return F.slice("tokens", index * max_length + 1, max_length)

    last_index = floor(greatest(F.size("tokens") - 1, lit(0)) / max_length).cast("int")
    sequences = posexplode_outer(
        transform(sequence(lit(0), last_index), slice_sequence)
    ).alias("sequence_no", "tokens")
    return (
        docs.select("doc_id", coalesce(tokens, array()).alias("tokens"))
        .select("doc_id", sequences)
        .withColumns(
            {
                "n_tokens": F.size("tokens"),
                "lot": xxhash64("doc_id", "sequence_no", "tokens"),
            }
        )
    )


def _plan_batch_layout(
    shard_sizes: list[tuple[int, int, int]], boundaries: list[int], batch_tokens: int
) -> list[tuple]:
    """Return a row per bucket and shard: padded length, batch capacity, first batch id and offset in the bucket."""
    rows, first_batch = [], 0
    for bucket, padded_length in enumerate(boundaries):
        capacity = batch_tokens // padded_length
        offset = 0
        for _, shard, size in sorted(row for row in shard_sizes if row[0] == bucket):
            rows.append((bucket, shard, padded_length, capacity, first_batch, offset))
            offset += size
        first_batch += -(-offset // capacity)
    return rows


def pack_batches(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    tokens: str | None = None,
) -> DataFrame:
    """Pack every token of every document into batches of at most ``batch_tokens`` tokens, including padding.

    ``tokens`` names an array column, such as the ``token_ids`` of ``bpe.encode``; by default words are tokens.

    Returns a row per sequence: ``doc_id``, ``sequence_no``, ``n_tokens``, ``bucket``, ``padded_length``,
    ``batch_id`` (contiguous from 0), ``slot``, and its ``tokens``, or by default its words joined as ``text``.
    Only the last batch of a bucket can have free slots, and the result does not depend on partitioning.

    A long document spans several sequences. One without tokens gets a row with a null bucket and batch. Every row
    is packed, even if its id is null, tied or duplicated. Other columns are dropped; empty input returns no rows.

    Only counts are collected to the driver: one per length, and one for each of at most 2**14 shards per bucket.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "there must be a bucket, and a batch must hold a sequence of max_length tokens"
        )
    spark = docs.sparkSession
    words = regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)
    # A shard is a range of ``lot`` hashes, so numbering shard by shard gives the same order for any shard count.
    target_shards = _SHARDS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    shard_bits = min(target_shards.bit_length(), _MAX_SHARD_BITS)
    sequences = _split_into_sequences(
        docs, col(tokens) if tokens else words, max_length
    )
    sequences = sequences.withColumn("shard", shiftright("lot", 64 - shard_bits))
    with intermediate_tables(spark) as store:
        counts = store(sequences.groupBy("n_tokens", "shard").count()).where(
            "n_tokens > 0"
        )
        boundaries = optimal_bucket_boundaries(
            dict(counts.groupBy("n_tokens").sum("count").collect()), buckets
        )
        length = col("n_tokens")
        bucket = when(
            length > 0,
            search_sorted(length, lit(boundaries).cast("array<int>"), len(boundaries)),
        )
        shard_sizes = (
            counts.withColumn("bucket", bucket)
            .groupBy("bucket", "shard")
            .sum("count")
            .collect()
        )
    layout = small_table(
        spark,
        _plan_batch_layout(shard_sizes, boundaries, batch_tokens),
        "bucket int, shard long, padded_length int, capacity long, first_batch long, before long",
    )
    content_name, content = (
        ("tokens", col("tokens")) if tokens else ("text", array_join("tokens", " "))
    )
    metadata_columns = ["doc_id", "sequence_no", "n_tokens"]
    bucketed = sequences.select(
        *metadata_columns,
        "lot",
        "shard",
        bucket.alias("bucket"),
        content.alias(content_name)
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy(
        "lot", "doc_id", "sequence_no"
    )
    return (
        bucketed.join(broadcast(layout), ["bucket", "shard"], "left")
        .withColumn("rank", col("before") + row_number().over(shard_window) - 1)
        .withColumn("batch_id", expr("first_batch + rank DIV capacity"))
        .withColumn("slot", (col("rank") % col("capacity")).cast("int"))
        .select(
            *metadata_columns,
            "bucket",
            "padded_length",
            "batch_id",
            "slot",
            content_name
        )
    )
