"""Join strategies: broadcast joins for small tables, sort-merge joins for large ones, and salting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    from_json,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 32 * 2**20
NUM_SALTS = 256

_ROW_OVERHEAD_BYTES = 48
# Keys are hashed into slots to detect skew. Each salt covers about _SLOTS_PER_PART times the average rows per slot.
_SLOTS_PER_PARTITION = 16
_MAX_SLOTS = 2**17
_SLOTS_PER_PART = 4


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a join side that grows with the data.

    Spark estimates size from bytes on disk, and would otherwise broadcast millions of highly compressed rows.
    """
    return df.hint("merge")


def repartitioned_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    num_partitions: int,
) -> DataFrame:
    """Run a sort-merge join with exactly ``num_partitions`` partitions. Intended for inputs without key skew."""
    return left_df.repartition(num_partitions, *join_keys).join(
        hint_sort_merge(right_df.repartition(num_partitions, *join_keys)),
        list(join_keys),
        how,
    )


def fits_broadcast(
    lookup_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> bool:
    """Check whether ``lookup_df`` is small enough to broadcast. Runs one aggregation."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with each key's rows spread over up to ``NUM_SALTS`` tasks. ``how`` must be an inner or left join type.

    Lookup rows are replicated only for the salts their key actually uses, so rare keys add little overhead.
    The salt is a row hash, so it is deterministic across task retries; deduplicate identical rows beforehand.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(NUM_SALTS)))
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(hint_sort_merge(lookup_df), list(join_keys))
    )
    return salted_df.join(
        hint_sort_merge(replicated_df), [*join_keys, "_salt"], how
    ).drop("_salt")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join like ``salted_join``, but salt only hot keys, in proportion to their row counts.

    Skew detection takes an extra scan of ``df``, unless ``sizes`` provides each key's ``n_rows``. Only the row
    counts of a bounded number of hash slots are collected, and ``lookup_df`` grows by about 25% at most.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slots = min(num_partitions * _SLOTS_PER_PARTITION, _MAX_SLOTS)
    slot = pmod(xxhash64(*join_keys), lit(num_slots)).cast("int")
    slot_row_counts = dict(
        (
            df.groupBy(slot).count()
            if sizes is None
            else sizes.groupBy(slot).sum("n_rows")
        ).collect()
    )
    rows_per_salt = _SLOTS_PER_PART * sum(slot_row_counts.values()) // num_slots + 1
    extra_salts = [
        slot_row_counts.get(slot_id, 0) // rows_per_salt for slot_id in range(num_slots)
    ]
    max_salt = from_json(lit(str(extra_salts)), "array<int>")[slot]
    salted_df = df.withColumn(
        "_salt",
        when(max_salt > 0, pmod(F.hash(*df.columns), max_salt + 1)).otherwise(0),
    )
    replicated_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_df.join(
        hint_sort_merge(replicated_df), [*join_keys, "_salt"], how
    ).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Broadcast ``lookup_df`` if it is small enough, otherwise salt the join. It should be cheap to read twice."""
    if fits_broadcast(lookup_df, limit_bytes):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)
