"""Shuffle utilities for the operators: intermediate tables, a skew-aware join and a batched grouped map."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import run_start_mask
from skyledger.operators.joins import skew_aware_join
from skyledger.session import settings_applied
from skyledger.sources.scratch import create_scratch_dir, temporary_dir

Store = Callable[[DataFrame], DataFrame]

_WRITE_SETTINGS = {
    # Once a table is written to shared storage, its upstream shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Intermediate rows are mostly hashes, which dictionary encoding does not compress. Small row groups limit memory use.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**24),
}

_MERGING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_INPUT_BYTES_PER_FILE = 2**25
_TOLERATED_EXCESS = 4


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum Spark's size estimates for the source tables of ``rows``. Spark treats an unknown size as very large."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def _compact_small_output(rows: DataFrame) -> DataFrame:
    """Repartition the result of a small input to avoid many small files when AQE partition coalescing is off."""
    spark = rows.sparkSession
    if all(spark.conf.get(name).lower() == "true" for name in _MERGING_SETTINGS):
        return rows
    n_files = max(
        spark.sparkContext.defaultParallelism,
        _estimate_input_bytes(rows) // _INPUT_BYTES_PER_FILE,
    )
    is_overpartitioned = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        > _TOLERATED_EXCESS * n_files
    )
    return rows.repartition(n_files) if is_overpartitioned else rows


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{uuid4().hex}"
    with settings_applied(spark, _WRITE_SETTINGS):
        rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, repeatable: bool = True) -> DataFrame:
    """Materialize ``rows`` as a table on shared storage for the lifetime of the application.

    Rows are ``repeatable`` if a retried task produces the same rows, in any order. Only those are safe to shuffle.
    """
    return _write_and_reload(
        _compact_small_output(rows) if repeatable else rows,
        create_scratch_dir(rows.sparkSession),
    )


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` for repeatable rows, whose tables are deleted when the context exits."""
    with temporary_dir(spark) as folder:
        yield lambda rows: _write_and_reload(_compact_small_output(rows), folder)


def join_totals(
    rows: DataFrame, totals: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``skew_aware_join`` against ``totals``, a materialized table with one row count (``n_rows``) per key."""
    return skew_aware_join(rows, totals, key, how, sizes=totals)


def _iter_group_blocks(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by ``group`` into blocks that end at the first group boundary after ``rows`` rows."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        boundaries = np.flatnonzero(run_start_mask(buffer["group"].to_numpy()))
        offset = 0
        while (boundary_idx := np.searchsorted(boundaries, offset + rows)) < len(
            boundaries
        ):
            yield buffer[offset : boundaries[boundary_idx]]
            offset = boundaries[boundary_idx]
        buffer = buffer[offset:]
    if buffer:
        yield buffer


def map_groups(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[list]],
    schema: str,
    block_rows: int,
    *order_by: str,
) -> DataFrame:
    """Shuffle by the long column ``group`` and call ``func`` on blocks of whole groups, sorted by ``order_by``.

    Unlike ``applyInArrow``, this processes many small groups per call. The caller must bound the group size.
    ``func`` yields lists of columns in the order of ``schema``.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_group_blocks(batches, block_rows):
            for columns in func(block):
                yield pa.record_batch(columns, schema=arrow_schema)

    return (
        rows.repartition("group")
        .sortWithinPartitions("group", *order_by)
        .mapInArrow(process_partition, spark_schema)
    )
