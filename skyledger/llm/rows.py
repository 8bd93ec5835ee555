"""Helpers for building document keys and adding operator results while preserving other columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Composite key of two non-null longs that identifies and orders documents even if ids are null or duplicated.
DOC_KEY = ["doc", "variant"]

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process this much text at a time, so that their arrays fit in the CPU cache.
SLICE_BYTES = 2**18

_MAX_DOC_ID = 2**63 - 1
_ROW_OVERHEAD_BYTES = 64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def key_columns() -> list[Column]:
    """Derive the ``DOC_KEY`` columns from ``doc_id`` and ``text``."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_MAX_DOC_ID)).alias("doc"),
        xxhash64("text", doc_id.isNull()).alias("variant"),
    ]


def wrap_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each input row in the struct ``row``, alongside ``columns``, to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def unwrap_rows(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Undo ``wrap_rows``. Each of ``results`` replaces the column of the same name, or is appended."""
    result_columns = {name: result.alias(name) for name, result in results.items()}
    names = wrapped.schema["row"].dataType.names
    restored_columns = [
        result_columns.pop(name.lower(), col("row")[name].alias(name)) for name in names
    ]
    return wrapped.select(*restored_columns, *result_columns.values())


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column."""
    wrapped = wrap_rows(docs, result.alias("result"))
    return unwrap_rows(
        wrapped,
        **{
            name: col("result")[name]
            for name in wrapped.schema["result"].dataType.names
        }
    )


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts or lists into consecutive row slices, each holding at most ``limit`` elements plus one row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // limit)) + 1).tolist(),
        len(values),
    ]
    return map(slice, boundaries, boundaries[1:])


def struct_udf(
    func: Callable[..., list], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of its arguments, sized by the first argument.

    ``func`` returns one array or list for each field of ``schema``.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    def to_struct_array(columns: list) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        slices = iter_slices(arrays[0], slice_bytes)
        return pa.concat_arrays(
            [
                to_struct_array(func(*(array[rows] for array in arrays)))
                for rows in slices
            ]
        )

    # Marked nondeterministic only so that Spark does not inline the call into a filter on its result and run it twice.
    return arrow_udf(apply_in_slices, struct_type).asNondeterministic()
