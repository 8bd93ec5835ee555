"""Shared test helpers for querying a data directory with DuckDB and comparing result tables."""

import os
from contextlib import redirect_stdout
from datetime import date, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

from skyledger.schemas import INPUTS


def get_sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(number: int) -> date:
    """Return the date for day ``number``, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def inject_task_failure(observations_df: DataFrame) -> DataFrame:
    """Return the observations with a ``temp_max`` column that fails the Spark task when evaluated for day 3."""
    failing_col = when(col("obs_date") == day(3), raise_error("planted")).otherwise(
        col("temp_max")
    )
    return observations_df.repartition(2).withColumn("temp_max", failing_col)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def connect_duckdb(data_dir: str, **results: DataFrame):
    """Open a DuckDB connection with the input tables and any Spark ``results`` registered as views."""
    connection = duckdb.connect()
    for name in INPUTS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    for name, result_df in results.items():
        connection.register(name, result_df.toArrow())
    return connection


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by rounded float columns, so floating-point error cannot reorder rows."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    # The arbitrary offset moves values with few decimal places away from rounding boundaries.
    sort_keys |= {
        name: pc.round(pc.add(table[name], 1.2345e-7), 5) for name in float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-6
) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=0, atol=tolerance, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a Spark result matches DuckDB's result for ``sql`` over the tables in ``data_dir``."""
    assert_tables_equal(
        result_df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )
