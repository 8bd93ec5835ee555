"""Shared helpers for the corpus tests."""

import duckdb
from pyspark.sql import DataFrame

from tests.support import assert_tables_equal, get_physical_plan


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the result of running ``sql`` in DuckDB on the documents in ``data_dir``.

    Only the columns returned by ``sql`` are compared.
    """
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(sql).to_arrow_table()
    assert_tables_equal(df.select(*expected.column_names).toArrow(), expected)


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that requires a Python worker."""
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
