"""Test each built-in query against its equivalent SQL, or on empty tables if it has no SQL equivalent."""

import inspect

import pytest

from skyledger.cli import get_builtin_queries
from tests.support import assert_matches_sql

QUERIES = get_builtin_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}

# These queries read data eagerly before building their plan, so empty input takes a different code path.
LOOK_AHEAD_QUERIES = [
    "csv_load_refresh",
    "daily_ingest_refresh",
    "incremental_rolling_refresh",
    "monthly_archive_export",
    "nearest_cities",
    "period_rollup",
    "recalibrate_intervals",
    "snapshot_merge_run",
    "stream_city_summary",
    "stream_land_loads_once",
    "upsert_loads",
]


@pytest.mark.parametrize("name", [name for name, sql in SQL_BY_QUERY.items() if sql])
def test_query_matches_equivalent_sql(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, SQL_BY_QUERY[name])


@pytest.mark.parametrize(
    "name", LOOK_AHEAD_QUERIES + [name for name, sql in SQL_BY_QUERY.items() if not sql]
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
