"""Query builders that efficiently partition daily observations by city.

Rows go directly from the scan into a single shuffle sized by row count. Map-side aggregation would buffer
a scan task's entire input, which is millions of rows. Only skewed cities are deduplicated before the
shuffle, so each contributes at most one row per day. After the shuffle, days are packed into one row per week.
Sorting the weeks then leaves the days in order, which makes downstream sorts by date cheap.

The builders return SQL strings so that DataFrames and published views can share one definition.
"""

from collections.abc import Sequence

from skyledger.functions.measures import finite_or_null_sql
from skyledger.operators.sizing import CityLayout


def build_pack_weeks_query(
    source: str, layout: CityLayout, measures: Sequence[str], keep_undated: bool = False
) -> str:
    """Build a query that aggregates raw rows to one row per city and ``week``, partitioned by city.

    Each measure becomes a seven-element array of daily maximum finite values, and ``occupied`` is a bitmask of
    the days that have rows. With ``keep_undated``, a city's null-date rows become one day with null measures.
    ``layout`` only affects work distribution: results are correct even if ``source`` has changed since it was profiled.
    """
    if not all(name.isidentifier() for name in measures):
        raise ValueError(f"measures must be plain column names, got {measures}")

    def build_week_array_sql(name: str) -> str:
        daily_max_exprs = ", ".join(
            f"max(IF(slot = {slot}, {name}, NULL))" for slot in range(7)
        )
        return f"array({daily_max_exprs}) AS {name}"

    value_exprs = ", ".join(
        f"{finite_or_null_sql(name)} AS {name}" for name in measures
    )
    max_exprs = ", ".join(
        f"max({finite_or_null_sql(name)}) AS {name}" for name in measures
    )
    key_filter = (
        "city IS NOT NULL"
        if keep_undated
        else "city IS NOT NULL AND obs_date IS NOT NULL"
    )
    observations_query = f"""
        SELECT city, obs_date, {value_exprs} FROM {source} WHERE {key_filter} AND NOT {layout.is_crowded_sql}
        UNION ALL
        SELECT city, obs_date, {max_exprs} FROM {source} WHERE {key_filter} AND {layout.is_crowded_sql}
        GROUP BY city, obs_date
    """
    repartitioned_query = f"SELECT /*+ REPARTITION({layout.tasks:d}, city) */ * FROM ({observations_query})"
    return f"""
        SELECT city, date_sub(obs_date, slot) AS week, bit_or(shiftleft(1, coalesce(slot, 0))) AS occupied,
               {", ".join(map(build_week_array_sql, measures))}
        FROM (SELECT *, pmod(unix_date(obs_date), 7) AS slot FROM ({repartitioned_query}))
        GROUP BY city, week
    """


def build_unpack_days_query(
    weeks_query: str, key: Sequence[str], measures: Sequence[str], day: str = "obs_date"
) -> str:
    """Build a query that explodes ``weeks_query`` to one row per ``key`` and day, sorted by both within partitions."""
    key_columns = ", ".join(key)
    value_exprs = ", ".join(f"{name}[slot] AS {name}" for name in measures)
    return f"""
        SELECT {key_columns}, date_add(week, slot) AS {day}, {value_exprs}
        FROM (SELECT * FROM ({weeks_query}) SORT BY {key_columns}, week)
        LATERAL VIEW explode(sequence(0, 6)) AS slot
        WHERE getbit(occupied, slot) = 1
    """
