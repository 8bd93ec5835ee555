"""Build weather archive API requests and audit their outcomes."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    lit,
    min_by,
    struct,
)

from skyledger.functions.dates import LOOKBACK_DAYS, format_iso_date, lookback_start
from skyledger.functions.geo import has_valid_coordinates
from skyledger.operators.observations import filter_cities
from skyledger.operators.payloads import VARIABLE_TO_COLUMN


def build_requests(
    date_ranges: DataFrame, variables: Iterable[str] = tuple(VARIABLE_TO_COLUMN)
) -> DataFrame:
    """Build request parameters from each row's city, coordinates, ``start_date`` and ``end_date``.

    ``sendable`` is false for rows with invalid coordinates.
    """
    return date_ranges.select(
        "city",
        "latitude",
        "longitude",
        format_iso_date(col("start_date")).alias("start_date"),
        format_iso_date(col("end_date")).alias("end_date"),
        lit(",".join(variables)).alias("daily"),
        lit("auto").alias("timezone"),
        has_valid_coordinates().alias("sendable"),
    )


def plan_requests(
    locations: DataFrame,
    as_of: date,
    days: int = LOOKBACK_DAYS,
    variables: Iterable[str] = tuple(VARIABLE_TO_COLUMN),
) -> DataFrame:
    """Build one request per location for the lookback window ending on ``as_of``."""
    date_ranges = locations.withColumns(
        {"start_date": lookback_start(as_of, days), "end_date": lit(as_of)}
    )
    return build_requests(date_ranges, variables)


def match_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the recorded responses to a nightly run's requests, which must all share one date range."""
    start_date, end_date = requests.select("start_date", "end_date").first() or (
        None,
        None,
    )
    # Literal bounds are pushed down to the scan, which then skips the response bodies of other runs.
    run_responses = responses.where(
        (col("start_date") == start_date) & (col("end_date") == end_date)
    )
    return filter_cities(run_responses, requests)


def audit_calls(
    responses: DataFrame, locations: DataFrame, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Report the API call outcome per run date and location: first-try success, retried, failed or not called.

    Only calls covering a full lookback window are counted; backfills are not part of the nightly schedule.
    """
    scheduled = responses.where(datediff("end_date", "start_date") == days).selectExpr(
        "end_date AS as_of",
        "city",
        "fetched_at",
        "response_id",
        "http_status <=> 200 AS succeeded",
    )
    call_stats = scheduled.groupBy("as_of", "city").agg(
        count("*").alias("n_calls"),
        expr("count_if(NOT succeeded) AS n_failed"),
        expr("min(fetched_at) FILTER (WHERE succeeded) AS first_success_at"),
        min_by("succeeded", struct("fetched_at", "response_id")).alias(
            "first_succeeded"
        ),
    )
    # The collected set stays small, with at most one element per calendar day.
    run_dates = scheduled.agg(collect_set("as_of")).scalar()
    expected = locations.select(explode(run_dates).alias("as_of"), "city")
    return expected.join(call_stats, ["as_of", "city"], "left").selectExpr(
        "as_of",
        "city",
        "coalesce(n_calls, 0) AS n_calls",
        "coalesce(n_failed, 0) AS n_failed",
        "first_success_at",
        """CASE WHEN n_calls IS NULL THEN 'not_called'
                WHEN first_success_at IS NULL THEN 'failed'
                WHEN first_succeeded THEN 'first_try'
                ELSE 'retried' END AS outcome""",
    )
