"""Ingest job: refresh the raw table and its views from a nightly batch of recorded archive responses."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from skyledger.functions.dates import LOOKBACK_DAYS
from skyledger.operators import payloads
from skyledger.operators.requests import match_responses, plan_requests
from skyledger.plans.raw import refresh_raw_table
from skyledger.plans.transform import rebuild_views
from skyledger.schemas import DAY_KEY, MEASURES
from skyledger.session import run_in_parallel
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

INVALID_RESPONSES = "invalid_answers"
CITIES_WITHOUT_DATA = "cities_without_data"
REJECTED_RESPONSES = "rejected_responses"
RESPONSE_DAYS = "response_days"

log = logging.getLogger(__name__)


class IncompleteBatchError(RuntimeError):
    """Raised in strict mode when a batch has invalid responses or cities without data."""


@dataclass(frozen=True)
class NightlyBatch:
    """The daily rows of a nightly run, with counts of invalid responses and cities without data."""

    rows: DataFrame
    n_invalid_answers: int
    n_cities_without_data: int


@dataclass(frozen=True)
class IngestReport:
    """Counts of loaded rows, invalid responses and cities without data for one ingest run."""

    n_rows: int
    n_invalid_answers: int
    n_cities_without_data: int


def prepare_batch(
    warehouse: Warehouse,
    locations: DataFrame,
    responses: DataFrame,
    as_of: date,
    days: int = LOOKBACK_DAYS,
) -> NightlyBatch:
    """Build daily rows from each location's latest valid response for the lookback window ending on ``as_of``.

    Invalid responses and cities without data are written to separate tables for manual review.
    """
    # Nightly responses are concentrated in a few files. Repartitioning costs far less than parsing in so few tasks.
    matched_responses = match_responses(
        plan_requests(locations, as_of, days), responses
    ).repartition("response_id")
    parsed = materialize(
        payloads.drop_superseded_responses(payloads.parse_payload(matched_responses))
    )
    latest = parsed.where("daily IS NOT NULL")
    missing_cities = locations.join(
        latest.where("size(daily.time) > 0").select("city"), "city", "left_anti"
    )
    invalid_metrics, missing_metrics = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.materialize_table(
            INVALID_RESPONSES, payloads.get_invalid_responses(parsed)
        ),
        lambda: warehouse.materialize_table(CITIES_WITHOUT_DATA, missing_cities),
    )
    log.info(
        "%s: %d invalid answers, %d cities without data",
        as_of,
        invalid_metrics["n_rows"],
        missing_metrics["n_rows"],
    )
    return NightlyBatch(
        payloads.flatten(latest).select(*DAY_KEY, *MEASURES),
        invalid_metrics["n_rows"],
        missing_metrics["n_rows"],
    )


def refresh_from_responses(
    warehouse: Warehouse,
    locations: DataFrame,
    responses: DataFrame,
    as_of: date,
    days: int = LOOKBACK_DAYS,
    strict: bool = False,
) -> IngestReport:
    """Overwrite the raw table with a nightly batch. With ``strict``, an incomplete batch raises before the overwrite."""
    batch = prepare_batch(warehouse, locations, responses, as_of, days)
    if strict and (batch.n_invalid_answers or batch.n_cities_without_data):
        raise IncompleteBatchError(
            f"{batch.n_invalid_answers} invalid answers and {batch.n_cities_without_data} cities without data; "
            f"see the tables {INVALID_RESPONSES} and {CITIES_WITHOUT_DATA}"
        )
    n_rows = refresh_raw_table(warehouse, batch.rows)
    return IngestReport(n_rows, batch.n_invalid_answers, batch.n_cities_without_data)


def run_ingest(
    warehouse: Warehouse,
    locations: DataFrame,
    responses: DataFrame,
    as_of: date,
    days: int = LOOKBACK_DAYS,
    strict: bool = False,
) -> IngestReport:
    """Refresh the raw table and, once that is committed, rebuild the model views over it."""
    report = refresh_from_responses(
        warehouse, locations, responses, as_of, days, strict
    )
    rebuild_views(warehouse)
    return report


def validate_and_quarantine_responses(
    warehouse: Warehouse, responses: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Validate responses and quarantine the rejected ones. Return each response's status and the count per status."""
    validated = materialize(
        payloads.with_validation_status(payloads.parse_payload(responses))
        .withColumn("body", expr("IF(verdict = 'ok', NULL, body)"))
        .drop("daily", "defect")
    )
    warehouse.materialize_table(
        REJECTED_RESPONSES, validated.where("verdict != 'ok'").drop("n_days")
    )
    counts = dict(validated.groupBy("verdict").count().collect())
    log.info("responses by verdict: %s", counts)
    return validated.select("response_id", "city", "verdict", "n_days"), counts


def store_response_days(warehouse: Warehouse, responses: DataFrame) -> int:
    """Write the daily rows of all valid responses, and return the number of invalid responses skipped."""
    invalid_metrics = Observation()
    parsed = payloads.parse_payload(responses).observe(
        invalid_metrics, expr("count_if(daily IS NULL) AS n")
    )
    daily_rows = payloads.flatten(parsed).select(
        "response_id", "day_index", *DAY_KEY, *MEASURES, "fetched_at"
    )
    n_rows = warehouse.materialize_table(RESPONSE_DAYS, daily_rows)["n_rows"]
    log.info(
        "flattened %d days and left out %d invalid responses",
        n_rows,
        invalid_metrics.get["n"],
    )
    return invalid_metrics.get["n"]
