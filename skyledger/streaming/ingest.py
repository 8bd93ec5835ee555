"""Ingest archive API responses: quarantine invalid ones and upsert daily observations from valid ones."""

from pyspark.sql import DataFrame

from skyledger.operators import payloads
from skyledger.schemas import ARCHIVE_RESPONSES, DAY_KEY, MEASURES, OBSERVATIONS
from skyledger.session import cached, run_in_parallel
from skyledger.sources.tables import BY_FETCH_DATE, PartitionedTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob
from skyledger.streaming.state import upsert_latest


def answered_days(warehouse: Warehouse) -> PartitionedTable:
    """Return the table holding the latest observation per city and date, with its source response ID."""
    schema = (
        f"{OBSERVATIONS}, response_id BIGINT, fetched_at TIMESTAMP_NTZ, day_index INT"
    )
    return warehouse.partitioned("answered_days", schema, warehouse.by_city_and_month)


def quarantined_answers(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table of deduplicated invalid responses, each with its ``defect``."""
    return warehouse.partitioned(
        "quarantined_answers", f"{ARCHIVE_RESPONSES}, defect STRING", BY_FETCH_DATE
    )


def _process_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    with cached(payloads.clear_valid_bodies(payloads.parse_payload(batch))) as parsed:
        observations = payloads.flatten(parsed).select(
            *DAY_KEY, *MEASURES, *payloads.ENTRY_ORDER
        )
        invalid_responses = payloads.get_invalid_responses(parsed)
        run_in_parallel(
            warehouse.spark,
            lambda: upsert_latest(
                answered_days(warehouse), observations, DAY_KEY, payloads.ENTRY_ORDER
            ),
            lambda: upsert_latest(
                quarantined_answers(warehouse),
                invalid_responses,
                ["response_id"],
                ["fetched_at"],
            ),
        )


JOB = StreamJob("ingest_responses", ARCHIVE_RESPONSES, "fetched_at", _process_batch)
