"""Fetch job: call the archive API and persist every response so that loads can be replayed without refetching."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from skyledger import schemas
from skyledger.functions.dates import format_iso_date
from skyledger.operators.payloads import parse_payload
from skyledger.sources.archive import (
    REQUEST_KEY,
    FetchPolicy,
    Transport,
    archive_source,
)
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import PartitionedTable, Partitioning
from skyledger.sources.warehouse import Warehouse

UNANSWERED = "unanswered_requests"

_CALLS = f"{schemas.ARCHIVE_RESPONSES}, attempt_no INT, outcome STRING"
# A response ID stores the commit number in its high bits. The low bits fit Spark's row IDs for up to 1,024 tasks.
_COMMIT_SHIFT = 43
_BY_NIGHT = Partitioning("night", lambda: format_iso_date(col("end_date")))
_BY_NIGHT_AND_COMMIT = _BY_NIGHT.then(
    Partitioning("commit", lambda: shiftright("response_id", _COMMIT_SHIFT))
)

log = logging.getLogger(__name__)


def recorded_responses(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of all recorded API calls, partitioned by request end date and commit."""
    return warehouse.partitioned("archive_responses", _CALLS, _BY_NIGHT_AND_COMMIT)


def _exclude_attempted_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    attempted_keys = responses.select(
        *(col(name).cast("string") for name in REQUEST_KEY)
    ).distinct()
    return requests.join(attempted_keys, REQUEST_KEY, "left_anti")


def run_fetch(
    warehouse: Warehouse,
    requests: DataFrame,
    transport: Transport,
    policy: FetchPolicy = FetchPolicy(),
    retry_failed: bool = False,
) -> int:
    """Send requests that have no recorded attempt, persist the responses, and return the number of API calls.

    Completed requests are committed in batches, so an interrupted run loses at most one batch and a rerun sends
    only the remainder. With ``retry_failed``, requests without a valid response are also retried. Requests that
    still have no ``ok`` response are written to ``UNANSWERED``.
    """
    table = recorded_responses(warehouse)
    end_dates = _BY_NIGHT.labels_of(requests)

    def read_responses() -> DataFrame:
        return table.read(
            partition
            for partition in table.partitions()
            if table.partitioning.outer(partition) in end_dates
        )

    completed = (
        parse_payload(read_responses()).where("daily IS NOT NULL")
        if retry_failed
        else read_responses()
    )
    pending = materialize(_exclude_attempted_requests(requests, completed))
    n_batches = math.ceil(
        pending.count() / (policy.calls_per_second * policy.commit_seconds)
    )
    n_calls = 0
    for batch_index in range(n_batches):
        batch = pending.where(
            pmod(xxhash64(*REQUEST_KEY), lit(n_batches)) == batch_index
        )
        response_id = (
            table.next_version() << _COMMIT_SHIFT
        ) + monotonically_increasing_id()
        # API calls cannot be recomputed, so the task that makes a call also writes its response. If that task
        # fails and is retried, only the attempt that commits is recorded.
        responses = archive_source(batch, transport, policy).withColumn(
            "response_id", response_id
        )
        n_calls += table.replace(responses, partitions=[])["n_rows"]
    unanswered = _exclude_attempted_requests(
        requests.select(*REQUEST_KEY), read_responses().where("outcome = 'ok'")
    )
    n_unanswered = warehouse.materialize_table(UNANSWERED, unanswered)["n_rows"]
    log.info(
        "recorded %d archive calls; %d requests are in %s",
        n_calls,
        n_unanswered,
        UNANSWERED,
    )
    return n_calls
