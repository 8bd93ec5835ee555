"""Client for the daily weather archive API. Requests are sent from the executors."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import islice
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, row_number, sort_array, struct

from skyledger.operators.requests import match_responses

REQUEST_KEY = ["city", "start_date", "end_date"]
# Query parameters sent with each archive request.
REQUEST_PARAMETERS = (
    "latitude",
    "longitude",
    "start_date",
    "end_date",
    "daily",
    "timezone",
)

# HTTP status and body; both are None if no response was received.
ArchiveResponse = tuple[int | None, str | None]
# Sends one request, given the request row and the 1-based attempt number.
Transport = Callable[[Mapping, int], ArchiveResponse]

_CALLS = (
    "city STRING, start_date STRING, end_date STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING, "
    "attempt_no INT, outcome STRING"
)
_CALL_COLUMNS = [
    *REQUEST_KEY,
    "fetched_at",
    "http_status",
    "body",
    "attempt_no",
    "outcome",
]
_MAX_WORKERS = 1024
_CALLS_PER_BATCH = 500


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends HTTP GET requests to the archive API at ``url``."""

    url: str
    timeout_seconds: float = 30.0

    def __call__(self, request: Mapping, attempt: int) -> ArchiveResponse:
        query = urlencode({name: request[name] for name in REQUEST_PARAMETERS})
        separator = "&" if "?" in self.url else "?"
        try:
            try:
                response = urlopen(
                    f"{self.url}{separator}{query}", timeout=self.timeout_seconds
                )
            except HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode("utf-8", "replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit and retry settings. ``calls_per_second`` is shared by all ``workers`` and includes retries.

    A job commits its responses after roughly the number of requests that rate allows in ``commit_seconds``.
    """

    workers: int = 8
    calls_per_second: float = 10.0
    max_attempts: int = 4
    backoff_seconds: float = 1.0
    commit_seconds: float = 300.0

    def __post_init__(self):
        limits = (
            self.workers,
            self.calls_per_second,
            self.max_attempts,
            self.commit_seconds,
        )
        if min(limits) <= 0 or self.backoff_seconds < 0 or self.workers > _MAX_WORKERS:
            raise ValueError(
                f"limits must be positive, with at most {_MAX_WORKERS} workers: {self}"
            )

    @classmethod
    def for_replay(cls, workers: int) -> "FetchPolicy":
        """Return a policy for replaying recorded responses, which need no throttling or backoff."""
        return cls(
            min(workers, _MAX_WORKERS),
            calls_per_second=100_000,
            backoff_seconds=0,
            commit_seconds=10,
        )


def with_recorded_responses(
    requests: DataFrame, responses: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Add a ``recorded`` column with up to ``policy.max_attempts`` responses to each request of one nightly run."""
    attempt = row_number().over(
        Window.partitionBy("city").orderBy("fetched_at", "response_id")
    )
    recorded_responses = (
        match_responses(requests, responses)
        .withColumn("attempt", attempt)
        .where(col("attempt") <= policy.max_attempts)
        .groupBy("city")
        .agg(
            sort_array(collect_list(struct("attempt", "http_status", "body"))).alias(
                "recorded"
            )
        )
    )
    return requests.join(recorded_responses, "city", "left")


def replay_recording(request: Mapping, attempt: int) -> ArchiveResponse:
    """Replay a response attached by ``with_recorded_responses``. Unrecorded attempts are treated as timeouts."""
    recorded_responses = request["recorded"]
    if recorded_responses is None or attempt > len(recorded_responses):
        return None, None
    return (
        recorded_responses[attempt - 1]["http_status"],
        recorded_responses[attempt - 1]["body"],
    )


def _classify_attempt(status: int | None, is_last_attempt: bool) -> str:
    if status is None or status in (408, 429) or 500 <= status <= 599:
        return "gave_up" if is_last_attempt else "retried"
    return "ok" if status == 200 else "refused"


def send_requests(
    requests: Iterator[Mapping], transport: Transport, policy: FetchPolicy
) -> Iterator[tuple]:
    """Send one worker's requests within its share of the rate limit, retrying with exponential backoff."""
    min_interval = policy.workers / policy.calls_per_second
    next_allowed_at = time.monotonic()
    for request in requests:
        for attempt in range(1, policy.max_attempts + 1):
            backoff = (
                policy.backoff_seconds * 2 ** (attempt - 2) if attempt > 1 else 0.0
            )
            time.sleep(max(backoff, next_allowed_at - time.monotonic()))
            next_allowed_at = time.monotonic() + min_interval
            status, body = transport(request, attempt)
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            outcome = _classify_attempt(status, attempt == policy.max_attempts)
            yield *(
                request[name] for name in REQUEST_KEY
            ), fetched_at, status, body, attempt, outcome
            if outcome != "retried":
                break


def archive_source(
    requests: DataFrame, transport: Transport, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Send all requests and return one row per attempt, including failed attempts.

    Every action on the result resends the requests, so write it to storage once and read it back.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        calls = send_requests(
            (row for batch in batches for row in batch.to_dict("records")),
            transport,
            policy,
        )
        while call_batch := list(islice(calls, _CALLS_PER_BATCH)):
            yield pd.DataFrame(call_batch, columns=_CALL_COLUMNS).astype(
                {"http_status": "Int32"}
            )

    partitioned_requests = requests.repartition(policy.workers, "city", "start_date")
    calls = partitioned_requests.mapInPandas(fetch_partition, _CALLS)
    return calls.withColumns(
        {name: calls[name].cast("date") for name in ("start_date", "end_date")}
    )
