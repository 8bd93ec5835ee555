"""Tests for fetching from the archive API. URLs and responses are fake; no test opens a network connection."""

import io
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from skyledger.operators.requests import plan_requests
from skyledger.plans import fetch
from skyledger.plans.fetch import recorded_responses, run_fetch
from skyledger.plans.ingest import run_ingest
from skyledger.plans.raw import RAW
from skyledger.schemas import LOCATIONS
from skyledger.sources import archive
from skyledger.sources.archive import FetchPolicy, HttpTransport, send_requests
from tests.odd_tables import body
from tests.support import day, collect_sorted_rows

REQUEST = {
    "city": "A",
    "latitude": 1.5,
    "longitude": -2.0,
    "start_date": "2024-01-01",
    "end_date": "2024-03-31",
    "daily": "a,b",
    "timezone": "auto",
}


class FakeClock:
    """Fake ``time`` module whose ``sleep`` advances the clock without blocking."""

    now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def test_http_transport_sends_query_params_with_timeout(monkeypatch):
    captured = {}

    def fake_urlopen(url, timeout):
        captured.update(parse_qs(urlsplit(url).query), timeout=timeout)
        return addinfourl(io.BytesIO("°C".encode()), {}, url, 200)

    monkeypatch.setattr(archive, "urlopen", fake_urlopen)
    assert HttpTransport("https://archive.invalid/v1", 5)(REQUEST, 1) == (200, "°C")
    assert captured == {
        name: [str(value)] for name, value in REQUEST.items() if name != "city"
    } | {"timeout": 5}


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (HTTPError("", 429, "slow down", {}, io.BytesIO(b"later")), (429, "later")),
        (URLError("unreachable"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_errors_are_returned_as_responses(monkeypatch, error, answer):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(archive, "urlopen", failing_urlopen)
    assert HttpTransport("https://archive.invalid/v1")(REQUEST, 1) == answer


def test_requests_respect_rate_limit_and_retry_with_backoff(monkeypatch):
    clock, call_times = FakeClock(), []
    statuses = iter([200, 400, 503, None, 429, 200])
    monkeypatch.setattr(archive, "time", clock)

    def transport(request, attempt):
        call_times.append(clock.now)
        return next(statuses), None

    policy = FetchPolicy(
        workers=2, calls_per_second=4, max_attempts=3, backoff_seconds=10
    )
    assert len(list(send_requests([REQUEST] * 4, transport, policy))) == 6
    assert call_times == [0, 0.5, 1, 11, 31, 31.5]


def test_second_fetch_retries_only_failed_requests(warehouse, table):
    valid_body = body(["2024-01-01"], [3], [2], [1])
    locations_df = table(
        [
            ("Quick", 1.0, 1.0),
            ("Slow", 2.0, 2.0),
            ("Down", 3.0, 3.0),
            ("Lost", None, 4.0),
        ],
        LOCATIONS,
    )
    requests_df = plan_requests(locations_df, day(91)).where("sendable")
    policy = FetchPolicy(
        workers=2, calls_per_second=1000, max_attempts=2, backoff_seconds=0
    )

    def flaky_transport(request, attempt):
        return (200, valid_body) if attempt >= request["latitude"] else (None, None)

    assert run_fetch(warehouse, requests_df, flaky_transport, policy) == 5
    assert collect_sorted_rows(warehouse.read(fetch.UNANSWERED), "city") == [("Down",)]
    assert (
        run_fetch(
            warehouse,
            requests_df,
            lambda request, attempt: (200, valid_body),
            policy,
            retry_failed=True,
        )
        == 1
    )
    assert (
        run_fetch(warehouse, requests_df, flaky_transport, policy, retry_failed=True)
        == 0
    )

    responses_df = recorded_responses(warehouse).read()
    assert (
        responses_df.select("response_id").distinct().count()
        == responses_df.count()
        == 6
    )
    run_ingest(warehouse, locations_df, responses_df, day(91))
    assert collect_sorted_rows(warehouse.read(RAW)) == [
        (city, day(1), 3.0, 2.0, 1.0) for city in ("Down", "Quick", "Slow")
    ]


def test_interrupted_fetch_keeps_committed_batches_and_resumes_remaining_requests(
    warehouse, table, monkeypatch
):
    requests_df = plan_requests(
        table([(f"city {number}", 1.0, 1.0) for number in range(30)], LOCATIONS),
        day(91),
    )
    policy = FetchPolicy(
        workers=2, calls_per_second=1000, backoff_seconds=0, commit_seconds=0.01
    )
    batch_sources = iter(
        [archive.archive_source, archive.archive_source, lambda *_: 1 / 0]
    )

    def not_found_transport(request, attempt):
        return 404, "no such place"

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(fetch, "archive_source", lambda *args: next(batch_sources)(*args))
        run_fetch(warehouse, requests_df, not_found_transport, policy)
    n_committed = recorded_responses(warehouse).read().count()
    assert (
        0
        < n_committed
        == 30 - run_fetch(warehouse, requests_df, not_found_transport, policy)
        < 30
    )
    assert collect_sorted_rows(
        recorded_responses(warehouse).read(), "city"
    ) == collect_sorted_rows(requests_df, "city")
