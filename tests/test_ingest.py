"""Tests for archive response parsing and the ingest job. The malformed response bodies are synthetic."""

from datetime import datetime

import pytest

from skyledger.operators.payloads import flatten, parse_payload
from skyledger.plans import ingest
from skyledger.plans.raw import RAW, refresh_raw_table
from skyledger.plans.transform import ROLLING_VIEW, SUMMARY_VIEW
from skyledger.schemas import ARCHIVE_RESPONSES, LOCATIONS, OBSERVATIONS
from tests.odd_tables import body
from tests.support import day, get_physical_plan, collect_sorted_rows

TWO_DAY_BODY = body(["2024-01-01", "2024-01-02"], [20.5, 21], [14.0, None], [0.0, 1.2])
EXPECTED_DEFECT_BY_BODY = {
    TWO_DAY_BODY: None,
    f" \n{TWO_DAY_BODY}\r\n": None,
    TWO_DAY_BODY[:-1] + ', "unparsed": "x", "notes": {"daily": 1}, "notes": 2}': None,
    body([], [], [], []): None,
    None: "no_answer",
    "": "no_answer",
    "<html>": "bad_json",
    TWO_DAY_BODY[:-3]: "bad_json",
    TWO_DAY_BODY + ",0]": "bad_json",
    TWO_DAY_BODY + "]": "bad_json",
    TWO_DAY_BODY.replace("null", "NaN"): "bad_json",
    TWO_DAY_BODY.replace("1.2]", "1.2,]"): "bad_json",
    '{"error": true}': "no_daily",
    '{"daily": "{}"}': "no_daily",
    TWO_DAY_BODY.replace('"time"', '"Time"'): "missing_array",
    body(["2024-01-01"], "[1]", [1], [1]): "missing_array",
    body(["2024-01-01"], [1], [], ["x"]): "uneven_arrays",
    body(["2023-02-29"], [1], [1], ["x"]): "bad_date",
    body(["0000-01-01"], [1], [1], [1]): "bad_date",
    body(["2024-01-01\n"], [1], [1], [1]): "bad_date",
    body(["2024-01-01"], [1], [1], ["1"]): "bad_value",
}


@pytest.fixture
def night(table):
    """Return four locations and their responses: a malformed retry, a timestamp tie, an empty and a missing one."""

    def make_response(response_id, city, minute, payload, start_date=day(1)):
        return (
            response_id,
            city,
            start_date,
            day(91),
            datetime(2024, 3, 31, 2, minute),
            200,
            payload,
        )

    responses = [
        make_response(1, "A", 30, TWO_DAY_BODY),
        make_response(2, "A", 31, "<html>"),
        make_response(
            3, "A", 32, body(["2020-01-01"], [0], [0], [0]), start_date=day(0)
        ),
        make_response(4, "B", 30, TWO_DAY_BODY),
        make_response(5, "B", 30, body(["2024-01-05"], [5], [4], [3])),
        make_response(6, "C", 30, body([], [], [], [])),
        make_response(7, "Unlisted", 30, TWO_DAY_BODY),
    ]
    return table([(city, 1.0, 2.0) for city in "ABCD"], LOCATIONS), table(
        responses, ARCHIVE_RESPONSES
    )


def test_parse_payload_classifies_defects(table):
    parsed_rows = parse_payload(
        table([(payload,) for payload in EXPECTED_DEFECT_BY_BODY], "body STRING")
    ).collect()
    assert {row.body: row.defect for row in parsed_rows} == EXPECTED_DEFECT_BY_BODY
    assert all((row.daily is None) == (row.defect is not None) for row in parsed_rows)


def test_flatten_keeps_arrays_aligned_with_null_elements(table):
    flattened_df = flatten(
        parse_payload(table([(TWO_DAY_BODY,)], "body STRING"), strict=True)
    )
    assert collect_sorted_rows(flattened_df) == [
        (0, day(1), 20.5, 14.0, 0.0),
        (1, day(2), 21.0, None, 1.2),
    ]


def test_strict_parsing_raises_on_invalid_payload(table):
    with pytest.raises(Exception, match="invalid archive answer: no_daily"):
        flatten(parse_payload(table([("{}",)], "body STRING"), strict=True)).collect()


def test_filters_do_not_cause_redundant_json_parsing(night):
    flattened_df = flatten(parse_payload(night[1]).where("daily IS NOT NULL"))
    assert get_physical_plan(flattened_df).count("from_json") <= 2


def test_ingest_overwrites_raw_table_and_reports_missing_data(warehouse, table, night):
    refresh_raw_table(warehouse, table([("Old", day(1), 1.0, 1.0, 1.0)], OBSERVATIONS))
    assert ingest.run_ingest(warehouse, *night, day(91)) == ingest.IngestReport(3, 1, 2)
    assert collect_sorted_rows(warehouse.read(RAW), "city", "temp_max") == [
        ("A", 20.5),
        ("A", 21.0),
        ("B", 5.0),
    ]
    assert collect_sorted_rows(
        warehouse.read(ingest.INVALID_RESPONSES), "body", "defect"
    ) == [("<html>", "bad_json")]
    assert collect_sorted_rows(warehouse.read(ingest.CITIES_WITHOUT_DATA), "city") == [
        ("C",),
        ("D",),
    ]
    assert collect_sorted_rows(
        warehouse.table_scan(SUMMARY_VIEW), "city", "total_records"
    ) == [("A", 2), ("B", 1)]
    assert warehouse.table_scan(ROLLING_VIEW).count() == 3


def test_strict_ingest_fails_before_modifying_raw_table(warehouse, table, night):
    existing_rows = [("Old", day(1), 1.0, 1.0, 1.0)]
    refresh_raw_table(warehouse, table(existing_rows, OBSERVATIONS))
    with pytest.raises(ingest.IncompleteBatchError):
        ingest.run_ingest(warehouse, *night, day(91), strict=True)
    assert collect_sorted_rows(warehouse.read(RAW)) == existing_rows


def test_validation_and_flattening_report_rejected_responses(warehouse, night):
    _, counts = ingest.validate_and_quarantine_responses(warehouse, night[1])
    assert counts == {"ok": 6, "bad_json": 1}
    assert collect_sorted_rows(
        warehouse.read(ingest.REJECTED_RESPONSES), "body", "verdict"
    ) == [("<html>", "bad_json")]
    assert ingest.store_response_days(warehouse, night[1]) == 1
