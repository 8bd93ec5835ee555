"""Tests for lossless staging CSV round trips and per-line validation. Malformed lines are synthetic."""

from itertools import product
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from skyledger.plans.raw import RAW
from skyledger.plans.staging import REJECTED_LINES, LoadReport, load_csv
from skyledger.schemas import OBSERVATIONS
from skyledger.sources.staging_csv import HEADER, write_csv, read_csv, write_lines
from tests.support import day, inject_task_failure, collect_sorted_rows

COLUMNS = ("city", "obs_date", "temp_max", "temp_mean", "precipitation")


def make_labelled_rows(alphabet):
    """Build one row for every label of up to three characters from ``alphabet``."""
    labels = sorted({"".join(chars) for chars in product(["", *alphabet], repeat=3)})
    return [
        (label, day(n), 0.1 * n, None, 10.0 ** (n % 40 - 20))
        for n, label in enumerate(labels)
    ]


def test_round_trip_preserves_labels_and_numbers(spark, table, tmp_path):
    rows = make_labelled_rows("a,\" \t\n\r\\#é😀'") + [(None, None, None, None, None)]
    write_csv(table(rows, OBSERVATIONS), str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path)), *COLUMNS) == rows


def test_load_csv_accepts_exported_rows(warehouse, table, tmp_path):
    rows = make_labelled_rows('a," \\é')[1:]
    write_csv(table(rows, OBSERVATIONS), str(tmp_path / "export"))
    assert load_csv(warehouse, str(tmp_path / "export")) == LoadReport(len(rows), 0)
    assert collect_sorted_rows(warehouse.read(RAW)) == rows


def test_write_csv_overwrites_previous_export_atomically(spark, table, tmp_path):
    rows = [("A", day(n), 20.5, None, 0.0) for n in (1, 2, 3)]
    write_csv(table(rows, OBSERVATIONS), str(tmp_path))
    export_uri = write_csv(table(rows[:1], OBSERVATIONS), str(tmp_path))
    with pytest.raises(Exception, match="planted"):
        write_csv(inject_task_failure(table(rows, OBSERVATIONS)), str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path)), *COLUMNS) == rows[:1]
    contents = [
        file.read_text() for file in Path(urlsplit(export_uri).path).glob("*.csv")
    ]
    assert contents == [f"{HEADER}\n2024-01-01,20.5,,0.0,A\n"]


@pytest.mark.parametrize(
    "text",
    [f"{HEADER}\n2024-01-01,warm,1,1,A\n", "city,date,a,b,c\n2024-01-01,1,1,1,A\n"],
)
def test_read_csv_raises_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "batch.csv").write_text(text)
    with pytest.raises(Exception, match="batch.csv"):
        read_csv(spark, str(tmp_path)).collect()


def test_every_line_is_skipped_loaded_or_quarantined(warehouse, tmp_path):
    valid_lines = [
        '2024-01-01,1.5,NaN,,"B, ""Old"""',
        '"2024-01-02","1",-2.,.5, A ',
        ",,,,",
    ]
    invalid_lines = {
        '2024-01-01,1,1,1,"A': "bad_quoting",
        '2024-01-01,1,1,1,A"B"': "bad_quoting",
        "2024-01-01,1,1,0,4,A": "wrong_field_count",
        " ": "wrong_field_count",
        "2024-02-30,1,1,1,A": "bad_date",
        "01/02/2024,1,1,1,A": "bad_date",
        '2024-01-01,1,"1,5",1,A': "bad_number",
        "2024-01-01,1,1,trace,A": "bad_number",
        "2024-01-01,1e999,1,1,A": "bad_number",
        f'2024-01-01,1,1,"-{"9" * 400}",A': "bad_number",
    }
    staging_dir = tmp_path / "staged"
    staging_dir.mkdir()
    (staging_dir / "one.csv").write_bytes(
        "\r\n".join([HEADER, *valid_lines, "", HEADER, valid_lines[0]]).encode(
            "utf-8-sig"
        )
    )
    (staging_dir / "two.csv").write_text("\n".join([HEADER, *invalid_lines]))

    for _ in range(2):
        assert load_csv(warehouse, str(staging_dir)) == LoadReport(
            4, len(invalid_lines)
        )
    assert collect_sorted_rows(warehouse.read(RAW)) == [
        (" A ", day(2), 1.0, -2.0, 0.5),
        *[('B, "Old"', day(1), 1.5, None, None)] * 2,
        (None, None, None, None, None),
    ]
    rejected = warehouse.read(REJECTED_LINES).collect()
    assert {row.line_text: row.reason for row in rejected} == invalid_lines
    assert all(row.file_name == "two.csv" for row in rejected)


def test_rejected_lines_preserve_source_file_name(warehouse, table, tmp_path):
    lines = [("a+b 100%.csv", "first"), ("in/my file:1.csv", "second")]
    write_lines(
        table(lines, "file_name STRING, line_text STRING"), str(tmp_path / "staged")
    )
    load_csv(warehouse, str(tmp_path / "staged"))
    assert (
        collect_sorted_rows(warehouse.read(REJECTED_LINES), "file_name", "line_text")
        == lines
    )
