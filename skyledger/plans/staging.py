"""Standalone fetch and load jobs that exchange a batch through staging CSV files."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row

from skyledger.functions.dates import LOOKBACK_DAYS
from skyledger.operators.observations import preview
from skyledger.plans.ingest import prepare_batch
from skyledger.plans.raw import refresh_raw_table
from skyledger.session import run_in_parallel
from skyledger.sources import staging_csv
from skyledger.sources.warehouse import Warehouse

REJECTED_LINES = "rejected_lines"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """The output path of an export and a preview of its first rows."""

    files: str
    preview: list[Row]


@dataclass(frozen=True)
class LoadReport:
    """Counts of the CSV lines loaded and quarantined."""

    n_loaded: int
    n_rejected: int


def export_csv(
    warehouse: Warehouse,
    locations: DataFrame,
    responses: DataFrame,
    as_of: date,
    staging_dir: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> ExportReport:
    """Write a nightly batch as CSV to ``staging_dir``, overwriting any previous export."""
    batch_df = prepare_batch(warehouse, locations, responses, as_of, lookback_days).rows
    path, preview_rows = run_in_parallel(
        warehouse.spark,
        lambda: staging_csv.write_csv(batch_df, staging_dir),
        preview(batch_df).collect,
    )
    log.info(
        "exported to %s, starting with:\n%s", path, "\n".join(map(str, preview_rows))
    )
    return ExportReport(path, preview_rows)


def load_csv(warehouse: Warehouse, staging_dir: str) -> LoadReport:
    """Overwrite the raw table with the valid CSV records in ``staging_dir``, and quarantine invalid lines."""
    lines = staging_csv.read_lines(warehouse.spark, staging_dir)
    # Commit the quarantine table first, so a load is never published without its rejected lines being recorded.
    n_rejected = warehouse.materialize_table(
        REJECTED_LINES, staging_csv.get_rejected_lines(lines)
    )["n_rows"]
    log.info("quarantined %d lines in %s", n_rejected, REJECTED_LINES)
    return LoadReport(
        refresh_raw_table(warehouse, staging_csv.parse_valid_records(lines)), n_rejected
    )
