"""Raw tables, populated by the load jobs and read by all downstream jobs."""

import logging

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.sources.warehouse import Warehouse

RAW = "observations"
# An optional second raw table that also has daily minimums. The summary view uses it if it exists.
RAW_MINMAX = "minmax_observations"

log = logging.getLogger(__name__)


def create_raw_table(warehouse: Warehouse) -> None:
    """Create the raw table with the observations schema. An existing table keeps its rows."""
    warehouse.create_table(RAW, schemas.OBSERVATIONS)


def refresh_raw_table(warehouse: Warehouse, batch: DataFrame) -> int:
    """Atomically overwrite the raw table with ``batch``. Returns the number of rows loaded."""
    if not warehouse.exists(RAW):
        create_raw_table(warehouse)
    n_rows = warehouse.full_refresh(RAW, batch)
    log.info("loaded %d rows into %s", n_rows, RAW)
    return n_rows
