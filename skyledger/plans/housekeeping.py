"""Raw table maintenance: retention, deduplication, quarantine and long-term archiving.

Only retention modifies the raw table; the other jobs write to separate tables. All are safe to rerun.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    split,
    when,
)

from skyledger.functions.dates import LOOKBACK_DAYS
from skyledger.functions.measures import finite_or_null_columns
from skyledger.operators.observations import (
    deduplicate,
    in_lookback,
    trailing_window,
    filter_null_keys,
)
from skyledger.operators.quality import (
    PLAUSIBILITY_RULES,
    filter_implausible_rows,
    filter_plausible_rows,
)
from skyledger.plans.raw import RAW
from skyledger.schemas import MEASURES, OBSERVATIONS
from skyledger.session import run_in_parallel
from skyledger.sources.tables import BY_MONTH, PartitionedTable, Partitioning
from skyledger.sources.warehouse import Warehouse

DEDUPLICATED = "deduplicated_observations"
UNKEYED = "unkeyed_observations"
CLEAN = "clean_observations"
QUARANTINED = "quarantined_observations"
MANIFEST = "monthly_archive_manifest"

log = logging.getLogger(__name__)


def expired_rows(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of rows removed by retention, partitioned by their source ``raw_version``."""
    by_raw_version = Partitioning(
        "taken_from", lambda: col("raw_version").cast("string")
    )
    return warehouse.partitioned(
        "expired_observations", f"{OBSERVATIONS}, raw_version INT", by_raw_version
    )


def apply_retention(
    warehouse: Warehouse, as_of: date, days: int = LOOKBACK_DAYS
) -> int:
    """Move raw rows outside the lookback window to the expired table, and return the number moved.

    Expired rows are written first, partitioned by raw table version. A failure between the two writes therefore
    loses no data, and a rerun overwrites the same partition instead of appending duplicates.
    """
    version = warehouse.version(RAW)
    raw = warehouse.read(RAW).withColumns(finite_or_null_columns(MEASURES))
    expired = raw.where(~in_lookback(as_of, days)).withColumn(
        "raw_version", lit(version)
    )
    n_moved = expired_rows(warehouse).replace(expired, partitions=[str(version)])[
        "n_rows"
    ]
    n_retained = warehouse.full_refresh(RAW, trailing_window(raw, as_of, days))
    log.info("retained %d rows and moved %d", n_retained, n_moved)
    return n_moved


def deduplicate_observations(
    warehouse: Warehouse, observations: DataFrame
) -> dict[str, int]:
    """Write one row per city and date, with null-key rows in a separate table. Return each table's row count."""
    return warehouse.materialize_tables(
        {
            DEDUPLICATED: deduplicate(observations),
            UNKEYED: filter_null_keys(observations),
        }
    )


def quarantine_rows(warehouse: Warehouse, observations: DataFrame) -> dict[str, int]:
    """Split rows into clean and quarantine tables, and return the violation count per rule."""
    violation_count_exprs = [
        count_if(array_contains(split("reasons", ","), rule)).alias(rule)
        for rule in PLAUSIBILITY_RULES
    ]
    metrics, _ = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.materialize_table(
            QUARANTINED, filter_implausible_rows(observations), *violation_count_exprs
        ),
        lambda: warehouse.materialize_table(CLEAN, filter_plausible_rows(observations)),
    )
    counts = {rule: metrics[rule] for rule in PLAUSIBILITY_RULES}
    log.info("quarantined %d rows: %s", metrics["n_rows"], counts)
    return counts


def monthly_archive(warehouse: Warehouse) -> PartitionedTable:
    """Return the long-term archive table, with one partition per month and one for null dates."""
    return warehouse.partitioned("monthly_archive", OBSERVATIONS, BY_MONTH)


def _build_manifest(archived: DataFrame) -> DataFrame:
    return archived.groupBy(BY_MONTH.label().alias("obs_month")).agg(
        count("*").alias("n_rows"),
        count_distinct("city").alias("n_cities"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )


def _find_months_with_row_loss(
    archived: DataFrame, observations: DataFrame
) -> list[str]:
    """Return the months in which any date has fewer rows in ``observations`` than in ``archived``."""
    row_deltas = archived.selectExpr("obs_date", "-1 AS gain").unionByName(
        observations.selectExpr("obs_date", "1 AS gain")
    )
    return BY_MONTH.labels_of(
        row_deltas.groupBy("obs_date")
        .agg(F.sum("gain").alias("gain"))
        .where("gain < 0")
    )


def archive_months(
    warehouse: Warehouse, observations: DataFrame, months: list[str] | None = None
) -> DataFrame:
    """Overwrite the archive partitions for ``months``, defaulting to every month in ``observations``.

    Other partitions are left untouched. The written files are read back to update the stored manifest,
    which is reconciled against the number of rows written and then returned.

    Only months listed explicitly in ``months`` may lose rows. Any other month that would (for example, after
    retention has trimmed it) is skipped and reported in a ``ValueError`` once the remaining months are written.
    """
    archive = monthly_archive(warehouse)
    if months is None:
        months = archive.partitions_of(observations)
        existing_months = set(months).intersection(archive.partitions())
        if existing_months and (
            skipped_months := _find_months_with_row_loss(
                archive.read(existing_months), observations
            )
        ):
            archive_months(
                warehouse,
                observations,
                [month for month in months if month not in skipped_months],
            )
            raise ValueError(
                f"the archive would lose rows of {', '.join(skipped_months)}; name a month to replace it anyway"
            )
    else:
        observations = observations.where(BY_MONTH.holds(months))
    n_written = archive.replace(observations, partitions=months)["n_rows"]

    manifest = _build_manifest(archive.read(months))
    is_rewritten = col("obs_month").isin(months)
    if warehouse.exists(MANIFEST):
        manifest = warehouse.read(MANIFEST).where(~is_rewritten).unionByName(manifest)
    metrics = warehouse.materialize_table(
        MANIFEST, manifest, F.sum(when(is_rewritten, col("n_rows"))).alias("n_read")
    )
    if (metrics["n_read"] or 0) != n_written:
        raise RuntimeError(
            f"archived {n_written} rows but read back {metrics['n_read']}"
        )
    return warehouse.read(MANIFEST)
