"""Publish a validated, deduplicated table from the raw table and reconcile the row counts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from skyledger.functions.measures import finite_or_null_columns
from skyledger.operators.joins import lookup_join
from skyledger.operators.quality import (
    PLAUSIBILITY_RULES,
    violated_rule_names,
    find_invalid_keys,
    resolve_labels,
)
from skyledger.plans.raw import RAW
from skyledger.schemas import DAY_KEY, MEASURES
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

CURATED = "curated_observations"
REJECTED = "curation_rejected_rows"
LABEL_CHANGES = "curation_label_changes"

_RULES = PLAUSIBILITY_RULES | {"no_city": "matched_city IS NULL"}

log = logging.getLogger(__name__)


class CurationError(RuntimeError):
    """Raised when the new curated table fails validation. The previous version stays published."""


@dataclass(frozen=True)
class CurationReport:
    """Counts of curated rows, rejected rows and changed city labels for one curation run."""

    n_days: int
    n_rejected_rows: int
    n_changed_labels: int


def _fold(accepted: DataFrame) -> DataFrame:
    deduplicated = accepted.groupBy("matched_city", "obs_date").agg(
        *(F.max(name).alias(name) for name in MEASURES),
        count("*").alias("n_rows"),
        count_if(col("city") != col("matched_city")).alias("n_relabelled"),
    )
    return deduplicated.withColumnRenamed("matched_city", "city")


def publish_curated(warehouse: Warehouse, locations: DataFrame) -> CurationReport:
    """Map raw rows to canonical city names, reject invalid rows, and deduplicate the rest by city and date.

    The table is published only if its keys are unique and non-null, and accepted plus rejected rows match the raw count.
    """
    raw = warehouse.read(RAW)
    labels = materialize(
        resolve_labels(raw, locations).where("matched_city IS NOT NULL")
    )
    labelled = lookup_join(raw, labels.select("city", "matched_city"), ["city"], "left")
    validated = labelled.withColumns(finite_or_null_columns(MEASURES)).withColumn(
        "reasons", violated_rule_names(_RULES)
    )
    row_counts = warehouse.materialize_tables(
        {
            REJECTED: validated.where("reasons != ''"),
            LABEL_CHANGES: labels.where("city != matched_city"),
        }
    )

    def validate_output(written: DataFrame) -> None:
        n_accepted = written.agg(F.sum("n_rows")).first()[0] or 0
        n_raw = raw.count()
        if n_accepted + row_counts[REJECTED] != n_raw:
            raise CurationError(
                f"{n_accepted} accepted and {row_counts[REJECTED]} rejected rows do not make {n_raw}"
            )
        if not find_invalid_keys(written, DAY_KEY).isEmpty():
            raise CurationError("the curated table would have null or repeated keys")

    n_days = warehouse.materialize_table(
        CURATED, _fold(validated.where("reasons = ''")), check=validate_output
    )["n_rows"]
    report = CurationReport(n_days, row_counts[REJECTED], row_counts[LABEL_CHANGES])
    log.info("published %s: %s", CURATED, report)
    return report
