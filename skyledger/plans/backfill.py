"""Backfill missing daily rows and null measures from archive responses without overwriting existing values."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    struct,
    when,
)

from skyledger.functions.measures import is_finite
from skyledger.operators import payloads
from skyledger.operators.observations import days_by_city
from skyledger.operators.sizing import apply_per_city
from skyledger.schemas import DAY_KEY, MEASURES, OBSERVATIONS
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import BY_MONTH, PartitionedTable
from skyledger.sources.warehouse import Warehouse

INVALID_RESPONSES = "backfill_invalid_answers"
# Maps each measure to the lineage column holding the ID of the response that backfilled it.
SOURCE_ID_COLUMNS = {name: f"{name}_response_id" for name in MEASURES}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """Counts of rows added, values filled and invalid responses for one backfill run."""

    n_days_added: int
    n_values_filled: int
    n_invalid_answers: int


def backfilled_days(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of daily rows per city, with ``SOURCE_ID_COLUMNS`` tracking the lineage of backfilled values."""
    source_id_schema = ", ".join(
        f"{source_col} BIGINT" for source_col in SOURCE_ID_COLUMNS.values()
    )
    return warehouse.partitioned(
        "backfilled_days", f"{OBSERVATIONS}, {source_id_schema}", BY_MONTH
    )


def count_filled() -> Column:
    """Return an expression that counts the backfilled measures in a row."""
    return sum(
        col(source_col).isNotNull().cast("int")
        for source_col in SOURCE_ID_COLUMNS.values()
    )


def seed_backfill(warehouse: Warehouse, observations: DataFrame) -> None:
    """Initialize the backfill table from raw observations."""
    null_source_ids = dict.fromkeys(SOURCE_ID_COLUMNS.values(), lit(None).cast("long"))
    backfilled_days(warehouse).replace(
        days_by_city(observations).withColumns(null_source_ids)
    )


def _latest_fill_candidates(entries: DataFrame) -> DataFrame:
    """Return each measure's latest finite value and its response ID as ``<measure>_offer``, per city and date.

    Keys with no finite values are dropped.
    """

    def get_latest_candidate(name: str) -> Column:
        candidate = struct(*payloads.ENTRY_ORDER, col(name).alias("value"))
        return F.max(when(is_finite(name), candidate)).alias(f"{name}_offer")

    candidates = entries.groupBy(*DAY_KEY).agg(*map(get_latest_candidate, MEASURES))
    return candidates.dropna("all", subset=[f"{name}_offer" for name in MEASURES])


def _is_complete() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in MEASURES))


def _join_gaps_with_candidates(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return incomplete ``existing`` rows and keys found only in ``candidates``, with any candidate values."""
    # Complete rows shuffle only their key, which is enough to exclude their candidates.
    value_columns = [name for name in existing.columns if name not in DAY_KEY]
    masked_existing = existing.select(
        *DAY_KEY,
        _is_complete().alias("complete"),
        *(when(~_is_complete(), col(n)).alias(n) for n in value_columns),
    )
    # Flatten the structs, because aggregating them forces a sort-based aggregation.
    fields = {
        f"{name}_offer_{part}": f"{name}_offer.{part}"
        for name in MEASURES
        for part in ("value", "response_id")
    }
    flat_candidates = candidates.select(
        *DAY_KEY, *(col(field).alias(name) for name, field in fields.items())
    )
    agg_exprs = [
        F.max(name).alias(name) for name in ("complete", *value_columns, *fields)
    ]
    combined = masked_existing.unionByName(flat_candidates, allowMissingColumns=True)
    return apply_per_city(
        combined, lambda df: df.groupBy(*DAY_KEY).agg(*agg_exprs)
    ).where("complete IS NOT TRUE")


def run_backfill(
    warehouse: Warehouse, responses: DataFrame, as_of: date
) -> BackfillReport:
    """Backfill missing rows and values through ``as_of`` in a single commit. Reruns are idempotent."""
    table = backfilled_days(warehouse)
    parsed = materialize(
        payloads.clear_valid_bodies(
            payloads.parse_payload(responses.repartition("response_id"))
        )
    )
    n_invalid = warehouse.materialize_table(
        INVALID_RESPONSES, payloads.get_invalid_responses(parsed)
    )["n_rows"]

    def extract_candidates(valid_responses: DataFrame) -> DataFrame:
        return _latest_fill_candidates(
            payloads.flatten(valid_responses).where(col("obs_date") <= as_of)
        )

    candidates = materialize(
        apply_per_city(
            parsed.where("daily IS NOT NULL"),
            extract_candidates,
            weight=size("daily.time"),
        )
    )

    months = table.partitions_of(candidates)
    existing = table.read(months).withColumn("stored", lit(True))
    fill_values = {name: col(f"{name}_taken") for name in MEASURES}
    backfilled = (
        _join_gaps_with_candidates(existing, candidates)
        .withColumns(
            {
                f"{name}_taken": expr(f"IF({name} IS NULL, {name}_offer_value, NULL)")
                for name in MEASURES
            }
        )
        .withColumns(
            {name: coalesce(name, value) for name, value in fill_values.items()}
        )
        .withColumns(
            {
                source_col: coalesce(
                    source_col,
                    when(
                        fill_values[name].isNotNull(), col(f"{name}_offer_response_id")
                    ),
                )
                for name, source_col in SOURCE_ID_COLUMNS.items()
            }
        )
    )
    count_exprs = count_if(col("stored").isNull()).alias("added"), sum(
        map(count, fill_values.values())
    ).alias("filled")
    metrics = table.replace(
        backfilled, *count_exprs, partitions=months, kept=existing.where(_is_complete())
    )
    report = BackfillReport(metrics["added"], metrics["filled"], n_invalid)
    log.info("backfill through %s: %s", as_of, report)
    return report
