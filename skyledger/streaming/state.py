"""The state update shared by most streaming jobs: upsert the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.operators.loads import latest_per_key
from skyledger.sources.footprint import BatchScope
from skyledger.sources.tables import PartitionedTable


def upsert_latest(
    table: PartitionedTable,
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> BatchScope:
    """Upsert ``rows`` into ``table``, keeping the latest row per key by ``order_by``. Returns the batch scope.

    Taking the maximum makes the result independent of arrival order, batch boundaries and duplicates.
    """
    scope = table.footprint_of(rows)
    table.revise(
        scope.partitions,
        scope.days,
        lambda existing: latest_per_key(existing.unionByName(rows), key, order_by),
    )
    return scope
