"""Sessionize failed archive API calls into outages per city. A late call can merge two or change a recovery time.

Episodes are partitioned by recovery date, so a batch skips those finalized before its first call.
An open episode is carried forward as is; its calls are reread only if a late call falls within it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, when

from skyledger.functions.dates import format_iso_date
from skyledger.operators.feed import OUTAGE_GAP, outage_episodes
from skyledger.operators.joins import lookup_join
from skyledger.schemas import ARCHIVE_RESPONSES
from skyledger.session import cached
from skyledger.sources.tables import BY_FETCH_DATE, PartitionedTable, Partitioning
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob
from skyledger.streaming.state import upsert_latest

_CALLS_SCHEMA = (
    "response_id BIGINT, city STRING, fetched_at TIMESTAMP_NTZ, failed BOOLEAN"
)
_EPISODES_SCHEMA = (
    "city STRING, first_failure_at TIMESTAMP_NTZ, last_failure_at TIMESTAMP_NTZ, "
    "n_failures BIGINT, recovered_at TIMESTAMP_NTZ"
)
# The partition value "open" sorts after every date.
_BY_RECOVERY_DATE = Partitioning(
    "recovered_on", lambda: expr("coalesce(string(date(recovered_at)), 'open')")
)


def _get_episodes_table(warehouse: Warehouse) -> PartitionedTable:
    return warehouse.partitioned("outage_episodes", _EPISODES_SCHEMA, _BY_RECOVERY_DATE)


def read_episodes(warehouse: Warehouse) -> DataFrame:
    """Read all detected outages. Ongoing outages have a null ``recovered_at``."""
    return _get_episodes_table(warehouse).read()


def _list_partitions_since(
    table: PartitionedTable, start_times: DataFrame
) -> list[str]:
    """List the table's partitions on or after the date of the earliest ``since`` minus ``OUTAGE_GAP``."""
    start_date = start_times.agg(
        format_iso_date((F.min("since") - OUTAGE_GAP).cast("date"))
    ).first()[0]
    return [partition for partition in table.partitions() if partition >= start_date]


def _get_lookback_starts(first_calls: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return each city's lookback start as ``since``: its first new call, or the start of the episode containing it."""
    episode_start = when(
        col("last_failure_at") >= col("since"), col("first_failure_at")
    )
    joined = first_calls.join(episodes, "city", "left")
    return joined.groupBy("city").agg(
        F.min(least("since", episode_start)).alias("since")
    )


def _process_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    calls = batch.selectExpr(
        "response_id",
        "city",
        "fetched_at",
        "http_status IS DISTINCT FROM 200 AS failed",
    )
    call_log = warehouse.partitioned("archive_calls", _CALLS_SCHEMA, BY_FETCH_DATE)
    episodes = _get_episodes_table(warehouse)
    scope = upsert_latest(call_log, calls, ["response_id"], ["fetched_at"])
    if not scope.partitions:
        return
    first_calls = calls.groupBy("city").agg(F.min("fetched_at").alias("since"))
    episode_partitions = _list_partitions_since(episodes, first_calls)
    with cached(
        _get_lookback_starts(first_calls, episodes.read(episode_partitions))
    ) as lookback_starts:
        recent_calls = call_log.read(
            _list_partitions_since(call_log, lookback_starts)
        ).where(scope.cities)
        recent_calls = lookup_join(recent_calls, lookback_starts, ["city"]).where(
            "fetched_at >= since"
        )

        def update_episodes(existing: DataFrame) -> DataFrame:
            prior_df = existing.join(lookback_starts, "city", "left").where(
                "(last_failure_at >= since) IS NOT TRUE"
            )
            prior_df = prior_df.withColumn(
                "recovered_at", expr("IF(recovered_at >= since, NULL, recovered_at)")
            )
            return outage_episodes(recent_calls, prior_df.drop("since"))

        episodes.revise({*episode_partitions, "open"}, scope.cities, update_episodes)


JOB = StreamJob("fetch_outages", ARCHIVE_RESPONSES, "fetched_at", _process_batch)
