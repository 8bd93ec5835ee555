"""Alert when an actual falls outside its forecast interval, and retract the alert if a revision falls within it."""

from pyspark.sql import DataFrame

from skyledger.operators.loads import FETCH_ORDER, READINGS_SCHEMA, readings
from skyledger.operators.observations import in_dates_of
from skyledger.operators.verification import interval_breaches, latest_intervals
from skyledger.schemas import DAY_KEY, OBSERVATION_LOADS
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import PartitionedTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob
from skyledger.streaming.state import upsert_latest

_ALERTS_SCHEMA = (
    "city STRING, obs_date DATE, target_name STRING, actual DOUBLE, "
    "issued_on DATE, lower_bound DOUBLE, upper_bound DOUBLE, side STRING"
)


def forecast_alerts(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of actuals currently outside their forecast interval."""
    return warehouse.partitioned(
        "forecast_alerts", _ALERTS_SCHEMA, warehouse.by_city_and_month
    )


def build_alert_job(forecasts: DataFrame) -> StreamJob:
    """Build the streaming job that checks actuals against the intervals in ``forecasts``.

    ``forecasts`` is static, so actuals outside its date range can never trigger an alert and are not stored.
    """
    intervals = materialize(latest_intervals(forecasts))
    is_forecast_day = in_dates_of(intervals)

    def update_alerts(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        state_table = warehouse.partitioned(
            "forecast_alert_days", READINGS_SCHEMA, warehouse.by_city_and_month
        )
        scope = upsert_latest(
            state_table, readings(batch.where(is_forecast_day)), DAY_KEY, FETCH_ORDER
        )
        breaches = interval_breaches(
            state_table.read(scope.partitions).where(scope.days),
            intervals.where(scope.days),
        )
        forecast_alerts(warehouse).revise(
            scope.partitions, scope.days, lambda _: breaches
        )

    return StreamJob("forecast_breaches", OBSERVATION_LOADS, "loaded_at", update_alerts)
