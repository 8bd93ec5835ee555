"""SCD Type 2 history: one row per version of a city-day, with its validity interval.

``valid_from`` is inclusive; ``valid_to`` is exclusive, and null while the version is open. All measures are
stored, but only a change in a tracked measure (``checked``) starts a new version.
"""

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from skyledger.functions.dates import (
    at_time,
    utc_timestamp_literal,
    next_occurrence_date,
    time_bucket_start,
)
from skyledger.functions.labels import snapshot_key
from skyledger.functions.measures import finite_or_null_columns, max_finite_aggs
from skyledger.operators.joins import skew_aware_join
from skyledger.operators.loads import FETCH_ORDER, latest_per_key
from skyledger.operators.observations import (
    union_batches,
    in_dates_of,
    filter_complete_keys,
)
from skyledger.operators.sizing import apply_per_city
from skyledger.schemas import DAY_KEY, MEASURES

TRACKED_MEASURES = ("temp_mean", "precipitation")
DAILY_RUN_TIME = time(3, 30)
HISTORY_COLUMNS = (*DAY_KEY, *MEASURES, "valid_from", "valid_to")

# The number of steps needed to link versions. Each step buffers all rows of its task.
_SPAN_MERGE_STEPS = 3


def _union_with_open_versions(
    days: DataFrame, open_versions_df: DataFrame, checked: Sequence[str]
) -> DataFrame:
    return days.selectExpr(*DAY_KEY, *MEASURES, "true AS incoming").unionByName(
        open_versions_df.selectExpr(*DAY_KEY, *checked, "false AS incoming"),
        allowMissingColumns=True,
    )


def _find_new_or_changed_days(
    days: DataFrame, open_versions_df: DataFrame, checked: Sequence[str]
) -> DataFrame:
    """Return the city-days that match no open version on the ``checked`` measures."""
    combined_df = _union_with_open_versions(days, open_versions_df, checked)

    def find_unmatched(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            *DAY_KEY, *(col(name).alias(f"checked_{name}") for name in checked)
        )
        measure_aggs = [F.max(name).alias(name) for name in MEASURES]
        return grouped.agg(bool_and("incoming").alias("is_new"), *measure_aggs).where(
            "is_new"
        )

    return apply_per_city(combined_df, find_unmatched).select(*DAY_KEY, *MEASURES)


def weather_snapshot(
    history: DataFrame,
    days: DataFrame,
    run_time: datetime,
    checked: Sequence[str] = TRACKED_MEASURES,
) -> DataFrame:
    """Merge a snapshot of ``days`` into the SCD Type 2 history and return the result.

    An open version is closed if a tracked measure has changed, and a new version is inserted for each day
    without an open one. Days missing from the snapshot stay open, as they routinely age out of the lookback.
    The merge is idempotent. Both inputs are read several times, so they should be materialized tables.
    """
    run_ts = utc_timestamp_literal(run_time)
    history = history.select(*HISTORY_COLUMNS).withColumns(
        finite_or_null_columns(MEASURES)
    )
    days = days.select(*DAY_KEY, *MEASURES, struct(*checked).alias("checked"))
    # Join only the dates covered by both sides, so years of older history pass through without a shuffle.
    can_close = expr("valid_to IS NULL AND city IS NOT NULL") & in_dates_of(days)
    open_versions_df = history.where(can_close).withColumn("checked", struct(*checked))
    may_have_open_version = in_dates_of(open_versions_df)

    # Use a left join because a full outer join cannot be salted to split a hot key with many open versions.
    incoming_df = days.where(may_have_open_version).selectExpr(
        *DAY_KEY, "checked AS incoming"
    )
    updated_versions_df = skew_aware_join(
        open_versions_df, incoming_df, DAY_KEY, "left"
    ).withColumn("valid_to", when(expr("incoming != checked"), run_ts))
    new_versions_df = (
        _find_new_or_changed_days(
            days.where(may_have_open_version), open_versions_df, checked
        )
        .unionByName(days.where(~may_have_open_version).drop("checked"))
        .withColumns(
            {"valid_from": run_ts, "valid_to": lit(None).cast("timestamp_ntz")}
        )
    )
    output_dfs = (history.where(~can_close), updated_versions_df, new_versions_df)
    return union_batches(*(df.select(*HISTORY_COLUMNS) for df in output_dfs))


def find_changed_keys(
    history: DataFrame, days: DataFrame, checked: Sequence[str] = TRACKED_MEASURES
) -> DataFrame:
    """Return the keys for which ``weather_snapshot`` would open or close a version, with their incoming measures."""
    open_versions_df = history.where("valid_to IS NULL").withColumns(
        finite_or_null_columns(checked)
    )
    combined_df = _union_with_open_versions(days, open_versions_df, checked)
    mismatch_sql = " OR ".join(
        f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in checked
    )
    has_changed = expr(f"bool_or(incoming) AND (bool_and(incoming) OR {mismatch_sql})")
    measure_aggs = [
        expr(f"max(IF(incoming, {name}, NULL)) AS {name}") for name in MEASURES
    ]
    compared_df = apply_per_city(
        combined_df,
        lambda df: df.groupBy(*DAY_KEY).agg(
            has_changed.alias("changes"), *measure_aggs
        ),
    )
    return compared_df.where("changes").drop("changes")


def with_snapshot_key(history: DataFrame) -> DataFrame:
    """Prepend ``snapshot_key``. It is derived on read because it would take more space than all stored columns."""
    return history.select(
        snapshot_key(col("city"), col("obs_date")).alias("snapshot_key"), "*"
    )


def _is_version_start(window: WindowSpec) -> Column:
    return ~struct(*TRACKED_MEASURES).eqNullSafe(
        lag(struct(*TRACKED_MEASURES)).over(window)
    )


def replay_daily_runs(
    loads_df: DataFrame, run_time: time = DAILY_RUN_TIME
) -> DataFrame:
    """Rebuild the history that daily snapshot runs would have produced, in one pass over all loads."""
    first_seen_at = at_time(next_occurrence_date(col("loaded_at"), run_time), run_time)
    readings_df = loads_df.withColumns(
        {**finite_or_null_columns(MEASURES), "valid_from": first_seen_at}
    )
    # Deduplicate to one row per key and run, so the number of daily runs bounds each key's window.
    latest_per_run_df = latest_per_key(
        readings_df, [*DAY_KEY, "valid_from"], FETCH_ORDER
    )
    run_window = Window.partitionBy(*DAY_KEY).orderBy("valid_from")
    fetch_order = struct(*FETCH_ORDER)
    return (
        latest_per_run_df.withColumn(
            "is_newest", fetch_order == F.max(fetch_order).over(run_window)
        )
        .where("is_newest")
        .withColumn("starts", _is_version_start(run_window))
        .where("starts")
        .withColumn("valid_to", lead("valid_from").over(run_window))
        .select(*HISTORY_COLUMNS)
    )


def build_history_from_readings(readings_df: DataFrame) -> DataFrame:
    """Build a history versioned by fetch time. Readings must be unique by city, date and ``fetched_at``.

    The number of fetches per city-day is unbounded, so readings are first reduced to versions within each hour.
    Only the first and last version of each hour then share a window partition, to be merged across hours.
    """
    hour_window = Window.partitionBy(*DAY_KEY, "hour").orderBy("valid_from")
    hourly_versions_df = (
        readings_df.withColumns(
            {
                "valid_from": col("fetched_at"),
                "hour": time_bucket_start(col("fetched_at"), 60),
            }
        )
        .withColumn("starts", _is_version_start(hour_window))
        .where("starts")
        .withColumns(
            {
                "opens_hour": row_number().over(hour_window) == 1,
                "valid_to": lead("valid_from").over(hour_window),
            }
        )
        .withColumn("hour", expr("IF(opens_hour OR valid_to IS NULL, NULL, hour)"))
    )
    # A null hour puts every hour's first and last versions in one window partition; the rest stay separate.
    # If an hour's first version duplicates the previous version, it is merged into it and extends its valid_to.
    return (
        hourly_versions_df.withColumns(
            {
                "starts": ~col("opens_hour") | _is_version_start(hour_window),
                "valid_to": coalesce("valid_to", lead("valid_from").over(hour_window)),
            }
        )
        .withColumn("version_no", count_if("starts").over(hour_window))
        .groupBy(*DAY_KEY, "hour", "version_no")
        .agg(
            *(min_by(name, "valid_from").alias(name) for name in MEASURES),
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .select(*HISTORY_COLUMNS)
    )


def get_days_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return city-days as they were known at ``as_of``. ``revised_later`` flags those that have changed since.

    If a corrupt history has several versions valid at that time, those with the latest ``valid_from`` are used.
    """
    as_of_ts = utc_timestamp_literal(as_of)
    starts_later = col("valid_from") > as_of_ts
    unexpired_df = filter_complete_keys(history).where(
        starts_later | col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    )
    # Group all later versions of a key under a null valid_from, which ``max`` ignores.
    versions_df = unexpired_df.groupBy(
        *DAY_KEY, when(~starts_later, col("valid_from")).alias("valid_from")
    ).agg(*max_finite_aggs(MEASURES))
    return (
        versions_df.groupBy(*DAY_KEY)
        .agg(
            *(max_by(name, "valid_from").alias(name) for name in MEASURES),
            F.max("valid_from").alias("valid_from"),
            bool_or(col("valid_from").isNull()).alias("revised_later"),
        )
        .where("valid_from IS NOT NULL")
    )


def _merge_spans(spans_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's validity spans into one, counting overlaps and gaps between consecutive spans."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*group_cols).orderBy("valid_from")
    )
    return (
        spans_df.withColumn("next_from", next_valid_from)
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_versions", "n_open", "n_empty")),
            expr(
                "sum(n_overlaps) + count_if(next_from IS NOT NULL AND (valid_to <= next_from) IS NOT TRUE)"
            ).alias("n_overlaps"),
            expr("sum(n_gaps) + count_if(valid_to < next_from) AS n_gaps"),
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )


def find_invalid_histories(history: DataFrame) -> DataFrame:
    """Return keys that are null, do not have exactly one open version, or have overlaps, gaps or empty intervals."""
    return apply_per_city(history, _find_invalid_keys, weight=_SPAN_MERGE_STEPS)


def _find_invalid_keys(history: DataFrame) -> DataFrame:
    counts_by_start_df = history.groupBy(*DAY_KEY, "valid_from").agg(
        count("*").alias("n_versions"),
        expr("count_if(valid_to IS NULL) AS n_open"),
        expr("count_if(valid_to <= valid_from) AS n_empty"),
        expr("count_if(valid_to < valid_from) AS n_reversed"),
        expr("IF(bool_or(valid_to IS NULL), NULL, max(valid_to)) AS valid_to"),
    )
    # Among versions sharing a valid_from, all but the last to end have a successor with that same valid_from.
    spans_df = counts_by_start_df.withColumns(
        {
            "n_overlaps": expr("greatest(n_versions - n_empty - 1, 0)"),
            "n_gaps": expr("least(n_reversed, n_versions - 1)"),
            "started_on": col("valid_from").cast("date"),
        }
    )
    # Pre-aggregate by start date so that a hot key's versions are not all processed in a single task.
    merged_df = _merge_spans(_merge_spans(spans_df, [*DAY_KEY, "started_on"]), DAY_KEY)
    return merged_df.drop("valid_from", "valid_to").where(
        "city IS NULL OR obs_date IS NULL OR n_open != 1 OR n_empty + n_overlaps + n_gaps > 0"
    )


def _rejection_reason() -> Column:
    return expr(
        "CASE WHEN city IS NULL OR obs_date IS NULL THEN 'no_key' WHEN valid_to <= valid_from THEN 'empty_interval' END"
    )


def find_unrepairable_rows(history: DataFrame) -> DataFrame:
    """Return the rows that ``repaired`` rejects, each with its ``reason``."""
    return history.withColumn("reason", _rejection_reason()).where("reason IS NOT NULL")


def repaired(history: DataFrame) -> DataFrame:
    """Rebuild the history so that each version ends when its key's next one starts, and the last is open.

    Rows with a null key or an empty interval are dropped. Versions with the same ``valid_from`` are merged, as
    are consecutive versions with identical tracked measures. A valid history is returned unchanged.
    """

    def rebuild_versions(versions_df: DataFrame) -> DataFrame:
        return build_history_from_readings(
            versions_df.groupBy(*DAY_KEY, col("valid_from").alias("fetched_at")).agg(
                *max_finite_aggs(MEASURES)
            )
        )

    return apply_per_city(
        history.where(_rejection_reason().isNull()),
        rebuild_versions,
        weight=_SPAN_MERGE_STEPS,
    )


def find_stale_temp_max(history: DataFrame, days: DataFrame) -> DataFrame:
    """Return open versions where only ``temp_max`` has changed, which snapshot runs do not track."""
    tracked_struct = struct(*TRACKED_MEASURES).alias("checked")
    stored_df = (
        filter_complete_keys(history)
        .where("valid_to IS NULL")
        .withColumns(finite_or_null_columns(MEASURES))
        .select(
            *DAY_KEY,
            tracked_struct,
            "valid_from",
            col("temp_max").alias("stored_temp_max"),
        )
        .distinct()
    )
    current_df = days.select(
        *DAY_KEY,
        struct(*TRACKED_MEASURES).alias("incoming"),
        col("temp_max").alias("current_temp_max"),
    )
    return (
        skew_aware_join(stored_df, current_df, DAY_KEY)
        .where(
            "checked = incoming AND stored_temp_max IS DISTINCT FROM current_temp_max"
        )
        .drop("checked", "incoming")
    )
