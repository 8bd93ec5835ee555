"""Deduplicate and upsert batches of new and revised city-days, keeping the most recent fetch of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    first,
    row_number,
    struct,
)

from skyledger.functions.measures import finite_or_null_columns
from skyledger.operators.joins import repartitioned_join
from skyledger.operators.sizing import city_layout, estimate_task_count
from skyledger.schemas import DAY_KEY, MEASURES, OBSERVATIONS

# Sort key for readings of a city-day. Load time is excluded so a late-arriving batch never overwrites newer data.
FETCH_ORDER = ("fetched_at", "load_id")
READINGS_SCHEMA = f"{OBSERVATIONS}, fetched_at TIMESTAMP_NTZ, load_id BIGINT"


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per input task.
    """
    newest_first = Window.partitionBy(*key_cols).orderBy(
        *(desc(name) for name in order_cols)
    )
    return (
        df.withColumn("_rank", row_number().over(newest_first))
        .where("_rank = 1")
        .drop("_rank")
    )


def readings(loads_df: DataFrame) -> DataFrame:
    """Select the ``READINGS_SCHEMA`` columns, replacing non-finite measures with null."""
    return loads_df.select(*DAY_KEY, *MEASURES, *FETCH_ORDER).withColumns(
        finite_or_null_columns(MEASURES)
    )


def get_latest_readings(loads_df: DataFrame) -> DataFrame:
    """Return the most recently fetched values for each city-day, including nulls.

    Each non-skewed city is sorted within one partition, with partitions sized by row count. Readings of skewed
    cities are spread across all partitions, each of which emits one row per city-day.
    """
    readings_df = readings(loads_df)
    layout = city_layout(readings_df)
    latest_df = latest_per_key(layout.ordinary(readings_df), DAY_KEY, FETCH_ORDER)
    if not layout.crowded_hashes:
        return latest_df
    skewed_df = readings_df.where(layout.is_crowded).repartition(
        layout.tasks, *DAY_KEY, *FETCH_ORDER
    )
    return latest_df.unionByName(latest_per_key(skewed_df, DAY_KEY, FETCH_ORDER))


def with_null_fetch_metadata(daily_df: DataFrame) -> DataFrame:
    """Add null ``fetched_at`` and ``load_id`` to city-days of unknown origin, so that any load supersedes them."""
    return daily_df.selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP_NTZ) AS fetched_at",
        "CAST(NULL AS BIGINT) AS load_id",
    )


def upsert_readings(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    measures: Sequence[str] = MEASURES,
    carried: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Upsert ``incoming_df`` into ``stored_df``, replacing a city-day only if the incoming row was fetched later.

    ``outcome`` records whether a row was inserted, had one of ``measures`` updated, or is unchanged. The
    ``carried`` columns are passed through from ``stored_df``. The upsert is idempotent.
    If ``tasks`` is omitted, both inputs are counted to choose the number of join partitions.
    """
    reading = struct(
        struct(*FETCH_ORDER).alias("fetch"), struct(*measures).alias("measures")
    )
    old_df = stored_df.select(*DAY_KEY, *carried, reading.alias("old"))
    new_df = incoming_df.select(*DAY_KEY, reading.alias("new"))
    return (
        repartitioned_join(
            old_df,
            new_df,
            DAY_KEY,
            "full",
            tasks or estimate_task_count(stored_df, incoming_df),
        )
        .withColumn("refetched", expr("old IS NULL OR (new.fetch > old.fetch) IS TRUE"))
        .selectExpr(
            "*",
            "IF(refetched, new, old) AS winner",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN refetched AND new.measures != old.measures THEN 'updated'
                    ELSE 'unchanged' END AS outcome""",
        )
        .select(*DAY_KEY, "winner.measures.*", "winner.fetch.*", *carried, "outcome")
    )


def revisions_by_age(loads_df: DataFrame) -> DataFrame:
    """Compute how often and by how much values were later revised, per measure and age in days at fetch time."""
    readings_df = readings(loads_df).withColumn(
        "age_days", datediff(col("fetched_at").cast("date"), "obs_date")
    )
    latest_per_age_df = latest_per_key(readings_df, [*DAY_KEY, "age_days"], FETCH_ORDER)

    age_desc_window = Window.partitionBy(*DAY_KEY).orderBy(desc("age_days"))
    with_final_df = latest_per_age_df.withColumn(
        "final", first(struct("age_days", *MEASURES)).over(age_desc_window)
    )
    stack_args = ", ".join(f"'{name}', {name}, final.{name}" for name in MEASURES)
    return (
        with_final_df.where("age_days < final.age_days")
        .selectExpr(
            "age_days",
            f"stack({len(MEASURES)}, {stack_args}) AS (measure_name, earlier, settled)",
        )
        .groupBy("measure_name", "age_days")
        .agg(
            count("*").alias("n_readings"),
            expr("count_if(earlier IS NULL AND settled IS NOT NULL) AS n_filled"),
            expr("count_if(earlier IS NOT NULL AND settled IS NULL) AS n_withdrawn"),
            expr("count_if(earlier != settled) AS n_revised"),
            expr(
                "avg(abs(earlier - settled)) FILTER (WHERE earlier != settled) AS mean_abs_revision"
            ),
        )
    )
