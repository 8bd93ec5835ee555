"""The summary model: record count, average temperatures and total precipitation per city."""

from pyspark.sql import DataFrame

from skyledger.functions.measures import finite_or_null_sql, midrange_sql


def build_summary_query(source: str, has_temp_min: bool = True) -> str:
    """Build the summary query over the table named ``source``, as SQL that can be published as a view.

    ``avg_mean_temp`` averages the midpoint of each row's maximum and minimum, not ``temp_mean``. For a
    table without ``temp_min`` it is null, as is ``avg_min_temp``.
    """
    temp_min_sql = (
        finite_or_null_sql("temp_min") if has_temp_min else "CAST(NULL AS DOUBLE)"
    )
    return f"""
        WITH readings AS (
            SELECT city,
                   {finite_or_null_sql("temp_max")} AS temp_max,
                   {temp_min_sql} AS temp_min,
                   {finite_or_null_sql("precipitation")} AS precipitation
            FROM {source}
        )
        SELECT city,
               count(*) AS total_records,
               avg(temp_max) AS avg_max_temp,
               avg(temp_min) AS avg_min_temp,
               avg({midrange_sql("temp_max", "temp_min")}) AS avg_mean_temp,
               sum(precipitation) AS total_precipitation
        FROM readings
        GROUP BY city
    """


def weather_summary(observations: DataFrame) -> DataFrame:
    """Summarize raw observations per city. Duplicates are counted, and null cities form their own group."""
    query = build_summary_query("{source}", "temp_min" in observations.columns)
    return observations.sparkSession.sql(query, source=observations)
