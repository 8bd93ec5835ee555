"""Forecast bias correction and interval calibration, using only errors known at the time of issue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, unix_date

from skyledger.operators.joins import lookup_join
from skyledger.operators.verification import get_valid_forecasts, with_actuals
from skyledger.schemas import SERIES_KEY
from skyledger.sources.scratch import materialize


def correct_bias(forecasts_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Subtract from each forecast the mean of its series' errors known before the issue date."""
    # Emit two events per forecast: one when it is issued and one when its error becomes known.
    events_df = with_actuals(forecasts_df, observations_df, "left").selectExpr(
        *SERIES_KEY,
        "issued_on",
        "ts",
        "forecast",
        "stack(2, true, issued_on, NULL, false, greatest(issued_on, ts), error) AS (is_issue, day, error)",
    )
    prior_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("day_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        events_df.where("is_issue OR error IS NOT NULL")
        .withColumn("day_no", unix_date("day"))
        .withColumns(
            {
                "n_evidence": count("error").over(prior_window),
                "bias": coalesce(avg("error").over(prior_window), lit(0.0)),
            }
        )
        .where("is_issue")
        .selectExpr(
            *SERIES_KEY,
            "issued_on",
            "ts",
            "forecast",
            "n_evidence",
            "bias",
            "forecast - bias AS corrected",
        )
    )


def conformal_radii(errors_df: DataFrame, percent: int = 95) -> DataFrame:
    """Compute ``n_calibration`` and the exact ``radius`` covering ``percent`` of new errors, per target and lead time.

    The radius is the k-th smallest absolute error, where k = ceil(percent * (n + 1) / 100), or null if there
    are too few errors. Each group holds a large share of the rows, so a full sort is avoided: a fine-grained
    histogram locates the bucket containing rank k, and only that bucket's distinct values are ranked.
    """
    group_cols = ["target_name", "lead_days"]
    bucket = expr("floor(log1p(size) * 4096)")
    error_counts_df = materialize(
        errors_df.groupBy(*group_cols, F.abs("error").alias("size"))
        .count()
        .withColumn("band", bucket)
    )
    bucket_window = Window.partitionBy(*group_cols).orderBy("band")
    quantile_buckets_df = materialize(
        error_counts_df.groupBy(*group_cols, "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("through", F.sum("count").over(bucket_window))
        .withColumn(
            "n_calibration", F.sum("count").over(Window.partitionBy(*group_cols))
        )
        .withColumn("k", expr(f"({percent:d} * (n_calibration + 1) + 99) DIV 100"))
        .where("least(k, n_calibration) BETWEEN through - count + 1 AND through")
        .selectExpr(
            *group_cols,
            "band",
            "n_calibration",
            "k - (through - count) AS rank_in_band",
        )
    )
    return (
        lookup_join(error_counts_df, quantile_buckets_df, [*group_cols, "band"])
        .withColumn(
            "through",
            F.sum("count").over(Window.partitionBy(*group_cols).orderBy("size")),
        )
        .groupBy(*group_cols, "n_calibration")
        .agg(expr("min(size) FILTER (WHERE through >= rank_in_band) AS radius"))
    )


def recalibrate(
    forecasts_df: DataFrame, observations_df: DataFrame, percent: int = 95
) -> DataFrame:
    """Return the latest forecasts with intervals calibrated on earlier forecast errors at the same lead time."""
    latest_issue_date = forecasts_df.agg(F.max("issued_on")).first()[0]
    calibration_df = forecasts_df.where(
        (col("issued_on") < latest_issue_date) & (col("ts") < latest_issue_date)
    )
    radii_df = materialize(
        conformal_radii(with_actuals(calibration_df, observations_df), percent)
    )
    latest_df = get_valid_forecasts(
        forecasts_df.where(col("issued_on") == latest_issue_date)
    )
    return lookup_join(
        latest_df, radii_df, ["target_name", "lead_days"], "left"
    ).selectExpr(
        *SERIES_KEY,
        "ts",
        "forecast",
        "coalesce(n_calibration, 0) AS n_calibration",
        "forecast - radius AS lower_bound",
        "forecast + radius AS upper_bound",
    )
