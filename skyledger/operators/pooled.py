"""Pooled models trained across all cities, so that short series benefit from long ones.

Models are fitted with MLlib and persisted as small coefficient tables, which are written and overwritten
like any other table. Scoring uses a plain column expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    datediff,
    exp,
    expr,
    lag,
    least,
    lit,
    log,
    log1p,
    rint,
    sin,
    try_divide,
    when,
)

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.measures import WET_DAY_MM, clamp
from skyledger.schemas import DAY_KEY
from skyledger.sources.inputs import small_table
from skyledger.sources.scratch import materialize

# A temperature change or daily half-range above this is treated as a measurement or unit error.
_MAX_STEP = 15.0
_RECENT_DAYS = 28
_RIDGE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """A generalized linear model of ``label``. ``prior`` holds the coefficients used without training data."""

    features: tuple[str, ...]
    family: str = "gaussian"
    prior: Mapping[str, float] = field(default_factory=dict)

    def fit(self, examples: DataFrame) -> DataFrame:
        """Fit the model and return its coefficients as ``term`` and ``weight``. ``examples`` is read twice."""
        weights = dict(self.prior)
        if not examples.isEmpty():
            assembler = VectorAssembler(
                inputCols=list(self.features), outputCol="features"
            )
            regression = GeneralizedLinearRegression(
                family=self.family, weightCol="n", regParam=_RIDGE, tol=1e-2
            )
            model = regression.fit(assembler.transform(self._weighted(examples)))
            weights = {
                "intercept": model.intercept,
                **dict(zip(self.features, model.coefficients, strict=True)),
            }
        # The last digits depend on task completion order, so round to make reruns reproducible.
        rows = [(term, round(float(weight), 6)) for term, weight in weights.items()]
        return small_table(
            examples.sparkSession, rows, "term STRING, weight DOUBLE"
        ).coalesce(1)

    def _feature(self, name: str) -> Column:
        """Return a feature column for both training and scoring, rounded to one decimal for logistic models."""
        return rint(col(name) * 10) / 10 if self.family == "binomial" else col(name)

    def _weighted(self, examples: DataFrame) -> DataFrame:
        """Return training rows with a sample weight ``n``, the number of examples each row represents.

        Least squares needs one pass. Logistic regression needs several, so its examples are first aggregated
        by their binned features. The number of possible bins does not grow with the data.
        """
        if self.family != "binomial":
            return examples.withColumn("n", lit(1))
        grouped = examples.groupBy(
            *(self._feature(name).alias(name) for name in self.features)
        )
        return materialize(
            grouped.agg(avg("label").alias("label"), count("*").alias("n"))
        )

    def predict(self, coefficients: DataFrame) -> Column:
        """Return an expression that computes the expected ``label`` from the feature columns."""
        weights = dict(coefficients.collect())
        terms = (weights.get(name, 0.0) * self._feature(name) for name in self.features)
        linear_predictor = sum(terms, weights.get("intercept", 0.0))
        return (
            1 / (1 + exp(-linear_predictor))
            if self.family == "binomial"
            else linear_predictor
        )


TEMPERATURE_CHANGE_GLM = LinearModel(
    ("to_day_before", "to_week", "to_month", "spring", "winter")
)
RAIN_PROBABILITY_GLM = LinearModel(
    ("wet_yesterday", "amount_yesterday", "recent_odds", "usual_odds"), "binomial"
)
# Without training data, assume the minimum and maximum are symmetric around the mean.
TEMP_MIN_OFFSET_GLM = LinearModel(("day_rise", "wet"), prior={"day_rise": 1.0})


def _city_date_window() -> WindowSpec:
    return Window.partitionBy("city").orderBy("obs_date")


def _with_prior_totals(days: DataFrame, value: Column) -> DataFrame:
    """Add ``n_before`` and ``total_before``, the running count and sum of a city's preceding values."""
    preceding_window = _city_date_window().rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumns(
        {
            "follows_yesterday": datediff(
                "obs_date", lag("obs_date").over(_city_date_window())
            )
            == 1,
            "n_before": count("*").over(preceding_window),
            "total_before": coalesce(F.sum(value).over(preceding_window), lit(0.0)),
        }
    )


def _trailing_sum(n: int) -> Column:
    """Return the sum of the preceding ``n`` values, computed as a difference of running totals."""
    return col("total_before") - lag("total_before", n, 0.0).over(_city_date_window())


def build_temperature_examples(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Build examples for ``TEMPERATURE_CHANGE_GLM``, labelled with the day-over-day change in ``temp_max``.

    Features compare the previous day's value with the day before it and with the trailing weekly and monthly
    means, plus seasonal terms scaled by latitude. None uses the target day's value, which avoids leakage.
    """

    def diff_from_previous_day(value: Column) -> Column:
        return coalesce(
            clamp(value - col("previous_temp"), -_MAX_STEP, _MAX_STEP), lit(0.0)
        )

    def trailing_mean(n: int) -> Column:
        return try_divide(_trailing_sum(n), least("n_before", lit(n)))

    non_null_days = days.where("temp_max IS NOT NULL").selectExpr(
        *DAY_KEY, "temp_max AS actual"
    )
    examples = (
        _with_prior_totals(non_null_days, clamp(col("actual"), -90.0, 60.0))
        .withColumn("previous_temp", lag("actual").over(_city_date_window()))
        .withColumns(
            {
                "day_before": lag("actual", 2).over(_city_date_window()),
                "week": trailing_mean(7),
                "month": trailing_mean(_RECENT_DAYS),
            }
        )
        .where("follows_yesterday")
        .join(
            locations.where(has_valid_coordinates()).select("city", "latitude"),
            "city",
            "left",
        )
    )
    amplitude = expr("coalesce(sin(radians(latitude)), 0)")
    phase = expr("2 * pi() * dayofyear(obs_date) / 365.25")
    return examples.select(
        *DAY_KEY,
        "actual",
        "previous_temp",
        diff_from_previous_day(col("actual")).alias("label"),
        *(
            diff_from_previous_day(col(name)).alias(f"to_{name}")
            for name in ("day_before", "week", "month")
        ),
        (amplitude * sin(phase)).alias("spring"),
        (amplitude * cos(phase)).alias("winter"),
    )


def build_rain_examples(days: DataFrame) -> DataFrame:
    """Build examples for ``RAIN_PROBABILITY_GLM``, labelled with whether the day was wet.

    Features are the previous day's precipitation and the city's recent and historical log odds of a wet day.
    """

    def log_odds(wet_days: Column, total_days: Column) -> Column:
        # Additive smoothing with one wet and three dry days keeps short series close to a typical rate.
        return log((wet_days + 1) / (total_days - wet_days + 3))

    labelled = days.where("precipitation IS NOT NULL").withColumn(
        "label", (col("precipitation") >= WET_DAY_MM).cast("double")
    )
    return (
        _with_prior_totals(labelled, col("label"))
        .withColumns(
            {
                "yesterday": lag("precipitation").over(_city_date_window()),
                "recent": _trailing_sum(_RECENT_DAYS),
            }
        )
        .where("follows_yesterday")
        .select(
            *DAY_KEY,
            "label",
            (col("yesterday") >= WET_DAY_MM).cast("double").alias("wet_yesterday"),
            log1p(clamp(col("yesterday"), 0.0, 100.0)).alias("amount_yesterday"),
            log_odds(col("recent"), least("n_before", lit(_RECENT_DAYS))).alias(
                "recent_odds"
            ),
            log_odds(col("total_before"), col("n_before")).alias("usual_odds"),
        )
    )


def build_temp_min_features(days: DataFrame) -> DataFrame:
    """Build the ``TEMP_MIN_OFFSET_GLM`` features, dropping days with a null ``temp_max`` or ``temp_mean``."""
    return days.dropna(subset=["temp_max", "temp_mean"]).withColumns(
        {
            "day_rise": clamp(expr("temp_max - temp_mean"), 0.0, _MAX_STEP),
            "wet": when(col("precipitation") >= WET_DAY_MM, 1.0).otherwise(0.0),
        }
    )


def build_temp_min_examples(minmax_days: DataFrame) -> DataFrame:
    """Build examples for ``TEMP_MIN_OFFSET_GLM``, labelled with ``temp_mean - temp_min``.

    Days with inconsistent temperatures are excluded, since a few outliers would distort the fit.
    """
    labelled = build_temp_min_features(minmax_days).withColumn(
        "label", expr("temp_mean - temp_min")
    )
    return labelled.where(
        col("label").between(0, _MAX_STEP) & expr("day_rise = temp_max - temp_mean")
    )
