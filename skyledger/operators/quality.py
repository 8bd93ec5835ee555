"""Data quality checks for key constraints, value plausibility and city labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, when

from skyledger.functions.labels import normalize_label
from skyledger.functions.measures import finite_or_null_columns
from skyledger.operators.observations import city_counts
from skyledger.schemas import MEASURES

# Conditions that flag a raw row as implausible, in reporting order. Null measures do not violate any rule.
PLAUSIBILITY_RULES = {
    "no_city": "city IS NULL OR trim(city) = ''",
    "no_date": "obs_date IS NULL",
    "temp_range": "temp_max NOT BETWEEN -90 AND 60 OR temp_mean NOT BETWEEN -90 AND 60",
    "mean_above_max": "temp_mean > temp_max",
    "rain_range": "precipitation NOT BETWEEN 0 AND 900",
}

_NOT_NULL_CHECKS = {"city": "city_not_null", "obs_date": "date_not_null"}


def _key_check_exprs(key: Sequence[str]) -> dict[str, str]:
    """Map each check name to a SQL expression that counts its failures in the output of ``find_invalid_keys``."""
    checks = {
        _NOT_NULL_CHECKS.get(
            name, f"{name}_not_null"
        ): f"coalesce(sum(n_rows) FILTER (WHERE {name} IS NULL), 0)"
        for name in key
    }
    checks["key_unique"] = f"count({', '.join(key)})"
    return checks


def find_invalid_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``key`` values that contain a null or are duplicated, with their row count as ``n_rows``."""
    key_counts = df.groupBy(*key).agg(count("*").alias("n_rows"))
    return key_counts.where(
        " OR ".join(["n_rows > 1", *(f"{name} IS NULL" for name in key)])
    )


def summarize_key_checks(invalid_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Summarize ``find_invalid_keys`` output as one row per check: ``check_name``, ``n_failures`` and ``passed``.

    Not-null checks count rows; the uniqueness check counts each duplicated key without nulls once.
    """
    checks = _key_check_exprs(key)
    counts = invalid_keys.agg(
        *(expr(count_sql).alias(name) for name, count_sql in checks.items())
    )
    return counts.unpivot([], list(checks), "check_name", "n_failures").selectExpr(
        "*", "n_failures = 0 AS passed"
    )


def run_key_checks(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run not-null and uniqueness checks on ``key``."""
    return summarize_key_checks(find_invalid_keys(df, key), key)


def _violates_any_rule() -> Column:
    return expr(f"({' OR '.join(PLAUSIBILITY_RULES.values())}) IS TRUE")


def filter_plausible_rows(observations: DataFrame) -> DataFrame:
    """Replace non-finite measures with null and return the rows that pass all plausibility rules."""
    return observations.withColumns(finite_or_null_columns(MEASURES)).where(
        ~_violates_any_rule()
    )


def violated_rule_names(rules: Mapping[str, str] = PLAUSIBILITY_RULES) -> Column:
    """Return the comma-separated names of the rules that a row violates."""
    return concat_ws(",", *(when(expr(rule), name) for name, rule in rules.items()))


def filter_implausible_rows(observations: DataFrame) -> DataFrame:
    """Return the rows rejected by ``filter_plausible_rows``, with ``violated_rule_names`` as ``reasons``."""
    rejected = observations.withColumns(finite_or_null_columns(MEASURES)).where(
        _violates_any_rule()
    )
    return rejected.withColumn("reasons", violated_rule_names())


def resolve_labels(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Match raw city labels to ``locations``, classifying each as exact, normalized, ambiguous or unknown."""
    label_counts = city_counts(observations.where("city IS NOT NULL"))
    exact_lookup = locations.selectExpr("city", "true AS listed")
    normalized_lookup = locations.groupBy(
        normalize_label(col("city")).alias("form")
    ).agg(count("*").alias("n_listed"), F.min("city").alias("listed_city"))
    return (
        label_counts.join(exact_lookup, "city", "left")
        .withColumn("form", normalize_label(col("city")))
        .join(normalized_lookup, "form", "left")
        .selectExpr(
            "city",
            "n_rows",
            """CASE WHEN listed THEN 'exact'
                    WHEN n_listed = 1 THEN 'normalized'
                    WHEN n_listed > 1 THEN 'ambiguous'
                    ELSE 'unknown' END AS match_kind""",
            "CASE WHEN listed THEN city WHEN n_listed = 1 THEN listed_city END AS matched_city",
        )
    )
