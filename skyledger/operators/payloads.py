"""Parse the archive's JSON responses into typed daily rows.

By default Spark silently accepts malformed responses: missing fields parse to null, short arrays are
padded and text after the closing brace is ignored. Each body is therefore validated and produces either
all of its rows or none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    from_json,
    get_json_object,
    lit,
    nanvl,
    posexplode,
    raise_error,
    when,
    xxhash64,
)

from skyledger.functions.dates import parse_iso_date
from skyledger.operators.loads import latest_per_key
from skyledger.schemas import DAY_KEY

# Maps the archive's daily variables, in request order, to measure columns.
VARIABLE_TO_COLUMN = {
    "temperature_2m_max": "temp_max",
    "temperature_2m_mean": "temp_mean",
    "precipitation_sum": "precipitation",
}

# Sort columns for duplicate entries of the same day, which can occur even within a single response.
ENTRY_ORDER = ("fetched_at", "response_id", "day_index")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def _parse_payload(body: Column, element_type: str) -> Column:
    array_fields = ", ".join(
        f"{name}: ARRAY<{element_type}>" for name in VARIABLE_TO_COLUMN
    )
    return from_json(
        body,
        f"daily STRUCT<time: ARRAY<STRING>, {array_fields}>, unparsed STRING",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_value(body: Column) -> Column:
    """Check that nothing follows the first JSON value: an appended sentinel must parse as the second element."""
    sentinel = xxhash64(body).cast("string")
    json_array = concat(lit("["), body, lit(","), sentinel, lit("]"))
    return get_json_object(json_array, "$[1]").eqNullSafe(sentinel)


def _is_json_object(body: Column) -> Column:
    # A STRING field accepts any JSON value, so only a syntax error populates the corrupt record column.
    is_well_formed = from_json(
        body, "daily STRING, unparsed STRING", _STRICT_JSON_OPTIONS
    )["unparsed"].isNull()
    return body.rlike(r"\A\s*\{") & is_well_formed & _is_single_json_value(body)


def _array_validation_error(daily: Column) -> Column:
    lengths = array(
        *(array_size(daily[name]) for name in ("time", *VARIABLE_TO_COLUMN))
    )
    return (
        when(daily.isNull(), "no_daily")
        .when(exists(lengths, lambda length: length.isNull()), "missing_array")
        .when(array_min(lengths) != array_max(lengths), "uneven_arrays")
        .when(
            exists(daily["time"], lambda date_str: parse_iso_date(date_str).isNull()),
            "bad_date",
        )
    )


def _prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that references it."""
    return explode(array(value))


def parse_payload(
    responses: DataFrame, column: str = "body", strict: bool = False
) -> DataFrame:
    """Add ``daily``, the four typed arrays of a valid body, and ``defect``, the error code of an invalid one.

    Exactly one of the two is null. With ``strict``, evaluating ``daily`` for an invalid body raises an error.
    """
    body, payload = col(column), col("_typed")
    is_valid = (
        payload["unparsed"].isNull()
        & _array_validation_error(payload["daily"]).isNull()
        & _is_single_json_value(body)
    )
    # Only invalid bodies are parsed a second time, with string elements, to classify the error.
    daily_as_strings = when(~col("_valid"), _parse_payload(body, "STRING")["daily"])
    error_code = (
        when(col("_valid"), lit(None))
        .when(body.isNull() | (body == ""), "no_answer")
        .when(~_is_json_object(body), "bad_json")
        .otherwise(coalesce(_array_validation_error(col("_as_text")), lit("bad_value")))
    )
    on_invalid = (
        raise_error(concat(lit("invalid archive answer: "), error_code))
        if strict
        else None
    )
    return (
        responses.withColumn(
            "_typed", _prevent_inlining(_parse_payload(body, "DOUBLE"))
        )
        .withColumn("_valid", _prevent_inlining(is_valid))
        .withColumn("_as_text", _prevent_inlining(daily_as_strings))
        .withColumn(
            "daily", when(col("_valid"), payload["daily"]).otherwise(on_invalid)
        )
        .withColumn("defect", error_code)
        .drop("_typed", "_valid", "_as_text")
    )


def with_validation_status(parsed: DataFrame) -> DataFrame:
    """Add ``verdict``, based on the HTTP status and body validation, and ``n_days`` for ``ok`` responses."""
    status = expr("""CASE WHEN defect = 'no_answer' THEN defect
                WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                ELSE coalesce(defect, 'ok') END""")
    return parsed.withColumn("verdict", status).withColumn(
        "n_days", expr("IF(verdict = 'ok', array_size(daily.time), NULL)")
    )


def get_invalid_responses(parsed: DataFrame) -> DataFrame:
    """Return responses with an invalid body, with the error code in ``defect``."""
    return parsed.where("defect IS NOT NULL").drop("daily")


def clear_valid_bodies(parsed: DataFrame) -> DataFrame:
    """Set ``body`` to null where it was parsed into ``daily``. Invalid bodies are kept for quarantine."""
    return parsed.withColumn("body", expr("IF(daily IS NULL, body, NULL)"))


def drop_superseded_responses(parsed: DataFrame) -> DataFrame:
    """Keep each city's most recently fetched valid response, with its body cleared, and all invalid responses."""
    # Each invalid response gets a unique grouping key, so one scan handles both valid and invalid bodies.
    keyed = clear_valid_bodies(parsed).withColumn(
        "_apart", expr("IF(daily IS NULL, response_id, NULL)")
    )
    return latest_per_key(
        keyed, ["city", "_apart"], ["fetched_at", "response_id"]
    ).drop("_apart")


def explode_daily(parsed: DataFrame) -> DataFrame:
    """Explode the parallel arrays in ``daily`` to one row per position, with a zero-based ``day_index``."""
    entries = arrays_zip(
        *(col("daily")[name].alias(name) for name in ("time", *VARIABLE_TO_COLUMN))
    )
    passthrough_columns = [
        name for name in parsed.columns if name not in ("body", "daily", "defect")
    ]
    exploded = parsed.select(
        *passthrough_columns, posexplode(entries).alias("day_index", "entry")
    )
    return exploded.select(*passthrough_columns, "day_index", "entry.*")


def conform_observations(entries: DataFrame) -> DataFrame:
    """Cast and rename the archive's columns to the raw table's schema, converting NaN to null."""
    casts = {
        name: nanvl(col(name).cast("double"), lit(None)) for name in VARIABLE_TO_COLUMN
    }
    casts["time"] = col("time").cast("date")
    return entries.withColumns(casts).withColumnsRenamed(
        {"time": "obs_date", **VARIABLE_TO_COLUMN}
    )


def flatten(parsed: DataFrame) -> DataFrame:
    """Flatten valid responses into daily rows, keeping each response's metadata columns."""
    return conform_observations(explode_daily(parsed))


def responses_to_loads(responses: DataFrame) -> DataFrame:
    """Return the latest entry per city and date as a load row, so that backfills merge like any other load."""
    latest = latest_per_key(flatten(parse_payload(responses)), DAY_KEY, ENTRY_ORDER)
    return latest.withColumnRenamed("response_id", "load_id")
