"""Input table schemas and shared column groups."""

MEASURES = ("temp_max", "temp_mean", "precipitation")
TARGETS = ("temp_max", "precipitation")
DAY_KEY = ("city", "obs_date")
SERIES_KEY = ("city", "target_name")

_MEASURE_FIELDS = "temp_max DOUBLE, temp_mean DOUBLE, precipitation DOUBLE"

LOCATIONS = "city STRING, latitude DOUBLE, longitude DOUBLE"
ARCHIVE_RESPONSES = (
    "response_id BIGINT, city STRING, start_date DATE, end_date DATE, "
    "fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
)
STAGING_LINES = "file_name STRING, line_no BIGINT, line_text STRING"
STAGING_RECORDS = f"date DATE, {_MEASURE_FIELDS}, city STRING"
OBSERVATIONS = f"city STRING, obs_date DATE, {_MEASURE_FIELDS}"
MINMAX_OBSERVATIONS = "city STRING, obs_date DATE, temp_max DOUBLE, temp_min DOUBLE, temp_mean DOUBLE, precipitation DOUBLE"
OBSERVATION_LOADS = (
    f"load_id BIGINT, {OBSERVATIONS}, fetched_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
)
OBSERVATION_HISTORY = (
    f"{OBSERVATIONS}, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
)
ISSUED_FORECASTS = (
    "city STRING, target_name STRING, issued_on DATE, ts DATE, "
    "forecast DOUBLE, lower_bound DOUBLE, upper_bound DOUBLE"
)

INPUTS = {
    "locations": LOCATIONS,
    "archive_responses": ARCHIVE_RESPONSES,
    "staging_lines": STAGING_LINES,
    "observations": OBSERVATIONS,
    "minmax_observations": MINMAX_OBSERVATIONS,
    "observation_loads": OBSERVATION_LOADS,
    "observation_history": OBSERVATION_HISTORY,
    "issued_forecasts": ISSUED_FORECASTS,
}
