"""Read and write the staging CSV that passes daily rows from a standalone fetch to a standalone load."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    length,
    lit,
    regexp_extract,
    replace,
    rtrim,
    split,
    split_part,
    substring,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from skyledger.functions.dates import parse_iso_date
from skyledger.functions.measures import finite_or_null_columns
from skyledger.schemas import MEASURES, STAGING_RECORDS
from skyledger.sources.tables import Version, VersionLog

# Header of every staging file. Unlike in the raw table, city is the last column.
HEADER = "date,temp_max,temp_mean,precipitation,city"

# Use RFC 4180 quoting without trimming so that any city label survives a round trip.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Labels may contain line breaks, so exported files are not splittable; this limit keeps each one small.
_RECORDS_PER_FILE = 2_000_000

# Spark's CSV parser tolerates stray quotes and parses "1d" as a number, so lines are validated by regex.
_ANY_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_DATE = r"(?:\d{4}-\d{2}-\d{2})?"
_NUMBER = r"(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)?"
_WELL_FORMED_LINE = rf"\A{_ANY_FIELD}(?:,{_ANY_FIELD})*+\z"
_FIVE_FIELDS = rf"\A{_ANY_FIELD}(?:,{_ANY_FIELD}){{4}}\z"
# Fast path: nearly all numbers match this pattern, which cannot overflow a double.
_PLAIN_NUMBER = r"(?:-?\d{1,20}+(?:\.\d++)?|NaN)?"
_RECORD, _PLAIN_RECORD = (
    rf'\A(?:{_DATE}|"{_DATE}")(?:,(?:{number}|"{number}")){{3}},{_ANY_FIELD}\z'
    for number in (_NUMBER, _PLAIN_NUMBER)
)


def write_csv(observations: DataFrame, staging_dir: str) -> str:
    """Export observations, replacing any previous export in ``staging_dir``, and return the output path.

    Files are written to a new subdirectory that is committed only when complete, so a failed export
    leaves the previous one in place.
    """
    log = VersionLog(observations.sparkSession, staging_dir)
    next_version = log.current().number + 1
    output_dir = log.new_folder()
    records = observations.withColumnRenamed("obs_date", "date").select(
        *HEADER.split(",")
    )
    records.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        output_dir
    )
    log.commit(Version(next_version, STAGING_RECORDS, {"csv": output_dir}))
    return output_dir


def _resolve_export_path(spark: SparkSession, staging_dir: str) -> str:
    """Return the path of the current export, or ``staging_dir`` itself for externally written files."""
    return VersionLog(spark, staging_dir).current().folders.get("csv", staging_dir)


def read_csv(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read trusted staging files, failing fast on a mismatched header or a malformed value."""
    reader = spark.read.schema(STAGING_RECORDS).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # With the default null marker, a quoted empty label would be read as null too.
        nullValue="\0null\0",
    )
    return reader.csv(_resolve_export_path(spark, staging_dir)).withColumnRenamed(
        "date", "obs_date"
    )


def write_lines(lines: DataFrame, staging_dir: str) -> None:
    """Write ``line_text`` to text files partitioned by ``file_name``."""
    lines.select("file_name", "line_text").write.partitionBy("file_name").text(
        staging_dir, lineSep="\r\n"
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _extract_file_name(path: Column) -> Column:
    """Extract the ``file_name`` partition value (see ``write_lines``) from a URI, falling back to its basename."""
    partition = regexp_extract(_percent_decode(path), r"/file_name=([^/]+)/[^/]+\z", 1)
    return when(partition != "", _percent_decode(partition)).otherwise(
        _percent_decode(substring_index(path, "/", -1))
    )


def read_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read each line under ``staging_dir`` as ``file_name`` and ``line_text``. Large files are split across tasks."""
    reader = spark.read.schema("line_text STRING").options(
        recursiveFileLookup=True, lineSep="\n"
    )
    return reader.text(_resolve_export_path(spark, staging_dir)).select(
        _extract_file_name(col("_metadata.file_path")).alias("file_name"),
        rtrim("line_text", lit("\r")).alias("line_text"),
    )


def _unquote_field(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _has_valid_date() -> Column:
    date_text = _unquote_field(substring_index("line_text", ",", 1))
    return date_text.isNull() | parse_iso_date(date_text).isNotNull()


def _is_valid_record() -> Column:
    line = col("line_text")
    measures = (
        btrim(split_part(line, lit(","), lit(position)), lit('"'))
        for position in (2, 3, 4)
    )
    has_overflow = (
        lit(math.inf)
        .isin(*(F.abs(field.try_cast("double")) for field in measures))
        .eqNullSafe(True)
    )
    return (
        line.rlike(_PLAIN_RECORD) | line.rlike(_RECORD) & ~has_overflow
    ) & _has_valid_date()


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse valid lines and cast them to the staging schema. Empty fields and NaN become null."""
    schema = StructType.fromDDL(STAGING_RECORDS)
    # In a valid line, only the last field can contain a comma.
    fields_df = lines.where(_is_valid_record()).select(
        split("line_text", ",", len(schema)).alias("fields")
    )
    # Spark may evaluate a downstream filter before dropping invalid lines, so these expressions must never raise.
    columns = (
        _unquote_field(get("fields", i)).try_cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema)
    )
    return (
        fields_df.select(*columns)
        .withColumns(finite_or_null_columns(MEASURES))
        .withColumnRenamed("date", "obs_date")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with their rejection ``reason``, ignoring empty lines and headers."""
    line = col("line_text")
    reason = (
        when(~line.rlike(_WELL_FORMED_LINE), "bad_quoting")
        .when(~line.rlike(_FIVE_FIELDS), "wrong_field_count")
        .when(~_has_valid_date(), "bad_date")
        .otherwise("bad_number")
    )
    return lines.where(~line.isin("", HEADER) & ~_is_valid_record()).withColumn(
        "reason", reason
    )
