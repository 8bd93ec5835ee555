"""Readers for the corpus input tables, ``documents`` and ``labels``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.inputs import get_input_path

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any additional columns.

    Also caps the session's Arrow batch size at a few megabytes, unless a limit is already set. Spark's default
    suits short rows; with documents it costs each Python worker several hundred megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return spark.read.parquet(get_input_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(get_input_path(data_dir, "labels"))
