"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import HadoopFileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    shared_dir = get_shared_dir(spark)
    return HadoopFileSystem(spark, shared_dir).new_temporary_folder(shared_dir)


def temporary_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates an empty directory on shared storage and deletes it on exit."""
    shared_dir = get_shared_dir(spark)
    return HadoopFileSystem(spark, shared_dir).folder_for_block(shared_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to shared storage and reading it back."""
    spark = df.sparkSession
    output_dir = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)
