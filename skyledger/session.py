"""SparkSession setup and helpers for running multiple Spark actions in one job."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance; results are identical without them.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Weather rows compress to about four bytes, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # List up to this many partition directories on the driver; launching a Spark job would be slower.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Nightly runs and micro-batches repeat the same query plans; these two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lineage is preserved, so lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that a small write does not leave the cluster idle.

    Returns results in input order. Waits for all actions to finish before raising the first error.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
