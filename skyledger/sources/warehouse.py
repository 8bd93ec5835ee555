"""The warehouse: a directory of tables registered under one namespace in the Spark catalog."""

import re
from collections.abc import Callable, Mapping
from contextlib import suppress
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.session import run_in_parallel
from skyledger.sources.files import HadoopFileSystem
from skyledger.sources.inputs import small_table
from skyledger.sources.scratch import create_scratch_dir
from skyledger.sources.tables import (
    BY_MONTH,
    PartitionedTable,
    Partitioning,
    Table,
    by_city_bucket,
)

_MIN_CITY_BUCKETS, _MAX_CITY_BUCKETS = 4, 1024
_SHUFFLE_PARTITIONS_PER_BUCKET = 50
# Without concurrent output writers, each task sorts all its rows by partition before writing.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "40"


def _identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a lower-case name of letters, digits and underscores"
        )
    return name


class Warehouse:
    """Tables stored under ``root`` and queryable in SQL as ``<namespace>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "weather"):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.namespace = _identifier(namespace)
        # Leave this set: unsetting it would fail any write that another thread has planned without a sort.
        if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION :root",
            {"root": self.root},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse on shared storage for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark), f"scratch_{uuid4().hex}")

    @cached_property
    def by_city(self) -> Partitioning:
        """Hash partitioning by city. The bucket count is derived from shuffle partitions on first use and persisted."""
        metadata_path = f"{self.root}/_city_buckets"
        if not self.files.exists(metadata_path):
            n_buckets = (
                int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                // _SHUFFLE_PARTITIONS_PER_BUCKET
            )
            with suppress(FileExistsError):
                self.files.write_once(
                    metadata_path,
                    str(min(max(n_buckets, _MIN_CITY_BUCKETS), _MAX_CITY_BUCKETS)),
                )
        return by_city_bucket(int(self.files.read_text(metadata_path)))

    @property
    def by_city_and_month(self) -> Partitioning:
        """Composite partitioning by city bucket and observation month."""
        return self.by_city.then(BY_MONTH)

    def path(self, name: str) -> str:
        """Return the root directory of table ``name``."""
        return f"{self.root}/{_identifier(name)}"

    def version(self, name: str) -> int:
        """Return the current version number of table ``name``, or 0 if it has no commits."""
        return self._table(name).log.current().number

    def exists(self, name: str) -> bool:
        """Return whether table ``name`` has a committed version."""
        return self.version(name) > 0

    def create_table(self, name: str, schema: str) -> None:
        """Create an empty table with ``schema`` if it does not exist. An existing table keeps its rows."""
        if not self.exists(name):
            self._table(name).create_empty(schema)
        self.publish(name)

    def adopt_table(self, name: str, path: str, schema: str) -> None:
        """Register existing Parquet files as table ``name`` without copying them."""
        self._table(name).adopt(path, schema)
        self.publish(name)

    def materialize_table(
        self,
        name: str,
        df: DataFrame,
        *metrics: Column,
        check: Callable[[DataFrame], None] | None = None,
    ) -> dict:
        """Atomically create or replace a table using ``Table.replace`` and register it in the catalog."""
        write_metrics = self._table(name).replace(df, *metrics, check=check)
        self.publish(name)
        return write_metrics

    def materialize_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Create or replace tables in parallel, each in its own commit, and return their row counts."""
        results = run_in_parallel(
            self.spark,
            *(partial(self.materialize_table, *table) for table in tables.items()),
        )
        return {
            name: write_metrics["n_rows"]
            for name, write_metrics in zip(tables, results, strict=True)
        }

    def full_refresh(self, name: str, batch: DataFrame) -> int:
        """Overwrite an existing table with ``batch``, matching columns by name.

        The table keeps its schema. If the load fails, the error propagates and the existing rows are preserved.
        Returns the number of rows loaded.
        """
        schema = self.read(name).schema
        return self.materialize_table(name, batch.select(*schema.names).to(schema))[
            "n_rows"
        ]

    def read(self, name: str) -> DataFrame:
        """Read a consistent snapshot of table ``name``, unaffected by later writes."""
        return self._table(name).read()

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read table ``name``, or return an empty DataFrame with ``schema`` if it does not exist."""
        return (
            self.read(name)
            if self.exists(name)
            else small_table(self.spark, [], schema)
        )

    def partitioned(
        self, name: str, schema: str, partitioning: Partitioning
    ) -> PartitionedTable:
        """Return a handle to a partitioned table, which is empty until first written."""
        return PartitionedTable(self.spark, self.path(name), schema, partitioning)

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view. It is evaluated on every read, so it reflects later refreshes."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {query}")

    def table_scan(self, name: str) -> DataFrame:
        """Read a registered table or view by its catalog name."""
        return self.spark.table(self._qualified(name))

    def publish(self, name: str) -> str:
        """Register the current version of table ``name`` in the catalog and return its qualified name."""
        data_dir, ddl = self._table(name).location()
        qualified_name = self._qualified(name)
        schema = StructType.fromDDL(ddl)
        catalog = self.spark.catalog
        if catalog.tableExists(qualified_name):
            # Dropping an external table only removes metadata; other table types are not owned by this warehouse.
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and does not belong to this warehouse"
                )
            if self.spark.table(qualified_name).schema == schema:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION :folder",
                    {"folder": data_dir},
                )
                return qualified_name
            self.spark.sql(f"DROP TABLE {qualified_name}")
        catalog.createTable(qualified_name, data_dir, "parquet", schema)
        return qualified_name

    def publish_all(self) -> None:
        """Register all stored tables, for sessions without a persistent catalog.

        A partitioned table is registered as a view over the directories of its current version.
        """
        for name in self._stored_names():
            log = self._table(name).log
            version = log.current()
            if version.is_whole_table:
                self.publish(name)
            elif version.is_partitioned:
                relative_paths = ",".join(
                    path.removeprefix(f"{log.root}/")
                    for path in version.folders.values()
                )
                self.create_view(
                    name, f"SELECT * FROM parquet.`{log.root}/{{{relative_paths}}}`"
                )

    def superseded(self) -> list[str]:
        """List unreferenced directories across all tables. They are safe to delete once no job is running."""
        unreferenced_paths = [
            path
            for name in self._stored_names()
            for path in self._table(name).log.superseded()
        ]
        return unreferenced_paths + self.files.matches(f"{self.root}/*/_attempts/*")

    def _stored_names(self) -> list[str]:
        return [
            log_dir.split("/")[-2]
            for log_dir in self.files.matches(f"{self.root}/*/_versions")
        ]

    def _qualified(self, name: str) -> str:
        return f"{self.namespace}.{_identifier(name)}"

    def _table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))
