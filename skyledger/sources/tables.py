"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed load loses the
table. Here every write goes to a new directory. Only after Spark has finished is a small numbered
commit file added, listing the directories of the current version::

    observations/_versions/0000000002.json
    observations/data-1f0c.../part-*.parquet
    observations/data-9be4.../part-*.parquet

Readers always see a consistent snapshot, a table can be rebuilt from its own rows, and later sessions
can find it without a metastore. Nothing is deleted: ``VersionLog.superseded`` lists what an operator may
purge. Each table supports one writer at a time; if two writes overlap, the later commit fails.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    pmod,
    xxhash64,
)

from skyledger.functions.dates import format_iso_date, format_year_month
from skyledger.sources.files import HadoopFileSystem
from skyledger.sources.footprint import BatchScope, footprint_of
from skyledger.sources.inputs import small_table

_SINGLE_PARTITION_NAME = "all"
# Each task writes one file per partition it has rows for. Above this limit, a shuffle is cheaper than the extra files.
_MAX_FILES_PER_TASK = 12


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. Version 0 represents a table that has never been written."""

    number: int = 0
    schema: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    batch_id: int | None = None

    @property
    def is_whole_table(self) -> bool:
        """Whether this is a version of an unpartitioned ``Table``, stored in a single directory."""
        return _SINGLE_PARTITION_NAME in self.folders

    @property
    def is_partitioned(self) -> bool:
        """Whether this is a non-empty version of a ``PartitionedTable``."""
        return any(
            path.endswith(f"={partition}") for partition, path in self.folders.items()
        )

    def rebased(self, old_prefix: str, new_prefix: str) -> "Version":
        """Return a copy with the path prefix replaced. Commit files store relative paths so tables can be moved."""
        paths = {
            partition: (
                new_prefix + path.removeprefix(old_prefix)
                if path.startswith(old_prefix)
                else path
            )
            for partition, path in self.folders.items()
        }
        return Version(self.number, self.schema, paths, self.batch_id)


class VersionLog:
    """The commit log that tracks which data directories under ``root`` are current."""

    def __init__(self, spark: SparkSession, root: str):
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)

    def current(self) -> Version:
        """Return the latest committed version."""
        commit_path = self._files.last_match(f"{self.root}/_versions/*.json")
        version = (
            Version(**json.loads(self._files.read_text(commit_path)))
            if commit_path
            else Version()
        )
        return version.rebased("./", f"{self.root}/")

    def new_folder(self) -> str:
        """Return a unique data directory path for an uncommitted version."""
        return f"{self.root}/data-{uuid4().hex}"

    def commit(self, version: Version) -> None:
        """Commit ``version`` as the current one. Raises ``FileExistsError`` if its number already exists."""
        commit_path = f"{self.root}/_versions/{version.number:010d}.json"
        self._files.write_once(
            commit_path,
            json.dumps(asdict(version.rebased(f"{self.root}/", "./")), indent=1),
        )

    def superseded(self) -> list[str]:
        """List directories the current version does not reference: older versions and uncommitted writes."""
        active_paths = set(self.current().folders.values())
        active_parents = {path.rpartition("/")[0] for path in active_paths}
        unreferenced_paths = []
        for data_dir in self._files.matches(f"{self.root}/data-*"):
            candidates = (
                self._files.matches(f"{data_dir}/*=*")
                if data_dir in active_parents
                else [data_dir]
            )
            unreferenced_paths += [
                path for path in candidates if path not in active_paths
            ]
        return unreferenced_paths


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)


def _observe_row_count(
    rows: DataFrame, metrics: Iterable[Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, count("*").alias("n_rows"), *metrics), observation


class Table:
    """An unpartitioned table that is fully replaced on every write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = VersionLog(spark, root)

    def location(self) -> tuple[str, str]:
        """Return the data directory and schema of the current version."""
        version = self.log.current()
        if not version.is_whole_table:
            raise FileNotFoundError(
                f"no unpartitioned table has been written at {self.log.root}"
            )
        return version.folders[_SINGLE_PARTITION_NAME], version.schema

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later writes."""
        data_dir, schema = self.location()
        return self.spark.read.schema(schema).parquet(data_dir)

    def replace(
        self,
        rows: DataFrame,
        *metrics: Column,
        check: Callable[[DataFrame], None] | None = None,
    ) -> dict:
        """Atomically overwrite the table with ``rows``. Returns ``n_rows`` and ``metrics``, observed during the write.

        ``check`` validates the written rows before the commit and can abort it by raising.
        """
        next_version = self.log.current().number + 1
        data_dir = self.log.new_folder()
        observed_df, observation = _observe_row_count(rows, metrics)
        observed_df.write.parquet(data_dir)
        if check:
            check(self.spark.read.schema(rows.schema).parquet(data_dir))
        self.log.commit(
            Version(next_version, _schema_ddl(rows), {_SINGLE_PARTITION_NAME: data_dir})
        )
        return observation.get

    def create_empty(self, schema: str) -> None:
        """Commit an empty version with the given schema."""
        data_dir = self.log.new_folder()
        HadoopFileSystem(self.spark, data_dir).make_folder(data_dir)
        self.adopt(data_dir, schema)

    def adopt(self, path: str, schema: str) -> None:
        """Register the Parquet files at ``path`` as the current version, without copying or ever modifying them."""
        data_dir = HadoopFileSystem(self.spark, path).qualified(path)
        df = self.spark.read.schema(schema).parquet(data_dir)
        self.log.commit(
            Version(
                self.log.current().number + 1,
                _schema_ddl(df),
                {_SINGLE_PARTITION_NAME: data_dir},
            )
        )


@dataclass(frozen=True)
class Partitioning:
    """A partition column and its value expression. Values are low-cardinality: days, months, runs or buckets."""

    name: str
    label: Callable[[], Column]

    def labels_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted distinct partition values of ``rows``."""
        return sorted(
            value for (value,) in rows.select(self.label()).distinct().collect()
        )

    def holds(self, values: Iterable[str]) -> Column:
        """Return a predicate matching rows whose partition value is in ``values``."""
        return self.label().isin(list(values))

    def then(self, inner: "Partitioning") -> "Partitioning":
        """Return a composite partitioning that subpartitions this one by ``inner``."""
        return Partitioning(
            f"{self.name}_{inner.name}",
            lambda: concat_ws("_", self.label(), inner.label()),
        )

    @staticmethod
    def outer(value: str) -> str:
        """Return the first component of a composite partition value built by ``then``."""
        return value.partition("_")[0]


BY_MONTH = Partitioning(
    "obs_month", lambda: coalesce(format_year_month("obs_date"), lit("undated"))
)
BY_FETCH_DATE = Partitioning(
    "fetched_on", lambda: format_iso_date(col("fetched_at").cast("date"))
)


def by_city_bucket(n_buckets: int) -> Partitioning:
    """Return a partitioning that hashes cities into ``n_buckets`` buckets."""
    return Partitioning(
        "city_bucket", lambda: pmod(xxhash64("city"), lit(n_buckets)).cast("string")
    )


class PartitionedTable:
    """A table with one directory per partition, where writes replace only the affected partitions."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partitioning: Partitioning
    ):
        self.spark = spark
        self.log = VersionLog(spark, root)
        self.schema = schema
        self.partitioning = partitioning
        self._no_rows = small_table(spark, [], schema)

    def next_version(self) -> int:
        """Return the version number of the next commit."""
        return self.log.current().number + 1

    def last_batch_id(self) -> int | None:
        """Return the ``batch_id`` recorded with the latest commit."""
        return self.log.current().batch_id

    def partitions(self) -> list[str]:
        """Return the sorted values of all non-empty partitions."""
        return sorted(self.log.current().folders)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted distinct partition values of ``rows``."""
        return self.partitioning.labels_of(rows)

    def footprint_of(self, rows: DataFrame) -> BatchScope:
        """Return the partitions of ``rows`` and predicates for the existing rows they affect."""
        return footprint_of(rows, self.partitioning.label())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows of ``partitions`` (default: all). Other partitions are pruned before file listing."""
        paths = self.log.current().folders
        selected = (
            paths.keys() if partitions is None else paths.keys() & set(partitions)
        )
        if not selected:
            return self._no_rows
        return self.spark.read.schema(self.schema).parquet(
            *(paths[partition] for partition in sorted(selected))
        )

    def replace(
        self,
        rows: DataFrame,
        *metrics: Column,
        partitions: Iterable[str] | None = None,
        batch_id: int | None = None,
        kept: DataFrame | None = None,
    ) -> dict:
        """Atomically overwrite ``partitions``, or the whole table, with ``rows`` and ``kept``.

        ``kept`` holds unchanged rows from these partitions, which are written back without a shuffle.
        ``batch_id`` is stored with the commit so that a stream can detect an already applied batch.
        Returns ``n_rows`` and ``metrics``, observed during the write.
        """
        base_version = self.log.current()
        replaced = (
            base_version.folders.keys() if partitions is None else set(partitions)
        )
        paths = {
            partition: path
            for partition, path in base_version.folders.items()
            if partition not in replaced
        }

        partition_col = self.partitioning.name
        data_dir = self.log.new_folder()
        df = rows.withColumn(partition_col, self.partitioning.label())
        if partitions is None or len(replaced) > _MAX_FILES_PER_TASK:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            df = df.hint("rebalance", partition_col)
        if kept is not None:
            df = df.unionByName(
                kept.withColumn(partition_col, self.partitioning.label()),
                allowMissingColumns=True,
            )
        observed_df, observation = _observe_row_count(
            df, [collect_set(partition_col).alias("partitions"), *metrics]
        )
        observed_df.select(*self._no_rows.columns, partition_col).write.partitionBy(
            partition_col
        ).parquet(data_dir)

        write_metrics = observation.get
        for partition in write_metrics["partitions"]:
            if partition in paths:
                raise ValueError(
                    f"rows belong in partition {partition}, which is not being replaced"
                )
            paths[partition] = f"{data_dir}/{partition_col}={partition}"
        self.log.commit(Version(base_version.number + 1, self.schema, paths, batch_id))
        return write_metrics

    def revise(
        self,
        partitions: Collection[str],
        predicate: Column,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite rows of ``partitions`` matching ``predicate`` with ``transform``. The predicate must not be null."""
        if partitions:
            existing = self.read(partitions)
            self.replace(
                transform(existing.where(predicate)),
                partitions=partitions,
                kept=existing.where(~predicate),
            )

    def upsert(
        self, rows: DataFrame, key_cols: Sequence[str], n_tasks: int | None = None
    ) -> list[str]:
        """Upsert ``rows`` by ``key_cols`` and return the rewritten partitions.

        ``n_tasks`` sets the join parallelism; by default, Spark sizes tasks by compressed bytes.
        """

        def repartition_by_key(df: DataFrame) -> DataFrame:
            return df.repartition(n_tasks, *key_cols) if n_tasks else df

        def merge_updates(existing: DataFrame) -> DataFrame:
            # Spark would push an anti join below the repartition and shuffle the existing rows twice.
            update_keys = repartition_by_key(
                rows.select(*key_cols, lit(True).alias("_replaced"))
            ).hint("merge")
            unmatched = (
                repartition_by_key(existing)
                .join(update_keys, list(key_cols), "left")
                .where("_replaced IS NULL")
            )
            return unmatched.drop("_replaced").unionByName(rows)

        scope = self.footprint_of(rows)
        self.revise(scope.partitions, scope.days, merge_updates)
        return scope.partitions
