"""Versioned tables stored as immutable Parquet directories.

An in-place overwrite exposes partial data to readers and leaves an incomplete table if it fails. Each
write therefore goes to a new directory, which is published by adding the standard ``_SUCCESS`` marker::

    frontier/version=2/retailer=hitshop/part-00000.parquet
    frontier/version=2/_SUCCESS

Any Parquet reader can open a version. Nothing is ever deleted, and a table does not support concurrent writers.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shelfsift.functions.sql import identifier
from shelfsift.operators.rows import Partition, collect_partitions, with_sql
from shelfsift.sinks.folders import Folder
from shelfsift.sources.tables import create_empty_df

SUCCESS_MARKER = "_SUCCESS"

# Spark's automatic marker would publish a version before the job's other tables are written.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# A final transformation applied just before the write, e.g. to collect row counts.
FinalizeFn = Callable[[DataFrame], DataFrame]


def number_of(path: str, level: str = "version") -> int:
    """Parse the integer from the ``<level>=<number>`` segment of a path."""
    return int(path.rpartition(f"{level}=")[2].partition("/")[0])


def get_latest_versions(marker_paths: Sequence[str]) -> list[str]:
    """Return the latest version directory under each parent, given the paths of ``_SUCCESS`` markers."""
    folders = sorted(
        (marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in marker_paths),
        key=number_of,
    )
    return list(
        {folder.rpartition("version=")[0]: folder for folder in folders}.values()
    )


def scan(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    partition_by: Sequence[str],
    schema: StructType | None,
) -> DataFrame:
    """Read the given directories under ``root``. If ``schema`` is None, infer it by merging the stored schemas."""
    paths = [f"{root}/{folder}" for folder in folders]
    if schema is None:
        if not paths:
            raise FileNotFoundError(f"No table has been written to {root}")
        inferred = (
            spark.read.options(basePath=root, mergeSchema=len(paths) > 1)
            .parquet(*paths)
            .schema
        )
        # Partition type inference would read a run ID as a date and a retailer named '007' as a number.
        partition_fields = [StructField(name, StringType()) for name in partition_by]
        schema = StructType(
            partition_fields
            + [
                field
                for field in inferred
                if field.name not in (*partition_by, "version")
            ]
        )
    if not paths:
        return create_empty_df(spark, schema)
    columns = (
        f"coalesce({name}, '') AS {name}" if name in partition_by else identifier(name)
        for name in schema.names
    )
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*paths)
        .selectExpr(*columns)
    )


class VersionedTable:
    """A versioned table, optionally partitioned by non-null string columns. Reads the latest version by default."""

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.partition_by = tuple(partition_by)

    def current_folders(self) -> list[str]:
        """Return the version directories that make up the current snapshot."""
        return get_latest_versions(
            self.folder.find(f"{self._versions}/{SUCCESS_MARKER}")
        )

    def unused_folders(self) -> list[str]:
        """Return superseded and unpublished versions, which are safe to expire once no job is using them."""
        return sorted(
            set(self.folder.find(self._versions)) - set(self.current_folders())
        )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.current_folders())

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result.

        Uses the schema of ``like`` if given; otherwise returns all stored columns, partition columns first.
        """
        return self.scan(self.current_folders(), None if like is None else like.schema)

    def read_or(self, default: DataFrame) -> DataFrame:
        """Read the current snapshot, or return ``default`` if the table does not exist yet."""
        return self.read() if self.exists() else default

    def scan(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given version directories."""
        return scan(self.spark, self.folder.path, folders, self.partition_by, schema)

    def reports(self, name: str) -> list[str]:
        """Return the paths of the Parquet reports called ``name`` in published versions, oldest first."""
        versions = (
            path.partition("/")[0]
            for path in self.folder.find(f"version=*/_reports/{name}")
        )
        published = (
            version
            for version in sorted(versions, key=number_of)
            if self.folder.has(f"{version}/{SUCCESS_MARKER}")
        )
        return [
            f"{self.folder.path}/{version}/_reports/{name}" for version in published
        ]

    def prepare(self, df: DataFrame, finish: FinalizeFn | None = None) -> PreparedWrite:
        """Stage ``df`` as a new, unpublished version."""
        version = self._next_version()
        self._writer(df, finish).parquet(f"{self.folder.path}/{version}")
        if self.partition_by:
            self._keep_columns_if_empty(df, version)
        return PreparedWrite(self, [version], df.schema)

    @property
    def _versions(self) -> str:
        return "version=*"

    def _next_version(self) -> str:
        return f"version={max(map(number_of, self.folder.find('version=*')), default=0) + 1}"

    def _writer(
        self, df: DataFrame, finish: FinalizeFn | None = None
    ) -> DataFrameWriter:
        partitioned_df = self._arranged(df)
        writer = (
            finish(partitioned_df) if finish else partitioned_df
        ).write.partitionBy(*self.partition_by)
        return writer.options(**_NO_SUCCESS_MARKER_OPTIONS)

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalancing splits skewed partitions across tasks and writes each small partition as a single file.
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _keep_columns_if_empty(self, df: DataFrame, version: str) -> None:
        if not self.folder.find(f"{version}/[!_.]*"):
            self._write_no_rows(
                df, "/".join([version, *self._levels([""] * len(self.partition_by))])
            )

    def _write_no_rows(self, like: DataFrame, folder: str) -> None:
        """Write an empty Parquet file to preserve the schema, since an empty partitioned write produces no files."""
        data_fields = [
            field for field in like.schema if field.name not in self.partition_by
        ]
        writer = create_empty_df(self.spark, StructType(data_fields)).write.mode(
            "append"
        )
        writer.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.folder.path}/{folder}"
        )

    def _levels(self, partition_values: Sequence[str]) -> list[str]:
        catalog_utils = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        return list(
            map(
                catalog_utils.getPartitionPathString,
                self.partition_by,
                partition_values,
            )
        )


class SnapshotTable(VersionedTable):
    """A table in which every write is a full snapshot that replaces the previous one."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table contents with ``df`` and read back the new snapshot."""
        return self.prepare(df).publish().read()

    def merged_with(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the table with ``df`` upserted by ``keys``, without writing it. Intended for small tables."""
        if not self.exists():
            return df
        return (
            self.read()
            .join(df.select(*keys).distinct(), list(keys), "left_anti")
            .unionByName(df)
        )


class RunSnapshotTable(VersionedTable):
    """A table versioned per run partition, so that a write does not affect other runs::

        offers/retailer=hitshop/locale=en/run_id=2024-03-10/version=2/part-00000.parquet

    Publishing is atomic per run, but not across the runs of a single write.
    """

    def prepare(self, df: DataFrame, finish: FinalizeFn | None = None) -> PreparedWrite:
        """Stage a new version of each run present in ``df``."""
        return self.prepare_runs(df, collect_partitions(df, self.partition_by), finish)

    def prepare_runs(
        self,
        df: DataFrame,
        runs: Collection[Partition],
        finish: FinalizeFn | None = None,
    ) -> PreparedWrite:
        """Stage new versions of ``runs``, which must cover all of ``df``. Runs with no rows get an empty version."""
        if not runs:
            return PreparedWrite(self, [], df.schema)
        # Never reuse the version number of a failed write, because its orphaned files can become visible later.
        version_number = (
            max(
                (
                    int(path.rpartition("/")[2])
                    for path in self.folder.find("_started/[0-9]*")
                ),
                default=0,
            )
            + 1
        )
        self.folder.touch(f"_started/{version_number}")
        writer = self._writer(
            with_sql(df, version=str(version_number)), finish
        ).partitionBy(*self.partition_by, "version")
        writer.mode("append").parquet(self.folder.path)
        versions = [
            "/".join([*self._levels(run), f"version={version_number}"]) for run in runs
        ]
        if not any(map(self.folder.has, versions)):
            self._write_no_rows(df, versions[0])
        return PreparedWrite(self, versions, df.schema)

    @property
    def _versions(self) -> str:
        return "/".join(f"{name}=*" for name in (*self.partition_by, "version"))


class AppendOnlyTable(VersionedTable):
    """An append-only table, read as the union of all published versions."""

    def current_folders(self) -> list[str]:
        """Return all published version directories."""
        return [
            marker.removesuffix(f"/{SUCCESS_MARKER}")
            for marker in self.folder.find(f"version=*/{SUCCESS_MARKER}")
        ]

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as a new published version."""
        self.prepare(df).publish()

    def lacking(
        self, df: DataFrame, keys: Sequence[str], predicate: str = "true"
    ) -> DataFrame:
        """Anti-join ``df`` on ``keys`` against the existing rows that match ``predicate``."""
        return df.join(self.read(like=df).filter(predicate), list(keys), "left_anti")


@dataclass(frozen=True)
class PreparedWrite:
    """A staged write whose version directories are invisible to table readers until published."""

    table: VersionedTable
    folders: Sequence[str]
    schema: StructType

    def read(self) -> DataFrame:
        """Read back the written rows, preserving the input column order."""
        return self.table.scan(self.folders, self.schema)

    def attach(self, name: str, report: DataFrame) -> None:
        """Write a small report inside the version directory, so that it is published atomically with the data."""
        (version,) = self.folders
        report.repartition(1).write.parquet(
            f"{self.table.folder.path}/{version}/_reports/{name}"
        )

    def publish(self) -> PreparedWrite:
        """Commit the staged versions by writing their ``_SUCCESS`` markers."""
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    self.table.folder.touch,
                    (f"{folder}/{SUCCESS_MARKER}" for folder in self.folders),
                )
            )
        return self
