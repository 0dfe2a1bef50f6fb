"""Snapshot tables bucketed and sorted by a join key, so that joins on it shuffle only the other side.

Spark tracks bucketing only in its catalog, and the default catalog does not outlive the
application. The bucket spec is therefore stored in the files, as metadata on the key column, and
readers register each version from its location. No metastore is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfsift.functions.sql import identifier, literal
from shelfsift.sinks.versions import FinalizeFn, PreparedWrite, SnapshotTable


class BucketedSnapshotTable(SnapshotTable):
    """A bucketed :class:`~shelfsift.sinks.versions.SnapshotTable` that writes without a shuffle.

    Input must already be bucketed: the result of :meth:`read_or` or :meth:`bucketed`, or a join with either.

    ``buckets`` sets the parallelism of a merge. By default, an existing table keeps its bucket count and a new
    table gets one bucket per core. Changing the count takes effect on the next write and costs one shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        partition_by: Sequence[str] = (),
        buckets: int | None = None,
    ):
        super().__init__(spark, folder, partition_by)
        self.key = key
        self._buckets = buckets

    @property
    def buckets(self) -> int:
        """The bucket count for the next version."""
        if self._buckets is None:
            metadata = (
                super().scan(folders).schema[self.key].metadata
                if (folders := self.current_folders())
                else {}
            )
            self._buckets = metadata.get(
                "buckets", self.spark.sparkContext.defaultParallelism
            )
        return self._buckets

    def bucketed(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's bucketing."""
        return df.repartition(self.buckets, self.key)

    def read_or(self, default: DataFrame) -> DataFrame:
        """Return the table, or ``default`` if it does not exist yet, bucketed for the next version."""
        df = super().read_or(default)
        buckets_match = df is not default and self._buckets in (
            None,
            df.schema[self.key].metadata.get("buckets"),
        )
        return df if buckets_match else self.bucketed(df)

    def scan(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read a version, registering it in the session catalog so that Spark can use its bucketing."""
        df = super().scan(folders)
        output_columns = map(
            identifier, (df.schema if schema is None else schema).names
        )
        if "buckets" in (metadata := df.schema[self.key].metadata):
            columns_ddl = ", ".join(
                f"{identifier(name)} {dtype}" for name, dtype in df.dtypes
            )
            partition_clause = (
                f"PARTITIONED BY ({', '.join(self.partition_by)})"
                if self.partition_by
                else ""
            )
            table_name = identifier(metadata["table"])
            self.spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet {partition_clause}
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {int(metadata["buckets"])} BUCKETS
                LOCATION {literal(f"{self.folder.path}/{folders[0]}")}
            """)
            if partition_clause:
                self.spark.catalog.recoverPartitions(table_name)
            df = (
                self.spark.table(table_name)
                .fillna("", list(self.partition_by))
                .withMetadata(self.key, metadata)
            )
        return df.selectExpr(*output_columns)

    def prepare(self, df: DataFrame, finish: FinalizeFn | None = None) -> PreparedWrite:
        """Write ``df`` as a new, unpublished version."""
        version = self._next_version()
        table_name = f"shelfsift_{uuid.uuid4().hex}"
        df = (finish(df) if finish else df).withMetadata(self.key, {})
        writer = self._writer(
            df.withMetadata(self.key, {"buckets": self.buckets, "table": table_name})
        )
        writer = writer.bucketBy(self.buckets, self.key).sortBy(self.key)
        writer.saveAsTable(table_name, "parquet", path=f"{self.folder.path}/{version}")
        self._keep_columns_if_empty(df, version)
        return PreparedWrite(self, [version], df.schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df
