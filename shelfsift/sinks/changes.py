"""Merge-on-read streaming tables: each batch writes a folder of changes, and reads take the latest row per key.

::

    new_products/changes/batch=7/version=1/part-00000.parquet
    new_products/compacted/batch=5/version=1/part-00000.parquet

A batch writes only the rows it changes. A batch replayed after a restart writes a new version of its
own folder, so writes are idempotent. Compacted snapshots only let readers skip the batches they cover.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfsift.operators.rows import last_per_key, union_all, with_sql
from shelfsift.sinks.folders import Folder
from shelfsift.sinks.versions import (
    SUCCESS_MARKER,
    SnapshotTable,
    get_latest_versions,
    number_of,
    scan,
)

_APPLIED = "_APPLIED"


class ChangeFeed:
    """A change log for a table with one row per key. Rows with ``is_withdrawn`` set are delete tombstones.

    ``partition_by`` must be a subset of ``keys``. Read methods take their schema from the ``like``
    DataFrame; if it is omitted, the schema is inferred from the files, so at least one must exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.keys = tuple(keys)
        self.partition_by = tuple(partition_by)

    def exists(self) -> bool:
        """Return whether any batch has been published."""
        return bool(self._batches("changes"))

    def add(self, df: DataFrame, batch: int) -> DataFrame:
        """Publish a batch's changes and read them back. ``df`` must have at most one row per key."""
        changes_df = (
            df if "is_withdrawn" in df.columns else with_sql(df, is_withdrawn="false")
        )
        return self._of_batch("changes", batch).replace(changes_df)

    def changes(self, like: DataFrame | None = None, after: int = -1) -> DataFrame:
        """Return all changes after the given batch, with their ``batch`` column, for downstream consumers."""
        return self._scan(
            "changes",
            [path for batch, path in self._batches("changes").items() if batch > after],
            like,
        )

    def read(
        self,
        like: DataFrame | None = None,
        before: float = math.inf,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the table state before the given batch, or the current state by default.

        ``among`` filters the result with a semi join on its columns, which must be a subset of the keys.
        """
        compacted = {
            batch: path
            for batch, path in self._batches("compacted").items()
            if batch < before
        }
        base_batch = max(compacted, default=-1)
        change_paths = [
            path
            for batch, path in self._batches("changes").items()
            if base_batch < batch < before
        ]
        dfs = (
            [self._scan("compacted", [compacted[base_batch]], like)]
            if compacted
            else []
        )
        df = union_all(
            [*dfs, self._scan("changes", change_paths, like)]
            if change_paths or not dfs
            else dfs
        )
        if among is not None:
            df = df.join(among, among.columns, "left_semi").select(df.columns)
        return (
            self._newest(df, len(change_paths) + bool(compacted))
            .filter("NOT is_withdrawn")
            .drop("is_withdrawn")
        )

    def compact(self, least_batches: int = 16) -> None:
        """Write a compacted snapshot if at least ``least_batches`` batches were published since the last one."""
        base_batch = max(self._batches("compacted"), default=-1)
        new_batches = [
            batch for batch in self._batches("changes") if batch > base_batch
        ]
        if new_batches and len(new_batches) >= least_batches:
            self._of_batch("compacted", max(new_batches)).replace(
                with_sql(self.read(), is_withdrawn="false")
            )

    def has_unapplied(self) -> bool:
        """Return whether a batch has been published since the last :meth:`mark_applied` call."""
        return self.last_batch() > self.last_applied()

    def unapplied(self) -> DataFrame:
        """Return the latest unapplied change for each key. Requires at least one unapplied batch."""
        applied_batch = self.last_applied()
        change_paths = [
            path
            for batch, path in self._batches("changes").items()
            if batch > applied_batch
        ]
        return self._newest(
            self._scan("changes", change_paths, None), len(change_paths)
        )

    def mark_applied(self) -> None:
        """Record that all changes published so far have been applied to the downstream tables."""
        self.folder.touch(f"changes/batch={self.last_batch()}/{_APPLIED}")

    def last_batch(self) -> int:
        """Return the ID of the latest published batch, or -1 if there is none."""
        return max(self._batches("changes"), default=-1)

    def last_applied(self) -> int:
        """Return the ID of the latest batch recorded by :meth:`mark_applied`, or -1 if there is none."""
        return max(
            (
                number_of(path, "batch")
                for path in self.folder.find(f"changes/batch=*/{_APPLIED}")
            ),
            default=-1,
        )

    def _of_batch(self, subdir: str, batch: int) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.folder.path}/{subdir}/batch={batch}", self.partition_by
        )

    def _batches(self, subdir: str) -> dict[int, str]:
        published_paths = get_latest_versions(
            self.folder.find(f"{subdir}/batch=*/version=*/{SUCCESS_MARKER}")
        )
        return {
            number_of(path, "batch"): path.partition("/")[2] for path in published_paths
        }

    def _scan(
        self, subdir: str, folders: Sequence[str], like: DataFrame | None
    ) -> DataFrame:
        schema = (
            None
            if like is None
            else with_sql(like, is_withdrawn="false", batch="0").schema
        )
        return scan(
            self.spark,
            f"{self.folder.path}/{subdir}",
            folders,
            self.partition_by,
            schema,
        )

    def _newest(self, changes_df: DataFrame, n_batches: int) -> DataFrame:
        """Keep the latest change per key. A single batch is already unique by key, so it skips the shuffle."""
        return (
            last_per_key(changes_df, self.keys, ["batch"])
            if n_batches > 1
            else changes_df
        ).drop("batch")
