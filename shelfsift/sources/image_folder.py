"""A Spark data source that lists the files in an image directory.

Spark's built-in file sources collect the full listing on the driver first, and skip empty files and
names that begin with an underscore or a dot. This source plans partitions from the retailer directories
alone. Its tasks stream entries in batches, so a directory can contain any number of files.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File name, size in bytes, and modification time in microseconds.
FileEntry = tuple[str, int, int]


def list_image_files(
    spark: SparkSession,
    root: str,
    directory: str = "images",
    tasks_per_folder: int = 4,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """List the files in ``root/directory/RETAILER/`` as an ``image_files`` table with a ``retailer`` column.

    Files are never opened or modified. Subdirectories are skipped, and a missing ``directory`` yields no rows.

    ``root`` should be mounted on all nodes. On such mounts a ``stat`` call costs far more than listing a
    name, so each of the ``tasks_per_folder`` tasks lists all names but only stats the files in its own shard.
    Other Arrow file system URIs also work, but a single task then loads a directory's full listing at once.
    """
    spark.dataSource.register(ImageFolderSource)
    options = {
        "directory": directory,
        "tasks_per_folder": tasks_per_folder,
        "files_per_batch": files_per_batch,
    }
    return spark.read.format(ImageFolderSource.name()).options(**options).load(root)


class ImageFolderSource(DataSource):
    """Data source for image file metadata. See :func:`list_image_files` for its options."""

    @classmethod
    def name(cls) -> str:
        return "shelfsift_image_folder"

    def schema(self) -> str:
        return (
            "image_path string, retailer string, n_bytes bigint, modified_at timestamp"
        )

    def reader(self, schema: StructType) -> ImageFolderReader:
        int_options = (
            int(self.options[name]) for name in ("tasks_per_folder", "files_per_batch")
        )
        return ImageFolderReader(
            self.options["path"], self.options["directory"].strip("/"), *int_options
        )


class ImageFolderReader(DataSourceReader):
    """Reads file metadata using one input partition per shard of each retailer directory."""

    def __init__(
        self, root: str, directory: str, tasks_per_folder: int, files_per_batch: int
    ):
        self._files, root_path = fs.FileSystem.from_uri(
            root if ":/" in root else os.path.abspath(root)
        )
        self._is_mounted = isinstance(self._files, fs.LocalFileSystem)
        self._top = f"{root_path}/{directory}"
        self._directory = directory
        self._shares = tasks_per_folder if self._is_mounted else 1
        self._files_per_batch = files_per_batch

    def partitions(self) -> list[InputPartition]:
        entries = self._files.get_file_info(
            fs.FileSelector(self._top, allow_not_found=True)
        )
        retailers = sorted(
            entry.base_name for entry in entries if entry.type == fs.FileType.Directory
        )
        return [
            InputPartition((retailer, shard))
            for retailer in retailers
            for shard in range(self._shares)
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        retailer, shard = partition.value
        folder = f"{self._top}/{retailer}"
        entries = (
            self._streamed(folder, shard) if self._is_mounted else self._fetched(folder)
        )
        for batch in batched(entries, self._files_per_batch):
            names, sizes, mtimes = zip(*batch, strict=True)
            yield pa.record_batch(
                {
                    "image_path": [
                        f"{self._directory}/{retailer}/{name}" for name in names
                    ],
                    "retailer": pa.repeat(retailer, len(names)),
                    "n_bytes": pa.array(sizes, pa.int64()),
                    "modified_at": pa.array(mtimes, pa.timestamp("us", "UTC")),
                }
            )

    def _streamed(self, folder: str, shard: int) -> Iterator[FileEntry]:
        with os.scandir(os.fsencode(folder)) as entries:
            for entry in entries:
                # Another process may delete a file between the listing and the stat call.
                with suppress(FileNotFoundError):
                    if (
                        zlib.crc32(entry.name) % self._shares == shard
                        and entry.is_file()
                    ):
                        stat = entry.stat()
                        yield entry.name.decode(
                            errors="backslashreplace"
                        ), stat.st_size, stat.st_mtime_ns // 1000

    def _fetched(self, folder: str) -> Iterator[FileEntry]:
        entries = self._files.get_file_info(fs.FileSelector(folder))
        return (
            (entry.base_name, entry.size, entry.mtime_ns // 1000)
            for entry in entries
            if entry.is_file
        )
