"""Export stored images as individual files, for web servers and other consumers."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from shelfsift.session import materialize


def export_images(images_df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``image_bytes`` to ``root/image_path``, which must be accessible to all executors.

    Returns each path with its ``outcome``: 'written', 'present' if the file already existed and was
    skipped, or 'failed'. Files are moved into place only after they are fully written.
    """

    # Both helpers are nested so they are serialized with the task; executors don't need this package installed.
    def write_image(
        filesystem: fs.FileSystem, base_path: str, path: str, content: bytes
    ) -> str:
        # Prevent path traversal, since paths are built from shop-supplied codes.
        if any(segment in ("", ".", "..") for segment in path.split("/")):
            return "failed"
        target_path = posixpath.join(base_path, path)
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f".{uuid.uuid4().hex}"
        )
        try:
            if filesystem.get_file_info(target_path).type != fs.FileType.NotFound:
                return "present"
            filesystem.create_dir(posixpath.dirname(target_path))
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            filesystem.move(temp_path, target_path)
        except (OSError, pa.ArrowInvalid):
            return "failed"
        return "written"

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(root)
        for batch in batches:
            rows = zip(
                batch["image_path"].to_pylist(), batch["image_bytes"], strict=True
            )
            outcomes = [
                write_image(filesystem, base_path, path, content.as_py())
                for path, content in rows
            ]
            yield pa.record_batch(
                {
                    "image_path": batch["image_path"],
                    "outcome": pa.array(outcomes, pa.string()),
                }
            )

    outcomes_df = images_df.select("image_path", "image_bytes").mapInArrow(
        write_batches, "image_path string, outcome string"
    )
    return materialize(outcomes_df, "exported-images")
