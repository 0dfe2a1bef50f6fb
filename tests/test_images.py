"""Tests for storing images idempotently and exporting them as individual files."""

import os
from contextlib import nullcontext
from itertools import repeat
from unittest.mock import patch

from shelfsift.operators.images import find_unstored_images
from shelfsift.plans.images import store_images, write_file_inventory
from shelfsift.sinks.image_folder import export_images
from shelfsift.sources.image_folder import ImageFolderReader, list_image_files
from tests.expected import assert_same_rows
from tests.rows import at, make_df


def test_retry_stores_only_missing_images_without_overwriting(spark, warehouse):
    requested_images = spark.sql("""
        SELECT * FROM VALUES ('images/s/1', 'a', 's'), ('images/t/2', 'a', 't'), ('images/t/3', 'b', 't')
        AS wanted (image_path, image_url, retailer)
    """)

    def store_downloads(**downloads):
        images = [
            {"image_url": url, "image_bytes": content}
            for url, content in downloads.items()
        ]
        store_images(requested_images, make_df(spark, "images", images), warehouse)
        stored = [
            (row.image_path, row.image_bytes)
            for row in warehouse["image_store"].read().collect()
        ]
        return sorted(stored), [
            row.image_path for row in warehouse["failed_images"].read().collect()
        ]

    initial_images = [("images/s/1", b"\x00old"), ("images/t/2", b"\x00old")]
    assert store_downloads(a=b"\x00old", b=b"") == (initial_images, ["images/t/3"])
    assert store_downloads(a=b"new", b=b"late") == (
        [*initial_images, ("images/t/3", b"late")],
        [],
    )
    partition_dirs = {
        path.split("/")[-2] for path in warehouse["image_store"].read().inputFiles()
    }
    assert partition_dirs == {"retailer=s", "retailer=t"}


def test_export_writes_complete_files_and_rejects_path_traversal(spark, tmp_path):
    root = tmp_path / "root"
    (root / "images/s").mkdir(parents=True)
    (root / "images/s/kept.jpg").write_bytes(b"old")
    (root / "images/s/empty.jpg").write_bytes(b"")
    (root / "images/s/_B.jpg").write_bytes(b"b")
    outcomes = {
        "images/s/kept.jpg": "present",
        "images/t/a b+%20.gz": "written",
        "images/../../escaped.jpg": "failed",
        "images/s/" + "n" * 300: "failed",
    }
    downloads = [{"image_url": path, "image_bytes": b"\xffnew"} for path in outcomes]
    images = make_df(spark, "images", downloads).withColumnRenamed(
        "image_url", "image_path"
    )

    assert dict(export_images(images, str(root)).collect()) == outcomes
    assert (root / "images/t/a b+%20.gz").read_bytes() == b"\xffnew"
    assert not (tmp_path / "escaped.jpg").exists()
    inventory = list_image_files(spark, str(root)).select("image_path", "n_bytes")
    sizes = {"s/kept.jpg": 3, "s/empty.jpg": 0, "s/_B.jpg": 1, "t/a b+%20.gz": 4}
    assert dict(inventory.collect()) == {
        f"images/{path}": size for path, size in sizes.items()
    }


def test_inventory_lists_each_file_once_without_modifying_it(
    spark, warehouse, tmp_path
):
    names = [
        *(f"{number}.jpg" for number in range(500)),
        ".hidden",
        "_SUCCESS",
        "no extension",
        "صورة.PNG",
    ]
    (tmp_path / "images/Big/inner").mkdir(parents=True)
    (tmp_path / "images/empty").mkdir()
    (tmp_path / "images/stray.jpg").touch()
    for size, name in enumerate(names):
        (tmp_path / "images/Big" / name).write_bytes(bytes(size))
        os.utime(tmp_path / "images/Big" / name, (0, at(1, size).timestamp()))
    expected = [
        {
            "image_path": f"images/Big/{name}",
            "retailer": "Big",
            "n_bytes": size,
            "modified_at": at(1, size),
        }
        for size, name in enumerate(names)
    ]
    assert_same_rows(write_file_inventory(tmp_path.as_uri(), warehouse), expected)
    assert_same_rows(
        list_image_files(spark, str(tmp_path), tasks_per_folder=3, files_per_batch=7),
        expected,
    )
    requested = make_df(
        spark,
        "image_files",
        [{"image_path": f"images/Big/{number}.jpg"} for number in (0, 500)],
    )
    assert [
        row.image_path
        for row in find_unstored_images(
            requested, warehouse["image_files"].read()
        ).collect()
    ] == ["images/Big/500.jpg"]
    assert write_file_inventory(str(tmp_path), warehouse, "nowhere").collect() == []


def test_reader_yields_batch_before_scanning_entire_folder(tmp_path):
    (tmp_path / "images/s").mkdir(parents=True)
    (tmp_path / "images/s/1.jpg").touch()
    (entry,) = os.scandir(bytes(tmp_path / "images/s"))
    reader = ImageFolderReader(
        str(tmp_path), "images", tasks_per_folder=1, files_per_batch=50
    )
    with patch("os.scandir", lambda folder: nullcontext(repeat(entry))):
        assert len(next(reader.read(*reader.partitions()))) == 50


def test_non_local_filesystem_uses_one_task_per_folder():
    reader = ImageFolderReader(
        "mock:///root", "images", tasks_per_folder=4, files_per_batch=2
    )
    sizes = {
        "images/s/1.jpg": 3,
        "images/s/_2": 0,
        "images/s/.3": 1,
        "images/t/4.jpg": 2,
    }
    for folder in ("s/inner", "t"):
        reader._files.create_dir(f"root/images/{folder}")
    for path, size in sizes.items():
        with reader._files.open_output_stream(f"root/{path}") as file:
            file.write(bytes(size))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert list(map(len, batches)) == [2, 1, 1]
    assert {
        row["image_path"]: row["n_bytes"]
        for batch in batches
        for row in batch.to_pylist()
    } == sizes
