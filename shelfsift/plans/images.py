"""Image jobs: inventory existing files, list pending downloads, and store downloaded images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.operators.cleaning import IMAGE_DIRECTORY, accepted, clean_offers
from shelfsift.operators.images import (
    find_unstored_images,
    wanted_images,
    with_download_state,
    with_downloads,
)
from shelfsift.operators.rows import union_all, with_sql
from shelfsift.session import materialize
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.image_folder import list_image_files


def write_file_inventory(
    root: str, warehouse: Warehouse, directory: str = IMAGE_DIRECTORY
) -> DataFrame:
    """Write an inventory of the image files under ``root/directory``, which the other jobs take as ``files``."""
    return warehouse["image_files"].replace(
        list_image_files(warehouse.spark, root, directory)
    )


def list_downloads(
    raw_offers: DataFrame, files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the download list for a fetcher: every requested image path that is not in ``files``."""
    requested = wanted_images(accepted(clean_offers(raw_offers)), ["offer_id"])
    return warehouse["image_downloads"].replace(find_unstored_images(requested, files))


def store_offer_images(
    offers: DataFrame,
    order: Sequence[str],
    images: DataFrame,
    files: DataFrame | None,
    warehouse: Warehouse,
) -> DataFrame:
    """Run :func:`store_images` for the paths that offers reference and that are not in ``files``.

    Each path uses the first offer with a successful download, so one failure does not leave it empty.
    """
    candidates = offers.select("image_path", "image_url", "retailer", *order).filter(
        "image_path != ''"
    )
    candidates = with_download_state(
        candidates if files is None else find_unstored_images(candidates, files), images
    )
    return store_images(
        materialize(wanted_images(candidates, ["lacks_download", *order]), "wanted"),
        images,
        warehouse,
    )


def store_images(
    requested: DataFrame, images: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Store the downloaded bytes of each requested path once, and return every path's ``outcome``.

    The store is an append-only Parquet table partitioned by retailer, since billions of small files
    would overwhelm any file system. A path without a successful download is marked 'failed' and
    recorded for retry.
    """
    store = warehouse["image_store"]
    requested = requested.select("image_path", "image_url", "retailer")
    missing = (
        find_unstored_images(requested, store.read()) if store.exists() else requested
    )
    store.append(with_downloads(missing, images))

    stored = store.read().select("image_path", "n_bytes", "sha256")
    failed = warehouse["failed_images"].replace(find_unstored_images(requested, stored))
    return union_all(
        [
            with_sql(requested.join(stored, "image_path"), outcome="'stored'"),
            with_sql(failed, outcome="'failed'"),
        ]
    )
