"""Queries that list missing product images, store them and audit the image directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsift.operators.images import audit_image_files, find_duplicate_images
from shelfsift.plans.images import list_downloads, store_images
from shelfsift.sinks.image_folder import export_images
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import read_raw_offers, read_table


def missing_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return images referenced by valid offers but missing from the image directory, deduplicated by path."""
    files = read_table(spark, data_dir, "image_files")
    return list_downloads(
        read_raw_offers(spark, data_dir), files, Warehouse.at(spark, output)
    )


def store_product_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store missing images from the captured downloads and return each one's outcome and metadata."""
    warehouse = Warehouse.at(spark, output)
    missing = missing_images(spark, data_dir, warehouse.folder)
    outcomes = store_images(missing, read_table(spark, data_dir, "images"), warehouse)
    return outcomes.select("image_path", "image_url", "outcome", "n_bytes", "sha256")


def export_image_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each stored image to its path under the warehouse's ``files`` directory."""
    warehouse = Warehouse.at(spark, output)
    store_product_images(spark, data_dir, warehouse.folder)
    return export_images(warehouse["image_store"].read(), warehouse.path("files"))


def find_placeholder_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder images, identified by identical content across several image URLs."""
    return find_duplicate_images(read_table(spark, data_dir, "images"))


def audit_image_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, empty and orphaned files in the image directory."""
    files = read_table(spark, data_dir, "image_files")
    return audit_image_files(read_table(spark, data_dir, "products"), files)
