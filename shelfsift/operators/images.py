"""Select the required product images, join them to their downloads, and audit the image store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions.sql import case_when
from shelfsift.operators.rows import (
    aggregate,
    block_filter_pushdown,
    first_per_key,
    join_lookup,
    with_sql,
)

_HAS_CONTENT = "length(image_bytes) > 0"
_FINGERPRINT = (
    "CAST(length(image_bytes) AS bigint) n_bytes",
    "sha2(image_bytes, 256) sha256",
)


def wanted_images(
    offers: DataFrame, order_by: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first offer that references each ``image_path``, overall or within each ``per`` group."""
    columns = dict.fromkeys(["image_path", "image_url", "retailer", *per, *order_by])
    image_refs = block_filter_pushdown(offers.select(*columns), "image_path").filter(
        "image_path != ''"
    )
    return first_per_key(image_refs, ["image_path", *per], order_by)


def find_unstored_images(required: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the required images whose path is not in ``stored``. An empty file counts as stored."""
    return required.join(stored.select("image_path"), "image_path", "left_anti")


def with_download_state(required: DataFrame, images: DataFrame) -> DataFrame:
    """Add ``lacks_download``, which is true if the image URL has no non-empty download."""
    counts = aggregate(
        images.filter(_HAS_CONTENT), ["image_url"], n_downloads="count(*)"
    )
    return with_sql(
        join_lookup(required, counts, ["image_url"]),
        lacks_download="n_downloads IS NULL",
    ).drop("n_downloads")


def with_downloads(required: DataFrame, images: DataFrame) -> DataFrame:
    """Add the bytes, length and hash of each image's first non-empty download, dropping images without one."""
    non_empty = images.filter(_HAS_CONTENT)
    downloads = aggregate(
        non_empty, ["image_url"], image_bytes="min_by(image_bytes, image_id)"
    )
    # Semi-join on the grouping key so that the bytes of unneeded downloads are not shuffled a second time.
    required_downloads = downloads.join(
        required.select("image_url").distinct(), "image_url", "left_semi"
    )
    return join_lookup(required, required_downloads, ["image_url"], "inner").selectExpr(
        "*", *_FINGERPRINT
    )


def find_duplicate_images(images: DataFrame, min_urls: int = 2) -> DataFrame:
    """Find identical images served by multiple URLs, such as a shop's "no picture" placeholder.

    Bytes are hashed in the task that reads them, and only the hashes are shuffled.
    """
    hashed = images.filter(_HAS_CONTENT).selectExpr("image_url", *_FINGERPRINT)
    url_counts = aggregate(
        hashed.distinct(),
        ["sha256", "n_bytes"],
        n_urls="count(*)",
        example_url="min(image_url)",
    )
    return url_counts.filter(f"n_urls >= {min_urls}")


def audit_image_files(products: DataFrame, files: DataFrame) -> DataFrame:
    """Return the image paths whose file is 'missing', 'empty', or an 'orphan' that no product references."""
    referenced = aggregate(
        products.filter("image_path != ''"), ["image_path"], n_products="count(*)"
    )
    problem = case_when(
        [
            ("n_bytes IS NULL", "'missing'"),
            ("n_products IS NULL", "'orphan'"),
            ("n_bytes = 0", "'empty'"),
        ],
        "NULL",
    )
    joined = referenced.join(
        files.select("image_path", "n_bytes"), "image_path", "full"
    )
    return joined.selectExpr(
        "image_path",
        f"{problem} AS problem",
        "coalesce(n_products, 0) AS n_products",
        "n_bytes",
    ).filter("problem IS NOT NULL")
