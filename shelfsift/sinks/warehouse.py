"""The warehouse directory and the registry of output tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfsift.operators.rows import Partition
from shelfsift.schemas import PRODUCT_KEY, RUN, OBSERVATION_KEY
from shelfsift.session import run_concurrently, scratch_folder
from shelfsift.sinks.buckets import BucketedSnapshotTable
from shelfsift.sinks.changes import ChangeFeed
from shelfsift.sinks.versions import (
    AppendOnlyTable,
    PreparedWrite,
    RunSnapshotTable,
    SnapshotTable,
)

_SNAPSHOT_BY_RETAILER = partial(SnapshotTable, partition_by=["retailer"])
_BUCKETED_SNAPSHOT = partial(
    BucketedSnapshotTable, key="url", partition_by=["retailer"]
)
_SNAPSHOT_BY_RUN = partial(RunSnapshotTable, partition_by=RUN)
_APPEND_BY_RUN = partial(AppendOnlyTable, partition_by=RUN)
_APPEND_BY_RETAILER = partial(AppendOnlyTable, partition_by=["retailer"])
_PRODUCT_FEED = partial(ChangeFeed, keys=PRODUCT_KEY)
_OFFER_FEED = partial(ChangeFeed, keys=[*RUN, "url"])
_FINDING_FEED = partial(ChangeFeed, keys=[*OBSERVATION_KEY, "url"], partition_by=RUN)

# Maps each output table to its table type and storage layout.
TABLES = {
    # Captures
    "cached_files": partial(
        AppendOnlyTable, partition_by=["outcome", "retailer", "run_id", "stage"]
    ),
    # Crawls of captured pages
    "offers": _SNAPSHOT_BY_RUN,  # offers extracted by full runs
    "rejects": _SNAPSHOT_BY_RUN,  # rejected offers and unparseable pages from full runs
    "waiting_offers": _SNAPSHOT_BY_RUN,  # full-run offers still missing a product page
    "wanted_images": _SNAPSHOT_BY_RUN,  # images referenced by full-run offers, deduplicated by path
    "full_runs": SnapshotTable,  # counts per full run
    "price_updates": _SNAPSHOT_BY_RUN,  # prices extracted by price-only runs
    "price_rejects": _SNAPSHOT_BY_RUN,
    "prices_runs": SnapshotTable,
    "listing_offers": _SNAPSHOT_BY_RUN,  # offers from single-listing crawls, by start URL
    "listing_rejects": _SNAPSHOT_BY_RUN,
    "callback_offers": _SNAPSHOT_BY_RUN,  # offers from callback-based crawls
    "callback_rejects": _SNAPSHOT_BY_RUN,  # rejected items, and pages on which a callback raised an exception
    "uncaptured_listings": SnapshotTable,  # URLs from the latest list that no run has captured
    "uncached_pages": _SNAPSHOT_BY_RUN,  # pages that a run needs and that are also missing from earlier runs
    "frontier": _SNAPSHOT_BY_RETAILER,  # pages linked from captured pages, for the fetcher
    # Raw offer feed
    "feed_offers": _APPEND_BY_RUN,
    "feed_rejects": _APPEND_BY_RUN,
    "offers_with_specs": _SNAPSHOT_BY_RUN,
    "offers_without_specs": _SNAPSHOT_BY_RUN,
    "conformed_products": _SNAPSHOT_BY_RETAILER,  # offers that meet the product table's constraints, in its schema
    "nonconforming_offers": _SNAPSHOT_BY_RETAILER,
    # Product table
    "products": _BUCKETED_SNAPSHOT,
    "overlong_offers": _APPEND_BY_RUN,  # offers excluded from a load for exceeding length limits
    "load_report": SnapshotTable,  # counts from the latest load
    "unmatched_updates": _SNAPSHOT_BY_RETAILER,  # URLs with a price but no matching product in the latest refresh
    "respelled_urls": _SNAPSHOT_BY_RETAILER,  # URLs matched to a variant spelling by the latest job with a collation
    "added_columns": SnapshotTable,  # most recently added specification columns
    "article_sheets": SnapshotTable,  # specifications per article, across all shops
    "price_history": _SNAPSHOT_BY_RETAILER,
    "database_refusals": _APPEND_BY_RETAILER,  # rows rejected by the SQL database
    "database_columns": SnapshotTable,  # columns most recently added to or rejected by the database
    # Images
    "image_files": _SNAPSHOT_BY_RETAILER,  # latest file listing of the image directory
    "image_downloads": _SNAPSHOT_BY_RETAILER,  # missing images, for the fetcher
    "image_store": _APPEND_BY_RETAILER,  # image bytes by path
    "failed_images": _SNAPSHOT_BY_RETAILER,  # required images with no successful download
    # Crawl logs
    "unseen_requests": _SNAPSHOT_BY_RETAILER,  # queued but not captured, for the fetcher
    "captured_addresses": _APPEND_BY_RUN,  # fingerprints of captured requests
    "product_sketches": SnapshotTable,  # sketch of the priced products per shop and night
    # Nightly stream
    "base_products": _BUCKETED_SNAPSHOT,  # snapshot of the product table when the stream first started
    "pages": partial(
        ChangeFeed, keys=[*RUN, "response_id"], partition_by=RUN
    ),  # parsed pages, without bodies
    "full_findings": _FINDING_FEED,  # outcome of each product card in a full run
    "prices_findings": _FINDING_FEED,
    "first_offers": _PRODUCT_FEED,  # first offer per product across all runs
    "last_page_prices": _PRODUCT_FEED,  # latest price per product across all runs
    # Other streams
    "product_changes": _PRODUCT_FEED,  # first-seen and last-seen time and price per product
    "last_updates": _PRODUCT_FEED,  # latest price update per product
    "new_products": _PRODUCT_FEED,
    "completed_offers": _OFFER_FEED,
    "pending_offers": _OFFER_FEED,
    "price_steps": partial(
        ChangeFeed, keys=[*PRODUCT_KEY, "day", "fetched_at"], partition_by=["day"]
    ),
    "last_prices": _PRODUCT_FEED,  # latest price_steps row per product
    "price_drops": partial(ChangeFeed, keys=[*PRODUCT_KEY, "fetched_at"]),
    "fetch_health": partial(ChangeFeed, keys=["retailer", "window_start"]),
    # Models
    "category_model": SnapshotTable,
    "category_accuracy": SnapshotTable,
    "price_model": SnapshotTable,
    "suspect_prices": _SNAPSHOT_BY_RETAILER,
    "match_model": SnapshotTable,  # path to the current model
    "match_accuracy": SnapshotTable,
}


@dataclass(frozen=True)
class Warehouse:
    """A directory on shared storage with one subdirectory per table: ``warehouse["offers"].read()``.

    ``buckets`` sets the bucket count for the next write of the product table; it defaults to the existing count.
    """

    spark: SparkSession
    folder: str
    buckets: int | None = None

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Warehouse:
        """Open the warehouse at ``folder``, or create an empty one in the shared scratch directory if it is None."""
        return cls(spark, folder or scratch_folder(spark, "warehouse"))

    def __getitem__(
        self, name: str
    ) -> SnapshotTable | RunSnapshotTable | AppendOnlyTable | ChangeFeed:
        options = (
            {"buckets": self.buckets} if TABLES[name] is _BUCKETED_SNAPSHOT else {}
        )
        return TABLES[name](self.spark, self.path(name), **options)

    def write(
        self, tables: Mapping[str, DataFrame], runs: Collection[Partition] = ()
    ) -> dict[str, PreparedWrite]:
        """Write a new version of each table. For tables versioned per run, only ``runs`` are replaced.

        The tables are staged concurrently, then published in the given order once all are staged,
        so a staging failure leaves every table unchanged.
        """

        def prepare(name: str) -> PreparedWrite:
            table, df = self[name], tables[name]
            return (
                table.prepare_runs(df, runs)
                if isinstance(table, RunSnapshotTable)
                else table.prepare(df)
            )

        writes = run_concurrently(
            self.spark, *(partial(prepare, name) for name in tables)
        )
        return {
            name: write.publish() for name, write in zip(tables, writes, strict=True)
        }

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root, e.g. for a model or a checkpoint."""
        return "/".join([self.folder.rstrip("/"), *parts])
