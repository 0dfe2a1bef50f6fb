"""Queries over the raw offer feed: individual cleaning steps and per-run reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsift.functions.sql import timestamp
from shelfsift.operators import cleaning, history, reports
from shelfsift.operators.rows import union_all, deduplicate_by_id
from shelfsift.plans import feed
from shelfsift.queries import LOAD_TIME
from shelfsift.schemas import PRODUCT_KEY, RUN
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import read_raw_offers, read_table


def _read_cleaned_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_offers(read_raw_offers(spark, data_dir))


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer's price and old price into exact amounts, or null if unparseable."""
    return _read_cleaned_offers(spark, data_dir).select(
        "offer_id", "price", "old_price"
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and trim each offer's name, brand and categories."""
    columns = ("offer_id", "name", "brand_name", "category", "sub_category")
    return _read_cleaned_offers(spark, data_dir).select(*columns)


def clean_offers_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's price and name under the legacy loader's rules, and its price under current rules."""
    comparison = cleaning.with_legacy_values(_read_cleaned_offers(spark, data_dir))
    return comparison.select(
        "offer_id", "legacy_price", "price", "price_differs", "legacy_name"
    )


def resolve_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each offer's product and image links to absolute URLs."""
    return _read_cleaned_offers(spark, data_dir).select("offer_id", "url", "image_url")


def assign_image_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage path of each offer's image, or '' if it has none."""
    return _read_cleaned_offers(spark, data_dir).select(
        "offer_id", "image_url", "image_path"
    )


def split_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route offers to retailer tables or quarantine, and return each reject reason (null if accepted)."""
    written = feed.save_offers(
        read_raw_offers(spark, data_dir), Warehouse.at(spark, output)
    )
    return union_all(written).select("offer_id", "retailer", "reject_reason")


def clean_offer_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and save the feed, and return the valid offers as stored in the retailer tables."""
    offers, _ = feed.save_offers(
        read_raw_offers(spark, data_dir), Warehouse.at(spark, output)
    )
    return offers


def conform_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Validate each cleaned offer against the product table's length limits and unique key."""
    raw_offers = read_raw_offers(spark, data_dir)
    return feed.conform_offers(
        raw_offers, Warehouse.at(spark, output), load_time
    ).selectExpr(
        "offer_id",
        *PRODUCT_KEY,
        "verdict",
        "bad_column",
        f"if(verdict = 'ok', {timestamp(load_time)}, NULL) AS insert_date",
    )


def first_seen_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first observation per run, with its source listing and categories."""
    deduplicated = deduplicate_by_id(read_raw_offers(spark, data_dir), "offer_id")
    columns = (*RUN, "url", "offer_id", "found_on", "category", "sub_category")
    return cleaning.first_sightings(
        cleaning.with_absolute_urls(deduplicated).select(*columns)
    )


def count_run_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offer counts and completeness metrics for each run."""
    return reports.count_offers_per_run(_read_cleaned_offers(spark, data_dir))


def count_saved_offers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collect the :func:`count_run_items` metrics while saving offers to the retailer tables."""
    raw_offers = read_raw_offers(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    feed.save_offers(raw_offers, warehouse, count=True)
    return feed.read_saved_counts(warehouse)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that were added, removed or repriced between consecutive full crawls."""
    offers = cleaning.accepted(_read_cleaned_offers(spark, data_dir))
    return history.diff_consecutive_runs(
        offers, runs=read_table(spark, data_dir, "raw_offers")
    )
