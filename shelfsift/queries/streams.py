"""Incremental jobs that replay stored input tables as multi-batch streams."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsift.queries import LOAD_TIME
from shelfsift.queries.products import DESCRIPTION
from shelfsift.schemas import PRICE_COLUMNS, PRODUCT_KEY, RUN
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import read_table
from shelfsift.streaming import health, offers, prices, sightings
from shelfsift.streaming.landing import replay_as_stream
from shelfsift.streaming.nightly import NightlyRefresh


def nightly_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Run the nightly job to insert new products and refresh prices, and return the product table."""
    return _run_nightly_stream(
        Warehouse.at(spark, output), data_dir, load_time, batch_by_batch=True
    )


def nightly_backlog_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Like :func:`nightly_refresh_stream`, but process each run once even if it spans multiple batches."""
    return _run_nightly_stream(
        Warehouse.at(spark, output), data_dir, load_time, batch_by_batch=False
    )


def _run_nightly_stream(
    warehouse: Warehouse, data_dir: str, load_time: datetime, batch_by_batch: bool
) -> DataFrame:
    shop_settings, existing_products = (
        read_table(warehouse.spark, data_dir, table) for table in ("shops", "products")
    )
    job = NightlyRefresh(shop_settings, existing_products, warehouse, load_time)
    products = job.run(
        replay_as_stream(warehouse, data_dir, "responses", most_rows_per_file=2000),
        batch_by_batch=batch_by_batch,
    )
    return products.select(*DESCRIPTION, "specs", "observed_at")


def stream_price_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Apply a stream of possibly late or duplicate price updates and return the resulting product prices."""
    warehouse = Warehouse.at(spark, output)
    updates = replay_as_stream(warehouse, data_dir, "price_updates")
    existing_products = read_table(spark, data_dir, "products")
    products = prices.refresh_from_stream(
        updates, existing_products, warehouse, load_time
    )
    return products.select(*PRODUCT_KEY, *PRICE_COLUMNS, "observed_at")


def stream_product_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each product's first-seen and last-seen time and price across the offer and update streams."""
    warehouse = Warehouse.at(spark, output)
    raw_offers, updates = (
        replay_as_stream(warehouse, data_dir, table)
        for table in ("raw_offers", "price_updates")
    )
    return sightings.track_product_changes(raw_offers, updates, warehouse)


def stream_price_drops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return an alert for every update that lowers a product's price by at least 10%."""
    warehouse = Warehouse.at(spark, output)
    updates = replay_as_stream(warehouse, data_dir, "price_updates")
    return prices.monitor_price_drops(updates, warehouse)


def stream_new_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return products from the offer stream that are not in the existing catalog."""
    warehouse = Warehouse.at(spark, output)
    raw_offers = replay_as_stream(warehouse, data_dir, "raw_offers")
    existing_products = read_table(spark, data_dir, "products")
    return offers.track_new_products(raw_offers, existing_products, warehouse)


def stream_offers_with_specs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the offer and specification streams, returning both matched and pending offers."""
    warehouse = Warehouse.at(spark, output)
    raw_offers = replay_as_stream(warehouse, data_dir, "raw_offers")
    spec_pairs = replay_as_stream(warehouse, data_dir, "spec_pairs")
    offers_with_specs = offers.match_specs(raw_offers, spec_pairs, warehouse)
    return offers_with_specs.select(*RUN, "url", "offer_id", "is_complete", "specs")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return page, throttling and failure metrics per shop in ten-minute windows."""
    warehouse = Warehouse.at(spark, output)
    fetches = replay_as_stream(warehouse, data_dir, "fetches")
    return health.monitor_fetch_health(fetches, warehouse)
