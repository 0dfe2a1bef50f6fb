"""End-to-end crawls: from captured pages to offer tables, price updates and the product table."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfsift.operators.catalog import CATALOG_COLUMNS, FULL_MODE, PRICES_MODE
from shelfsift.operators.products import extended, fitting
from shelfsift.operators.rows import union_all
from shelfsift.operators.specs import get_crawled_spec_maps, unpivot_spec_columns
from shelfsift.plans.callbacks import run_callbacks
from shelfsift.plans.crawl import CrawlResult, run_crawl, run_frontier
from shelfsift.plans.database import SqlCatalog
from shelfsift.plans.listings import run_one_listing, run_url_list
from shelfsift.plans.products import add_spec_columns
from shelfsift.queries import LOAD_TIME
from shelfsift.queries.products import DATES, DESCRIPTION, loaded_view, refreshed_view
from shelfsift.schemas import PRODUCT_KEY, SCHEMAS, OBSERVATION_KEY
from shelfsift.session import materialize
from shelfsift.shops import (
    CARDSHOP,
    FEEDSHOP,
    GRIDSHOP,
    GRIDSHOP_WITH_DETAILS,
    HITSHOP,
    MIXSHOP,
    TAGSHOP,
    Shop,
)
from shelfsift.shops.example_callbacks import FEED_CALLBACKS
from shelfsift.shops.examples import HTML_EXAMPLE, JSON_EXAMPLE
from shelfsift.sinks.database import Database, open_database
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import create_empty_df, read_responses, read_table


def _run_crawl(
    spark: SparkSession, data_dir: str, output: str | None, **options: Any
) -> CrawlResult:
    responses = read_responses(spark, data_dir)
    settings = read_table(spark, data_dir, "shops")
    return run_crawl(responses, settings, Warehouse.at(spark, output), **options)


def _crawl_shop_offers(
    shop: Shop, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    offers = _run_crawl(
        spark, data_dir, output, shops=[shop], spec_columns=True
    ).accepted
    return offers.select(*CATALOG_COLUMNS, *shop.extra_columns)


def crawl_hitshop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return hitshop offers: each product's first search hit, with specs from its product page."""
    return _crawl_shop_offers(HITSHOP, spark, data_dir, output)


def crawl_feedshop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return feedshop offers: every listing entry, with categories from the menu."""
    return _crawl_shop_offers(FEEDSHOP, spark, data_dir, output)


def crawl_cardshop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return cardshop offers: every item card, with categories from the menu."""
    return _crawl_shop_offers(CARDSHOP, spark, data_dir, output)


def crawl_gridshop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return gridshop offers: every card before a listing starts repeating, with categories from the menu."""
    return _crawl_shop_offers(GRIDSHOP, spark, data_dir, output)


def crawl_gridshop_with_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return gridshop offers and specs extracted from each listed product's page."""
    return _crawl_shop_offers(GRIDSHOP_WITH_DETAILS, spark, data_dir, output)


def crawl_mixshop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return mixshop offers from the product pages linked by its menu and three listing layouts."""
    return _crawl_shop_offers(MIXSHOP, spark, data_dir, output)


def crawl_tagshop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return tagshop offers: each on-site product's first card, with specs from its product page."""
    return _crawl_shop_offers(TAGSHOP, spark, data_dir, output)


def build_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract offers from every shop's full runs in a single pass over the captured responses."""
    return _run_crawl(spark, data_dir, output).accepted.select(*CATALOG_COLUMNS)


def crawl_with_cache(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return full-run offers with their source run IDs, filling in missing pages from earlier runs."""
    offers = _run_crawl(spark, data_dir, output, cache=True).accepted
    return offers.selectExpr(
        *CATALOG_COLUMNS, "page_run_id", "nullif(detail_run_id, '') AS detail_run_id"
    )


def crawl_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return full-crawl rejects: invalid first observations, off-site cards and URLs of unparseable pages."""
    rejects = _run_crawl(spark, data_dir, output).written["rejects"].read()
    return rejects.selectExpr(
        *OBSERVATION_KEY,
        "if(pos IS NULL, found_on, url) AS url",
        "reject_reason AS reason",
    )


def offers_waiting_for_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return offers that are pending until their product page is captured, with that page's URL."""
    result = _run_crawl(
        spark,
        data_dir,
        output,
        shops=[HITSHOP, MIXSHOP, TAGSHOP, GRIDSHOP_WITH_DETAILS],
    )
    return (
        result.written["waiting_offers"]
        .read()
        .select(*OBSERVATION_KEY, "url", "detail_url", "waiting_since")
    )


def store_crawled_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the missing images referenced by the full crawl and return each one's outcome and metadata."""
    downloads = read_table(spark, data_dir, "images")
    files = read_table(spark, data_dir, "image_files")
    outcomes = _run_crawl(
        spark, data_dir, output, downloads=downloads, image_files=files
    ).images
    return outcomes.select(
        "image_path", "retailer", "image_url", "outcome", "n_bytes", "sha256"
    )


def crawl_url_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return offers reachable from the manually maintained listing URLs, each with its nearest start URL."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("url_lines", "responses", "shops")
    )
    return run_url_list(*tables, Warehouse.at(spark, output)).select(
        *CATALOG_COLUMNS, "start_url", "hops"
    )


def crawl_one_listing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    retailer: str | None = None,
    listing_url: str | None = None,
) -> DataFrame:
    """Return offers reachable from one listing, which defaults to each shop's ``listing_page``."""
    offers = run_one_listing(
        read_responses(spark, data_dir),
        read_table(spark, data_dir, "shops"),
        Warehouse.at(spark, output),
        retailer=retailer,
        listing_url=listing_url,
    )
    return offers.select(*CATALOG_COLUMNS, "hops")


def crawl_custom_shop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load a new product table using the two shop profiles in :mod:`shelfsift.shops.examples`."""
    result = _run_crawl(
        spark,
        data_dir,
        output,
        shops=[JSON_EXAMPLE, HTML_EXAMPLE],
        initial_products=create_empty_df(spark, SCHEMAS["products"]),
        load_time=load_time,
    )
    return result.products.select(*DESCRIPTION, "observed_at")


def crawl_with_callbacks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return feedshop offers from :mod:`shelfsift.shops.example_callbacks`, plus pages where a callback raised."""
    responses = read_responses(spark, data_dir)
    settings = read_table(spark, data_dir, "shops")
    offers, rejects = run_callbacks(
        responses,
        settings,
        Warehouse.at(spark, output),
        FEEDSHOP.retailer,
        FEED_CALLBACKS,
    )
    failed_pages = rejects.filter("error IS NOT NULL")
    errors = failed_pages.selectExpr(
        *OBSERVATION_KEY, "found_on AS url", "hops", "reject_reason AS outcome"
    )
    return union_all(
        [offers.selectExpr(*CATALOG_COLUMNS, "hops", "'offer' AS outcome"), errors]
    )


def crawl_frontier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the listings, next pages and product pages that each run has discovered but not captured."""
    responses = read_responses(spark, data_dir)
    settings = read_table(spark, data_dir, "shops")
    return run_frontier(responses, settings, Warehouse.at(spark, output))


def load_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Insert new products found by the full runs and return the product table."""
    existing = read_table(spark, data_dir, "products")
    result = _run_crawl(
        spark, data_dir, output, initial_products=existing, load_time=load_time
    )
    return loaded_view(result.products, existing, "specs")


def load_crawled_spec_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load products with one ``specs_`` column per crawled key and return the populated values, unpivoted."""
    existing = read_table(spark, data_dir, "products")
    warehouse = Warehouse.at(spark, output)
    offers = _run_crawl(
        spark,
        data_dir,
        warehouse.folder,
        initial_products=existing,
        load_time=load_time,
    ).accepted
    widened = add_spec_columns(
        get_crawled_spec_maps(fitting(offers), [TAGSHOP]), existing, warehouse
    )
    return extended(
        unpivot_spec_columns(widened),
        loaded_view(widened, existing).select(*PRODUCT_KEY, "is_new"),
    )


def crawl_to_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = LOAD_TIME,
    database: Database | None = None,
) -> DataFrame:
    """Seed a SQL database with the stored products, apply the full then price-only runs, and return its rows.

    If ``database`` is omitted, a local session uses an embedded database for the duration of the call.
    """
    warehouse = Warehouse.at(spark, output)
    with open_database(spark, database) as target:
        catalog = SqlCatalog(target, warehouse)
        catalog.insert(read_table(spark, data_dir, "products"))
        for mode in (FULL_MODE, PRICES_MODE):
            _run_crawl(
                spark,
                data_dir,
                warehouse.folder,
                mode=mode,
                database=catalog,
                load_time=load_time,
            )
        return materialize(
            catalog.read().select(*DESCRIPTION, "specs", *DATES), "database"
        )


def extract_price_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract prices from the listing pages of all price-only runs."""
    return _run_crawl(spark, data_dir, output, mode=PRICES_MODE).accepted


def refresh_prices_from_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Apply the price-only runs to the product table and return its prices."""
    existing = read_table(spark, data_dir, "products")
    result = _run_crawl(
        spark,
        data_dir,
        output,
        mode=PRICES_MODE,
        initial_products=existing,
        load_time=load_time,
    )
    return refreshed_view(result.products, existing)
