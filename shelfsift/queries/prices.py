"""Price reports: history, discounts, distributions and cross-shop comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsift.operators import history, price_levels, products, reports, sketches
from shelfsift.plans.products import LOG_ORDER
from shelfsift.plans.summaries import record_products
from shelfsift.queries import LOAD_TIME
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import read_table


def price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the price history lost to overwrites, with one row per product and period of constant price."""
    periods = history.build_price_periods(read_table(spark, data_dir, "price_updates"))
    return Warehouse.at(spark, output)["price_history"].replace(periods)


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per shop and category between nightly runs, using products priced in both."""
    updates = read_table(spark, data_dir, "price_updates")
    return price_levels.compute_price_index(
        updates, read_table(spark, data_dir, "products")
    )


def top_discounts(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the largest discounts per shop and category, using the latest prices."""
    latest = products.last_updates(
        read_table(spark, data_dir, "price_updates"), LOG_ORDER
    )
    existing = read_table(spark, data_dir, "products")
    current = products.apply_updates(existing, latest, "fetched_at", LOAD_TIME)
    offer_columns = ("url", "name", "price", "old_price", "percent_off")
    ranked = reports.rank_top_discounts(current, places)
    return ranked.select("retailer", "locale", "category", "place", *offer_columns)


def audit_discount_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often discount labels are inconsistent with the listed prices in each run."""
    return reports.label_audit(read_table(spark, data_dir, "price_updates"))


def audit_old_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each strikethrough price was ever charged before it was first displayed."""
    return history.old_price_audit(read_table(spark, data_dir, "price_updates"))


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product counts and prices at every level of each shop's category tree."""
    return reports.summarize_categories(read_table(spark, data_dir, "products"))


def compare_shop_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products sold by multiple shops on model code and find the cheapest shop for each."""
    return reports.shop_price_comparison(read_table(spark, data_dir, "products"))


def approx_distinct_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct product counts per nightly run, per shop and overall.

    Sketches for the runs in ``data_dir`` are merged into those already stored in ``output``, so
    the totals include earlier runs without rereading their updates.
    """
    updates = read_table(spark, data_dir, "price_updates")
    return sketches.estimate_products(
        record_products(updates, Warehouse.at(spark, output))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per run to reveal misparsed prices and shop-wide shifts."""
    return sketches.estimate_price_quantiles(
        read_table(spark, data_dir, "price_updates")
    )
