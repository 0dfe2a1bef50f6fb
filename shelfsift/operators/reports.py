"""Reports on run health and catalog prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions import money, text
from shelfsift.operators.requests import IS_CAPTURED
from shelfsift.operators.rows import (
    aggregate,
    block_filter_pushdown,
    join_lookup,
    with_sql,
)
from shelfsift.schemas import RUN

HEALTH_COLUMNS = (
    "fetch_id",
    "retailer",
    "status",
    "n_bytes",
    "latency_ms",
    "fetched_at",
)

_CATEGORY_ROLLUP_KEY = (
    "retailer",
    "locale",
    "currency",
    "depth",
    "category",
    "sub_category",
)


def count_offers_per_run(cleaned_offers: DataFrame) -> DataFrame:
    """Count the valid and rejected offers per run, and the missing fields among the valid ones.

    A jump in these counts, or in ``item_change`` relative to the previous run, is usually the first
    sign that a shop has changed its layout.
    """
    is_valid = "reject_reason IS NULL"
    counts = aggregate(
        cleaned_offers,
        RUN,
        n_items=f"count_if({is_valid})",
        n_rejected="count(reject_reason)",
        n_products=f"count(DISTINCT if({is_valid}, url, NULL))",
        n_no_name=f"count_if({is_valid} AND name IS NULL)",
        n_no_code=f"count_if({is_valid} AND ean IS NULL)",
        n_no_category=f"count_if({is_valid} AND category IS NULL)",
        n_no_image=f"count_if({is_valid} AND image_url IS NULL)",
        n_on_sale=f"count_if({is_valid} AND old_price > price)",
    )
    return with_item_change(counts)


def with_item_change(counts: DataFrame) -> DataFrame:
    """Add ``item_change``, the change in ``n_items`` since the shop's previous run (null for its first)."""
    previous_count = "lag(n_items) OVER (PARTITION BY retailer, locale ORDER BY run_id)"
    return with_sql(counts, item_change=f"n_items - {previous_count}")


def fetch_health(fetches: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Count distinct successful, throttled and failed fetches per retailer and tumbling window."""
    epoch_seconds = "unix_seconds(fetched_at)"
    windowed = with_sql(
        fetches.select(*HEALTH_COLUMNS).distinct(),
        window_start=f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {window_seconds}))",
    )
    n_ok = f"count_if({IS_CAPTURED})"
    n_throttled = "count_if(status = 429)"
    return aggregate(
        windowed,
        ["retailer", "window_start"],
        n_fetches="count(*)",
        n_ok=n_ok,
        n_throttled=n_throttled,
        n_failed=f"count(*) - {n_ok} - {n_throttled}",
        total_bytes="coalesce(sum(n_bytes), 0)",
        mean_latency_ms="avg(latency_ms)",
    )


def rank_top_discounts(products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by ``percent_off`` per retailer, locale and category, ranked in ``place``.

    Spark applies the limit in each task before the shuffle, so a very large category does not cause skew.
    """
    on_sale = with_sql(
        products.filter("price > 0 AND price < old_price"),
        percent_off=f"CAST({money.percent_off('price', 'old_price')} AS int)",
    )
    rank = """row_number() OVER (PARTITION BY retailer, locale, category
                                  ORDER BY percent_off DESC, old_price - price DESC, url)"""
    return with_sql(on_sale, place=rank).filter(f"place <= {top_n}")


def label_audit(updates: DataFrame) -> DataFrame:
    """Compare the percentages on discount labels with the actual discounts, aggregated per run.

    A label is correct if it is within one percentage point of the discount computed from the prices.
    """
    label_percent = text.extract("discount", "(?<![0-9])([0-9]++) *%")
    actual_percent = money.percent_off("price", "old_price")
    distinct_updates = updates.select(
        "update_id", *RUN, "price", "old_price", "discount"
    ).distinct()
    discounts = with_sql(
        distinct_updates,
        claim=f"try_cast({label_percent} AS double)",
        real=f"if(price > 0 AND price < old_price, {actual_percent}, NULL)",
    )
    return aggregate(
        discounts,
        RUN,
        n_claims="count(claim)",
        n_baseless="count_if(claim IS NOT NULL AND real IS NULL)",
        n_overstated="count_if(claim > real + 1)",
        n_understated="count_if(claim < real - 1)",
        n_right="count_if(abs(claim - real) <= 1)",
    )


def summarize_categories(products: DataFrame) -> DataFrame:
    """Roll up counts and prices by shop (``depth`` 0), category (1) and sub-category (2), per currency."""
    rollup_rows = products.filter("price > 0").selectExpr(
        "retailer",
        "locale",
        "currency",
        """stack(3, 0, NULL, NULL, 1, category, NULL, 2, category, sub_category)
           AS (depth, category, sub_category)""",
        "nullif(brand_name, '') AS brand_name",
        "price",
        "old_price",
    )
    totals = aggregate(
        rollup_rows,
        _CATEGORY_ROLLUP_KEY,
        n_products="count(*)",
        n_brands="count(DISTINCT brand_name)",
        n_on_sale="count_if(old_price > price)",
        min_price="min(price)",
        max_price="max(price)",
    )
    return join_lookup(
        totals,
        compute_median_prices(rollup_rows, _CATEGORY_ROLLUP_KEY),
        _CATEGORY_ROLLUP_KEY,
    ).select(
        *_CATEGORY_ROLLUP_KEY,
        "n_products",
        "n_brands",
        "n_on_sale",
        "min_price",
        "median_price",
        "max_price",
    )


def compute_median_prices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median_price`` of positive prices per key, using the lower median for even counts.

    No task holds an entire group. A histogram of narrow price bands locates the band containing the
    median, and only the distinct prices in that band are sorted.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    price_counts = with_sql(
        aggregate(df, [*keys, "price"], n="count(*)"), band="floor(100 * ln(price))"
    )
    band_counts = with_sql(
        aggregate(price_counts, [*keys, "band"], n="sum(n)"),
        place=f"(sum(n) OVER ({partition_by}) + 1) div 2 - sum(n) OVER ({partition_by} ORDER BY band) + n",
    )
    median_bands = band_counts.filter("place BETWEEN 1 AND n").drop("n")
    cumulative_counts = with_sql(
        join_lookup(price_counts, median_bands, [*keys, "band"], "inner"),
        reached=f"sum(n) OVER ({partition_by} ORDER BY price)",
    )
    return aggregate(
        cumulative_counts.filter("reached >= place"), keys, median_price="min(price)"
    )


def shop_price_comparison(products: DataFrame) -> DataFrame:
    """Return the price range and cheapest offer per model code and currency sold by multiple shops."""
    with_model_code = with_sql(
        products.filter("price > 0"), model_code=text.model_code("name")
    )
    model_stats = aggregate(
        block_filter_pushdown(with_model_code, "model_code").filter(
            "model_code IS NOT NULL"
        ),
        ["model_code", "currency"],
        n_shops="count(DISTINCT retailer)",
        n_products="count(*)",
        max_price="max(price)",
        best="min(struct(price, retailer, url))",
    )
    return model_stats.filter("n_shops > 1").selectExpr(
        "model_code",
        "currency",
        "n_shops",
        "n_products",
        "best.price AS min_price",
        "max_price",
        "best.retailer AS best_retailer",
        "best.url AS best_url",
    )
