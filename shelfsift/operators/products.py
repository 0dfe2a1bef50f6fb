"""Product table maintenance: length validation, inserts and price updates.

Offers and updates are deduplicated to one row per product before they are joined to the table, so a product
that appears millions of times adds a single row to the join. The table is bucketed by URL and every join
with it uses that column, so only the other side is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfsift.functions.sql import case_when, identifier, struct_of, timestamp
from shelfsift.operators.rows import (
    aggregate,
    first_per_key,
    last_per_key,
    join_lookup,
    with_sql,
)
from shelfsift.schemas import OFFER_COLUMNS, PRICE_COLUMNS, PRODUCT_KEY, RUN, SCHEMAS
from shelfsift.sources.tables import create_empty_df

# Maximum length in characters of each product table column, in validation order.
LENGTH_LIMITS = {
    "url": 255,
    "name": 255,
    "category": 200,
    "currency": 25,
    "discount": 50,
    "brand_name": 150,
    "image_url": 255,
    "image_path": 255,
    "found_on": 255,
}

_KEY = list(PRODUCT_KEY)


def with_bad_column(offers: DataFrame) -> DataFrame:
    """Add ``bad_column``, the name of the first column that exceeds its length limit, or null."""
    length_checks = [
        (f"length({name}) > {limit}", f"'{name}'")
        for name, limit in LENGTH_LIMITS.items()
    ]
    return with_sql(offers, bad_column=case_when(length_checks, "NULL"))


def fitting(offers: DataFrame) -> DataFrame:
    """Return the offers within the product table's length limits. Values are never truncated."""
    return with_bad_column(offers).filter("bad_column IS NULL").drop("bad_column")


def select_overlong_offers(offers: DataFrame) -> DataFrame:
    """Return the offers that exceed a length limit, with ``bad_column`` and reject reason 'too_long'."""
    rejected = with_bad_column(offers).filter("bad_column IS NOT NULL")
    return with_sql(rejected, reject_reason="'too_long'")


def validate_offers(offers: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``verdict``: 'too_long', 'ok' for a product's first valid offer, or 'duplicate_key'.

    The ``order_by`` columns must uniquely identify each offer.
    """
    first_valid = first_per_key(
        fitting(offers).select(*_KEY, *order_by), _KEY, order_by
    )
    flagged = with_bad_column(offers).join(
        first_valid.selectExpr(*order_by, "true AS is_first"), list(order_by), "left"
    )
    verdict = case_when(
        [("bad_column IS NOT NULL", "'too_long'"), ("is_first", "'ok'")],
        "'duplicate_key'",
    )
    return with_sql(flagged, verdict=verdict).drop("is_first")


def as_products(
    offers: DataFrame, timestamp_column: str, load_time: datetime
) -> DataFrame:
    """Convert offers to the product table schema. ``timestamp_column`` holds each offer's observation time."""
    offer_columns = [
        name for name in (*OFFER_COLUMNS, "specs") if name in offers.columns
    ]
    products = offers.selectExpr(
        "retailer",
        "locale",
        *offer_columns,
        f"{timestamp(load_time)} AS insert_date",
        f"{timestamp(load_time)} AS update_date",
        f"{timestamp_column} AS observed_at",
    )
    empty_products = create_empty_df(offers.sparkSession, SCHEMAS["products"])
    return empty_products.unionByName(products, allowMissingColumns=True)


def first_offers(offers: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each product's first offer among those within the length limits."""
    return first_per_key(fitting(offers), _KEY, order_by)


def _join_on_product_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the product key, renaming the key columns of ``right`` to ``other_retailer`` and ``other_url``.

    Spark only uses bucketing if it covers every equi-join key, so the retailer is matched with a range predicate.
    """
    renamed = right.withColumnsRenamed({name: f"other_{name}" for name in _KEY})
    return left.join(
        renamed,
        expr("url = other_url AND retailer BETWEEN other_retailer AND other_retailer"),
        how,
    )


def mark_shuffle_side(df: DataFrame) -> DataFrame:
    """Force ``df`` to be the shuffled side of a join with the product table, without changing its rows.

    The output of an earlier join on URL is already partitioned, and Spark keeps that partitioning if it has
    more partitions than the table has buckets. A no-op expression on the URL makes Spark discard it.
    """
    return with_sql(df, url="url || ''")


def extended(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``right`` on the product key. Unmatched rows get nulls."""
    return _join_on_product_key(left, right, "left").drop("other_retailer", "other_url")


def unknown(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows whose retailer and URL have no match in the product table."""
    return _join_on_product_key(df, products.select(*_KEY), "left_anti")


def insert_new(products: DataFrame, candidates: DataFrame) -> DataFrame:
    """Insert the candidates (one per product) whose key is not yet in the product table.

    A single outer join scans the table once and places each new row in the task that writes its bucket.
    Spark loses the bucketing after such a join, so apply any other changes to both sides first.
    """
    aligned = mark_shuffle_side(
        products.limit(0).unionByName(candidates, allowMissingColumns=True)
    )
    joined = _join_on_product_key(
        products, aligned.selectExpr(*_KEY, "struct(*) AS candidate"), "full"
    )
    columns = map(identifier, products.columns)
    return joined.selectExpr(
        *(f"if(url IS NULL, candidate.{name}, {name}) AS {name}" for name in columns)
    )


def count_load_outcomes(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Count the offers per retailer that a load inserts, ignores or rejects as too long."""
    product_counts = aggregate(
        with_bad_column(offers),
        _KEY,
        n_fitting="count_if(bad_column IS NULL)",
        n_too_long="count(bad_column)",
    )
    n_inserted = "count_if(n_fitting > 0 AND is_known IS NULL)"
    return aggregate(
        extended(product_counts, products.selectExpr(*_KEY, "true AS is_known")),
        ["retailer"],
        n_inserted=n_inserted,
        n_ignored=f"sum(n_fitting) - {n_inserted}",
        n_too_long="sum(n_too_long)",
    )


def select_priced_updates(updates: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Select the key, price and ``order_by`` columns of the updates that have a URL and a price."""
    return updates.filter("url IS NOT NULL AND price IS NOT NULL").select(
        *_KEY, *PRICE_COLUMNS, *order_by
    )


def last_updates(updates: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each product's latest priced update. The first ``order_by`` column is its timestamp."""
    return last_per_key(select_priced_updates(updates, order_by), _KEY, order_by)


def apply_updates(
    products: DataFrame,
    latest_updates: DataFrame,
    timestamp_column: str,
    load_time: datetime,
) -> DataFrame:
    """Overwrite product prices from ``latest_updates``, which has one row per product.

    Null and empty values overwrite too, so the end of a sale clears the old price. Updates older than
    the stored observation are ignored, as are updates for unknown products. ``update_date`` is only
    set when a value changes.
    """
    price_struct = "struct(price, old_price, coalesce(discount, '') AS discount)"
    updates = latest_updates.selectExpr(
        *_KEY, f"{price_struct} AS new", f"{timestamp_column} AS new_at"
    )
    should_update = "new_at >= observed_at"
    is_changed = f"{should_update} AND new != {struct_of(PRICE_COLUMNS)}"
    updated = with_sql(
        extended(products, updates),
        **{name: f"if({should_update}, new.{name}, {name})" for name in PRICE_COLUMNS},
        observed_at=f"if({should_update}, new_at, observed_at)",
        update_date=f"if({is_changed}, {timestamp(load_time)}, update_date)",
    )
    return updated.drop("new", "new_at")


def carry_forward_dates(
    rebuilt: DataFrame, previous: DataFrame, load_time: datetime
) -> DataFrame:
    """Carry insert and update dates forward from a previous snapshot into a rebuilt product table."""
    price_struct = struct_of(PRICE_COLUMNS)
    previous_state = previous.selectExpr(
        *_KEY, f"struct({price_struct} AS prices, insert_date, update_date) AS was"
    )
    is_unchanged = f"was.prices = {price_struct}"
    return with_sql(
        extended(rebuilt, previous_state),
        insert_date="coalesce(was.insert_date, insert_date)",
        update_date=f"if({is_unchanged}, was.update_date, {timestamp(load_time)})",
    ).drop("was")


def unmatched_updates(updates: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first and last update time of each retailer and URL missing from the product table."""
    update_times = aggregate(
        updates, _KEY, first_seen_at="min(fetched_at)", last_seen_at="max(fetched_at)"
    )
    return unknown(update_times, products)


def find_stale_products(
    products: DataFrame, updates: DataFrame, min_missed_runs: int = 2
) -> DataFrame:
    """Return the products missing from all of the latest price runs for their shop and locale.

    A refresh never deletes rows, so these keep their last price indefinitely. ``last_seen_at`` is the latest
    observation in the table or any update, and ``n_missed_runs`` counts the runs that started after it.
    """
    run_starts = aggregate(updates, RUN, began_at="min(fetched_at)")
    shop_runs = aggregate(
        run_starts, ["retailer", "locale"], starts="collect_list(began_at)"
    )
    last_updated = aggregate(updates, _KEY, updated_at="max(fetched_at)")
    last_seen = products.join(last_updated, _KEY, "left").selectExpr(
        *_KEY, "locale", "name", "greatest(observed_at, updated_at) AS last_seen_at"
    )
    missed_counts = with_sql(
        join_lookup(last_seen, shop_runs, ["retailer", "locale"], "inner"),
        n_missed_runs="size(filter(starts, began_at -> began_at > last_seen_at))",
    )
    return missed_counts.filter(f"n_missed_runs >= {min_missed_runs}").drop("starts")


def with_outcome(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add ``outcome`` by comparing the product table with a previous snapshot.

    The outcome is 'inserted', 'updated' (price, old price or discount changed) or 'unchanged'.
    """
    price_struct = struct_of(PRICE_COLUMNS)
    joined = extended(current, previous.selectExpr(*_KEY, f"{price_struct} AS earlier"))
    outcome = case_when(
        [
            ("earlier IS NULL", "'inserted'"),
            (f"earlier != {price_struct}", "'updated'"),
        ],
        "'unchanged'",
    )
    return with_sql(joined, outcome=outcome).drop("earlier")
