"""Streams of price updates: current prices, and alerts for price drops."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from shelfsift.functions.sql import literal, format_utc_timestamp
from shelfsift.operators import history, products
from shelfsift.operators.rows import (
    diff_rows,
    first_per_key,
    last_per_key,
    join_lookup,
    with_sql,
)
from shelfsift.plans.products import LOG_ORDER
from shelfsift.schemas import PRODUCT_KEY
from shelfsift.session import materialize, run_concurrently
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.streaming.landing import process_available_batches
from shelfsift.streaming.state import track_first_last_rows


def refresh_from_stream(
    updates: DataFrame,
    initial_products: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
    compact: bool = True,
) -> DataFrame:
    """Apply the updates that have arrived since the previous run, and return the product table.

    The state store holds each product's latest update, and each micro-batch writes the entries that changed.
    These are immediately visible to :func:`get_current_prices`. With ``compact``, the run ends by merging them
    into a new table snapshot for all other readers; a stream that runs frequently can compact only occasionally.
    """
    feed = warehouse["last_updates"]
    table = warehouse["products"]
    latest_updates = track_first_last_rows(
        products.select_priced_updates(updates, LOG_ORDER),
        PRODUCT_KEY,
        LOG_ORDER,
        "last",
    )
    process_available_batches(
        latest_updates.select(*PRODUCT_KEY, "last.*"),
        warehouse,
        "last_updates",
        feed.add,
    )
    current_products = get_current_prices(initial_products, warehouse, load_time)
    if compact and feed.has_unapplied():
        current_products = table.replace(current_products)
        feed.mark_applied()
    return current_products


def get_current_prices(
    initial_products: DataFrame, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Return the product table as of the latest micro-batch. Applying updates is idempotent."""
    feed = warehouse["last_updates"]
    # Read the changes before the table, so a concurrent compaction cannot pair them with a stale snapshot.
    changes = feed.unapplied() if feed.has_unapplied() else None
    snapshot = warehouse["products"].read_or(initial_products)
    return (
        snapshot
        if changes is None
        else products.apply_updates(snapshot, changes, "fetched_at", load_time)
    )


def monitor_price_drops(
    updates: DataFrame, warehouse: Warehouse, percent: int = 10
) -> DataFrame:
    """Update the alerts for price drops of at least ``percent``, and return all alerts.

    A late update can add, change or retract an alert, so every observation is stored with its previous price.
    Each micro-batch recomputes its products from the day of its earliest update onward and writes only the changes.
    """
    price_steps, alerts, last_prices = (
        warehouse[name] for name in ("price_steps", "price_drops", "last_prices")
    )
    observations = with_sql(
        history.select_price_observations(updates),
        day=format_utc_timestamp("fetched_at", "yyyy-MM-dd"),
    )
    steps_template = with_sql(observations, previous_price="price")

    def update_steps_and_alerts(
        batch_df: DataFrame, stored_prices: DataFrame, batch_id: int
    ) -> None:
        (first_day,) = batch_df.selectExpr("coalesce(min(day), '')").first()
        stored_steps = price_steps.read(
            steps_template, batch_id, batch_df.select(*PRODUCT_KEY)
        ).filter(f"day >= {literal(first_day)}")
        merged = history.deduplicate_by_timestamp(
            stored_steps.drop("previous_price").unionByName(batch_df)
        )
        with_opening_prices = join_lookup(
            history.with_previous_price(merged),
            _get_opening_prices(stored_steps, stored_prices),
            PRODUCT_KEY,
        )
        recomputed_steps = with_sql(
            with_opening_prices,
            previous_price="coalesce(previous_price, opening_price)",
        ).drop("opening_price")
        changed_steps = price_steps.add(
            diff_rows(recomputed_steps, stored_steps, price_steps.keys), batch_id
        )
        replaced_steps = stored_steps.join(
            changed_steps, list(price_steps.keys), "left_semi"
        )
        drops, previous_drops = (
            history.price_drops(df, percent) for df in (changed_steps, replaced_steps)
        )
        alerts.add(diff_rows(drops, previous_drops, alerts.keys), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "sightings", warehouse.spark)
        stored_prices = last_prices.read(
            observations, batch_id, batch_df.select(*PRODUCT_KEY)
        )
        latest_prices = last_per_key(
            stored_prices.unionByName(batch_df), PRODUCT_KEY, LOG_ORDER
        )
        run_concurrently(
            warehouse.spark,
            lambda: update_steps_and_alerts(batch_df, stored_prices, batch_id),
            lambda: last_prices.add(
                diff_rows(latest_prices, stored_prices, PRODUCT_KEY), batch_id
            ),
        )

    process_available_batches(observations, warehouse, "price_drops", process_batch)
    last_prices.compact()
    alerts.compact()
    return alerts.read(history.price_drops(steps_template))


def _get_opening_prices(stored_steps: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Return each product's price before the recomputed days, or its latest price if it has no rows in that range."""
    key_columns = (*PRODUCT_KEY, "fetched_at")
    step_prices = stored_steps.selectExpr(
        *key_columns, "0 AS preference", "previous_price AS opening_price"
    )
    fallback_prices = last_prices.selectExpr(
        *key_columns, "1 AS preference", "price AS opening_price"
    )
    opening_prices = first_per_key(
        step_prices.unionByName(fallback_prices),
        PRODUCT_KEY,
        ["preference", "fetched_at"],
    )
    return opening_prices.select(*PRODUCT_KEY, "opening_price")
