"""Jobs that update the product table.

Each job takes initial rows to use if the table does not exist in the warehouse yet, and returns the new
snapshot it wrote. Stored rows go from their buckets into the snapshot's buckets without a shuffle.

URLs are compared exactly unless a job is given a ``collation``, such as ``UNICODE_CI_AI``. URL variants that are
equal under the collation count as one product, and ``respelled_urls`` maps them to their canonical URLs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from shelfsift.functions.sql import is_tuple_in, literal
from shelfsift.operators import collisions, products, specs
from shelfsift.operators.rows import collect_partitions
from shelfsift.schemas import OFFER_COLUMNS, PRODUCT_KEY, RUN
from shelfsift.session import materialize, run_concurrently
from shelfsift.sinks.warehouse import Warehouse

# Chronological sort keys for the offer feed and the price update log.
FEED_ORDER = ("scraped_at", "offer_id")
LOG_ORDER = ("fetched_at", "update_id")


def overlong_offers(offers: DataFrame) -> DataFrame:
    """Return offers over the product table's length limits. ``sighting`` is a feed ID or a page and position."""
    id_columns = [
        name for name in ("offer_id", "response_id", "pos") if name in offers.columns
    ]
    return products.select_overlong_offers(offers).selectExpr(
        *RUN,
        f"concat_ws('/', {', '.join(id_columns)}) AS sighting",
        "reject_reason",
        "bad_column",
        *OFFER_COLUMNS,
    )


def quarantine_overlong(offers: DataFrame, warehouse: Warehouse) -> None:
    """Append overlong offers to their quarantine table, skipping those already present."""
    table = warehouse["overlong_offers"]
    overlong = overlong_offers(offers)
    runs = collect_partitions(overlong, RUN) if table.exists() else []
    table.append(table.lacking(overlong, [*RUN, "sighting"], is_tuple_in(RUN, runs)))


def insert_offers(
    offers: DataFrame,
    initial_products: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
    *,
    order: Sequence[str] = FEED_ORDER,
    seen_at: str = "scraped_at",
    collation: str | None = None,
) -> DataFrame:
    """Insert the first offer for each new product, leaving existing products unchanged."""
    offers = _canonicalize_urls(
        offers, products.fitting, order, collation, initial_products, warehouse
    )
    candidates = products.as_products(
        products.first_offers(offers, order), seen_at, load_time
    )
    return _load(
        offers,
        initial_products,
        warehouse,
        lambda existing: products.insert_new(existing, candidates),
    )


def upsert_offers(
    offers: DataFrame,
    initial_products: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
    *,
    collation: str | None = None,
) -> DataFrame:
    """Insert new products and update every product in the feed to its latest price, in one step."""
    offers = _canonicalize_urls(
        offers, products.fitting, FEED_ORDER, collation, initial_products, warehouse
    )
    first_offers = products.first_offers(offers, FEED_ORDER)
    candidates = products.as_products(first_offers, "scraped_at", load_time)
    latest = products.last_updates(products.fitting(offers), FEED_ORDER)

    def merge(existing: DataFrame) -> DataFrame:
        updated, new = (
            products.apply_updates(df, latest, "scraped_at", load_time)
            for df in (existing, candidates)
        )
        return products.insert_new(updated, new)

    return _load(offers, initial_products, warehouse, merge)


def _canonicalize_urls(
    df: DataFrame,
    filter_eligible: Callable[[DataFrame], DataFrame],
    order: Sequence[str],
    collation: str | None,
    initial_products: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Replace URLs with canonical ones. Only rows passing ``filter_eligible`` can set a new product's URL."""
    if collation is None:
        return df
    existing = warehouse["products"].read_or(initial_products)
    url_map = collisions.build_canonical_url_map(
        filter_eligible(df), existing, order, collation
    )
    return collisions.apply_canonical_urls(
        df, warehouse["respelled_urls"].replace(url_map)
    )


def _load(
    offers: DataFrame,
    initial_products: DataFrame,
    warehouse: Warehouse,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a load, quarantine overlong offers, and report offer outcomes per retailer."""
    existing = warehouse["products"].read_or(initial_products)
    tables = {
        "load_report": products.count_load_outcomes(offers, existing),
        "products": transform(existing),
    }
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_overlong(offers, warehouse),
        lambda: warehouse.write(tables),
    )
    return warehouse["products"].read()


def refresh_prices(
    updates: DataFrame,
    initial_products: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
    *,
    order: Sequence[str] = LOG_ORDER,
    collation: str | None = None,
) -> DataFrame:
    """Overwrite each product's prices with its latest update, and record unmatched updates."""
    updates = _canonicalize_urls(
        updates, lambda df: df, order, collation, initial_products, warehouse
    )
    existing = warehouse["products"].read_or(initial_products)
    latest = products.last_updates(updates, order)
    tables = {
        "unmatched_updates": products.unmatched_updates(updates, existing),
        "products": products.apply_updates(existing, latest, "fetched_at", load_time),
    }
    warehouse.write(tables)
    return warehouse["products"].read()


def add_spec_columns(
    spec_maps: DataFrame, initial_products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Populate the ``specs_`` columns from each product's ``cells`` map, adding columns for new keys."""
    existing = warehouse["products"].read_or(initial_products)
    matched_specs = spec_maps.join(
        existing, spec_maps.drop("cells").columns, "left_semi"
    )
    spec_maps = materialize(matched_specs.select(*PRODUCT_KEY, "cells"), "cells")
    widened = specs.with_spec_columns(
        products.extended(existing, spec_maps), specs.collect_spec_keys(spec_maps)
    )

    added_columns = ", ".join(
        literal(name) for name in widened.columns if name not in existing.columns
    )
    explode_expr = f"explode(CAST(array({added_columns}) AS array<string>))"
    report = warehouse.spark.sql(f"SELECT {explode_expr} AS column_name")
    return warehouse.write({"added_columns": report, "products": widened})[
        "products"
    ].read()
