"""Track every product observed in either crawl mode, with its first and latest price."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsift.operators import cleaning
from shelfsift.schemas import PRODUCT_KEY
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.streaming.landing import update_change_feed
from shelfsift.streaming.state import track_first_last_rows


def track_product_changes(
    raw_offers: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Process both streams, and return the time and price of each product's first and last observation.

    An observation is a valid offer, or an update with a URL and a price. Timestamp ties are ordered with
    offers before updates, then by id. Downstream consumers read
    ``warehouse["product_changes"].changes(after=...)``, where each batch contains only the products it changed.
    """
    offers = cleaning.accepted(
        cleaning.clean_offers_without_dedup(raw_offers)
    ).selectExpr(
        *PRODUCT_KEY,
        "scraped_at AS seen_at",
        "false AS is_update",
        "offer_id AS id",
        "price",
    )
    priced_updates = updates.filter("url IS NOT NULL AND price IS NOT NULL").selectExpr(
        *PRODUCT_KEY,
        "fetched_at AS seen_at",
        "true AS is_update",
        "update_id AS id",
        "price",
    )
    first_last_rows = track_first_last_rows(
        offers.unionByName(priced_updates),
        PRODUCT_KEY,
        ["seen_at", "is_update", "id"],
        "first",
        "last",
    )
    columns = (
        f"{position}.{name} AS {position}_{name}"
        for position in ("first", "last")
        for name in ("seen_at", "price")
    )
    return update_change_feed(
        first_last_rows.selectExpr(*PRODUCT_KEY, *columns), warehouse, "product_changes"
    )
