"""Streaming jobs over raw offers: detect new products and match offers to specifications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions.text import trim_to_null
from shelfsift.operators import cleaning
from shelfsift.operators.pages import belongs_to_shops
from shelfsift.operators.products import unknown
from shelfsift.operators.rows import aggregate, union_all, with_sql
from shelfsift.operators.specs import RUN_PRODUCT_KEY, pairs_to_json
from shelfsift.schemas import PRODUCT_KEY
from shelfsift.session import materialize
from shelfsift.shops import SHOPS, Shop
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.streaming.landing import process_available_batches, update_change_feed
from shelfsift.streaming.state import track_first_last_rows


def track_new_products(
    raw_offers: DataFrame, products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update and return the feed of products missing from ``products``, each with its earliest observation."""
    observations = cleaning.accepted(
        cleaning.clean_offers_without_dedup(raw_offers)
    ).selectExpr(
        *PRODUCT_KEY,
        "offer_id",
        "run_id",
        "scraped_at AS first_seen_at",
        "name",
        "price",
    )
    earliest_df = track_first_last_rows(
        observations, PRODUCT_KEY, ["first_seen_at", "offer_id"], "first"
    )
    changes = earliest_df.select(*PRODUCT_KEY, "first.*")
    return update_change_feed(
        changes,
        warehouse,
        "new_products",
        keep=lambda batch_df: unknown(batch_df, products),
    )


def match_specs(
    raw_offers: DataFrame,
    spec_pairs: DataFrame,
    warehouse: Warehouse,
    shops: Sequence[Shop] = SHOPS,
) -> DataFrame:
    """Match the offer stream to the stream of specification key-value pairs, for shops with product pages.

    Each product's first offer in a run is pending until a matching pair arrives, and completed from
    then on. The state per key holds the offer ID and the distinct pairs from its single product page.
    Returns both pending and completed offers, distinguished by ``is_complete``.
    """
    completed = warehouse["completed_offers"]
    pending = warehouse["pending_offers"]
    pair_expr = f"struct({trim_to_null('spec_key')} AS key, pos, {trim_to_null('spec_value')} AS value) AS pair"
    offers = cleaning.with_absolute_urls(raw_offers).select(
        *RUN_PRODUCT_KEY, "offer_id"
    )
    combined_df = union_all(
        [offers, spec_pairs.selectExpr(*RUN_PRODUCT_KEY, pair_expr)]
    )
    eligible_df = combined_df.filter(
        f"{belongs_to_shops([shop for shop in shops if shop.details])} AND url IS NOT NULL"
    )
    state_df = aggregate(
        eligible_df,
        RUN_PRODUCT_KEY,
        offer_id="min(offer_id)",
        pairs="collect_set(pair)",
    )
    matched_df = state_df.filter("offer_id IS NOT NULL").selectExpr(
        *RUN_PRODUCT_KEY,
        "offer_id",
        f"if(size(pairs) = 0, NULL, {pairs_to_json('pairs')}) AS specs",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "matched", warehouse.spark)
        # Write completed offers first, so a failure between the writes leaves an offer in both tables, not neither.
        completed.add(batch_df.filter("specs IS NOT NULL"), batch_id)
        pending.add(
            with_sql(batch_df, is_withdrawn="specs IS NOT NULL").drop("specs"), batch_id
        )

    process_available_batches(matched_df, warehouse, "offers_with_specs", write_batch)
    completed.compact()
    pending.compact()
    return with_sql(
        union_all([completed.read(matched_df), pending.read(offers)]),
        is_complete="specs IS NOT NULL",
    )
