"""Tests for URL keys that collide under a database collation."""

import pytest

from shelfsift.operators.collisions import CASE_ACCENT_INSENSITIVE
from shelfsift.plans.feed import prepare_valid_offers
from shelfsift.plans.products import insert_offers, upsert_offers
from shelfsift.queries import LOAD_TIME
from tests.rows import at, make_df, setting


@pytest.mark.parametrize(
    "load, expected",
    [(insert_offers, {"Known": 10, "new": 3}), (upsert_offers, {"Known": 1, "new": 4})],
)
def test_load_deduplicates_urls_equal_under_collation(spark, warehouse, load, expected):
    variants = [("KNOWN", ""), ("NEW", "too long " * 40), ("new", ""), ("New", "")]
    raw = [
        {"url": f"/{path}", "name": name, "price": str(price)}
        for price, (path, name) in enumerate(variants, 1)
    ]
    offers = prepare_valid_offers(make_df(spark, "raw_offers", raw), warehouse)
    existing_products = make_df(spark, "products", [{"url": "https://t.example/Known"}])
    for batch in (offers, offers.filter("offer_id = 4")):
        result = load(
            batch,
            existing_products,
            warehouse,
            LOAD_TIME,
            collation=CASE_ACCENT_INSENSITIVE,
        )
        assert {
            row.url.rpartition("/")[2]: row.price for row in result.collect()
        } == expected
