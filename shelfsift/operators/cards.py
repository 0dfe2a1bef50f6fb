"""Extract offers from product cards on listing pages and from product pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions import urls
from shelfsift.functions.sql import literal
from shelfsift.operators.cleaning import with_prices
from shelfsift.operators.pages import Part, by_layout, by_shop, explode_records
from shelfsift.operators.rows import with_sql
from shelfsift.shops.profile import Shop

# Record fields that map to the offer column of the same name unless a layout overrides them.
PLAIN_FIELDS = (
    "link",
    "ean",
    "name",
    "brand_name",
    "category",
    "sub_category",
    "discount",
    "specs",
)


def extract_listing_cards(pages: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Return one row per product card, in page order, with absolute URLs, parsed prices and ``reject_reason``.

    ``link``, ``price_text`` and ``old_price_text`` preserve the raw values from the page.
    """
    return _extract_offers(pages, Part.CARDS, shops)


def extract_product_details(pages: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Like :func:`extract_listing_cards`, but return one row per product page, using its URL as the offer URL."""
    return _extract_offers(pages, Part.PRODUCT, shops, url="page_url")


def extra_columns(shops: Sequence[Shop]) -> dict[str, str]:
    """Return the names and data types of the shop-specific offer columns."""
    return {
        name: data_type
        for shop in shops
        for name, data_type in shop.extra_columns.items()
    }


def _extract_offers(
    pages: DataFrame, part: Part, shops: Sequence[Shop], **defaults: str
) -> DataFrame:
    column_exprs = {
        **{name: f"record.{name}" for name in PLAIN_FIELDS},
        **{
            name: f"try_cast(record.{name} AS {data_type})"
            for name, data_type in extra_columns(shops).items()
        },
        "url": urls.resolve_url("record.link", "link_base"),
        "image_url": urls.resolve_url("record.image_link", "link_base"),
        "found_on": "page_url",
        "price_text": "record.price",
        "old_price_text": "record.old_price",
        "currency": by_shop(shops, _fixed_currency, "record.currency"),
        **defaults,
    }
    priced_offers = with_prices(
        explode_records(pages, part, shops, column_exprs), shops
    )
    passthrough_exprs = {"old_price": "old_price", "discount": "discount"}
    return with_sql(
        priced_offers,
        **by_layout(part, shops, passthrough_exprs, lambda layout: layout.once_priced),
    )


def _fixed_currency(shop: Shop) -> str | None:
    return literal(shop.currency) if shop.currency else None
