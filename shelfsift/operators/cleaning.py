"""Cleaning and validation applied to every offer, regardless of its source shop or feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions import money, text, urls
from shelfsift.functions.sql import case_when
from shelfsift.operators.pages import belongs_to_shops
from shelfsift.operators.rows import (
    block_filter_pushdown,
    first_per_key,
    with_sql,
    deduplicate_by_id,
)
from shelfsift.schemas import OFFER_COLUMNS, RUN
from shelfsift.shops import SHOPS, Shop

IMAGE_DIRECTORY = "images"

FEED_COLUMNS = ("offer_id", *RUN, *OFFER_COLUMNS, "scraped_at")

# Raw values kept with a quarantined offer to show why it was rejected.
RAW_VALUES = ("link", "price_text", "old_price_text")


def with_prices(offers: DataFrame, shops: Sequence[Shop] = SHOPS) -> DataFrame:
    """Parse ``price_text`` and ``old_price_text`` into amounts and add ``reject_reason``.

    The reason is the first of 'no_url', 'bad_price' and 'bad_old_price' that applies, or null for
    a valid offer. A blank old price is treated as missing, not invalid.
    """
    priced_offers = with_sql(
        offers,
        price=money.amount("price_text"),
        old_price=money.amount("old_price_text"),
    )
    allows_invalid_old_price = belongs_to_shops(
        [shop for shop in shops if shop.forgives_old_price]
    )
    has_old_price = text.matches("old_price_text", r"(?U)\S")
    reason = case_when(
        [
            ("url IS NULL", "'no_url'"),
            ("price IS NULL", "'bad_price'"),
            (
                f"old_price IS NULL AND {has_old_price} AND NOT {allows_invalid_old_price}",
                "'bad_old_price'",
            ),
        ],
        "NULL",
    )
    return with_sql(priced_offers, reject_reason=reason)


def accepted(offers: DataFrame) -> DataFrame:
    """Return the offers that have no reject reason."""
    return block_filter_pushdown(offers, "url", "reject_reason").filter(
        "reject_reason IS NULL"
    )


def with_image_paths(
    offers: DataFrame, directory: str | None = IMAGE_DIRECTORY
) -> DataFrame:
    """Add ``image_path`` to each offer. Set ``directory`` to None to disable images."""
    return with_sql(
        offers, image_path=urls.image_path(directory, "retailer", "ean", "image_url")
    )


def to_storage_format(offers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns for storage, replacing null strings with ''."""
    return offers.select(*columns).fillna("")


def with_absolute_urls(raw_offers: DataFrame) -> DataFrame:
    """Resolve ``url`` and ``image_url`` against the URL of each offer's listing page.

    ``link`` preserves the raw product link.
    """
    trimmed_offers = with_sql(
        raw_offers,
        link="url",
        url=text.trim_to_null("url"),
        image_url=text.trim_to_null("image_url"),
        link_base=text.trim_to_null("found_on"),
    )
    return with_sql(
        trimmed_offers,
        url=urls.resolve_url("url", "link_base"),
        image_url=urls.resolve_url("image_url", "link_base"),
    ).drop("link_base")


def clean_offers(
    raw_offers: DataFrame,
    image_directory: str | None = IMAGE_DIRECTORY,
    shops: Sequence[Shop] = SHOPS,
) -> DataFrame:
    """Deduplicate raw offers, clean their text, URLs and prices, and add ``image_path`` and ``reject_reason``.

    Missing values remain null. Spark prunes any columns that the caller does not use.
    """
    return clean_offers_without_dedup(
        deduplicate_by_id(raw_offers, "offer_id"), image_directory, shops
    )


def clean_offers_without_dedup(
    raw_offers: DataFrame,
    image_directory: str | None = IMAGE_DIRECTORY,
    shops: Sequence[Shop] = SHOPS,
) -> DataFrame:
    """Like :func:`clean_offers`, but keep duplicates. This avoids a shuffle, so it is suitable for streaming."""
    resolved_offers = with_absolute_urls(raw_offers)
    cleaned_offers = with_sql(
        with_prices(
            with_sql(resolved_offers, price_text="price", old_price_text="old_price"),
            shops,
        ),
        **{
            name: text.cleaned(name)
            for name in ("name", "brand_name", "category", "sub_category")
        },
        **{
            name: text.trim_to_null(name)
            for name in ("ean", "discount", "currency", "found_on")
        },
    )
    return with_image_paths(
        with_sql(cleaned_offers, brand_name=text.brand("brand_name")), image_directory
    )


def select_valid_offers(cleaned_offers: DataFrame) -> DataFrame:
    """Select the cleaned offers that have no reject reason, in storage format."""
    return to_storage_format(accepted(cleaned_offers), FEED_COLUMNS)


def select_rejected_offers(cleaned_offers: DataFrame) -> DataFrame:
    """Select the rejected offers, with their reject reason and raw values."""
    context_cols = ("ean", "name", "found_on", "scraped_at")
    rejects = cleaned_offers.filter("reject_reason IS NOT NULL")
    return rejects.select(
        "offer_id", *RUN, "reject_reason", "url", *RAW_VALUES, *context_cols
    )


def with_legacy_values(cleaned_offers: DataFrame) -> DataFrame:
    """Add the price and name that the legacy loader would have stored, and flag price differences."""
    legacy_offers = with_sql(
        cleaned_offers,
        legacy_price=money.legacy_amount("price_text"),
        legacy_name=text.replace_apostrophes_with_backticks("name"),
    )
    return with_sql(legacy_offers, price_differs="NOT legacy_price <=> price")


def first_sightings(offers: DataFrame) -> DataFrame:
    """Return the earliest offer per run and product URL, with the occurrence count in ``n_sightings``.

    The offers must be distinct and their URLs absolute. Offers without a URL are dropped.
    """
    offers_with_url = block_filter_pushdown(offers, "url").filter("url IS NOT NULL")
    return first_per_key(
        offers_with_url, [*RUN, "url"], ["offer_id"], n_sightings="count(*)"
    )
