"""Enrich listing offers with data from their product pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfsift.functions import urls
from shelfsift.functions.sql import case_when, struct_of
from shelfsift.operators.cards import extract_product_details
from shelfsift.operators.cleaning import RAW_VALUES
from shelfsift.operators.pages import SETTINGS, by_shop, belongs_to_shops
from shelfsift.operators.rows import first_per_key, union_all, with_key_hash, with_sql
from shelfsift.operators.specs import with_page_specs
from shelfsift.schemas import PRICE_COLUMNS, RUN, OBSERVATION_KEY
from shelfsift.shops.profile import Shop

# Columns for which a product page can override the listing card that links to it.
_DETAIL_COLUMNS = (
    "ean",
    "name",
    "brand_name",
    "category",
    "sub_category",
    "image_url",
    "currency",
    *PRICE_COLUMNS,
    "price_text",
    "old_price_text",
    "reject_reason",
)

# Both the grouping key and the join key for links and pages, so each side is shuffled only once.
_PAGE_KEY = ["key_hash", *RUN, "page_key"]


def with_detail_url(cards: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Add ``detail_url`` to the cards of shops that require product pages."""
    detail_url = by_shop(shops, lambda shop: shop.details.url, "CAST(NULL AS string)")
    return with_sql(cards, detail_url=detail_url)


def completed_offers(
    cards: DataFrame,
    menu_links: DataFrame,
    pages: DataFrame,
    shops: Sequence[Shop],
    lineage_cols: Mapping[str, str],
) -> DataFrame:
    """Enrich each product's first observation in a run with that run's product page.

    Menu links to a product take precedence over cards, and a later observation never replaces a rejected
    first one. ``specs`` is null until the page is captured. An offer keeps the ``lineage_cols`` of its
    observation and gains those of the product page under the mapped names.
    """
    links = _first_links(cards, menu_links, shops, *lineage_cols)
    joined = links.join(_first_pages(pages, shops, lineage_cols), _PAGE_KEY, "left")
    merged = with_sql(
        joined,
        specs="page_specs",
        **{name: _source_column_expr(name, shops) for name in _DETAIL_COLUMNS},
    )
    reason = case_when(
        [
            ("url IS NULL", "'no_url'"),
            ("reject_reason IS NULL AND NOT is_on_site", "'offsite'"),
        ],
        "reject_reason",
    )
    temp_cols = (
        "key_hash",
        "page_key",
        "is_card",
        "is_on_site",
        "on_page",
        "page_specs",
    )
    return with_sql(merged, reject_reason=reason).drop(*temp_cols)


def _first_links(
    cards: DataFrame,
    menu_links: DataFrame,
    shops: Sequence[Shop],
    *passthrough_cols: str,
) -> DataFrame:
    card_links = with_sql(with_detail_url(cards, shops), is_card="true")
    menu_product_links = with_sql(
        menu_links.filter("stage = 'detail'").select(
            *OBSERVATION_KEY, "fetched_at", "link", "url", *SETTINGS, *passthrough_cols
        ),
        found_on="link",
        detail_url="url",
        is_card="false",
    )
    product_code = by_shop(shops, lambda shop: shop.details.code, "NULL")
    links = with_sql(
        union_all([card_links, menu_product_links]),
        # Cards with no product identifier get a unique key, so each is rejected rather than deduplicated.
        page_key=f"coalesce('at ' || detail_url, 'code ' || {product_code}, concat_ws(' ', response_id, pos, is_card))",
        is_on_site=urls.is_on_site("detail_url", "allowed_domain"),
    )
    return _first_per_page(links.drop(*SETTINGS), ["is_card", "response_id", "pos"])


def _first_pages(
    pages: DataFrame, shops: Sequence[Shop], lineage_cols: Mapping[str, str]
) -> DataFrame:
    detail_pages = with_sql(
        with_page_specs(pages.filter("stage = 'detail'"), shops),
        page_key="'at ' || url",
    )
    offer_shops = [shop for shop in shops if shop.details.product]
    specs_only_shops = [shop for shop in shops if not shop.details.product]
    common_cols = (*RUN, "page_key", "response_id", "page_specs", *lineage_cols)
    page_dfs = (
        [detail_pages.filter(belongs_to_shops(specs_only_shops)).select(*common_cols)]
        if specs_only_shops
        else []
    )
    if offer_shops:
        offers = extract_product_details(detail_pages, offer_shops)
        page_dfs.append(
            offers.selectExpr(*common_cols, f"{struct_of(_DETAIL_COLUMNS)} AS on_page")
        )
    return (
        _first_per_page(union_all(page_dfs), ["response_id"])
        .drop("response_id")
        .withColumnsRenamed(dict(lineage_cols))
    )


def _first_per_page(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return first_per_key(with_key_hash(df, _PAGE_KEY[1:]), _PAGE_KEY, order_by)


def _source_column_expr(name: str, shops: Sequence[Shop]) -> str:
    """Build the SQL expression for an offer column, using the product page for shops that parse offers there."""

    def build_shop_expr(shop: Shop) -> str | None:
        if not shop.details.product:
            return None
        if name in shop.details.card_wins:
            return f"coalesce({name}, on_page.{name})"
        if name in RAW_VALUES:
            # Without a product page, only the card's raw values are available for the quarantine record.
            return f"if(on_page IS NULL, {name}, on_page.{name})"
        return f"on_page.{name}"

    return by_shop(shops, build_shop_expr, name)
