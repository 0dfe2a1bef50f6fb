"""Extraction queries for each type of captured page: menus, listings, pagers and product pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfsift.functions.sql import case_when
from shelfsift.operators import cards, menus, pages, paging, specs
from shelfsift.operators.pages import Part, belongs_to_shops
from shelfsift.schemas import ADDRESS, PRICE_COLUMNS, RUN
from shelfsift.session import materialize
from shelfsift.shops import (
    CARDSHOP,
    FEEDSHOP,
    GRIDSHOP,
    GRIDSHOP_WITH_DETAILS,
    HITSHOP,
    MIXSHOP,
    TAGSHOP,
    Shop,
    gridshop,
    mixshop,
    pagers,
)
from shelfsift.shops.profile import Layout
from shelfsift.sources.tables import filter_runs, read_responses, read_table

_POSITION_COLUMNS = ("response_id", "pos")
_CATEGORY_COLUMNS = ("category", "sub_category")
_PRODUCT_COLUMNS = ("url", "ean", "name", "brand_name")
_CARD_COLUMNS = (*_POSITION_COLUMNS, *_PRODUCT_COLUMNS, *PRICE_COLUMNS, "image_url")


def _read_shop_responses(
    spark: SparkSession, data_dir: str, shops: Sequence[Shop], *parts: Part
) -> DataFrame:
    return pages.prune_responses(
        read_responses(spark, data_dir).filter(belongs_to_shops(shops)),
        pages.may_contain_parts(shops, parts),
    )


def _read_parsed_pages(
    spark: SparkSession,
    data_dir: str,
    shops: Sequence[Shop],
    part: Part,
    settings: bool = False,
) -> DataFrame:
    parsed = pages.parse_pages(
        _read_shop_responses(spark, data_dir, shops, part), shops, [part]
    )
    return pages.with_settings(
        parsed, read_table(spark, data_dir, "shops") if settings else None
    )


def _read_menu_links(
    spark: SparkSession, data_dir: str, shop: Shop, settings: bool = False
) -> DataFrame:
    return menus.extract_menu_links(
        _read_parsed_pages(spark, data_dir, [shop], Part.MENU, settings), [shop]
    )


def _read_listing_cards(
    spark: SparkSession, data_dir: str, shop: Shop, settings: bool = False
) -> DataFrame:
    return cards.extract_listing_cards(
        _read_parsed_pages(spark, data_dir, [shop], Part.CARDS, settings), [shop]
    )


def select_pages(
    spark: SparkSession,
    data_dir: str,
    retailer: str | None = None,
    locale: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Select one usable response per run and address, with its body length."""
    retailers = None if retailer is None else [retailer]
    responses = read_table(spark, data_dir, "responses")
    filtered = filter_runs(responses, retailers=retailers, locale=locale, run_id=run_id)
    selected = pages.select_pages(filtered, body_chars="length(body)")
    return selected.select(
        "response_id", *RUN, "run_mode", "stage", *ADDRESS, "body_chars"
    )


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by layout for shops with multiple layouts; 'unknown' if none matches."""
    shops = [HITSHOP, MIXSHOP]
    classified = pages.classify_pages(
        _read_shop_responses(spark, data_dir, shops, Part.CARDS), shops
    )
    return classified.select("response_id", "retailer", "layout")


def unwrap_embedded_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing HTML embedded in a JSON body or an escaped attribute."""
    markup = case_when(
        [
            (Part.CARDS.is_expected(GRIDSHOP), gridshop.EMBEDDED_HTML),
            (Part.CARDS.is_expected(MIXSHOP), mixshop.WRAPPED_MARKUP),
        ],
        "NULL",
    )
    responses = _read_shop_responses(spark, data_dir, [GRIDSHOP, MIXSHOP], Part.CARDS)
    responses = pages.with_html_page(responses, [MIXSHOP], [Part.CARDS])
    unwrapped = pages.select_pages(responses, markup=markup).filter(
        "markup IS NOT NULL"
    )
    return unwrapped.select("response_id", "retailer", "markup")


def links_in_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing links from tagshop's all-categories pages."""
    return _read_menu_links(spark, data_dir, TAGSHOP).select(*_POSITION_COLUMNS, "url")


def flatten_json_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw links from the leaf nodes of mixshop's JSON menu."""
    return _read_menu_links(spark, data_dir, MIXSHOP).select(*_POSITION_COLUMNS, "link")


def route_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mixshop menu links that point to a listing or a product, with the URL to fetch."""
    links = _read_menu_links(spark, data_dir, MIXSHOP, settings=True).filter(
        "stage IS NOT NULL"
    )
    return links.select(*_POSITION_COLUMNS, "link", "stage", "url")


def flatten_embedded_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing links and category paths from the menu that feedshop embeds in a script."""
    return _read_menu_links(spark, data_dir, FEEDSHOP, settings=True).select(
        *_POSITION_COLUMNS, *_CATEGORY_COLUMNS, "url"
    )


def flatten_html_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing links and category paths from cardshop's nested menu."""
    return _read_menu_links(spark, data_dir, CARDSHOP).select(
        *_POSITION_COLUMNS, *_CATEGORY_COLUMNS, "url"
    )


def join_menu_popups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing links from gridshop's menu popups, categorized by popup heading."""
    return _read_menu_links(spark, data_dir, GRIDSHOP).select(
        *_POSITION_COLUMNS, *_CATEGORY_COLUMNS, "url"
    )


def expand_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract section links from hitshop's static landing pages."""
    return _read_menu_links(spark, data_dir, HITSHOP).select(*_POSITION_COLUMNS, "url")


def listing_menu_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing page's listing key, page number and menu categories, for shops that have them."""
    shops = [FEEDSHOP, CARDSHOP, GRIDSHOP]
    parsed = pages.parse_pages(
        _read_shop_responses(spark, data_dir, shops, Part.MENU, Part.CARDS),
        shops,
        [Part.MENU],
    )
    parsed = materialize(
        pages.with_settings(parsed, read_table(spark, data_dir, "shops")), "pages"
    )
    listings = menus.listing_pages(parsed, shops)
    links = menus.extract_menu_links(parsed, shops)
    return menus.with_menu_context(listings, links, shops).selectExpr(
        "response_id",
        *menus.LISTING_KEY,
        "page_no",
        "menu_category AS category",
        "menu_sub_category AS sub_category",
    )


def offers_from_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from hitshop's search results, with sale prices, computed discounts and generated URLs."""
    hits = _read_listing_cards(spark, data_dir, HITSHOP, settings=True)
    return hits.select(*_CARD_COLUMNS, *_CATEGORY_COLUMNS, "found_on", "reject_reason")


def offers_from_data_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from feedshop's listings, with their highlight lines as ``specs``."""
    entries = _read_listing_cards(spark, data_dir, FEEDSHOP, settings=True)
    return entries.selectExpr(
        *_CARD_COLUMNS, "found_on", "coalesce(specs, '') AS specs", "reject_reason"
    )


def _read_mixshop_cards(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    layout_cards = _read_listing_cards(spark, data_dir, MIXSHOP).filter(
        f"layout = '{layout.name}'"
    )
    return layout_cards.select(
        *_POSITION_COLUMNS, "url", "image_url", *PRICE_COLUMNS, "reject_reason"
    )


def offers_from_products_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product links and prices from mixshop's JSON listings."""
    return _read_mixshop_cards(spark, data_dir, mixshop.PRODUCTS_JSON_LAYOUT)


def offers_from_product_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product links and prices from mixshop's HTML boxes, which embed links in a script call."""
    return _read_mixshop_cards(spark, data_dir, mixshop.PRODUCT_BOXES_LAYOUT)


def offers_from_slides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product links and prices from mixshop's promotion slides."""
    return _read_mixshop_cards(spark, data_dir, mixshop.SLIDES_LAYOUT)


def offers_from_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from gridshop's cards, with the brand and product code from their tracking script."""
    return _read_listing_cards(spark, data_dir, GRIDSHOP).select(
        *_CARD_COLUMNS, "reject_reason"
    )


def offers_from_item_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from cardshop's item cards."""
    return _read_listing_cards(spark, data_dir, CARDSHOP).select(
        *_CARD_COLUMNS, "reject_reason"
    )


def offers_from_data_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from tagshop's cards."""
    offers = _read_listing_cards(spark, data_dir, TAGSHOP)
    return offers.select(
        *_CARD_COLUMNS, "category", "currency", *TAGSHOP.extra_columns, "reject_reason"
    )


def details_from_model_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the offer from each mixshop product page, with categories from its breadcrumbs."""
    details = cards.extract_product_details(
        _read_parsed_pages(spark, data_dir, [MIXSHOP], Part.PRODUCT), [MIXSHOP]
    )
    return details.select(
        "response_id",
        *_PRODUCT_COLUMNS,
        *_CATEGORY_COLUMNS,
        *PRICE_COLUMNS,
        "image_url",
        "reject_reason",
    )


def details_from_microdata_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the offer from each gridshop product page."""
    shops = [GRIDSHOP_WITH_DETAILS]
    details = cards.extract_product_details(
        _read_parsed_pages(spark, data_dir, shops, Part.PRODUCT), shops
    )
    return details.select(
        "response_id", *_PRODUCT_COLUMNS, *PRICE_COLUMNS, "image_url", "reject_reason"
    )


def extract_spec_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract spec key-value pairs from product pages, for all shops that have them."""
    shops = [HITSHOP, MIXSHOP, GRIDSHOP_WITH_DETAILS, TAGSHOP]
    pairs = specs.page_spec_pairs(
        _read_parsed_pages(spark, data_dir, shops, Part.SPECS), shops
    )
    return pairs.select(*_POSITION_COLUMNS, "retailer", "spec_key", "spec_value")


def drop_repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gridshop's cards, dropping each listing's first repeated page and all later pages."""
    parsed = materialize(
        _read_parsed_pages(spark, data_dir, [GRIDSHOP], Part.CARDS), "pages"
    )
    listing_cards = cards.extract_listing_cards(
        paging.without_repeated_pages(parsed, [GRIDSHOP]), [GRIDSHOP]
    )
    return listing_cards.select(*_POSITION_COLUMNS, "listing_key", "page_no", "url")


def _read_pager_successors(
    spark: SparkSession,
    data_dir: str,
    shops: Sequence[Shop],
    pager_type: str,
    settings: bool = False,
) -> DataFrame:
    parsed = _read_parsed_pages(spark, data_dir, shops, Part.PAGER, settings)
    return paging.find_pager_successors(parsed, shops).filter(
        f"layout = '{pager_type}'"
    )


def next_pages_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-page URL from each HTML listing page's pager."""
    successors = _read_pager_successors(
        spark, data_dir, [CARDSHOP, MIXSHOP, TAGSHOP], pagers.BY_LINK
    )
    return successors.select("response_id", "retailer", "next_url")


def next_pages_by_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page for each JSON listing page whose pagination counters indicate more pages."""
    successors = _read_pager_successors(
        spark, data_dir, [FEEDSHOP, MIXSHOP], pagers.BY_COUNTER
    )
    return successors.select("response_id", "retailer", "next_page", "next_url")


def next_pages_by_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the POST request for the next page of each hitshop search."""
    successors = _read_pager_successors(
        spark, data_dir, [HITSHOP], pagers.BY_BODY, settings=True
    )
    return successors.select("response_id", "next_page", "next_url", "request_body")


def next_pages_by_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page for each full page of gridshop's infinite scroll."""
    parsed = materialize(
        _read_parsed_pages(spark, data_dir, [GRIDSHOP], Part.CARDS), "pages"
    )
    successors = paging.find_scroll_successors(parsed, [GRIDSHOP])
    return successors.select("response_id", "n_cards", "next_page", "next_url")
