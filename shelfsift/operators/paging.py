"""Listing pagination: find the next page and detect the end of a listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions import urls
from shelfsift.operators.cards import extract_listing_cards
from shelfsift.operators.details import with_detail_url
from shelfsift.operators.graph import find_nearest_starts
from shelfsift.operators.menus import LISTING_KEY, listing_pages, extract_menu_links
from shelfsift.operators.pages import Part, by_shop, explode_records
from shelfsift.operators.rows import (
    aggregate,
    block_filter_pushdown,
    join_lookup,
    union_all,
    with_sql,
)
from shelfsift.schemas import ADDRESS, RUN
from shelfsift.shops.profile import Shop

REQUEST_COLUMNS = ("response_id", *RUN, "run_mode", "allowed_domain", "stage", *ADDRESS)

# The parts of a page that can link to other pages.
NAVIGATION_PARTS = (Part.MENU, Part.CARDS, Part.PAGER)

_PAGE_ORDER = "struct(page_no, response_id)"


def without_repeated_pages(pages: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Return the listing pages of infinite-scroll shops that precede the first repeated page.

    Past its end, such a listing serves earlier products again. A page is a repeat if its first card's
    URL appears on an earlier page of the same listing and run. That page and all later ones are dropped.
    """
    listings = listing_pages(pages, shops)
    cards = extract_listing_cards(listings, shops).selectExpr(
        *LISTING_KEY, "url", "pos", f"{_PAGE_ORDER} AS place"
    )
    cards = block_filter_pushdown(cards, "url").filter("url IS NOT NULL")
    first_seen = aggregate(cards, [*LISTING_KEY, "url"], first_place="min(place)")
    first_cards = join_lookup(
        cards.filter("pos = 0"), first_seen, [*LISTING_KEY, "url"], "inner"
    )
    first_repeats = aggregate(
        first_cards.filter("first_place < place"),
        LISTING_KEY,
        first_repeat="min(place)",
    )
    return (
        join_lookup(listings, first_repeats, LISTING_KEY)
        .filter(f"first_repeat IS NULL OR {_PAGE_ORDER} < first_repeat")
        .drop("first_repeat")
    )


def find_pager_successors(pages: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Return one row per page whose pager points to a next page; ``layout`` identifies the pager type.

    ``http_method``, ``next_url`` and ``request_body`` describe the request, and ``next_page`` is
    the page number if the pager uses numbered pages.
    """
    columns = {
        "link": "record.link",
        "next_page": "CAST(NULL AS int)",
        "http_method": "'GET'",
        "next_url": urls.resolve_url("record.link", "link_base"),
        "request_body": "CAST(NULL AS string)",
    }
    pagers = explode_records(pages, Part.PAGER, shops, columns)
    return pagers.filter("link IS NOT NULL OR next_page IS NOT NULL")


def find_scroll_successors(
    pages: DataFrame, shops: Sequence[Shop], past_repeats: bool = False
) -> DataFrame:
    """Like :func:`find_pager_successors`, but for infinite-scroll shops, where every full page has a next page.

    Stops at the first repeated page unless ``past_repeats`` is set.
    """
    page_size = by_shop(shops, lambda shop: str(shop.listings.scroll_page_size), "NULL")
    with_card_counts = with_sql(
        (listing_pages if past_repeats else without_repeated_pages)(pages, shops),
        n_cards=f"CAST(array_size({Part.CARDS}.records) AS bigint)",
        next_page="try_add(page_no, 1)",
    )
    return with_sql(
        with_card_counts.filter(f"n_cards >= {page_size}"),
        http_method="'GET'",
        next_url=f"{urls.strip_query('url')} || '?is_ajax=1&p=' || next_page || '&is_scroll=1'",
        request_body="CAST(NULL AS string)",
    )


def build_navigation_requests(
    pages: DataFrame, shops: Sequence[Shop], past_repeats: bool = False
) -> DataFrame:
    """Build the menu link and pagination requests (run and address) for each source page (``response_id``)."""
    scroll_shops = [shop for shop in shops if shop.scrolls]
    successors = [find_pager_successors(pages, shops)]
    if scroll_shops:
        successors.append(find_scroll_successors(pages, scroll_shops, past_repeats))
    requests = [with_sql(df, url="next_url", stage="'listing'") for df in successors]
    requests.append(extract_menu_links(pages, shops).filter("stage IS NOT NULL"))
    return union_all(df.select(*REQUEST_COLUMNS) for df in requests)


def find_reachable_listing_pages(
    listings: DataFrame, start_pages: DataFrame, shops: Sequence[Shop]
) -> DataFrame:
    """Return ``response_id``, ``start_url`` and ``hops`` for each listing page reachable from the start pages.

    Ties between equidistant start pages are broken by the lowest ``first_line``. Traversal stops at
    pages that were not captured.
    """
    join_keys = [*RUN, *ADDRESS]
    targets = listings.selectExpr(*join_keys, "response_id AS target")
    links = join_lookup(
        build_navigation_requests(listings, shops), targets, join_keys, "inner"
    )
    reachable = find_nearest_starts(
        start_pages.selectExpr(
            "response_id AS node", "struct(first_line, url) AS label"
        ),
        links.selectExpr("response_id AS source", "target", "response_id AS link_id"),
    )
    return reachable.selectExpr(
        "node AS response_id", "label.url AS start_url", "CAST(depth AS int) AS hops"
    )


def build_follow_up_requests(
    pages: DataFrame, shops: Sequence[Shop], past_repeats: bool = False
) -> DataFrame:
    """Build all on-site follow-up requests for each page. Product pages are only requested in full runs."""
    requests = build_navigation_requests(pages, shops, past_repeats)
    detail_shops = [shop for shop in shops if shop.details]
    if detail_shops:
        cards = with_detail_url(
            extract_listing_cards(pages, detail_shops), detail_shops
        )
        detail_requests = with_sql(
            cards,
            stage="'detail'",
            http_method="'GET'",
            url="detail_url",
            request_body="NULL",
        )
        requests = requests.unionByName(detail_requests.select(*REQUEST_COLUMNS))
    requests = requests.filter("stage = 'listing' OR run_mode = 'full'")
    return block_filter_pushdown(requests, "url").filter(
        f"url IS NOT NULL AND {urls.is_on_site('url', 'allowed_domain')}"
    )


def find_missing_pages(pages: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Find the addresses that a run's captured pages link to but that the run has not captured.

    ``parent_response_id`` is the first page that links to the address.
    """
    group_keys = [*RUN, *ADDRESS]
    requests_and_captures = union_all(
        [
            build_follow_up_requests(pages, shops).selectExpr(
                *group_keys, "stage", "response_id", "false AS is_captured"
            ),
            pages.selectExpr(*group_keys, "true AS is_captured"),
        ]
    )
    addresses = aggregate(
        requests_and_captures,
        group_keys,
        stage="if(any(stage = 'detail'), 'detail', 'listing')",
        parent_response_id="min(response_id)",
        is_captured="any(is_captured)",
    )
    return addresses.filter("NOT is_captured").drop("is_captured")
