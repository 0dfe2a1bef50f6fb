"""Crawl selected listings instead of whole sites.

Menus are not visited, so categories derived from them stay blank. The results go to separate
tables, where they overwrite neither a whole-site crawl nor other listings from the same nightly run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions.sql import is_tuple_in, literal
from shelfsift.operators import catalog
from shelfsift.operators.cards import extract_listing_cards
from shelfsift.operators.catalog import FULL_MODE
from shelfsift.operators.cleaning import IMAGE_DIRECTORY
from shelfsift.operators.details import with_detail_url
from shelfsift.operators.menus import listing_pages
from shelfsift.operators.pages import (
    Part,
    belongs_to_shops,
    parse_pages,
    prune_responses,
    with_listing_key,
    with_settings,
)
from shelfsift.operators.paging import NAVIGATION_PARTS, find_reachable_listing_pages
from shelfsift.operators.rows import (
    join_lookup,
    collect_partitions,
    union_all,
    with_sql,
)
from shelfsift.schemas import RUN
from shelfsift.session import materialize
from shelfsift.shops import SHOPS, Shop, choose_shops
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.url_list import deduplicate_urls, read_numbered_lines


def run_one_listing(
    responses: DataFrame,
    settings: DataFrame,
    warehouse: Warehouse,
    *,
    retailer: str | None = None,
    listing_url: str | None = None,
    image_directory: str | None = IMAGE_DIRECTORY,
    shops: Sequence[Shop] = SHOPS,
) -> DataFrame:
    """Crawl the pages reachable from one listing URL and return their offers, with the depth in ``hops``.

    Without a ``listing_url``, each shop starts from the ``listing_page`` in its settings.
    """
    selected_shops = choose_shops(None if retailer is None else [retailer], shops)
    url_expr = "listing_page" if listing_url is None else literal(listing_url)
    start_urls = (
        settings if listing_url is None else warehouse.spark.range(1)
    ).selectExpr(f"{url_expr} AS url")
    navigation = _parse_listing_navigation(
        responses, settings, start_urls, selected_shops
    )
    start_pages = with_sql(navigation.filter(f"url = {url_expr}"), first_line="0")
    return _crawl_from(
        start_pages,
        navigation,
        responses,
        settings,
        warehouse,
        image_directory,
        selected_shops,
    )


def run_url_list(
    lines: DataFrame | str,
    responses: DataFrame,
    settings: DataFrame,
    warehouse: Warehouse,
    *,
    image_directory: str | None = IMAGE_DIRECTORY,
    shops: Sequence[Shop] = SHOPS,
) -> DataFrame:
    """Crawl from a list of listing URLs and return the offers, with the nearest ``start_url`` and the ``hops``.

    ``lines`` is a ``url_lines`` table or the path of a text file. Ties between start URLs are broken by
    the lowest line number. URLs that were never captured as a listing go to ``uncaptured_listings``.
    """
    lines = (
        read_numbered_lines(warehouse.spark, lines) if isinstance(lines, str) else lines
    )
    start_urls = materialize(deduplicate_urls(lines), "urls")
    listing_responses = prune_responses(
        responses.filter("http_method = 'GET'"), "stage = 'listing'"
    )
    captured = listing_pages(parse_pages(listing_responses, shops, []), shops)
    warehouse["uncaptured_listings"].replace(
        start_urls.join(captured, "url", "left_anti")
    )
    navigation = _parse_listing_navigation(responses, settings, start_urls, shops)
    start_pages = join_lookup(
        navigation, start_urls.select("url", "first_line"), ["url"], "inner"
    )
    return _crawl_from(
        start_pages, navigation, responses, settings, warehouse, image_directory, shops
    )


def _parse_listing_navigation(
    responses: DataFrame,
    settings: DataFrame,
    start_urls: DataFrame,
    shops: Sequence[Shop],
) -> DataFrame:
    """Parse the listing pages of full runs, extracting only what is needed for navigation.

    Infinite-scroll pages need their cards parsed for that. They never link outside their own listing,
    so only the listings in ``start_urls`` are parsed for those shops.
    """
    listing_responses = prune_responses(
        responses.filter(belongs_to_shops(shops)),
        f"stage = 'listing' AND run_mode = '{FULL_MODE}'",
    )
    response_dfs = [
        listing_responses.filter(
            belongs_to_shops([shop for shop in shops if not shop.scrolls])
        )
    ]
    for shop in (shop for shop in shops if shop.scrolls):
        requested = with_listing_key(
            with_sql(start_urls, retailer=literal(shop.retailer)), [shop]
        )
        keyed = with_listing_key(
            listing_responses.filter(belongs_to_shops([shop])), [shop]
        )
        response_dfs.append(
            keyed.join(requested, "listing_key", "left_semi").drop("listing_key")
        )
    parsed = parse_pages(
        union_all(response_dfs), shops, NAVIGATION_PARTS, cards_where="false"
    )
    return materialize(with_settings(listing_pages(parsed, shops), settings), "outline")


def _crawl_from(
    start_pages: DataFrame,
    navigation: DataFrame,
    responses: DataFrame,
    settings: DataFrame,
    warehouse: Warehouse,
    image_directory: str | None,
    shops: Sequence[Shop],
) -> DataFrame:
    """Crawl from ``start_pages`` and overwrite any existing results for the same run and start URL."""
    start_pages = start_pages.filter("http_method = 'GET'")
    reachable = materialize(
        find_reachable_listing_pages(navigation, start_pages, shops), "reached"
    )
    visited = _with_product_pages(responses, reachable, settings, shops)
    extracted = catalog.full_findings(visited, shops, image_directory)
    results = materialize(extracted.join(reachable, "response_id"), "findings")
    tables = {
        "listing_offers": catalog.select_accepted_offers(
            results, shops, "start_url", "hops"
        ),
        "listing_rejects": catalog.select_rejects(results, "start_url"),
    }
    runs = collect_partitions(start_pages, RUN)
    join_keys = [*RUN, "start_url"]
    crawled = start_pages.selectExpr(*RUN, "url AS start_url")
    for name, rows in tables.items():
        existing = warehouse[name].read_or(rows.limit(0)).filter(is_tuple_in(RUN, runs))
        tables[name] = union_all([rows, existing.join(crawled, join_keys, "left_anti")])
    return (
        warehouse.write(tables, runs)["listing_offers"]
        .read()
        .join(crawled, join_keys, "left_semi")
    )


def _with_product_pages(
    responses: DataFrame,
    reachable: DataFrame,
    settings: DataFrame,
    shops: Sequence[Shop],
) -> DataFrame:
    """Parse the reachable listing pages and the product pages their cards link to.

    These are a small fraction of a shop's captures, so extra scans to find them cost less than parsing everything.
    """

    def parse_matching_pages(
        page_keys: DataFrame, stage: str, parts: Sequence[Part]
    ) -> DataFrame:
        matched = prune_responses(
            responses.join(page_keys, page_keys.columns, "left_semi"),
            f"stage = '{stage}'",
        )
        return with_settings(parse_pages(matched, shops, parts), settings).filter(
            f"stage = '{stage}'"
        )

    listings = materialize(
        parse_matching_pages(
            reachable.select("response_id"), "listing", [Part.MENU, Part.CARDS]
        ),
        "listings",
    )
    detail_shops = [shop for shop in shops if shop.details]
    links = with_detail_url(
        extract_listing_cards(listings, detail_shops), detail_shops
    ).selectExpr(*RUN, "detail_url AS url")
    products = parse_matching_pages(
        materialize(links.distinct(), "links"), "detail", [Part.PRODUCT, Part.SPECS]
    )
    return materialize(union_all([listings, products]), "visited")
