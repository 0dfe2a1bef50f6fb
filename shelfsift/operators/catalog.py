"""Transform parsed pages into offers and price updates, using one query plan for any mix of shops."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfsift.operators.cards import extra_columns, extract_listing_cards
from shelfsift.operators.cleaning import (
    IMAGE_DIRECTORY,
    RAW_VALUES,
    to_storage_format,
    with_image_paths,
)
from shelfsift.operators.details import completed_offers
from shelfsift.operators.menus import extract_menu_links, with_menu_context
from shelfsift.operators.pages import (
    SETTINGS,
    Part,
    belongs_to_shops,
    find_unreadable_pages,
)
from shelfsift.operators.paging import without_repeated_pages
from shelfsift.operators.rows import aggregate, union_all, with_sql
from shelfsift.schemas import OFFER_COLUMNS, PRICE_COLUMNS, RUN, OBSERVATION_KEY
from shelfsift.shops.profile import Shop

FULL_MODE = "full"
PRICES_MODE = "prices"

# Page parts that must already be parsed for each run mode.
PARTS_BY_MODE = {
    FULL_MODE: (Part.MENU, Part.CARDS, Part.PRODUCT, Part.SPECS),
    PRICES_MODE: (Part.CARDS,),
}

CATALOG_COLUMNS = (*OBSERVATION_KEY, *OFFER_COLUMNS, "specs")
UPDATE_COLUMNS = (*OBSERVATION_KEY, "url", *PRICE_COLUMNS, "fetched_at")

_ACCEPTED_OR_REJECTED = "if(reject_reason IS NULL, 'accepted', 'rejected')"


def full_findings(
    pages: DataFrame,
    shops: Sequence[Shop],
    image_directory: str | None = IMAGE_DIRECTORY,
    traced: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract findings from the pages of full runs: one row per offer and per unreadable page.

    ``outcome`` is 'accepted', 'rejected' (see ``reject_reason``), or 'waiting' for an offer whose
    product page (``detail_url``) has not been captured yet.

    ``traced`` specifies lineage columns. A finding keeps those of its source page under their original
    names, and those of its product page under the mapped names.
    """
    traced = traced or {}
    listing_only_shops = [shop for shop in shops if not shop.details]
    detail_shops = [shop for shop in shops if shop.details]
    offer_dfs = []
    if listing_only_shops:
        cards = _extract_categorised_cards(pages, listing_only_shops, *traced).drop(
            *SETTINGS
        )
        offer_dfs.append(
            with_sql(
                cards, detail_url="CAST(NULL AS string)", outcome=_ACCEPTED_OR_REJECTED
            )
        )
    if detail_shops:
        links = extract_menu_links(
            pages.filter(f"run_mode = '{FULL_MODE}'"), detail_shops
        )
        enriched = completed_offers(
            _extract_categorised_cards(pages, detail_shops, *traced),
            links,
            pages,
            detail_shops,
            traced,
        )
        is_pending = "reject_reason IS NULL AND specs IS NULL"
        offer_dfs.append(
            with_sql(
                enriched,
                outcome=f"if({is_pending}, 'waiting', {_ACCEPTED_OR_REJECTED})",
            )
        )
    offers = with_image_paths(union_all(offer_dfs), image_directory)
    return union_all(
        [offers, _reject_unreadable_pages(pages, shops, FULL_MODE, *traced)]
    )


def extract_price_results(pages: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Like :func:`full_findings`, but for price-only runs, which read only listing cards."""
    cards = extract_listing_cards(_select_card_pages(pages, shops, PRICES_MODE), shops)
    prices = cards.selectExpr(
        *UPDATE_COLUMNS,
        "name",
        "found_on",
        *RAW_VALUES,
        "reject_reason",
        f"{_ACCEPTED_OR_REJECTED} AS outcome",
    )
    return union_all([prices, _reject_unreadable_pages(pages, shops, PRICES_MODE)])


def select_accepted_offers(
    findings: DataFrame, shops: Sequence[Shop], *passthrough_cols: str
) -> DataFrame:
    """Select the accepted offers of full runs in storage format, including any ``passthrough_cols``."""
    columns = [*CATALOG_COLUMNS, "fetched_at", *extra_columns(shops), *passthrough_cols]
    return to_storage_format(findings.filter("outcome = 'accepted'"), columns)


def updates_in(findings: DataFrame) -> DataFrame:
    """Select the accepted price updates of price-only runs."""
    return findings.filter("outcome = 'accepted'").select(*UPDATE_COLUMNS)


def select_rejects(findings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select rejected offers and unreadable pages, with their reject reason and raw values."""
    columns = [
        *OBSERVATION_KEY,
        "reject_reason",
        "found_on",
        "url",
        "name",
        *RAW_VALUES,
        *passthrough_cols,
    ]
    return findings.filter("outcome = 'rejected'").select(*columns)


def select_pending_offers(findings: DataFrame) -> DataFrame:
    """Select offers whose product page has not been captured yet."""
    pending = findings.filter("outcome = 'waiting'")
    return pending.selectExpr(
        *OBSERVATION_KEY, "url", "detail_url", "fetched_at AS waiting_since", "found_on"
    )


def count_outcomes(findings: DataFrame) -> DataFrame:
    """Count accepted, rejected and pending offers, and unreadable pages, per run."""
    return aggregate(
        findings,
        RUN,
        n_accepted="count_if(outcome = 'accepted')",
        n_rejected="count_if(outcome = 'rejected' AND pos IS NOT NULL)",
        n_waiting="count_if(outcome = 'waiting')",
        n_unreadable_pages="count_if(pos IS NULL)",
    )


def _select_card_pages(
    pages: DataFrame, shops: Sequence[Shop], run_mode: str
) -> DataFrame:
    """Select pages with cards for the run mode, excluding those past the end of an infinite scroll."""
    scrolling_shops = [shop for shop in shops if shop.scrolls]
    paginated_shops = [shop for shop in shops if not shop.scrolls]
    page_dfs = (
        [
            pages.filter(
                f"{belongs_to_shops(paginated_shops)} AND {Part.CARDS} IS NOT NULL"
            )
        ]
        if paginated_shops
        else []
    )
    if scrolling_shops:
        page_dfs.append(without_repeated_pages(pages, scrolling_shops))
    return union_all(page_dfs).filter(f"run_mode = '{run_mode}'")


def _extract_categorised_cards(
    pages: DataFrame, shops: Sequence[Shop], *passthrough_cols: str
) -> DataFrame:
    """Extract the cards of full runs, using menu categories for shops that provide them."""
    menu_shops = [shop for shop in shops if shop.listings]
    card_shops = [shop for shop in shops if not shop.listings]
    page_dfs = [_select_card_pages(pages, card_shops, FULL_MODE)] if card_shops else []
    if menu_shops:
        links = extract_menu_links(pages, menu_shops)
        page_dfs.append(
            with_menu_context(
                _select_card_pages(pages, menu_shops, FULL_MODE), links, menu_shops
            )
        )
    cards = extract_listing_cards(union_all(page_dfs), shops)
    if menu_shops:
        cards = with_sql(
            cards,
            category="coalesce(menu_category, category)",
            sub_category="coalesce(menu_sub_category, sub_category)",
        )
    offer_cols = [name for name in CATALOG_COLUMNS if name != "image_path"]
    return cards.select(
        *offer_cols,
        "fetched_at",
        *extra_columns(shops),
        *RAW_VALUES,
        "reject_reason",
        *SETTINGS,
        *passthrough_cols,
    )


def _reject_unreadable_pages(
    pages: DataFrame, shops: Sequence[Shop], run_mode: str, *passthrough_cols: str
) -> DataFrame:
    mode_pages = pages.filter(f"run_mode = '{run_mode}'")
    return find_unreadable_pages(mode_pages, shops, PARTS_BY_MODE[run_mode]).selectExpr(
        "response_id",
        *RUN,
        "url AS found_on",
        "'unreadable_page' AS reject_reason",
        "'rejected' AS outcome",
        *passthrough_cols,
    )
