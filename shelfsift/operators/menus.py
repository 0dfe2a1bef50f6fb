"""Extract links from menu pages and join their categories to the linked listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions import urls
from shelfsift.functions.text import category_path
from shelfsift.operators.pages import (
    Part,
    explode_records,
    belongs_to_shops,
    with_listing_key,
)
from shelfsift.operators.rows import first_per_key, join_lookup
from shelfsift.schemas import RUN
from shelfsift.shops.profile import Shop

LISTING_KEY = (*RUN, "listing_key")


def extract_menu_links(pages: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Return one row per non-blank link on a menu page, in document order.

    ``link`` is the raw link and ``url`` the resolved URL to fetch. ``stage`` indicates whether the
    target is a listing or a product page, and is null for links that should not be followed.
    """
    columns = {
        "link": "record.link",
        "url": urls.resolve_url("record.link", "link_base"),
        "stage": "'listing'",
        "category": "record.category",
        "sub_category": category_path("record.section", "record.label"),
    }
    return explode_records(pages, Part.MENU, shops, columns, required_field="link")


def listing_pages(pages: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Return the listing-stage pages of the given shops."""
    return pages.filter(f"{belongs_to_shops(shops)} AND stage = 'listing'")


def with_menu_context(
    listings: DataFrame, links: DataFrame, shops: Sequence[Shop]
) -> DataFrame:
    """Add ``menu_category`` and ``menu_sub_category`` to listing pages, null if no menu links to them.

    Both come from the run's first link to the listing. The join key is derived from each page's own
    URL, so a listing of any length needs a single join rather than one iteration per page.
    """
    keyed_links = with_listing_key(links, shops).selectExpr(
        *LISTING_KEY,
        "response_id",
        "pos",
        "category AS menu_category",
        "sub_category AS menu_sub_category",
    )
    first_links = first_per_key(keyed_links, LISTING_KEY, ["response_id", "pos"]).drop(
        "response_id", "pos"
    )
    return join_lookup(listings, first_links, LISTING_KEY)
