"""Declarative shop configuration: page layouts and crawl rules.

A configuration contains no processing logic. The operators compile all shop configurations into a
single query plan, so adding a shop requires no additional scan or shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from shelfsift.functions import documents, markup
from shelfsift.functions.sql import let, literal, string_map


@dataclass(frozen=True)
class Layout:
    """Spark SQL expressions that parse one type of page into records of string fields.

    Attributes:
        name: The label assigned to pages that match this layout.
        document: Converts the response ``body`` to ``page``: normalized markup or a parsed struct.
        fits: Predicate that checks whether ``page`` matches this layout.
        records: Converts ``page`` to an ``array<map<string,string>>``. Values are trimmed
            afterwards, and empty strings become null.
        is_html: Whether the values contain HTML entities that need decoding.
        columns: Expressions for output columns not copied from the record field of the same name. They
            may reference ``record``, ``page_url``, its trimmed form ``link_base`` and the shop's settings.
        once_priced: Offer column overrides applied after ``price`` and ``old_price`` are parsed as amounts.
    """

    name: str
    document: str
    fits: str
    records: str
    is_html: bool = False
    columns: Mapping[str, str] = field(default_factory=dict)
    once_priced: Mapping[str, str] = field(default_factory=dict)

    def if_fitting(self, expr: str) -> str:
        """Return SQL that evaluates ``expr`` over ``page`` if ``body`` matches this layout, or null otherwise."""
        return let("page", self.document, f"if({self.fits}, {expr}, NULL)")


@dataclass(frozen=True)
class ListingConfig:
    """Listing pagination settings for a shop whose categories come from its menu.

    Attributes:
        page_parameter: The query parameter that holds the page number.
        ignore_query: Whether the whole query string, not just that parameter, varies within a listing.
        scroll_page_size: For infinite scroll, the number of cards on a full page. These listings have
            no pager: pagination continues while pages are full and stops when they start to repeat.
    """

    page_parameter: str
    ignore_query: bool = False
    scroll_page_size: int | None = None


@dataclass(frozen=True)
class DetailPageConfig:
    """Settings for enriching offers from product pages. An offer is pending until its page is fetched.

    Attributes:
        specs: Extracts ``spec_key`` and ``spec_value`` records from the page.
        product: Extracts the offer itself from the page. If unset, the card's fields are used.
        card_wins: The columns where the card's value, if present, takes precedence over ``product``.
        url: Builds the product page URL from a card's columns and the shop's settings. Cards
            with the same URL are treated as the same product.
        code: The fallback product identifier, used when that URL cannot be built.
    """

    specs: Layout
    product: Layout | None = None
    card_wins: Sequence[str] = ()
    url: str = "url"
    code: str = "url"


@dataclass(frozen=True)
class Shop:
    """Parsing and crawl configuration for one retailer.

    Attributes:
        retailer: The shop's name in all tables.
        cards: Listing page layouts; the first match is used. Their records contain offer columns,
            including both prices as raw text, plus ``link`` and ``image_link`` for links that
            must be resolved against the page URL.
        menu: Extracts ``link`` records, with ``category``, ``section`` and ``label`` if known.
        pagers: Layouts that extract the reference to a listing's next page.
        listings: Set if offers take their categories from the menu.
        details: Set if offers need their product page.
        menus_among_listings: Whether any menu or listing request may return either type of page.
        currency: The currency of all prices, or None if the cards specify it.
        forgives_old_price: Whether to drop an unparseable old price instead of rejecting the offer.
        extra_columns: Additional card fields to keep, with their SQL types.
        spec_columns: Whether offer and product specifications can be pivoted into one ``specs_`` column per key.
    """

    retailer: str
    cards: Sequence[Layout]
    menu: Layout | None = None
    pagers: Sequence[Layout] = ()
    listings: ListingConfig | None = None
    details: DetailPageConfig | None = None
    menus_among_listings: bool = False
    currency: str | None = "SAR"
    forgives_old_price: bool = False
    extra_columns: Mapping[str, str] = field(default_factory=dict)
    spec_columns: bool = False

    @property
    def scrolls(self) -> bool:
        """Whether the shop's listings use infinite scroll."""
        return self.listings is not None and self.listings.scroll_page_size is not None


# Document expression for plain HTML pages: the normalized body column, shared by all layouts.
HTML_PAGE = "html_page"


def html_cards(
    name: str,
    path: Sequence[markup.SelectorStep],
    fields: Mapping[str, str],
    *,
    document: str = HTML_PAGE,
    **layout_kwargs: Mapping[str, str],
) -> Layout:
    """Build a layout with one record per element matching ``path``. Fields reference the element as ``card``."""
    records_expr = (
        f"transform({markup.cards('page', *path)}, card -> {string_map(fields)})"
    )
    return Layout(
        name,
        document,
        markup.has("page", path[0]),
        records_expr,
        is_html=True,
        **layout_kwargs,
    )


def html_page(
    name: str,
    fields: Mapping[str, str],
    *,
    fits: str = "true",
    **layout_kwargs: Mapping[str, str],
) -> Layout:
    """Build a layout with one record per HTML page. Fields reference the markup as ``page``."""
    return Layout(
        name,
        HTML_PAGE,
        fits,
        f"array({string_map(fields)})",
        is_html=True,
        **layout_kwargs,
    )


def json_cards(
    name: str,
    path: str,
    card_schema: str,
    fields: Mapping[str, str],
    *,
    page_schema: str | None = None,
    only_if: str = "true",
    **layout_kwargs: Mapping[str, str],
) -> Layout:
    """Build a layout with one record per entry of the JSON array at the dotted ``path``.

    Fields reference ``card``, a struct of ``card_schema``, and ``page`` for the top-level keys in
    ``page_schema``. Entries are parsed individually, so a malformed entry does not affect the others.
    """
    root_key, *nested_keys = path.split(".")
    root_type = "array<string>"
    for key in reversed(nested_keys):
        root_type = f"struct<{key}: {root_type}>"
    page_type = ", ".join(filter(None, [f"{root_key} {root_type}", page_schema]))
    cards_expr = (
        f"transform(page.{path}, entry -> from_json(entry, {literal(card_schema)}))"
    )
    return Layout(
        name,
        document=documents.parsed("body", f"struct<{page_type}>"),
        fits=f"page.{path} IS NOT NULL AND {only_if}",
        records=f"transform({cards_expr}, card -> {string_map(fields)})",
        **layout_kwargs,
    )
