"""gridshop: a popup menu and infinite-scroll grids whose later pages are HTML embedded in JSON."""

from dataclasses import replace

from shelfsift.functions import documents
from shelfsift.functions.markup import (
    extract_attribute,
    child,
    containing,
    has,
    select,
    starting_with,
    tag,
    text,
)
from shelfsift.functions.sql import flat_map, let, string_map
from shelfsift.functions.text import strip_label, brand, extract, trim_to_null
from shelfsift.functions.tidying import extract_scripts, tidy_html
from shelfsift.shops.profile import (
    HTML_PAGE,
    DetailPageConfig,
    Layout,
    ListingConfig,
    Shop,
    html_cards,
    html_page,
)

_MENU_SELECTOR = tag(id="custommenu")


def _extract_menu_links() -> str:
    """Extract the links in each 'popupN' element, using the matching 'menuN' heading as their category."""
    headings = f"""
        transform({select("page", tag(id=starting_with("menu")))}, heading -> named_struct(
            'popup_id', 'popup' || substr({extract_attribute("id", "heading")}, length('menu') + 1),
            'label', {text("heading", tag("a"))}))
    """
    link_record = string_map(
        {
            "link": extract_attribute("href", "anchor"),
            "category": "heading.label",
            "label": text("anchor"),
        }
    )
    anchors = select("popup", tag("a", "menu-desktop__link level1"))
    matching_heading = let(
        "popup_id",
        extract_attribute("id", "popup"),
        "slice(filter(headings, heading -> heading.popup_id = popup_id), 1, 1)",
    )
    links = flat_map(
        matching_heading, "heading", f"transform({anchors}, anchor -> {link_record})"
    )
    popups = select("page", _MENU_SELECTOR, child(id=starting_with("popup")))
    return let("headings", headings, flat_map(popups, "popup", links))


POPUP_MENU_LAYOUT = Layout(
    "popup_menu",
    HTML_PAGE,
    has("page", _MENU_SELECTOR),
    _extract_menu_links(),
    is_html=True,
)


def _extract_tracking_value(key: str, script: str) -> str:
    """Extract the single-quoted value of ``key`` from a tracking script."""
    return extract(script, rf"""(?<![\w-]){key}["']?\s*:\s*'([^']*)'""")


# HTML concatenated from the string values of a JSON object response; null for any other response.
EMBEDDED_HTML = f"array_join({documents.extract_string_entries('body')}.value, '')"

_NAME_LINK_SELECTOR = (tag("h3", "product-name"), child("a"))
_MICRODATA_PRICE_SELECTOR = tag(itemprop="price")
_DISCOUNT_SELECTOR = tag(classes="gift-summary__icon-amount")
_IS_ON_SALE = "record.regular_price IS NULL"

GRID_LAYOUT = html_cards(
    "grid",
    document=tidy_html(
        f"if({documents.starts_like_json_object('body')}, {EMBEDDED_HTML}, body)"
    ),
    path=[tag("ul", "products-grid"), child("li")],
    fields={
        "link": extract_attribute("href", "card", tag("a", "product-image")),
        "image_link": extract_attribute(
            "data-src", "card", tag("img", id=containing("product-collection-image"))
        ),
        "name": extract_attribute("title", "card", *_NAME_LINK_SELECTOR),
        "tracking": extract_attribute("onclick", "card", *_NAME_LINK_SELECTOR),
        "regular_price": extract_attribute(
            "content", "card", _MICRODATA_PRICE_SELECTOR
        ),
        "sale_price": text("card", tag("span", id=containing("product-price"))),
        "old_price": text("card", tag("span", id=containing("old-price"))),
        "discount": text("card", _DISCOUNT_SELECTOR),
    },
    columns={
        "ean": trim_to_null(_extract_tracking_value("id", "record.tracking")),
        "brand_name": brand(
            trim_to_null(_extract_tracking_value("brand", "record.tracking"))
        ),
        "price_text": "coalesce(record.regular_price, record.sale_price)",
        "old_price_text": f"if({_IS_ON_SALE}, record.old_price, NULL)",
        "discount": f"if({_IS_ON_SALE}, record.discount, NULL)",
    },
)


def _extract_price_amount(paragraph_class: str) -> str:
    """Extract the amount from a price paragraph's second span; the first holds the currency."""
    spans = select("page", tag("p", paragraph_class), child("span", "price"))
    return text(f"get({spans}, 1)")


MICRODATA_PAGE_LAYOUT = html_page(
    "microdata_page",
    fields={
        # Scripts are not HTML-escaped, so escape ampersands to preserve them when the fields are decoded.
        "brand_name": f"replace({_extract_tracking_value('brand', extract_scripts('body'))}, '&', '&amp;')",
        "maker_line": text("page", tag(classes="product__manufacturer")),
        "name": text("page", tag(classes="product__name")),
        "regular_price": extract_attribute(
            "content", "page", _MICRODATA_PRICE_SELECTOR
        ),
        "sale_price": _extract_price_amount("special-price"),
        "old_price": _extract_price_amount("old-price"),
        "discount": text("page", _DISCOUNT_SELECTOR),
        "image_link": extract_attribute("src", "page", tag("img", "cloudzoom")),
    },
    columns={
        "ean": strip_label("record.maker_line"),
        "brand_name": brand("record.brand_name"),
        "price_text": "coalesce(record.regular_price, record.sale_price)",
    },
)

LABELLED_SPECS_LAYOUT = html_cards(
    "labelled_specs",
    path=[tag(id="specifications"), tag("li", "product-attributes__item")],
    fields={
        "spec_key": text("card", tag(classes="product-attributes__label")),
        "spec_value": text("card", tag(classes="product-attributes__value")),
    },
)

GRIDSHOP = Shop(
    "gridshop",
    menu=POPUP_MENU_LAYOUT,
    cards=[GRID_LAYOUT],
    listings=ListingConfig(page_parameter="p", ignore_query=True, scroll_page_size=20),
)

# Slower variant that reads each offer and its specifications from the product detail page.
GRIDSHOP_WITH_DETAILS = replace(
    GRIDSHOP,
    details=DetailPageConfig(
        LABELLED_SPECS_LAYOUT,
        MICRODATA_PAGE_LAYOUT,
        card_wins=["category", "sub_category"],
    ),
)
