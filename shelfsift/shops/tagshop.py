"""Configuration for tagshop: an all-categories page, cards with data attributes, and specs in definition lists."""

from shelfsift.functions import urls
from shelfsift.functions.markup import (
    extract_attribute,
    child,
    definitions,
    first,
    has,
    select,
    tag,
    text,
)
from shelfsift.functions.sql import case_when, flat_map, string_map
from shelfsift.functions.text import normalize_spec_name
from shelfsift.shops import pagers
from shelfsift.shops.profile import (
    HTML_PAGE,
    DetailPageConfig,
    Layout,
    Shop,
    html_cards,
)

ALL_CATEGORIES_LAYOUT = html_cards(
    "all_categories",
    path=[tag(classes="shop-all-container"), tag("a")],
    fields={"link": extract_attribute("href", "card")},
)

_IMAGES_SELECTOR = tag(classes="img-bucket")

DATA_ATTRIBUTES_LAYOUT = html_cards(
    "data_attributes",
    path=[tag(classes="category-products"), child("ul"), child("li")],
    fields={
        "name": extract_attribute("data-name", "card"),
        "brand_name": extract_attribute("data-brand-name", "card"),
        "category": extract_attribute("data-category-name", "card"),
        "ean": extract_attribute("data-ean", "card"),
        "id_winner_unit": extract_attribute("data-id-winner-unit", "card"),
        "link": extract_attribute("href", "card", tag(classes="itemLink")),
        "item_id": extract_attribute("data-id", "card", tag(classes="quickViewAction")),
        "title": text("card", tag(classes="title")),
        "price": text("card", tag(classes="itemPrice")),
        "old_price": text("card", tag(classes="itemOldPrice")),
        "currency": text("card", tag(classes="currency-text")),
        "discount": text("card", tag(classes="discount")),
        "lazy_image": extract_attribute(
            "data-src", "card", _IMAGES_SELECTOR, tag("img", "img-size-medium")
        ),
        "plain_image": extract_attribute("src", "card", _IMAGES_SELECTOR, tag("img")),
    },
    columns={
        "image_url": urls.resolve_url(
            "coalesce(record.lazy_image, record.plain_image)", "link_base"
        )
    },
)

_SPECS_SELECTOR = tag(id="specs-full")
_SPEC_PAIR = string_map(
    {
        "spec_key": text("entry.term"),
        "spec_value": case_when(
            [
                (has("entry.definition", tag("i", "fi-x")), "'n'"),
                (has("entry.definition", tag("i", "fi-check")), "'y'"),
            ],
            text("entry.definition"),
        ),
    }
)

DEFINITIONS_LAYOUT = Layout(
    "definitions",
    document=HTML_PAGE,
    fits=has("page", _SPECS_SELECTOR),
    records=flat_map(
        select("page", _SPECS_SELECTOR),
        "list",
        f"transform({definitions('list')}, entry -> {_SPEC_PAIR})",
    ),
    is_html=True,
    columns={"spec_key": normalize_spec_name("record.spec_key")},
)

TAGSHOP = Shop(
    "tagshop",
    menu=ALL_CATEGORIES_LAYOUT,
    cards=[DATA_ATTRIBUTES_LAYOUT],
    pagers=[
        pagers.paginate_by_link(first("page", tag(classes="pagination-next"), tag("a")))
    ],
    details=DetailPageConfig(DEFINITIONS_LAYOUT),
    currency=None,
    extra_columns={"item_id": "bigint", "id_winner_unit": "string", "title": "string"},
    spec_columns=True,
)
