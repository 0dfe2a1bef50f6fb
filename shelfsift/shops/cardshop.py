"""cardshop: a nested HTML menu and product cards with microdata prices."""

from shelfsift.functions.markup import (
    extract_attribute,
    child,
    first,
    has,
    select,
    tag,
    text,
)
from shelfsift.functions.sql import flat_map, let, string_map
from shelfsift.functions.text import first_word
from shelfsift.shops import pagers
from shelfsift.shops.profile import HTML_PAGE, Layout, ListingConfig, Shop, html_cards

_PARENT = tag("li", "parent-sub")
_GROUP = tag("li", "level1 groups")
_LEAVES = (tag(classes="groups-wrapper"), child("ul"), child("li").without("first"))
_LABEL = (child("a"), child("span"))


def _menu_links() -> str:
    link_record = string_map(
        {
            "link": extract_attribute("href", "leaf", child("a")),
            "category": "category",
            "section": "section",
            "label": text("leaf", *_LABEL),
        }
    )
    leaf_links = f"transform({select('branch', *_LEAVES)}, leaf -> {link_record})"
    group_links = flat_map(
        select("parent", _GROUP),
        "branch",
        let("section", text("branch", *_LABEL), leaf_links),
    )
    return flat_map(
        select("page", _PARENT),
        "parent",
        let("category", text("parent", *_LABEL), group_links),
    )


HTML_MENU = Layout(
    "html_menu", HTML_PAGE, has("page", _PARENT), _menu_links(), is_html=True
)

_NAME_LINK = (tag(classes="product-name"), child("a"))

ITEM_CARDS = html_cards(
    "item_cards",
    path=[tag("div", "product-item")],
    fields={
        "link": extract_attribute("href", "card", *_NAME_LINK),
        "name": text("card", *_NAME_LINK),
        "ean": extract_attribute("data-id", "card", tag("button", "show-quickview")),
        "price": extract_attribute("content", "card", tag("meta", itemprop="price")),
        "old_price": text("card", tag(classes="beforeprice")),
        "discount": text("card", tag(classes="save-percent-container"), child("label")),
        "image_link": extract_attribute(
            "src", "card", tag(classes="margin-image"), child("img")
        ),
    },
    columns={"brand_name": first_word("record.name")},
)

CARDSHOP = Shop(
    "cardshop",
    menu=HTML_MENU,
    cards=[ITEM_CARDS],
    pagers=[pagers.paginate_by_link(first("page", tag("a", "next i-next")))],
    listings=ListingConfig(page_parameter="p"),
    forgives_old_price=True,
)
