"""feedshop: a menu embedded in a script, and listings from a JSON data feed."""

from shelfsift.functions import documents, text, urls
from shelfsift.functions.sql import flat_map, string_map
from shelfsift.shops import pagers
from shelfsift.shops.profile import Layout, ListingConfig, Shop, json_cards

_MENU_LINK_RECORD = string_map(
    {
        "link": "leaf.url",
        "category": "top.title",
        "section": "branch.title",
        "label": "leaf.title",
    }
)

EMBEDDED_MENU_LAYOUT = Layout(
    "embedded_menu",
    document=documents.parsed_start(
        text.extract("body", r"(?s)window\.nav=(.*)"),
        """menu array<struct<title: string, children: array<struct<
               title: string, children: array<struct<title: string, url: string>>>>>>""",
    ),
    fits="page.menu IS NOT NULL",
    records=flat_map(
        "page.menu",
        "top",
        flat_map(
            "top.children",
            "branch",
            flat_map("branch.children", "leaf", f"array({_MENU_LINK_RECORD})"),
        ),
    ),
    columns={"url": "base_url || api_prefix || record.link"},
)

DATA_ARRAY_LAYOUT = json_cards(
    "data_array",
    path="data",
    card_schema="""
        sku string, name string, brand struct<name: string>, price string, offerPrice string,
        discount string, imageKey string, link string, highlights array<string>
    """,
    fields={
        "ean": "card.sku",
        "name": "card.name",
        "brand_name": "card.brand.name",
        "price": "card.price",
        "old_price": "card.offerPrice",
        "discount": "card.discount",
        "link": "card.link",
        "image_key": "card.imageKey",
        "specs": f"array_join(transform(card.highlights, line -> {text.trim_to_null('line')}), '\\n')",
    },
    columns={
        "url": "base_url || record.link",
        "image_url": urls.fill_url_template("image_template", "record.image_key"),
        "found_on": "replace(page_url, '/' || api_prefix, '')",
    },
)

FEEDSHOP = Shop(
    "feedshop",
    menu=EMBEDDED_MENU_LAYOUT,
    cards=[DATA_ARRAY_LAYOUT],
    pagers=[
        pagers.paginate_by_counter(
            "pages string, search struct<page: string>",
            current="page.search.page",
            last="page.pages",
        )
    ],
    listings=ListingConfig(page_parameter="page"),
)
