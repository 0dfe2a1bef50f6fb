"""Minimal shop profiles that define only the path to product records and a field mapping.

Both examples parse built-in shops using only their listing pages. Pass them to
:func:`shelfsift.run_crawl` as ``shops`` to apply the shared cleaning, quarantine and load steps.
"""

from shelfsift.functions import urls
from shelfsift.functions.markup import extract_attribute, child, tag, text
from shelfsift.shops.profile import Shop, html_cards, json_cards

JSON_EXAMPLE = Shop(
    "feedshop",
    cards=[
        json_cards(
            "feed",
            path="data",
            card_schema="""
                sku string, name string, brand struct<name: string>, price string, link string,
                imageKey string
            """,
            fields={
                "ean": "card.sku",
                "name": "card.name",
                "brand_name": "card.brand.name",
                "price": "card.price",
                "link": "'/' || card.link",
                "image_key": "card.imageKey",
            },
            columns={
                "image_url": urls.fill_url_template(
                    "image_template", "record.image_key"
                )
            },
        )
    ],
)

HTML_EXAMPLE = Shop(
    "tagshop",
    cards=[
        html_cards(
            "tiles",
            path=[tag(classes="category-products"), child("ul"), child("li")],
            fields={
                "ean": extract_attribute("data-ean", "card"),
                "name": text("card", tag(classes="title")),
                "brand_name": extract_attribute("data-brand-name", "card"),
                "category": extract_attribute("data-category-name", "card"),
                "price": text("card", tag(classes="itemPrice")),
                "old_price": text("card", tag(classes="itemOldPrice")),
                "link": extract_attribute("href", "card", tag("a", "itemLink")),
                "image_link": extract_attribute("data-src", "card", tag("img")),
            },
        )
    ],
)
