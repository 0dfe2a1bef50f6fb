"""hitshop: a JSON search API with landing pages instead of a menu."""

from shelfsift.functions import documents, money, urls
from shelfsift.functions.sql import string_map
from shelfsift.shops import pagers
from shelfsift.shops.profile import DetailPageConfig, Layout, Shop, json_cards

_IS_STATIC = "page.type <=> 'static'"

SECTIONS_LAYOUT = Layout(
    "static",
    document=documents.parsed(
        "body",
        "struct<type string,"
        " data array<struct<sections: array<struct<sectionLinks: array<struct<url: string>>>>>>>",
    ),
    fits=_IS_STATIC,
    records=f"""
        transform(get(get(page.data, 0).sections, 0).sectionLinks,
                  entry -> {string_map({"link": "entry.url"})})
    """,
    columns={"url": "page_url || record.link"},
)

_IS_ON_SALE = f"{money.amount('record.sale_price')} > 0"

SEARCH_HITS_LAYOUT = json_cards(
    "search_hits",
    path="hits",
    card_schema="""
        sku string, name string, brand string, price string, sale_price string, image_key string,
        url string
    """,
    page_schema="type string, canonical_url string, breadcrumbs array<struct<name: string>>",
    only_if=f"NOT {_IS_STATIC}",
    fields={
        "ean": "card.sku",
        "name": "card.name",
        "brand_name": "card.brand",
        "list_price": "card.price",
        "sale_price": "card.sale_price",
        "slug": "card.url",
        "image_key": "card.image_key",
        "category": "get(page.breadcrumbs, 0).name",
        "sub_category": "if(size(page.breadcrumbs) > 1, element_at(page.breadcrumbs, -1).name, NULL)",
        "canonical_url": "page.canonical_url",
    },
    columns={
        "url": "base_url || record.slug || '/' || record.ean || '/p/'",
        "image_url": urls.fill_url_template("image_template", "record.image_key"),
        "found_on": "base_url || record.canonical_url",
        "price_text": f"if({_IS_ON_SALE}, record.sale_price, record.list_price)",
        "old_price_text": f"if({_IS_ON_SALE}, record.list_price, NULL)",
    },
    once_priced={"discount": f"{money.percent_off('price', 'old_price')} || '%'"},
)

SPECIFICATIONS_LAYOUT = Layout(
    "specifications",
    document=documents.parsed(
        "body",
        "struct<product struct<specifications: array<struct<name: string, value: string>>>>",
    ),
    fits="page IS NOT NULL",
    records=f"""
        transform(page.product.specifications,
                  entry -> {string_map({"spec_key": "entry.name", "spec_value": "entry.value"})})
    """,
)

HITSHOP = Shop(
    "hitshop",
    menu=SECTIONS_LAYOUT,
    cards=[SEARCH_HITS_LAYOUT],
    pagers=[
        pagers.paginate_by_body(
            "type string, hits array<string>, nbPages string",
            search="search",
            last="page.nbPages",
            fits=SEARCH_HITS_LAYOUT.fits,
        )
    ],
    details=DetailPageConfig(
        SPECIFICATIONS_LAYOUT,
        url=urls.fill_url_template("detail_template", "ean"),
        code="ean",
    ),
    menus_among_listings=True,
)
