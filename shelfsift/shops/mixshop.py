"""mixshop: a JSON menu, three listing layouts, and offers parsed from product detail pages."""

from shelfsift.functions import documents, urls
from shelfsift.functions.markup import (
    extract_attribute,
    cards,
    child,
    last,
    select,
    tag,
    text,
)
from shelfsift.functions.sql import case_when, flat_map, let, literal, string_map
from shelfsift.functions.text import (
    strip_label,
    category_path,
    decoded,
    extract,
    first_word,
    matches,
    remove_matches,
    trim_to_null,
)
from shelfsift.functions.tidying import tidy_html
from shelfsift.shops import pagers
from shelfsift.shops.profile import (
    HTML_PAGE,
    DetailPageConfig,
    Layout,
    Shop,
    html_cards,
    html_page,
    json_cards,
)

_LINK = "record.link"
_IS_CATEGORY = matches(_LINK, "/(?:products|promotions)/")


def _infer_link_stage() -> str:
    """Infer the stage: 'listing' for a category link or non-numeric suffix, 'detail' for a product ID, else null."""
    suffix = f"substring_index({_LINK}, '-', -1)"
    return case_when(
        [
            (f"{_IS_CATEGORY} OR NOT {matches(suffix, r'\A[0-9]+\z')}", "'listing'"),
            (
                f"length({suffix}) > 5 AND try_cast({suffix} AS double) > 100",
                "'detail'",
            ),
        ],
        "NULL",
    )


def _rewrite_category_link() -> str:
    """Insert the product listing endpoint into a category link, choosing it from the parent path segment."""
    endpoint = case_when(
        [
            (matches(_LINK, r"(?<![^/])products/[^/]*\z"), "'CategoryProducts'"),
            (matches(_LINK, r"(?<![^/])promotions/[^/]*\z"), "'ProductsPageProducts'"),
        ],
        "'ProductListingProducts'",
    )
    parent_path = extract(_LINK, "(?s).*/", 0)
    rewritten_link = (
        f"{parent_path} || {endpoint} || '/' || substring_index({_LINK}, '/', -1)"
    )
    return f"if({_IS_CATEGORY}, {rewritten_link}, {_LINK})"


_FAMILY_LINKS = f"""
    transform(if(size(family.SubFamilies) > 0, family.SubFamilies.Link, array(family.Link)),
              link -> {string_map({"link": "link"})})
"""

JSON_MENU_LAYOUT = Layout(
    "json_menu",
    document=documents.parsed(
        "body",
        """struct<Categories array<struct<Columns: array<struct<Families: array<struct<
               Link: string, SubFamilies: array<struct<Link: string>>>>>>>>>""",
    ),
    fits="page IS NOT NULL",
    records=flat_map(
        "page.Categories",
        "top",
        flat_map(
            "top.Columns", "block", flat_map("block.Families", "family", _FAMILY_LINKS)
        ),
    ),
    columns={
        "stage": _infer_link_stage(),
        "url": let(
            "routed", _rewrite_category_link(), urls.resolve_url("routed", "base_url")
        ),
    },
)

PRODUCTS_JSON_LAYOUT = json_cards(
    "products_json",
    path="Products",
    card_schema="""
        GtmProductFriendlyUrl string, ImageUrl string, activeprice string, ProductPrice string,
        SavingPercent string
    """,
    fields={
        "link": "card.GtmProductFriendlyUrl",
        "image_link": "card.ImageUrl",
        "price": "card.activeprice",
        "old_price": "card.ProductPrice",
        "discount": remove_matches("card.SavingPercent", "</?(?:span|p)>"),
    },
)

_SAVING_SELECTOR = (tag(classes="saveText"), child("span"))
_OLD_PRICE_RULES = {"old_price": "nullif(old_price, price)"}

PRODUCT_BOXES_LAYOUT = html_cards(
    "product_boxes",
    path=[tag(classes="productbox")],
    fields={
        "link": extract(
            extract_attribute("href", "card", child("a")),
            r'(?is)("|&quot;|&#0*34;|&#x0*22;)(.*?)\1',
            2,
        ),
        "image_link": extract_attribute("src", "card", tag("img", "SearchUC")),
        "price": text("card", tag(classes="price4")),
        "old_price": text("card", tag(classes="oldprice4")),
        "discount": text("card", *_SAVING_SELECTOR),
    },
)

_VIEWER_SELECTOR = tag("page-viewer")
_VIEWER_CONTENT = extract_attribute("content", "page", _VIEWER_SELECTOR)


def _extract_slide_html() -> str:
    """Extract and unescape the slide HTML stored in an attribute of a tidied promotion ``page``."""
    content = let("content", _VIEWER_CONTENT, decoded("content"))
    for character in "<>'":
        escape_sequence = "\\u" + f"{ord(character):04x}"
        content = (
            f"replace({content}, {literal(escape_sequence)}, {literal(character)})"
        )
    return content


_SLIDE_FIELDS = {
    "link": extract_attribute("href", "card", child("a")),
    "image_link": extract_attribute(
        "src", "card", tag(classes="productimg"), child("img")
    ),
    "price": text("card", tag(classes="finalprice")),
    "old_price": text("card", tag(classes="regprice")),
    "discount": text("card", *_SAVING_SELECTOR),
}

SLIDES_LAYOUT = Layout(
    "slides",
    document=HTML_PAGE,
    fits=f"exists({select('page', _VIEWER_SELECTOR)}, viewer -> {extract_attribute('content', 'viewer')} != '')",
    records=f"""
        transform({cards(tidy_html(_extract_slide_html()), tag(classes="slideprodbox"))},
                  card -> {string_map(_SLIDE_FIELDS)})
    """,
    is_html=True,
    once_priced=_OLD_PRICE_RULES,
)

# Slide HTML for pages with slides but no product boxes; null for any other page.
WRAPPED_MARKUP = SLIDES_LAYOUT.if_fitting(
    f"if({PRODUCT_BOXES_LAYOUT.fits}, NULL, {_extract_slide_html()})"
)

_BREADCRUMBS = select("page", tag(id="SiteMapPath"), child("span"), child("a"))

MODEL_PAGE_LAYOUT = html_page(
    "model_page",
    fields={
        "model_line": text("page", tag("li", "modelno")),
        "name": text(last("page", tag(id="pageTitle"), child("span"), child("span"))),
        "crumbs": f"array_join(transform({_BREADCRUMBS}, crumb -> {text('crumb')}), '\\0')",
        "price": text("page", tag(classes="newpricebox"), tag("li", "price2")),
        "old_price": text("page", tag("li", "oldprice2")),
        "discount": text("page", *_SAVING_SELECTOR),
        "image_link": extract_attribute("src", "page", tag(id="MainImagePreview")),
    },
    columns={
        "ean": strip_label("substring_index(record.model_line, '|', 1)"),
        "brand_name": first_word("record.name"),
        # Skip the first breadcrumb, which is the home page.
        "category": trim_to_null("get(split(record.crumbs, '\\0'), 1)"),
        "sub_category": category_path(
            f"""transform(split(record.crumbs, '\\0'),
                          (crumb, place) -> if(place >= 2, {trim_to_null("crumb")}, NULL))"""
        ),
    },
    once_priced=_OLD_PRICE_RULES,
)

SPEC_LISTS_LAYOUT = html_cards(
    "spec_lists",
    path=[tag(id="FullSpec"), child("ul")],
    fields={
        "spec_key": text("card", tag("li", "value")),
        "spec_value": text(last("card", tag("li"))),
    },
)

MIXSHOP = Shop(
    "mixshop",
    menu=JSON_MENU_LAYOUT,
    cards=[PRODUCTS_JSON_LAYOUT, PRODUCT_BOXES_LAYOUT, SLIDES_LAYOUT],
    pagers=[
        pagers.paginate_by_counter(
            "Products array<string>, CurrentPage string, MaxPage string",
            current="page.CurrentPage",
            last="page.MaxPage",
            fits=PRODUCTS_JSON_LAYOUT.fits,
            drop_later=True,
        ),
        pagers.paginate_by_link(
            last(
                "page",
                tag(classes="resultspagenum"),
                child("ul"),
                child("li"),
                child("a"),
            ),
            fits=PRODUCT_BOXES_LAYOUT.fits,
        ),
    ],
    details=DetailPageConfig(
        SPEC_LISTS_LAYOUT, MODEL_PAGE_LAYOUT, card_wins=["image_url"]
    ),
)
