"""Reference parsers for each type of captured page. Methods are named after the queries they mirror."""

import json
import re
from functools import cached_property

from tests.plain.tree import parse
from tests.plain.values import (
    RUN_KEY,
    amount,
    compact_json,
    fill_template,
    first_by,
    integer,
    joined,
    join_path_levels,
    get_values,
    reject_reason,
    resolve,
    trim,
)

REQUEST_KEY = (*RUN_KEY, "http_method", "url", "request_body")


def load(text, numbers=str):
    """Parse a JSON object, keeping numbers as strings by default. Return None for any other text."""
    try:
        document = json.loads(text, parse_int=numbers, parse_float=numbers)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def embedded_menu(page):
    script = page["body"].partition("window.nav=")[2]
    try:
        return json.JSONDecoder(parse_int=str).raw_decode(script.lstrip())[0]
    except ValueError:
        return None


def get_nested(value, *path):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and value else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def get_list(value, *path):
    result = get_nested(value, *path)
    return result if isinstance(result, list) else []


def numbered(page, rows):
    return [
        {**page, "page_url": page["url"], "pos": pos, **row}
        for pos, row in enumerate(rows)
    ]


def offer(page, url, price, old_price, image_url, equal_is_none=False, **text_fields):
    drop_old_price = equal_is_none and amount(price) == amount(old_price)
    return {
        "url": url,
        "image_url": image_url,
        "price": amount(price),
        "old_price": None if drop_old_price else amount(old_price),
        "reject_reason": reject_reason(page["retailer"], url, price, old_price),
        "found_on": page["url"],
        **{name: trim(text) for name, text in text_fields.items()},
    }


def make_offer_from_link(page, link, price, old_price, image_link, **kwargs):
    url = resolve(link, page["url"])
    image_url = resolve(image_link, page["url"])
    return offer(page, url, price, old_price, image_url, **kwargs)


def extract_tracking_value(key, script):
    match = re.search(rf"\b{key}\s*:\s*'([^']*)'", script or "")
    return None if match is None or trim(match[1]) == "Non Branded" else match[1]


def first_word(name):
    return (trim(name) or "").split(" ")[0]


def parse_listing_url(retailer, url):
    page_param = "page" if retailer == "feedshop" else "p"
    path, _, query = url.partition("?")
    params = query.split("&") if query else []
    page_numbers = [
        integer(param.partition("=")[2])
        for param in params
        if param.partition("=")[0] == page_param
    ]
    other_params = [
        param
        for param in params
        if param.partition("=")[0] != page_param and retailer != "gridshop"
    ]
    return {
        "listing_key": "?".join(filter(None, [path, "&".join(other_params)])),
        "page_no": (
            page_numbers[0] if page_numbers and page_numbers[0] is not None else 1
        ),
    }


class PageReference:
    def __init__(self, responses, shops):
        valid_responses = [
            row for row in responses if row["status"] == 200 and row["body"] is not None
        ]
        self.by_address = first_by(valid_responses, REQUEST_KEY, ["response_id"])
        self.shops = shops

    def of(self, retailer, *stages):
        pages = self.by_address.values()
        return [
            page
            for page in pages
            if page["retailer"] == retailer and page["stage"] in stages
        ]

    def setting(self, row, name):
        matching_shops = [
            s
            for s in self.shops
            if get_values(s, "retailer", "locale") == get_values(row, *RUN_KEY[:2])
        ]
        return matching_shops[0][name] if matching_shops else None

    def read(self, pages, extractor):
        return [row for page in pages for row in numbered(page, extractor(page))]

    def select_pages(self):
        return [
            {**page, "body_chars": len(page["body"])}
            for page in self.by_address.values()
        ]

    @cached_property
    def classified(self):
        rows = []
        for page in self.of("hitshop", "menu", "listing") + self.of(
            "mixshop", "listing"
        ):
            document = load(page["body"])
            if page["retailer"] == "hitshop":
                layout_matches = {
                    "static": get_nested(document, "type") == "static",
                    "search_hits": isinstance(get_nested(document, "hits"), list),
                }
            else:
                tree = parse(page["body"])
                layout_matches = {
                    "products_json": isinstance(get_nested(document, "Products"), list),
                    "product_boxes": tree.all(".productbox"),
                    "slides": any(
                        viewer.get("content") for viewer in tree.all("page-viewer")
                    ),
                }
            rows.append(
                {
                    **page,
                    "layout": next(
                        filter(layout_matches.get, layout_matches), "unknown"
                    ),
                }
            )
        return rows

    def classify_payloads(self):
        return self.classified

    def laid_out(self, layout):
        return [page for page in self.classified if page["layout"] == layout]

    def unwrap_embedded_html(self):
        rows = []
        for page in self.of("gridshop", "listing"):
            if (document := load(page["body"], numbers=float)) is not None:
                fragments = [
                    value for value in document.values() if isinstance(value, str)
                ]
                rows.append({**page, "markup": "".join(fragments)})
        for page in self.laid_out("slides"):
            content = parse(page["body"]).at("page-viewer").get("content") or ""
            markup = re.sub(
                r"\\u00(3c|3e|27)", lambda match: chr(int(match[1], 16)), content
            )
            rows.append({**page, "markup": markup})
        return rows

    def links_in_container(self):
        def extract_links(page):
            for anchor in parse(page["body"]).all(".shop-all-container a"):
                if trim(anchor.get("href")):
                    yield {"url": resolve(anchor.get("href"), page["url"])}

        return self.read(self.of("tagshop", "menu"), extract_links)

    def flatten_json_menu(self):
        def extract_links(page):
            for category in get_list(load(page["body"]), "Categories"):
                for column in get_list(category, "Columns"):
                    for family in get_list(column, "Families"):
                        for node in get_list(family, "SubFamilies") or [family]:
                            if link := trim(get_nested(node, "Link")):
                                yield {"link": link}

        return self.read(self.of("mixshop", "menu"), extract_links)

    def route_category_links(self):
        rows = []
        for row in self.flatten_json_menu():
            link = row["link"]
            stage = "listing"
            suffix = row["link"].split("-")[-1]
            if "/products/" in link or "/promotions/" in link:
                *segments, slug = link.split("/")
                endpoints = {
                    "products": "CategoryProducts",
                    "promotions": "ProductsPageProducts",
                }
                link = "/".join(
                    [
                        *segments,
                        endpoints.get(segments[-1], "ProductListingProducts"),
                        slug,
                    ]
                )
            elif suffix.isascii() and suffix.isdigit():
                stage = "detail" if len(suffix) > 5 and int(suffix) > 100 else None
            if stage:
                url = resolve(link, self.setting(row, "base_url"))
                rows.append({**row, "stage": stage, "url": url})
        return rows

    def flatten_embedded_menu(self):
        def extract_links(page):
            document = embedded_menu(page)
            prefix = [self.setting(page, "base_url"), self.setting(page, "api_prefix")]
            for category in get_list(document, "menu"):
                for branch in get_list(category, "children"):
                    for leaf in get_list(branch, "children"):
                        if link := trim(get_nested(leaf, "url")):
                            yield {
                                "category": trim(category.get("title")),
                                "sub_category": join_path_levels(
                                    branch.get("title"), leaf.get("title")
                                ),
                                "url": joined(*prefix, link),
                            }

        return self.read(self.of("feedshop", "menu"), extract_links)

    def flatten_html_menu(self):
        def extract_links(page):
            label_selector = "> a > span"
            for parent in parse(page["body"]).all("li.parent-sub"):
                for group in parent.all("li.level1.groups"):
                    for leaf in group.all(".groups-wrapper > ul > li"):
                        if (link := trim(leaf.at("> a").get("href"))) and not leaf.fits(
                            ".first"
                        ):
                            yield {
                                "category": trim(parent.text(label_selector)),
                                "sub_category": join_path_levels(
                                    group.text(label_selector),
                                    leaf.text(label_selector),
                                ),
                                "url": resolve(link, page["url"]),
                            }

        return self.read(self.of("cardshop", "menu"), extract_links)

    def join_menu_popups(self):
        def extract_links(page):
            tree = parse(page["body"])
            for popup in tree.all("#custommenu > [id*=popup]"):
                for heading in tree.all(
                    "#" + popup.get("id").replace("popup", "menu", 1)
                )[:1]:
                    for anchor in popup.all("a.menu-desktop__link.level1"):
                        if link := trim(anchor.get("href")):
                            yield {
                                "category": trim(heading.text("a")),
                                "sub_category": trim(anchor.own_text),
                                "url": resolve(link, page["url"]),
                            }

        return self.read(self.of("gridshop", "menu"), extract_links)

    def expand_sections(self):
        def extract_links(page):
            for entry in get_list(
                load(page["body"]), "data", 0, "sections", 0, "sectionLinks"
            ):
                if link := trim(get_nested(entry, "url")):
                    yield {"url": page["url"] + link}

        return self.read(self.laid_out("static"), extract_links)

    def categorised_links(self):
        return (
            self.flatten_embedded_menu()
            + self.flatten_html_menu()
            + self.join_menu_popups()
        )

    def listing_menu_context(self):
        def add_listing_fields(rows):
            return [
                {**r, **parse_listing_url(r["retailer"], r["url"])}
                for r in rows
                if r["url"]
            ]

        join_key = (*RUN_KEY, "listing_key")
        links = first_by(
            add_listing_fields(self.categorised_links()),
            join_key,
            ["response_id", "pos"],
        )
        rows = []
        for retailer in ("feedshop", "cardshop", "gridshop"):
            for page in add_listing_fields(self.of(retailer, "listing")):
                link = links.get(get_values(page, *join_key), {})
                rows.append(
                    {**page, **{c: link.get(c) for c in ("category", "sub_category")}}
                )
        return rows

    @cached_property
    def context(self):
        return {page["response_id"]: page for page in self.listing_menu_context()}

    def offers_from_search_hits(self):
        def extract_offers(page):
            document = load(page["body"])
            base_url = self.setting(page, "base_url")
            breadcrumbs = [
                get_nested(crumb, "name") for crumb in get_list(document, "breadcrumbs")
            ]
            for hit in document["hits"]:
                price = get_nested(hit, "price")
                old_price = None
                discount = None
                if amount(get_nested(hit, "sale_price")):
                    price, old_price = hit["sale_price"], price
                if old_amount := amount(old_price):
                    discount = (
                        f"{int(100 * (old_amount - amount(price)) / old_amount)}%"
                    )
                yield offer(
                    page,
                    joined(
                        base_url,
                        trim(get_nested(hit, "url")),
                        "/",
                        trim(get_nested(hit, "sku")),
                        "/p/",
                    ),
                    price,
                    old_price,
                    fill_template(
                        self.setting(page, "image_template"),
                        trim(get_nested(hit, "image_key")),
                    ),
                    ean=get_nested(hit, "sku"),
                    name=get_nested(hit, "name"),
                    brand_name=get_nested(hit, "brand"),
                    discount=discount,
                    category=get_nested(breadcrumbs, 0),
                    sub_category=get_nested(breadcrumbs[1:], -1),
                    found_on=joined(base_url, trim(document.get("canonical_url"))),
                )

        return self.read(self.laid_out("search_hits"), extract_offers)

    def offers_from_data_array(self):
        def extract_offers(page):
            prefix = self.setting(page, "api_prefix")
            for entry in get_list(load(page["body"]), "data"):
                row = offer(
                    page,
                    joined(
                        self.setting(page, "base_url"), trim(get_nested(entry, "link"))
                    ),
                    get_nested(entry, "price"),
                    get_nested(entry, "offerPrice"),
                    fill_template(
                        self.setting(page, "image_template"),
                        trim(get_nested(entry, "imageKey")),
                    ),
                    ean=get_nested(entry, "sku"),
                    name=get_nested(entry, "name"),
                    brand_name=get_nested(entry, "brand", "name"),
                    discount=get_nested(entry, "discount"),
                    found_on=prefix and page["url"].replace("/" + prefix, ""),
                )
                highlights = filter(None, map(trim, get_list(entry, "highlights")))
                yield {**row, "specs": "\n".join(highlights)}

        return self.read(self.of("feedshop", "listing"), extract_offers)

    def offers_from_products_json(self):
        def extract_offers(page):
            for entry in load(page["body"])["Products"]:
                keys = (
                    "GtmProductFriendlyUrl",
                    "activeprice",
                    "ProductPrice",
                    "ImageUrl",
                )
                discount = re.sub(
                    "</?span>|</?p>", "", get_nested(entry, "SavingPercent") or ""
                )
                yield make_offer_from_link(
                    page, *(get_nested(entry, key) for key in keys), discount=discount
                )

        return self.read(self.laid_out("products_json"), extract_offers)

    def offers_from_product_boxes(self):
        def extract_offers(page):
            for card in parse(page["body"]).all(".productbox"):
                yield make_offer_from_link(
                    page,
                    get_nested(
                        re.findall('"([^"]*)"', card.at("> a").get("href") or ""), 0
                    ),
                    card.text(".price4"),
                    card.text(".oldprice4"),
                    card.at("img.SearchUC").get("src"),
                    discount=card.text(".saveText > span"),
                )

        return self.read(self.laid_out("product_boxes"), extract_offers)

    def offers_from_slides(self):
        def extract_offers(page):
            for card in parse(page["markup"]).all(".slideprodbox"):
                yield make_offer_from_link(
                    page,
                    card.at("> a").get("href"),
                    card.text(".finalprice"),
                    card.text(".regprice"),
                    card.at(".productimg > img").get("src"),
                    equal_is_none=True,
                    discount=card.text(".saveText > span"),
                )

        return self.read(
            [p for p in self.unwrap_embedded_html() if "layout" in p], extract_offers
        )

    def offers_from_grid(self):
        markup_by_response = {
            page["response_id"]: page["markup"] for page in self.unwrap_embedded_html()
        }

        def extract_offers(page):
            is_json = page["body"].startswith("{")
            markup = (
                markup_by_response.get(page["response_id"]) if is_json else page["body"]
            )
            for card in parse(markup).all("ul.products-grid > li"):
                name_anchor = card.at("h3.product-name > a")
                regular_price = trim(card.at("[itemprop=price]").get("content"))
                yield make_offer_from_link(
                    page,
                    card.at("a.product-image").get("href"),
                    regular_price or card.text("span[id*=product-price]"),
                    None if regular_price else card.text("span[id*=old-price]"),
                    card.at("img[id*=product-collection-image]").get("data-src"),
                    discount=(
                        None
                        if regular_price
                        else card.text(".gift-summary__icon-amount")
                    ),
                    name=name_anchor.get("title"),
                    ean=extract_tracking_value("id", name_anchor.get("onclick")),
                    brand_name=extract_tracking_value(
                        "brand", name_anchor.get("onclick")
                    ),
                )

        return self.read(self.of("gridshop", "listing"), extract_offers)

    def offers_from_item_cards(self):
        def extract_offers(page):
            for card in parse(page["body"]).all("div.product-item"):
                name_anchor = card.at(".product-name > a")
                yield make_offer_from_link(
                    page,
                    name_anchor.get("href"),
                    card.at("meta[itemprop=price]").get("content"),
                    card.text(".beforeprice"),
                    card.at(".margin-image > img").get("src"),
                    name=name_anchor.own_text,
                    brand_name=first_word(name_anchor.own_text),
                    ean=card.at("button.show-quickview").get("data-id"),
                    discount=card.text(".save-percent-container > label"),
                )

        return self.read(self.of("cardshop", "listing"), extract_offers)

    def offers_from_data_attributes(self):
        def extract_offers(page):
            for card in parse(page["body"]).all(".category-products > ul > li"):
                lazy_image_src = trim(
                    card.at(".img-bucket img.img-size-medium").get("data-src")
                )
                row = make_offer_from_link(
                    page,
                    card.at(".itemLink").get("href"),
                    card.text(".itemPrice"),
                    card.text(".itemOldPrice"),
                    lazy_image_src or card.at(".img-bucket img").get("src"),
                    name=card.get("data-name"),
                    brand_name=card.get("data-brand-name"),
                    category=card.get("data-category-name"),
                    ean=card.get("data-ean"),
                    id_winner_unit=card.get("data-id-winner-unit"),
                    title=card.text(".title"),
                    currency=card.text(".currency-text"),
                    discount=card.text(".discount"),
                )
                yield {
                    **row,
                    "item_id": integer(card.at(".quickViewAction").get("data-id")),
                }

        return self.read(self.of("tagshop", "listing"), extract_offers)

    def details_from_model_pages(self):
        def extract_offers(page):
            tree = parse(page["body"])
            name = tree.text("#pageTitle > span > span", -1)
            breadcrumbs = [
                crumb.own_text for crumb in tree.all("#SiteMapPath > span > a")
            ]
            yield offer(
                page,
                page["url"],
                tree.text(".newpricebox li.price2"),
                tree.text("li.oldprice2"),
                resolve(tree.at("#MainImagePreview").get("src"), page["url"]),
                equal_is_none=True,
                ean=tree.text("li.modelno").split("|")[0].split(":")[-1],
                name=name,
                brand_name=first_word(name),
                category=join_path_levels(*breadcrumbs[1:2]),
                sub_category=join_path_levels(*breadcrumbs[2:]),
                discount=tree.text(".saveText > span"),
            )

        return self.read(self.of("mixshop", "detail"), extract_offers)

    def details_from_microdata_pages(self):
        def extract_offers(page):
            tree = parse(page["body"])
            regular_price = trim(tree.at("[itemprop=price]").get("content"))
            yield offer(
                page,
                page["url"],
                regular_price or tree.text("p.special-price > span.price", 1),
                tree.text("p.old-price > span.price", 1),
                resolve(tree.at("img.cloudzoom").get("src"), page["url"]),
                ean=tree.text(".product__manufacturer").split(":")[-1],
                name=tree.text(".product__name"),
                brand_name=extract_tracking_value(
                    "brand", " ".join(s.own_text for s in tree.all("script"))
                ),
                discount=tree.text(".gift-summary__icon-amount"),
            )

        return self.read(self.of("gridshop", "detail"), extract_offers)

    def pairs_on(self, page):
        tree, pairs = parse(page["body"]), []
        if page["retailer"] == "hitshop":
            specs = get_list(load(page["body"]), "product", "specifications")
            pairs = [
                (get_nested(spec, "name"), get_nested(spec, "value")) for spec in specs
            ]
        elif page["retailer"] == "mixshop":
            pairs = [
                (ul.text("li.value"), ul.text("li", -1))
                for ul in tree.all("#FullSpec > ul")
            ]
        elif page["retailer"] == "gridshop":
            pairs = [
                (
                    item.text(".product-attributes__label"),
                    item.text(".product-attributes__value"),
                )
                for item in tree.all("#specifications li.product-attributes__item")
            ]
        elif page["retailer"] == "tagshop":
            for term in tree.all("#specs-full dt"):
                remaining_siblings = term.parent.children[
                    term.parent.children.index(term) :
                ]
                dd = next(
                    (sibling for sibling in remaining_siblings if sibling.name == "dd"),
                    parse(""),
                )
                value = (
                    "n"
                    if dd.all("i.fi-x")
                    else "y" if dd.all("i.fi-check") else dd.own_text
                )
                key = (
                    (trim(term.own_text) or "")
                    .lower()
                    .replace(" ", "_")
                    .replace("`", "'")
                )
                pairs.append((key, value))
        return [(trim(key), trim(value)) for key, value in pairs if trim(key)]

    def extract_spec_pairs(self):
        def extract_pairs(page):
            return [
                {"spec_key": key, "spec_value": value}
                for key, value in self.pairs_on(page)
            ]

        return self.read(
            [p for p in self.by_address.values() if p["stage"] == "detail"],
            extract_pairs,
        )

    def drop_repeated_pages(self):
        cards_by_page = {}
        for card in self.offers_from_grid():
            card |= parse_listing_url("gridshop", card["page_url"])
            cards_by_page.setdefault(
                get_values(card, "page_no", "response_id"), []
            ).append(card)
        seen_offers = set()
        exhausted_listings = set()
        rows = []
        for _, cards in sorted(cards_by_page.items()):
            listing = get_values(cards[0], *RUN_KEY, "listing_key")
            if (
                cards[0]["url"] is not None
                and (listing, cards[0]["url"]) in seen_offers
            ):
                exhausted_listings.add(listing)
            if listing not in exhausted_listings:
                rows += cards
                seen_offers |= {(listing, card["url"]) for card in cards}
        return rows

    def next_pages_by_link(self):
        rows = []
        for pages, selector, index in [
            (self.of("cardshop", "listing"), "a.next.i-next", 0),
            (self.of("tagshop", "listing"), ".pagination-next a", 0),
            (self.laid_out("product_boxes"), ".resultspagenum > ul > li > a", -1),
        ]:
            for page in pages:
                if link := trim(parse(page["body"]).at(selector, index).get("href")):
                    rows.append({**page, "next_url": resolve(link, page["url"])})
        return rows

    def counting_on(self, pages, current_page_path, last_page_key):
        for page in pages:
            document = load(page["body"])
            current = integer(get_nested(document, *current_page_path))
            last = integer(get_nested(document, last_page_key))
            if current is not None and last is not None and current < last:
                yield {**page, "next_page": current + 1}

    def next_pages_by_counter(self):
        rows = [
            *self.counting_on(
                self.of("feedshop", "listing"), ["search", "page"], "pages"
            ),
            *self.counting_on(
                self.laid_out("products_json"), ["CurrentPage"], "MaxPage"
            ),
        ]
        for row in rows:
            path, _, query = row["url"].partition("?")
            params = query.split("&") if query else []
            page_param_index = [
                *(param.partition("=")[0] for param in params),
                "page",
            ].index("page")
            trailing_params = (
                [] if row["retailer"] == "mixshop" else params[page_param_index + 1 :]
            )
            query = "&".join(
                [
                    *params[:page_param_index],
                    f"page={row['next_page']}",
                    *trailing_params,
                ]
            )
            row["next_url"] = f"{path}?{query}"
        return rows

    def next_pages_by_body(self):
        rows = list(
            self.counting_on(
                self.laid_out("search_hits"), ["search", "page"], "nbPages"
            )
        )
        for row in rows:
            search_params = {
                **json.loads(row["body"])["search"],
                "page": str(row["next_page"]),
            }
            if search_params.get("limit") is not None:
                search_params["limit"] = str(search_params["limit"])
            row["next_url"] = self.setting(row, "search_url")
            row["request_body"] = compact_json(search_params)
        return rows

    def next_pages_by_fill(self):
        rows = []
        for page in {
            card["response_id"]: card for card in self.drop_repeated_pages()
        }.values():
            n_cards = page["pos"] + 1
            next_page = page["page_no"] + 1
            if n_cards >= 20:
                url = f"{page['listing_key']}?is_ajax=1&p={next_page}&is_scroll=1"
                rows.append(
                    {
                        **page,
                        "n_cards": n_cards,
                        "next_page": next_page,
                        "next_url": url,
                    }
                )
        return rows
