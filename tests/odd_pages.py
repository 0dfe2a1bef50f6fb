"""Synthetic HTTP responses for six small test shops. Many are intentionally malformed."""

import json

from tests.rows import at

SHOPS = [
    {
        "retailer": "hitshop",
        "base_url": "https://h.example/en/",
        "start_url": "https://h.example/u/",
        "listing_page": "https://h.example/u/air",
        "image_template": "https://img.h.example/{}.webp",
        "detail_template": "https://h.example/product/{}",
        "search_url": "https://h.example/search",
        "post_category": "garage",
        "start_categories": ["air", None, "garage", "air"],
    },
    {
        "retailer": "feedshop",
        "base_url": "https://f.example/",
        "start_url": "https://f.example/",
        "listing_page": "https://f.example/api/fans?per_page=2",
        "api_prefix": "api",
        "image_template": "https://img.f.example/{}/front.jpg",
        "start_categories": [],
    },
    *(
        {
            "retailer": retailer,
            "locale": locale,
            "base_url": f"https://{retailer[0]}.example/",
            "start_url": f"https://{retailer[0]}.example/{locale}",
            "listing_page": (
                f"https://{retailer[0]}.example/fans" if locale == "en" else None
            ),
            "allowed_domain": "T.example" if retailer == "tagshop" else None,
        }
        for retailer, locale in [
            ("cardshop", "en"),
            ("cardshop", "ar"),
            ("gridshop", "en"),
            ("mixshop", "en"),
            ("tagshop", "en"),
        ]
    ),
]

INTERSTITIAL_PAGE = "<html><body><p>One moment</body></html>"


def document(main, footer=""):
    head = "<!DOCTYPE html><head><script>document.write('</div><li>')</script></head>"
    return f"{head}<body><main>{main}</main><footer>{footer}<p>Free<br></footer></body>"


def hidden(markup):
    return f"<!-- {markup} --><script type='text/template'>{markup}</script>"


def page(url, body, stage="listing", **more):
    body = json.dumps(body) if isinstance(body, dict) else body
    return {"url": url, "body": body, "stage": stage, **more}


def hitshop():
    def make_hit(sku, price, sale_price=None, **more):
        return {
            "sku": sku,
            "price": price,
            "sale_price": sale_price,
            "url": "fan",
            "image_key": sku,
        } | more

    def make_results(page_number, hits, breadcrumbs=("Air",), **more):
        search = {
            "sort": {"dir": "d", "by": "é"},
            "page": page_number,
            "limit": 2,
            "f": {},
            "v": None,
        }
        breadcrumbs = [{"name": name} for name in breadcrumbs]
        defaults = {"canonical_url": "air", "nbPages": "3", "breadcrumbs": breadcrumbs}
        return defaults | {"search": search, "hits": hits} | more

    def make_static_body(*blocks):
        sections = [
            [{"sectionLinks": [{"url": url} for url in block]}] for block in blocks
        ]
        return {
            "type": "static",
            "hits": [],
            "data": [{"sections": s} for s in sections],
        }

    def make_specs(*pairs):
        return {
            "product": {"specifications": [{"name": k, "value": v} for k, v in pairs]}
        }

    second_page_body = (
        '{"f":{},"limit":"2","page":"2","sort":{"by":"é","dir":"d"},"v":null}'
    )
    post_request = {
        "url": "https://h.example/search",
        "http_method": "POST",
        "request_body": second_page_body,
    }
    first_page_hits = [
        make_hit("A/1", 299, 199, name=" O'Neil &amp; Fan\xa0", brand="Non Branded"),
        make_hit("B", "N/A"),
        make_hit("C", 0, "SR 5"),
        make_hit("D", 100, 120.5),
        make_hit("E", 12345678.5, 0),
        make_hit("F", "call", 3),
        make_hit(None, 1),
        make_hit(None, 2),
        make_hit(7, "1.00", "0.90", image_key=" "),
        None,
        "junk",
    ]
    return [
        page(
            "https://h.example/u/",
            make_static_body(["air", " ", None], ["never"]),
            "menu",
        ),
        page(
            "https://h.example/u/toys",
            {"type": "static", "data": [{}, {"sections": []}]},
            "menu",
        ),
        page(
            "https://h.example/u/sale",
            make_results(3, [make_hit("M", 5)], breadcrumbs=[]),
            "menu",
        ),
        page("https://h.example/u/air", make_static_body([" /fans ", "/lost"])),
        page(
            "https://h.example/u/air/fans",
            make_results(1, first_page_hits, ["Air", "x", " Fans "]),
        ),
        page(body="slow down", status=429, **post_request),
        page(
            body=make_results(
                "2", [make_hit("B", 8), make_hit("G", 9)], canonical_url=None
            ),
            **post_request,
        ),
        page(body=make_results("2", [make_hit("G", 1)]), **post_request),
        page(
            "https://h.example/u/cut",
            json.dumps(make_results(1, [make_hit("X", 1)]))[:-2],
        ),
        page(
            "https://h.example/u/tail",
            json.dumps(make_results(1, [make_hit("X", 1)])) + "}",
        ),
        page("https://h.example/u/none", make_results("one", [])),
        page("https://h.example/product/C", '{"product": {"specifi', "detail"),
        *(
            page(f"https://h.example/product/{sku}", body, "detail")
            for sku, body in {
                "A/1": make_specs(
                    ("b", "1"),
                    (" a ", 'say "hi"\n'),
                    ("b", " "),
                    (None, "x"),
                    ("ع", 2.5),
                ),
                **dict.fromkeys("BDEGM7", make_specs()),
            }.items()
        ),
    ]


def feedshop():
    def make_node(title, *children, url=None):
        return {"title": title, "children": children or None, "url": url}

    def make_feed(page_number, total_pages, *products):
        return {"pages": total_pages, "search": {"page": page_number}, "data": products}

    fans_node = make_node("Fans };", url="/fans?per_page=2&page=1")
    menu = [
        make_node(
            " Air ",
            make_node("Cool", fans_node, make_node("Soon", url=" ")),
            make_node(None, make_node("", url="/x")),
        ),
        make_node(
            "Again", make_node("Twice", fans_node), make_node("Childless", url="/no")
        ),
        None,
        make_node(
            "Light",
            make_node("Desk", make_node("Lamps", url="/lamps")),
            make_node("Floor", make_node("Lamps", url="/lamps")),
        ),
    ]
    lamps = [
        {"name": name, "link": f"lamp{n}", "price": n}
        for n, name in enumerate(["L &amp; 0", "L1", " ", "L3"])
    ]
    script = (
        f"<script>window.nav={json.dumps({'menu': menu})};window.nav={{}};</script>"
    )
    fan = {
        "sku": "F1",
        "link": "f1.html",
        "price": "1.299,50",
        "offerPrice": 5,
        "discount": 20,
    }
    fan |= {
        "brand": {"name": "Acme"},
        "highlights": [" a ", None, "", "b"],
        "imageKey": "k",
    }
    malformed_product = {
        "link": "f2.html",
        "price": "٤٥٫٥",
        "brand": "flat",
        "name": "n" * 256,
    }
    return [
        page("https://f.example/", document(script), "menu"),
        page(
            "https://f.example/broken",
            document('<script>window.nav={"menu":[</script>'),
            "menu",
        ),
        page("https://f.example/api/fans?per_page=2", make_feed("1", 3, fan, fan)),
        page(
            "https://f.example/api/fans?per_page=2&page=2",
            make_feed(2, "3", malformed_product, {"price": 1}),
        ),
        page(
            "https://f.example/api/toys?page=4&x=1",
            make_feed(4, 9, fan | {"offerPrice": "was"}),
        ),
        page(
            "https://f.example/api/x?page=two",
            make_feed(1, 0, fan | {"link": "f3.html"}),
        ),
        page("https://f.example/api/fans", make_feed(1, 2, fan), locale="fr"),
        page("https://f.example/api/lamps", make_feed(1, 3, lamps[0])),
        page("https://f.example/api/lamps?page=2", make_feed(2, 3, *lamps[1:])),
        page("https://f.example/api/lamps?page=3", make_feed(3, 3, lamps[0])),
    ]


def cardshop():
    def make_leaf(href, label, classes="level2"):
        return f"<li class='{classes}'><a href='{href}'><span>{label}</span></a>"

    def make_group(label, *leaves):
        wrapper = f"<div class=groups-wrapper><ul>{''.join(leaves)}</ul></div>"
        return f"<li class='groups level1'><a><span>{label}</span></a>{wrapper}</li>"

    def make_card(sku, price, more="", closing_tag="</div>"):
        return (
            f"""<DIV data-tip="<span class='beforeprice'>9</span>" class="x product-item">"""
            f"<span class='margin-image'><img alt='a > b' src=../i/{sku}.JPG?v=1.2></span>"
            f"<span class=product-name><b><a href='/no'>No</a></b>"
            f"<a href='p/{sku}?a=1&amp;b=2'> Caf&eacute; <i>new</i>&amp;lt;{sku}&gt; 1 < 2</a></span>"
            f"<button data-id=' {sku} ' class='show-quickview'></button>"
            f"<div><div><meta content='{price}' itemprop=\"price\"/></div></div>{more}{closing_tag}"
        )

    def make_pagination(href):
        return (
            f"<a class=next href=/no></a><a href='{href}' class='i-next next'></a>" * 2
        )

    nested_item = (
        make_leaf("/heaters", "Heaters")
        + "<ul><li><a href=/deep><span>Deep</span></a></li></ul>"
    )
    groups = make_group(
        "Cool",
        make_leaf("/all", "All", "level2 first"),
        make_leaf("/fans", " Fans "),
        nested_item,
    )
    groups += make_group(
        " ", make_leaf("/toys?p=1&s=2", "Toys", "first-rate"), make_leaf(" ", "Blank")
    )
    menu = f"<ul><li class='parent-sub'><a><span>Air &amp; Co</span></a><ul>{groups}</ul></li></ul>"
    discount_html = "<s class='beforeprice'>was</s><p class='save-percent-container'><label>20%</label>"
    footer_price = "<s class='beforeprice'>1 SAR</s>"
    first_page_cards = (
        make_card("C1", "80", discount_html)
        + hidden(make_card("C9", "1"))
        + make_card("C2", "10 - 20")
    )
    return [
        page("https://c.example/", document(menu), "menu"),
        page("https://c.example/fans", None),
        page(
            "https://c.example/fans",
            document(first_page_cards + make_pagination("?p=2"), footer_price),
        ),
        page(
            "https://c.example/fans?p=2",
            document(
                make_pagination("/fans") + make_card("C3", 5, closing_tag=""),
                footer_price,
            ),
        ),
        page(
            "https://c.example/toys?s=2&p=3",
            document(make_card("", "1,299") + make_pagination(" ")),
        ),
        page("https://c.example/error", document(make_card("C8", "1")), status=503),
        page("https://c.example/wait", INTERSTITIAL_PAGE),
        page(
            "no-scheme/fans", document(make_card("C4", "1") + make_pagination("?p=2"))
        ),
    ]


def gridshop():
    def make_card(
        sku,
        price_html="<meta itemprop='price' content='7'><span id='old-price-1'>9</span>",
    ):
        link = f"<a class='product-image' href='/p/{sku}'>" if sku else "<a>"
        return (
            f"<li>{link}<img data-src='//cdn.example/.{sku}' id='product-collection-image-1'></a>"
            f"<h3 class='product-name'><a title='Fan {sku}' onclick=\"t({{grid: 'g', id : '{sku}',"
            f" brand:'{'Non Branded' if sku == 'b' else 'A &amp; B'}'}})\"></a></h3>"
            f"<ul><li>perk<li>perk</ul>{price_html}"
        )

    def make_grid(*cards):
        return f"<ul class='wide products-grid'>{''.join(cards)}</ul>"

    def make_scroll_page(page_number, *cards, listing="fans"):
        markup = make_grid(*cards)
        body = {
            "z": markup[:30],
            "n": 1,
            "o": {"x": "<p>"},
            "a": markup[30:] + "\nمروحة",
        }
        return page(
            f"https://g.example/{listing}?is_ajax=1&p={page_number}&is_scroll=1", body
        )

    def make_popup(suffix, href):
        links = f"<a class='level1 menu-desktop__link' href='{href}'> Pens </a>"
        return f"<div id='popup{suffix}'><div>{links}<a class='level1' href='/no'></a></div></div>"

    def make_detail_page(sku, price_html):
        item = (
            "<li class='product-attributes__item'><b class='product-attributes__label'>"
        )
        return page(
            f"https://g.example/p/{sku}",
            "<!-- <script>t({brand: 'No'})</script> -->"
            + document(
                "<script>t({brand   :'R&amp;D'})</script><h1 class='product__name'>Fan</h1>"
                f"<p class='product__manufacturer'>No: x:{sku}<img class=cloudzoom src='z.png'>"
                f"{price_html}<div id='specifications'><ul>{item}Colour</b>"
                f"<i class='product-attributes__value'>Red</i>{item} </b>{item}Size</b></ul></div>"
            ),
            "detail",
        )

    def make_price_html(css_class, price):
        return f"<p class='{css_class}'><span class='price'>SR</span><span class='price'>{price}</span>"

    sale_html = (
        "<meta itemprop='price' content=' '><span id='product-price-2'>SR 80</span>"
        "<span id='old-price-2'>100</span><span class='gift-summary__icon-amount'> 20% </span></li>"
    )
    popups = (
        make_popup(1, "/fans?src=menu")
        + make_popup(12, "/orphan")
        + make_popup(2, "/toys")
    )
    headings = "<div id='menu2'></div><div id='menu3'><a>Alone</a></div>"
    menu = f"<div id='custommenu'>{popups}{headings}</div><p id='menu1'><b><a> Office </a></b>"
    full_page_cards = [
        make_card("a"),
        make_card("b", sale_html),
        make_card(""),
        *(make_card(f"n{n}") for n in range(17)),
    ]
    return [
        page("https://g.example/", document(menu), "menu"),
        page("https://g.example/fans", document(make_grid(*full_page_cards))),
        make_scroll_page(
            2,
            make_card(""),
            make_card("c"),
            make_card("a"),
            *(make_card(f"m{n}", "") for n in range(17)),
        ),
        make_scroll_page(10, make_card("e")),
        make_scroll_page(3, make_card("c"), make_card("d")),
        make_scroll_page(
            2, *full_page_cards[:19], hidden(make_card("x")), listing="toys"
        ),
        page("https://g.example/cut?p=2", '{"listing": "' + make_grid(make_card("y"))),
        make_detail_page("a", "<meta itemprop='price' content='5'>"),
        make_detail_page(
            "b",
            make_price_html("special-price", 80) + make_price_html("old-price", 100),
        ),
        make_detail_page("m1", make_price_html("special-price", 3)),
        page("https://g.example/p/c", "", "detail"),
    ]


def mixshop():
    def make_product_box(link, price):
        return (
            f"<div class='productbox'><a href='javascript:go(\"{link}\",\"x\")'></a>"
            f"<img class='SearchUC' src='/i/box.png'><div class='price4'>{price}</div>"
            "<div class='oldprice4'>SR 80</div><div class='saveText'><span>0%</span></div></div>"
        )

    def make_slide(link, price, old_price):
        return (
            f"<div class='slideprodbox'><a href='{link}'></a><p class='finalprice'>{price}"
            f"<p class='regprice'>{old_price}<div class='productimg'><img src='/i/s.gif'/></div></div>"
        )

    def make_detail_page(path, price, breadcrumbs):
        breadcrumb_html = "".join(
            f"<span><a>{label}</a></span>" for label in breadcrumbs
        )
        main = (
            "<ul><li class='modelno'>Model: F1/B | SKU: 1</li></ul><div id='pageTitle'><span>"
            f"<span>New</span><span>Acme Fan</span></span></div><p id='SiteMapPath'>{breadcrumb_html}</p>"
            f"<div class='newpricebox'><ul><li class='price2'>{price}<li class='oldprice2'>SR 80.00"
            "</ul></div><img src='/i/big.jpg' id='MainImagePreview'><div id='FullSpec'>"
            "<ul><li class='value'>Colour<li>:<li>Red</ul><ul><li class='value'>Lone</li></ul>"
            "<ul><li>No key</li></ul><div><ul><li class='value'>Deep<li>x</ul></div></div>"
        )
        body = document(main, "<li class='price2'>1</li>")
        return page(f"https://m.example{path}", body, "detail")

    links = [
        "/products/tv",
        "/en/promotions/eid/",
        "/promotions/eid",
        "/products/tv/tv",
        " /fans ",
    ]
    links += [
        "/p/fan-100234",
        "/top-10",
        "/lot-000042",
        "/p/x-" + "9" * 25,
        "123456",
        "/a-",
        "",
        None,
    ]
    families = [{"Link": "/no", "SubFamilies": [{"Link": link} for link in links]}]
    families += [{"Link": "/own", "SubFamilies": []}, {"Link": "/own"}, None]
    products = [
        {
            "GtmProductFriendlyUrl": "/p/fan-100234",
            "activeprice": 80,
            "ImageUrl": "/i/card.jpg",
        },
        {
            "GtmProductFriendlyUrl": "p/2",
            "activeprice": "",
            "SavingPercent": "<p><span> 5%</span></p>",
        },
        {"activeprice": "2.675", "ProductPrice": 2.675},
    ]
    slides = make_slide("/p/4", "80&amp;nbsp;SAR", "SR 80.00") + hidden(
        make_slide("/p/9", 1, 2)
    )
    slides += make_slide("/p/5", 5, "soon")
    escaped_slides = "".join(
        "\\u" + f"{ord(c):04x}" if c in "<>'" else c for c in slides
    )
    viewer = f'<page-viewer content="{escaped_slides}"></page-viewer>'
    pagination = "<div class='resultspagenum'><ul><li><a href='?page=1'>1</a><li><a href='?page=2'></a></ul>"
    paginated_body = {"CurrentPage": "1", "MaxPage": 3, "Products": products}
    return [
        page("https://m.example/fans", paginated_body),
        page(
            "https://cdn.example/m",
            {"Categories": [{}, {"Columns": [{"Families": families}]}]},
            "menu",
        ),
        page(
            "https://m.example/fans?page=2",
            {"CurrentPage": 2, "MaxPage": 3, "Products": []},
        ),
        page("https://m.example/tv?a=1&page=1&b=2", paginated_body),
        page(
            "https://m.example/box",
            document(
                make_product_box("/p/3", 80)
                + make_product_box("", 1)
                + viewer
                + pagination
            ),
        ),
        page(
            "https://m.example/eid",
            document(hidden(make_product_box("/p/8", 1)) + viewer + pagination),
        ),
        page(
            "https://m.example/wait", document("<page-viewer content=''></page-viewer>")
        ),
        make_detail_page(
            "/p/fan-100234", "SR 80", ["Start", "Home", "Air", " ", "Fans"]
        ),
        make_detail_page("/p/2", "1,299.00", ["", "Home"]),
        make_detail_page("/p/3", 70, []),
        make_detail_page("/p/4", "N/A", []),
    ]


def tagshop():
    def make_card(
        link, price, image_attrs="data-src=' ' src='/i/plain.jpg'", item_id="12"
    ):
        return (
            f"<li data-ean='T1' data-name='Fan 12&quot; data-ean=\"no\"' data-category-name=Home>"
            f"<a href='{link}' class='itemLink'></a><a class='quickViewAction' data-id='{item_id}'>"
            f"</a><div class='img-bucket'><p><img class='img-size-medium' {image_attrs}></div>"
            f"<ul><li data-name='Perk'></li></ul><b class='itemPrice'>{price}</b></li>"
        )

    def make_listing(*cards, more):
        pagination = (
            f"<div class='pagination-next'><span><a href='{more}'></a></span></div>"
        )
        main = f"<div class='category-products'><ul>{''.join(cards)}</ul></div>{pagination}"
        return document(main, "<s class='itemOldPrice'>1</s>")

    links = "<a href='/fans'>Fans<a href=''></a><div><a href='//ads.example/x y'></a></div><a></a>"
    menu = f"<div class='shop-all-container'>{links}{hidden('<a href=/no>')}</div><a href='/out'></a>"
    specs_html = (
        "<dl id='specs-full'><dt> Main Colour </dt><dt>Maker`s Note</dt><hr><dd>Red</dd>"
        "<dt>Timer<dd><i class='fi-check'></i><dt>Remote (IR)<dd><b><i class='fi-check'></i>"
        "<i class='fi-x'></i></b></dd><div><dt>Alone</dt></div><dd>no</dd><dt>timer</dt></dl>"
    )
    offsite_url = "https://not-t.example/p/3"
    first_page_cards = [
        make_card("/p/1", 10),
        make_card("/p/2", "-5"),
        make_card(offsite_url, 1),
        make_card("/p/wait", 1),
    ]
    second_page_cards = [
        make_card("/p/2", 5),
        make_card("../p/4", 4, "data-src='/i/lazy' src='/no.gif'", "1.5"),
    ]
    return [
        page("https://t.example/all", document(menu), "menu"),
        page(
            "https://t.example/fans",
            make_listing(*first_page_cards, more="?cursor=a%7Cb"),
        ),
        page(
            "https://t.example/fans?cursor=a%7Cb",
            make_listing(*second_page_cards, more="https://ads.example/2"),
        ),
        page(
            "https://t.example/p/1",
            document(specs_html, "<dl><dt>Hours<dd>9</dl>"),
            "detail",
        ),
        page("https://t.example/p/1", make_listing(make_card("/p/5", 1), more="")),
        page(offsite_url, INTERSTITIAL_PAGE, "detail"),
        *(
            page(f"https://t.example/p/{product_id}", INTERSTITIAL_PAGE, "detail")
            for product_id in "245"
        ),
    ]


def responses():
    """Return responses for a full run, a price-only run and an incomplete full run, including duplicate rows."""
    shop_builders = [hitshop, feedshop, cardshop, gridshop, mixshop, tagshop]
    pages = [
        row | {"retailer": builder.__name__}
        for builder in shop_builders
        for row in builder()
    ]
    pages.append(page("https://u.example/", "{}", retailer="unknownshop"))
    non_detail_pages = [row for row in pages if row["stage"] != "detail"]
    rows = [
        row
        | {"run_id": f"2024-03-{day}", "run_mode": mode, "fetched_at": at(day, -minute)}
        for day, mode, run_pages in [
            (10, "full", pages),
            (12, "prices", non_detail_pages),
            (14, "full", pages[::2]),
        ]
        for minute, row in enumerate(run_pages)
    ]
    rows = [
        row | {"response_id": response_id}
        for response_id, row in enumerate(rows, start=1)
    ]
    return rows[::-1] + rows[::5]
