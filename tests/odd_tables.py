"""Small synthetic test datasets for all input tables. Nearly every row covers an edge case."""

from tests import odd_pages
from tests.rows import at

P1, P2, P3 = (f"https://t.example/p/{product_id}" for product_id in (1, 2, 3))


def with_duplicates(rows, id_column):
    rows = [{id_column: row_id} | row for row_id, row in enumerate(rows, start=1)]
    return rows[::-1] + rows[::3]


def raw_offers():
    march_11_run = {"run_id": "2024-03-11"}
    march_13_run = {"run_id": "2024-03-13"}
    rows = [
        {
            "url": "/p/1",
            "name": " O'Neil &amp;lt; &nope; &#x1F600;\xa0",
            "scraped_at": at(10, 5),
        },
        {"url": f" {P1}\n", "price": "1,299", "old_price": " ", "category": " Air "},
        {
            "url": "../p/2",
            "price": "99.50 ر.س",
            "old_price": "١٢٠",
            "brand_name": " Non&#32;Branded",
        },
        {
            "url": "./x/../y//z?a=../b#c",
            "ean": " F1/B ",
            "image_url": "/i/1.jpg?v=2",
            "discount": " ",
        },
        {"url": "?q", "ean": "F1/B", "image_url": "/i/other.jpg", "price": "0"},
        {
            "url": "//cdn.example/P/1",
            "ean": " ",
            "image_url": "//cdn.example/v1.2/.hidden",
        },
        {"url": "/p/3", "name": "😀" * 255, "ean": "stored", "image_url": "a.png"},
        {
            "url": "/p/4",
            "name": "n" * 256,
            "currency": "c" * 26,
            "ean": "4",
            "image_url": "/i/1.jpg?v=2",
        },
        {
            "url": "/p/4",
            "ean": "lost",
            "image_url": "/i/empty.gif",
            "scraped_at": at(10, 1),
        },
        {"url": "/p/5", "found_on": None, "image_url": "/i/5.jpg"},
        {"url": " ", "price": "N/A"},
        {"url": "/p/6", "price": None},
        {"url": "/p/7", "old_price": "was"},
        {"url": "/p/7", "old_price": "was", "retailer": "cardshop"},
        {"url": "/p/1", "price": "9" * 20, **march_11_run},
        {
            "url": "/p/1",
            "price": "2.675",
            "old_price": "3",
            "scraped_at": at(13),
            **march_13_run,
        },
        {"url": "/p/8", "scraped_at": at(13), **march_13_run},
        {"url": "/p/8", "price": "11", "scraped_at": at(9), "run_id": "2024-03-14"},
    ]
    return with_duplicates(rows, "offer_id")


def spec_pairs():
    pairs_by_url_and_run = {
        (P1, "2024-03-10"): [("Colour", "Red"), ("Model", "M1"), ("Old Key", "x")],
        (P1, "2024-03-13"): [
            ("Colour", "Blue"),
            (" COLOUR\n", " "),
            ("Has Timer", 'say "y"\\\n\tnow'),
            ("No. of `Pieces`, (boxed) ${env}", "2"),
            ("اللون", "أحمر"),
            ("😀", "after"),
            ("ﻻ", "before"),
            ("Has Timer", "No"),
        ],
        (P2, "2024-03-09"): [("Material", "Wood")],
        (P2, "2024-03-10"): [(None, "x"), (" ", "y")],
        (P3, "2024-03-10"): [
            ("Weight", "1"),
            ("Weight", None),
            ("Note", 'a "b"\n' + "c" * 70_000),
        ],
        ("https://t.example/unlisted", "2024-03-10"): [("Unlisted", "x")],
    }
    rows = [
        {"url": url, "run_id": run_id, "pos": pos, "spec_key": key, "spec_value": value}
        for (url, run_id), pairs in pairs_by_url_and_run.items()
        for pos, (key, value) in enumerate(pairs)
    ]
    return rows[::-1] + rows[::2]


def products():
    def make_product(retailer, product_id, name, price, **overrides):
        url = f"https://{retailer[0]}.example/p/{product_id}"
        return {
            "retailer": retailer,
            "url": url,
            "name": name,
            "price": price,
            **overrides,
        }

    specs = '{"Main Colour": "Red", "main_colour": "", " ": "x", "n": 1, "o": {"a": "b"}, "k": " "}'
    populated_fields = {
        "specs_colour": "Green",
        "specs_material": "Steel",
        "image_path": "images/t/1.jpg",
    }
    return [
        {
            "url": P1,
            "name": "Acme Fan pv-1000 X-2000",
            "ean": "E1",
            "specs": specs,
            **populated_fields,
        },
        {
            "url": P2,
            "old_price": 20,
            "discount": "50%",
            "specs": "{}",
            "ean": "E1",
            **populated_fields,
        },
        {"url": P3, "observed_at": at(10, 30), "specs": "lines\nof text", "price": 0},
        {
            "url": P1.upper(),
            "name": 'It\'s "q" \\ مروحة 😀',
            "specs": '{"a": "b"} x',
            "price": 12,
        },
        {
            "url": P1 + " ",
            "specs": "",
            "category": "Air",
            "image_path": "images/t/empty.jpg",
        },
        make_product(
            "gridshop",
            "a",
            "Fan 1000 PV1000",
            10,
            ean="E1",
            brand_name="Acme",
            old_price=15,
        ),
        make_product(
            "gridshop", "b", "Fan P-V-1000", 10, currency="USD", specs='["a"]'
        ),
        make_product(
            "gridshop",
            "c",
            "Fan PV1000, AB-123",
            3,
            observed_at=at(13),
            sub_category="Fans",
        ),
        make_product("mixshop", 2, "Lamp -ZZ9999", 0, image_path="images/m/lost.jpg"),
        make_product("cardshop", 1, "Lamp zz9999", 7, specs="x" * 70_000),
        *(
            make_product("hitshop", n, "Pen", 1 + n % 3, old_price=6 + n // 6)
            for n in range(12)
        ),
    ]


def price_updates():
    rows = [
        {
            "url": P1,
            "price": price,
            "old_price": old_price,
            "fetched_at": at(day, minute),
        }
        for day, minute, price, old_price in [
            (2, 0, 100, None),
            (2, 1, 100, None),
            (2, 2, 90, 100),
            (2, 3, 90, None),
            (2, 9.99, 100, None),
            (2, 10, 100, None),
            (2, 25, 100, None),
            (3, 0, 100, None),
            (3, 1, 0, None),
            (3, 2, "90.01", None),
            (3, 3, 50, None),
            (7, 0, 1, None),
            (7, 0, 50, 60),
            (5, 0, 60, None),
            (8, 0, None, 5),
        ]
    ]
    rows += [
        {"url": P2, "price": 10},
        {"url": P3, "price": 1},
        {"url": "/p/1", "price": 80, "old_price": 100, "discount": "Save 21 % or 5%"},
        {"url": None, "price": 80, "old_price": 100, "discount": "-18%"},
        {"url": None, "price": "0.9", "old_price": 1, "discount": "9" * 50 + "%"},
        {"url": P1.upper(), "price": 12, "old_price": None, "discount": None},
        {"url": P1 + " ", "price": 5, "old_price": 5, "discount": "12.5%"},
        {"url": P1, "retailer": "gridshop", "discount": "٢٠%", "run_id": "2024-03-02"},
        {
            "url": P1,
            "retailer": "gridshop",
            "run_id": "2024-03-12",
            "fetched_at": at(12),
        },
    ]
    return with_duplicates(rows, "update_id")


def crawl_logs():
    """Build request and fetch logs for a 40-page chain with a shortcut link, cycles, orphans and redirects."""
    fetches = [
        {"url": f"https://t.example/{n}", "fetched_at": at(10, 7 * n)}
        for n in range(1, 41)
    ]
    requests = [{"url": "https://t.example/1"}]
    requests += [
        {"url": f"https://t.example/{n}", "parent_fetch_id": n - 1}
        for n in range(2, 41)
    ]
    requests[1] |= {"category": "Air"}
    requests[30] |= {"sub_category": "Ignored"}
    redirects = {
        "a": "b",
        "b": "c",
        "c": None,
        "d": "gone",
        "e": "f",
        "f": "g",
        "g": "f",
        "h": "h",
    }
    fetches += [
        {"url": url, "status": 302, "redirect_to": target}
        for url, target in redirects.items()
    ]
    search_request = {"url": "https://t.example/search", "http_method": "POST"}
    fetches += [
        {"url": "a", "status": 200},
        {"url": "gone", "status": 404, "n_bytes": 5, "latency_ms": 3},
        {"url": "gone", "status": None, "latency_ms": 4},
        {"url": "i", "status": 200, "redirect_to": "a"},
        {"url": "gone", "run_id": "2024-03-11", "fetched_at": at(10, -0.001)},
        {**search_request, "request_body": "", "status": 429},
        {**search_request, "request_body": None},
        {"url": "https://t.example/20", "status": 503},
    ]
    requests += [
        {"url": "https://t.example/15", "parent_fetch_id": 2},
        {"url": "https://t.example/1", "parent_fetch_id": 40},
        {"url": "a", "parent_fetch_id": 42},
        {"url": "b", "parent_fetch_id": 41},
        {"url": "b", "parent_fetch_id": 56},
        {"url": "e", "parent_fetch_id": 999},
        {"url": "h", "parent_fetch_id": 48},
        {"url": "gone", "stage": "detail", "category": ""},
        {"url": "gone"},
        *({**search_request, "request_body": body} for body in ("", None, "{}")),
    ]
    host_test_urls = [
        "HTTP://u@x@WWW.T.example:80/a b",
        "https://nott.example",
        "https://t.example.evil/",
    ]
    requests += [
        {"url": url}
        for url in [
            *host_test_urls,
            "mailto:a@t.example",
            "https:///x",
            "x://e?@t.example",
        ]
    ]
    requests.append({"url": "mailto:a@b", "retailer": "unknownshop"})
    return with_duplicates(requests, "request_id"), with_duplicates(fetches, "fetch_id")


def match_labels():
    def make_label(key_a, key_b, is_same, day):
        columns = ("retailer_a", "url_a", "retailer_b", "url_b")
        return dict(
            zip(columns, (*key_a, *key_b)), is_same=is_same, labelled_at=at(day)
        )

    pen_keys = [("hitshop", f"https://h.example/p/{n}") for n in range(12)]
    return [
        *(
            make_label(pen_keys[a], pen_keys[b], True, 1)
            for a, b in [(9, 2), (2, 8), (8, 1), (1, 7), (7, 3)]
        ),
        make_label(pen_keys[4], pen_keys[5], False, 2),
        make_label(pen_keys[5], pen_keys[4], True, 1),
        make_label(pen_keys[6], ("tagshop", P3), False, 1),
        make_label(("tagshop", P3), pen_keys[6], True, 1),
        make_label(("tagshop", P1), ("tagshop", P2), False, 12),
        *(make_label(key, ("tagshop", "unknown"), True, 12) for key in pen_keys[10:]),
    ]


def make_tables():
    requests, fetches = crawl_logs()
    downloads = [
        ("1.jpg?v=2", None),
        ("1.jpg?v=2", b"\x00first"),
        ("1.jpg?v=2", b"second"),
    ]
    images = [
        {"image_url": f"https://t.example/i/{name}", "image_bytes": content}
        for name, content in [
            *downloads,
            ("empty.gif", b""),
            ("no.gif", b""),
            ("2", b"second"),
        ]
    ]
    file_sizes = {"t/1.jpg": 5, "t/empty.jpg": 0, "t/1.JPG": 0, "tagshop/stored.png": 0}
    url_lines = [
        " https://t.example//a b\t",
        "",
        "\xa0",
        "https://t.example//a b",
        "HTTPS://t.example",
    ]
    url_lines += [
        f"https://{shop}.example/fans{query}"
        for query in ("?p=2", "")
        for shop in "cgmt"
    ]
    url_lines += ["https://h.example/u/air", "https://m.example/box"]
    return {
        "shops": odd_pages.SHOPS,
        "responses": odd_pages.responses(),
        "raw_offers": raw_offers(),
        "spec_pairs": spec_pairs(),
        "products": products(),
        "price_updates": price_updates(),
        "requests": requests,
        "fetches": fetches,
        "images": with_duplicates(images, "image_id"),
        "image_files": [
            {"image_path": f"images/{path}", "n_bytes": size}
            for path, size in file_sizes.items()
        ],
        "url_lines": [{"line_text": line} for line in url_lines],
        "match_labels": match_labels(),
    }
