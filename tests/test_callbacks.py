"""Tests for crawls with user-defined callbacks, using a synthetic shop and pages."""

import os
import sys

import pytest

from shelfsift import Request, run_callbacks
from tests.rows import make_df, setting

SITE = "https://new.example"


def callbacks():
    """Return callbacks for a plain-text shop whose lines are 'go PATH LABEL', 'buy PATH PRICE' or an error trigger."""
    faults = {
        "exit": sys.exit,
        "junk": lambda: 5,
        "set": lambda: Request("/", "menu", {"a": {1}}),
    }

    def parse_lines(page):
        for command, *args in map(str.split, page.body.splitlines()):
            if command == "go":
                yield Request(
                    SITE + args[0],
                    "listing",
                    {"trail": [*page.context.get("trail", []), args[1]]},
                )
            elif command == "ask":
                yield Request(
                    f"{SITE}/api", args[1], {"code": args[0]}, "detail", "POST", args[0]
                )
            elif command == "buy":
                yield {
                    "link": args[0],
                    "price": args[1],
                    "category": "/".join(page.context.get("trail", [])),
                }
            else:
                yield faults[command]()

    def parse_product(page):
        offer = {
            "url": page.settings["base_url"] + page.context["code"],
            "price": float(page.body),
        }
        return [
            offer
            | {
                "ean": page.context["code"],
                "name": " Fan \ud800 ",
                "image_link": "/i.png",
            }
        ]

    return {"menu": parse_lines, "listing": parse_lines, "product": parse_product}


def run_callback_crawl(spark, warehouse, menu, listings, *extra_pages):
    pages = [{"url": f"{SITE}/", "body": menu, "stage": "menu"}]
    pages += [{"url": SITE + path, "body": body} for path, body in listings.items()]
    responses = make_df(
        spark,
        "responses",
        [{"retailer": "newshop", **page} for page in [*pages, *extra_pages]],
    )
    settings = make_df(
        spark, "shops", [{"retailer": "newshop", "base_url": f"{SITE}/"}]
    )
    outputs = run_callbacks(
        responses.union(responses), settings, warehouse, "newshop", callbacks()
    )
    return [
        sorted(df.collect(), key=lambda row: (row.response_id, row.pos or 0))
        for df in outputs
    ]


def test_visits_each_page_once_with_context_of_shallowest_earliest_request(
    spark, warehouse
):
    listings = {
        "/a": "buy /p1 1\ngo /b late\ngo /c first\ngo /c second",
        "/b": "go /c other\nbuy /p2 2",
        "/c": "buy /p3 3\ngo /a circle\ngo /gone x\ngo /elsewhere x\ngo /other-stage x\ngo /prices x",
        "/unlinked": "buy /p4 4",
    }
    extra_pages = [
        {"url": f"{SITE}/{path}", "body": "buy /p5 5", column: value}
        for path, column, value in [
            ("a", "stage", "listing"),
            ("elsewhere", "run_id", "2024-03-11"),
            ("other-stage", "stage", "detail"),
            ("prices", "run_mode", "prices"),
        ]
    ]
    offers, rejects = run_callback_crawl(
        spark, warehouse, "go /a A\ngo /b B\ngo /a again", listings, *extra_pages
    )
    assert [(row.price, row.category, row.hops) for row in offers] == [
        (1, "A", 1),
        (2, "B", 1),
        (3, "A/first", 2),
    ]
    assert rejects == []


def test_items_are_normalized_and_rerun_is_idempotent(spark, warehouse):
    post_request = {"url": f"{SITE}/api", "stage": "detail", "http_method": "POST"}
    api_responses = [
        post_request | {"request_body": code, "body": "2.675"}
        for code in ("A/1", "unasked")
    ]
    for _ in range(2):
        (offer,), (reject,) = run_callback_crawl(
            spark, warehouse, "ask A/1 product\nbuy /p N/A", {}, *api_responses
        )
    assert (offer.url, offer.name, str(offer.price), offer.brand_name) == (
        f"{SITE}/A/1",
        "Fan ?",
        "2.68",
        "",
    )
    assert (offer.image_url, offer.image_path) == (
        f"{SITE}/i.png",
        "images/newshop/A_1.png",
    )
    assert (reject.reject_reason, reject.price_text, reject.hops) == (
        "bad_price",
        "N/A",
        0,
    )
    assert (
        warehouse["callback_offers"].read().count()
        == warehouse["callback_rejects"].read().count()
        == 1
    )


def test_callback_errors_do_not_fail_job_or_discard_earlier_yields(spark, warehouse):
    faults = ["unknown", "exit", "junk", "set"]
    listings = {
        f"/{fault}": f"buy /before 1\n{fault}\nbuy /after 2" for fault in faults
    }
    menu = "".join(f"go /{fault} x\n" for fault in faults) + "ask A misnamed\nunknown"
    api_response = {
        "url": f"{SITE}/api",
        "stage": "detail",
        "http_method": "POST",
        "request_body": "A",
        "body": "",
    }
    offers, rejects = run_callback_crawl(spark, warehouse, menu, listings, api_response)
    assert [row.url for row in offers] == [f"{SITE}/before"] * 4
    assert {row.reject_reason for row in rejects} == {"callback_error"}
    assert [
        (row.found_on.removeprefix(SITE), row.error.partition(":")[0])
        for row in rejects
    ] == [
        ("/", "KeyError"),
        ("/unknown", "KeyError"),
        ("/exit", "SystemExit"),
        ("/junk", "TypeError"),
        ("/set", "TypeError"),
        ("/api", "KeyError"),
    ]


def test_bucketed_join_of_large_frontier_keeps_all_pages(spark, warehouse):
    listings = {f"/{number}": f"buy /p {number}" for number in range(600)}
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        offers, _ = run_callback_crawl(
            spark, warehouse, "".join(f"go {path} x\n" for path in listings), listings
        )
    assert [row.price for row in offers] == list(range(600))


def test_missing_start_callback_raises_before_any_write(spark, warehouse):
    with pytest.raises(ValueError, match="menu"):
        run_callbacks(make_df(spark, "responses", []), None, warehouse, "newshop", {})
    assert not os.path.exists(warehouse.folder)
