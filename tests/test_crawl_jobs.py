"""Tests for the side outputs and options of the crawl jobs."""

import os

import pytest

from shelfsift import read_responses, read_table, run_crawl
from shelfsift.operators.cache import select_responses_to_parse, find_cache_candidates
from shelfsift.queries import pages
from tests.rows import make_df, write_tables

NIGHTLY_RUN_ID = "2024-03-10"


def run_crawl_job(spark, tables, warehouse, **options):
    responses = read_responses(spark, tables.folder)
    settings = read_table(spark, tables.folder, "shops")
    return run_crawl(responses, settings, warehouse, **options)


def test_crawl_keeps_all_specs_of_page_with_over_ten_thousand_keys(spark, warehouse):
    card = "<div class=category-products><ul><li><a class=itemLink href=/p></a><b class=itemPrice>5</b>"
    specs_html = "".join(f"<dt>key {n}<dd>{n}" for n in range(10_001))
    detail = {
        "url": "https://t.example/p",
        "body": f"<dl id=specs-full>{specs_html}",
        "stage": "detail",
    }
    responses = make_df(
        spark, "responses", [{"url": "https://t.example/", "body": card}, detail]
    )
    offers = run_crawl(responses, None, warehouse).accepted
    assert offers.selectExpr("size(json_object_keys(specs))").collect() == [(10_001,)]


def test_single_run_parses_only_own_pages_and_latest_cached_copy_of_missing_pages(
    spark,
):
    captures = [(8, "a"), (9, "a"), (9, "b"), (7, "c"), (10, "b"), (11, "a"), (11, "d")]
    rows = [
        {"run_id": f"2024-03-{day:02}", "url": url, "body": ""} for day, url in captures
    ]
    responses = make_df(spark, "responses", rows)
    candidates = find_cache_candidates(responses, NIGHTLY_RUN_ID)
    assert sorted(
        row.response_id
        for row in select_responses_to_parse(responses, candidates).collect()
    ) == [2, 4, 5]
    assert sorted(
        row.response_id
        for row in select_responses_to_parse(
            responses, candidates, most_ids=1
        ).collect()
    ) == [2, 3, 4, 5]


def test_cached_crawl_of_single_run_reports_cache_misses(spark, warehouse):
    cards = "".join(
        f"<li><a class=itemLink href=/{name}></a><b class=itemPrice>5</b>"
        for name in "pq"
    )
    listing = {
        "url": "https://t.example/",
        "body": f"<div class=category-products><ul>{cards}",
    }
    details = [
        {
            "url": f"https://t.example/{name}",
            "body": "",
            "stage": "detail",
            "run_id": run_id,
        }
        for name, run_id in (("p", "2024-03-09"), ("q", "2024-03-11"))
    ]
    responses = make_df(spark, "responses", [listing, *details])
    offers = run_crawl(
        responses,
        None,
        warehouse,
        retailers=["tagshop"],
        run_id=NIGHTLY_RUN_ID,
        cache=True,
    ).accepted
    assert offers.select("url", "detail_run_id").collect() == [
        ("https://t.example/p", "2024-03-09")
    ]
    assert [row.url for row in warehouse["uncached_pages"].read().collect()] == [
        "https://t.example/q"
    ]


@pytest.mark.parametrize("stray", ["<td>x</td>", "<dt>a</dt><dd>b</dd>", "<th>x<td>y"])
def test_stray_table_or_definition_tags_do_not_close_list_card(spark, tmp_path, stray):
    cards = "".join(
        f"<li>{stray}<a class=itemLink href=/p{n}></a><b class=itemPrice>{n}</b>"
        for n in (1, 2)
    )
    listing = {
        "url": "https://t.example/",
        "body": f"<div class=category-products><ul>{cards}",
    }
    offers = pages.offers_from_data_attributes(
        spark, write_tables(tmp_path, responses=[listing])
    )
    assert offers.select("url", "price").collect() == [
        (f"https://t.example/p{n}", n) for n in (1, 2)
    ]
