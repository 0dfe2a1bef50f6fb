"""Tests that approximate queries stay within their error bounds relative to exact results."""

import random
from bisect import bisect_left, bisect_right

import pytest

from shelfsift import read_table
from shelfsift.operators.namesakes import find_best_name_matches
from shelfsift.queries import matching, prices, requests
from tests.rows import write_tables


@pytest.fixture(params=["odd", "generated"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_totals_merge_saved_sketches_of_earlier_runs(
    spark, tmp_path, warehouse
):
    for run_id, offset in [("one", 0), ("two", 10_000), ("two", 10_000)]:
        updates = [{"run_id": run_id, "url": f"u{offset + n}"} for n in range(20_000)]
        folder = write_tables(tmp_path / run_id, price_updates=updates)
        estimates = prices.approx_distinct_products(spark, folder, warehouse.folder)
    assert estimates.filter("grain = 'all'").first().n_products == pytest.approx(
        30_000, rel=0.03
    )
    assert warehouse["product_sketches"].read().count() == 2


def assert_quantiles_are_close(spark, tables):
    prices_by_run = {}
    for update in tables.table("price_updates"):
        if update["price"] is not None:
            run_key = (update["retailer"], update["locale"], update["run_id"])
            prices_by_run.setdefault(run_key, []).append(update["price"])
    rows = prices.approx_price_quantiles(spark, tables.folder).collect()
    assert len(rows) == len(prices_by_run)
    for row in rows:
        sorted_prices = sorted(prices_by_run[row[:3]])
        assert row.n_prices == len(sorted_prices)
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            tolerance = len(sorted_prices) / 100 + 1
            min_rank = bisect_left(sorted_prices, estimate) + 1
            max_rank = bisect_right(sorted_prices, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile * len(sorted_prices) / 100
                <= max_rank + tolerance
            )


def test_fetched_urls_accumulate_across_runs(spark, tmp_path, warehouse):
    queued = [{"url": url} for url in "abc"]
    for fetched_url in ("a", "b", "b"):
        folder = write_tables(
            tmp_path / fetched_url, requests=queued, fetches=[{"url": fetched_url}]
        )
        unseen = requests.approx_unseen_requests(
            spark, folder, warehouse.folder
        ).collect()
    assert [row.url for row in unseen] == ["c"]
    assert warehouse["captured_addresses"].read().count() == 2


def compute_name_match_gaps(spark, tables, **options):
    """Return the gap between best and reported similarity per matchable product, or 1 if no match was reported."""
    products = {(row["retailer"], row["url"]): row for row in tables.table("products")}
    tokens = {key: set(row["name"].lower().split()) for key, row in products.items()}

    def jaccard_similarity(a, b):
        if (
            a[0] == b[0]
            or products[a]["locale"] != products[b]["locale"]
            or not tokens[a]
        ):
            return 0
        return len(tokens[a] & tokens[b]) / len(tokens[a] | tokens[b])

    rows = find_best_name_matches(
        read_table(spark, tables.folder, "products"), **options
    ).collect()
    reported = {row[:2]: row.similarity for row in rows}
    assert len(reported) == len(rows)
    assert all(
        0.7 <= row.similarity == jaccard_similarity(row[:2], row[2:4]) for row in rows
    )
    best = {a: max(jaccard_similarity(a, b) for b in products) for a in products}
    return [
        best[key] - reported[key] if key in reported else 1
        for key in best
        if best[key] >= 0.7
    ]


def test_matches_every_product_in_large_catalog_of_similar_names(spark, tmp_path):
    rng, products = random.Random(6), []
    for pair in range(15_000):
        prefix = " ".join(f"slot{slot}-{rng.randrange(3)}" for slot in range(10))
        for shop in "ab":
            products.append(
                {
                    "retailer": shop,
                    "url": str(pair),
                    "name": f"{prefix} {shop}{pair} {pair}{shop}",
                }
            )
    matches = matching.similar_product_names(
        spark, write_tables(tmp_path, products=products)
    )
    assert matches.groupBy("similarity").count().collect() == [(10 / 14, 30_000)]
