"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and interruptions."""

import json
import os
import random
from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfsift import read_table
from shelfsift.queries import LOAD_TIME
from shelfsift.shops import FEEDSHOP, TAGSHOP
from shelfsift.streaming import offers, prices, sightings
from shelfsift.streaming.landing import read_landing_stream
from shelfsift.streaming.nightly import NightlyRefresh
from tests.expected import to_multiset
from tests.rows import make_arrow_table, at, make_df
from tests.stops import stopping_before


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes one landing file per batch and returns a stream over all the table's files."""

    def write_batches(table_name, *batches):
        landing_dir = tmp_path / table_name
        landing_dir.mkdir(exist_ok=True)
        for rows in batches:
            file_index = len(os.listdir(landing_dir))
            pq.write_table(
                make_arrow_table(table_name, rows),
                landing_dir / f"{file_index}.parquet",
            )
            os.utime(
                landing_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1)
            )
        return read_landing_stream(
            spark, str(landing_dir), table_name, files_per_batch=1
        )

    return write_batches


def run_with_interruptions(job, *table_names):
    """Interrupt the job once before each table is published, then run it to completion."""
    for index, table_name in enumerate(table_names):
        with stopping_before(table_name, nth_write=1 if index else 2):
            job()
    return job()


def run(day, response_id, price, mode="full"):
    """Build the listing and detail responses for one crawl run of a single-product shop."""
    card = f"<li><a class=itemLink href=/p></a><b class=itemPrice>{price}</b>"
    listing = {
        "url": "https://t.example/",
        "body": f"<div class=category-products><ul>{card}</ul></div>",
    }
    detail = {"url": "https://t.example/p", "body": "", "stage": "detail"}
    run_metadata = {"run_id": f"2024-03-{day}", "run_mode": mode, "fetched_at": at(day)}
    return [
        page | run_metadata | {"response_id": response_id + i}
        for i, page in enumerate([listing, detail])
    ]


def test_nightly_refresh_keeps_existing_rows_and_timestamps_only_changed_rows(
    spark, warehouse, land
):
    warehouse["products"].replace(
        make_df(spark, "products", [{"url": "loaded earlier"}])
    )

    def refresh_and_get_dates(day, price, mode):
        job = NightlyRefresh(
            None, make_df(spark, "products", []), warehouse, at(day), shops=[TAGSHOP]
        )
        products_df = job.run(land("responses", run(day, 10 * day, price, mode)))
        return sorted(
            to_multiset(products_df.collect(), ["insert_date", "update_date"])
        )

    existing_dates = (at(-25), at(-25))
    assert refresh_and_get_dates(10, 5, "full") == [existing_dates, (at(10), at(10))]
    assert refresh_and_get_dates(11, 4, "prices") == [existing_dates, (at(10), at(11))]
    assert refresh_and_get_dates(12, 4, "prices") == [existing_dates, (at(10), at(11))]


def test_nightly_refresh_buffers_incomplete_offers_and_retracts_invalid_offers(
    spark, warehouse, land
):
    job = NightlyRefresh(
        None, make_df(spark, "products", []), warehouse, LOAD_TIME, shops=[TAGSHOP]
    )

    def refresh_and_get_prices(*batches):
        return [row.price for row in job.run(land("responses", *batches)).collect()]

    first_listing, first_detail = run(10, 100, 5)
    assert refresh_and_get_prices([first_listing]) == []
    assert warehouse["waiting_offers"].read().count() == 1
    assert refresh_and_get_prices([first_detail], run(11, 200, 6)) == [5]
    assert warehouse["waiting_offers"].read().isEmpty()
    # An earlier response for the first run's listing arrives late with an unparseable price.
    assert refresh_and_get_prices(run(10, 50, "N/A")[:1]) == [6]
    assert (
        warehouse["rejects"].read().filter("reject_reason = 'bad_price'").count() == 1
    )


def test_backlog_is_evaluated_once_and_interrupted_evaluation_resumes_first(
    spark, warehouse, land
):
    job = NightlyRefresh(
        None, make_df(spark, "products", []), warehouse, LOAD_TIME, shops=[TAGSHOP]
    )
    listing, detail = run(10, 100, 5)
    with stopping_before("first_offers"):
        job.run(land("responses", [listing], [detail], []), batch_by_batch=False)
    # The findings are published but the offer selected from them is not, and the next batch is for a different run.
    products_df = job.run(
        land("responses", run(11, 200, 4, "prices")),
        compact=False,
        batch_by_batch=False,
    )
    assert [row.price for row in products_df.collect()] == [4]
    assert warehouse["full_findings"].folder.find("changes/batch=*") == [
        "changes/batch=2"
    ]


def count_written_rows(warehouse):
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(warehouse.folder).rglob("part-*.parquet")
    )


def test_late_page_writes_its_offers_without_rewriting_run_or_table(
    spark, warehouse, land
):
    def make_listing(page):
        data = [{"link": f"{page}-{position}", "price": 5} for position in range(20)]
        return {
            "response_id": page,
            "retailer": "feedshop",
            "url": str(page),
            "body": json.dumps({"data": data}),
        }

    shops_df = make_df(
        spark, "shops", [{"retailer": "feedshop", "base_url": "https://f.example/"}]
    )
    job = NightlyRefresh(
        shops_df, make_df(spark, "products", []), warehouse, LOAD_TIME, shops=[FEEDSHOP]
    )
    assert job.run(land("responses", map(make_listing, range(100)))).count() == 2000
    initial_count = count_written_rows(warehouse)
    assert (
        job.run(
            land("responses", [make_listing(7), make_listing(100)]), compact=False
        ).count()
        == 2020
    )
    assert count_written_rows(warehouse) - initial_count == 2 + 20 + 20
    assert warehouse["products"].read().count() == 2000
    job.run(land("responses"))
    assert (
        warehouse["products"].read().count()
        == warehouse["offers"].read().count()
        == 2020
    )


def test_product_changes_contain_only_rows_changed_by_each_batch(warehouse, land):
    def ingest_and_get_changes(offers=(), updates=()):
        sightings.track_product_changes(
            land("raw_offers", offers), land("price_updates", updates), warehouse
        )
        changes = (
            warehouse["product_changes"].changes(after=next(batch_ids) - 1).collect()
        )
        return {row.url[-1]: (row.first_price, row.last_price) for row in changes}

    def make_update(update_id, slug, price, day):
        return {
            "update_id": update_id,
            "url": f"https://t.example/{slug}",
            "price": price,
            "fetched_at": at(day),
        }

    batch_ids = count()
    offer = {"offer_id": 9, "url": "/a", "price": "7", "scraped_at": at(5)}
    assert ingest_and_get_changes(
        updates=[make_update(1, "a", 5, 5), make_update(2, "b", 0, 6)]
    ) == {"a": (5, 5), "b": (0, 0)}
    assert ingest_and_get_changes(offers=[offer]) == {"a": (7, 5)}
    assert ingest_and_get_changes(
        updates=[make_update(3, "b", 8, -400), make_update(4, "c", None, 9)]
    ) == {"b": (8, 0)}
    assert (
        ingest_and_get_changes(
            [offer], [make_update(1, "a", 5, 5), make_update(5, "b", 3, 2)]
        )
        == {}
    )


def test_highest_update_id_breaks_timestamp_tie_even_if_it_arrives_first(
    spark, warehouse, land
):
    batches = [
        [{"update_id": update_id, "url": "u", "price": update_id}]
        for update_id in (2, 1)
    ]
    products_df = make_df(spark, "products", [{"url": "u"}])
    refreshed_df = prices.refresh_from_stream(
        land("price_updates", *batches), products_df, warehouse, LOAD_TIME
    )
    assert refreshed_df.first().price == 2


def test_late_updates_modify_retract_and_add_alerts(warehouse, land):
    def ingest_and_get_alerts(day, price):
        update = {"update_id": day, "url": "u", "price": price, "fetched_at": at(day)}
        alerts_df = prices.monitor_price_drops(
            land("price_updates", [update]), warehouse
        )
        return {row.update_id: row.previous_price for row in alerts_df.collect()}

    assert ingest_and_get_alerts(2, 100) == {}
    assert ingest_and_get_alerts(9, 90) == {9: 100}
    assert ingest_and_get_alerts(4, 105) == {9: 105}
    assert ingest_and_get_alerts(6, 99) == {}
    assert ingest_and_get_alerts(1, 200) == {2: 200}


@pytest.mark.parametrize(
    "stream", ["refresh", "drops", "changes", "new products", "specifications"]
)
def test_rows_written_are_proportional_to_batch_size(spark, warehouse, land, stream):
    urls = [f"https://t.example/{i}" for i in range(2000)]
    products_df = make_df(spark, "products", [{"url": url} for url in urls])

    def process_batch(batch_urls, day):
        updates = land(
            "price_updates",
            [
                {"url": url, "price": 100 / day, "fetched_at": at(day)}
                for url in batch_urls
            ],
        )
        raw_offers = land(
            "raw_offers", [{"url": url, "scraped_at": at(-day)} for url in batch_urls]
        )
        spec_pairs = land(
            "spec_pairs",
            [{"url": url, "pos": day, "spec_key": str(day)} for url in batch_urls],
        )
        return {
            "refresh": lambda: prices.refresh_from_stream(
                updates, products_df, warehouse, LOAD_TIME, compact=day == 1
            ),
            "drops": lambda: prices.monitor_price_drops(updates, warehouse),
            "changes": lambda: sightings.track_product_changes(
                raw_offers, updates, warehouse
            ),
            "new products": lambda: offers.track_new_products(
                raw_offers, products_df.limit(0), warehouse
            ),
            "specifications": lambda: offers.match_specs(
                raw_offers, spec_pairs, warehouse
            ),
        }[stream]()

    initial_rows = set(process_batch(urls, day=1).collect())
    initial_count = count_written_rows(warehouse)
    assert len(set(process_batch(urls[::100], day=2).collect()) - initial_rows) == 20
    assert 20 <= count_written_rows(warehouse) - initial_count <= 3 * 20
