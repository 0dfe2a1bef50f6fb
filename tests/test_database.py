"""Tests for the SQL sink, using an in-process embedded database."""

from unittest.mock import patch

import pytest

from shelfsift.plans.database import SqlCatalog
from shelfsift.sinks import database as sink
from tests.rows import make_df


@pytest.fixture
def database(spark):
    with sink.embedded_database(spark) as embedded_db:
        yield embedded_db


def products(spark, prices):
    df = make_df(
        spark,
        "products",
        [{"url": f"u{n}", "price": price} for n, price in prices.items()],
    )
    return df.selectExpr("retailer", "url", "price AS Price")


def read_stored_prices(database):
    return {
        int(row.url[1:]): row.price
        for row in sink.read_products(database, ["tagshop"]).collect()
    }


def n_rows(database):
    return database.execute('SELECT count(*) FROM "tagshop"')


def test_insert_does_not_overwrite_existing_rows(spark, database):
    sink.insert_products(database, products(spark, {1: 10, 2: 20}))
    sink.insert_products(database, products(spark, {2: 99, 3: 30}))
    assert (read_stored_prices(database), n_rows(database)) == (
        {1: 10, 2: 20, 3: 30},
        3,
    )
    assert (
        database.execute("SELECT count(*) FROM sys.systables WHERE tabletype = 'T'")
        == 1
    )


def test_task_retries_do_not_duplicate_rows(spark, database, monkeypatch):
    original_write = database.write
    monkeypatch.setattr(
        database, "write", lambda *args: [original_write(*args) for _ in range(2)]
    )
    assert sink.insert_products(database, products(spark, {1: 10, 2: 20})).isEmpty()
    assert sink.update_products(database, products(spark, {2: 21, 3: 31})).isEmpty()
    assert (read_stored_prices(database), n_rows(database)) == ({1: 10, 2: 21}, 2)


def test_rejected_rows_are_reported_and_valid_rows_are_written(spark, database):
    sink.insert_products(database, products(spark, {0: 1}))
    database.execute(
        'ALTER TABLE "tagshop" ADD CONSTRAINT not_unlucky CHECK ("price" <> 13)'
    )
    prices = {n: n for n in range(1, 60)}

    (rejected,) = sink.insert_products(database, products(spark, prices)).collect()
    assert rejected.url == "u13" and "NOT_UNLUCKY" in rejected.refusal
    (rejected,) = sink.update_products(
        database, products(spark, {0: 0, 5: 13})
    ).collect()
    assert rejected.url == "u5"
    assert read_stored_prices(database) == {n: n for n in range(60) if n != 13}


def test_many_rejected_rows_are_read_back_across_all_connections(spark, database):
    sink.insert_products(database, products(spark, {0: 1}))
    database.execute(
        'ALTER TABLE "tagshop" ADD CONSTRAINT not_unlucky CHECK ("price" <> 13)'
    )
    with patch.object(database, "read", wraps=database.read) as read_spy:
        rejected = sink.insert_products(
            database, products(spark, dict.fromkeys(range(1, 41), 13))
        )
    assert sorted(int(row.url[1:]) for row in rejected.collect()) == list(range(1, 41))
    assert len(read_spy.call_args.args[1]) == database.connections


def test_large_load_is_split_into_multiple_transactions(spark, database, monkeypatch):
    monkeypatch.setattr(sink, "_ROWS_PER_TRANSACTION", 10)
    prices = {n: n for n in range(120)}
    sink.insert_products(database, products(spark, prices))
    assert (read_stored_prices(database), n_rows(database)) == (prices, 120)


def test_insert_with_new_columns_evolves_table_schema(spark, database):
    sink.insert_products(database, products(spark, {1: 10}))
    sink.insert_products(
        database,
        products(spark, {2: 20}).selectExpr("*", """'12' AS `specs_size ("in".)`"""),
    )
    rows = sink.read_products(database, ["tagshop"]).collect()
    assert {row.url: row['specs_size ("in".)'] for row in rows} == {
        "u1": None,
        "u2": "12",
    }


def test_rejected_column_is_reported_and_valid_columns_are_added(
    spark, database, warehouse
):
    catalog = SqlCatalog(database, warehouse)
    long_key = "k" * 200
    catalog.insert(products(spark, {1: 10}))
    specs = spark.sql(
        f"SELECT 'tagshop' AS retailer, 'u1' AS url, map('size', 'L', '{long_key}', 'x') AS cells"
    )
    for expected in (
        {"specs_size": False, f"specs_{long_key}": True},
        {f"specs_{long_key}": True},
    ):
        catalog.add_spec_columns(specs)
        report = warehouse["database_columns"].read().collect()
        assert {row.column_name: bool(row.refusal) for row in report} == expected
    assert [row.specs_size for row in catalog.read().collect()] == ["L"]


def test_catalog_records_each_rejected_row_once(spark, database, warehouse):
    catalog = SqlCatalog(database, warehouse)
    catalog.insert(products(spark, {1: 10}))
    database.execute(
        'ALTER TABLE "tagshop" ADD CONSTRAINT not_unlucky CHECK ("price" <> 13)'
    )
    for _ in range(2):
        catalog.insert(products(spark, {2: 13, 3: 30}))
    assert [row.url for row in warehouse["database_refusals"].read().collect()] == [
        "u2"
    ]
