"""Tests for model accuracy on held-out rows."""

import math
from statistics import mean

import pytest

from shelfsift import read_table
from shelfsift.models import matches
from shelfsift.queries import matching
from tests.rows import at, write_tables

LATER_INSERT = {"insert_date": at(1)}


def test_predict_category_handles_blank_names_unseen_names_and_empty_training_set(
    spark, tmp_path
):
    held_out = [
        {"url": "blank"},
        {
            "url": "unknown",
            "name": "ع 😀",
            "locale": "fr",
            "category": "Secret",
            **LATER_INSERT,
        },
    ]
    training_example = {"url": "example", "name": "Fan", "category": "Air"}
    predictions = matching.predict_category(
        spark, write_tables(tmp_path / "one", products=[training_example, *held_out])
    )
    assert [row[3:] for row in predictions.collect()] == [("Air", 0.5)] * 2
    predictions = matching.predict_category(
        spark, write_tables(tmp_path / "none", products=held_out)
    )
    assert [row[3:] for row in predictions.collect()] == [(None, None)] * 2


def test_price_outliers_in_training_data_are_still_flagged(spark, tmp_path):
    products = [
        {"url": f"{kind}{n}", "name": f"{kind} {kind[0]}-{n}", "price": base_price + n}
        for kind, base_price in [("Pen", 30), ("Oven", 3000)]
        for n in range(40)
    ]
    outliers = {"high": ("Pen A-1", 4000), "low": ("Oven B-2", 3), "zero": ("", 0)}
    products += [
        {"url": url, "name": name, "price": price}
        for url, (name, price) in outliers.items()
    ]
    products.append({"url": "dollars", "name": "Oven", "price": 1, "currency": "USD"})
    rows = matching.flag_misread_prices(
        spark, write_tables(tmp_path, products=products)
    ).collect()
    assert len(rows) == len(products) - 1
    assert {row.url for row in rows if row.is_suspect} == set(outliers)


def test_expected_prices_with_one_or_no_training_examples(spark, tmp_path):
    products = [
        {"url": "later", "price": 101, **LATER_INSERT},
        {"url": "example", "price": 10},
    ]
    predictions = matching.flag_misread_prices(
        spark, write_tables(tmp_path / "one", products=products)
    )
    assert sorted(row[3:] for row in predictions.collect()) == [
        (10.0, False),
        (10.0, True),
    ]
    predictions = matching.flag_misread_prices(
        spark, write_tables(tmp_path / "none", products=products[:1])
    )
    assert [row[3:] for row in predictions.collect()] == [(None, None)]


def test_matching_falls_back_to_name_similarity_with_single_class_labels(
    spark, tmp_path
):
    products = [
        {"url": url, "name": name}
        for url, name in zip("abc", ["Acme Fan", "acme fan", "Pen"])
    ]
    pair = {
        "retailer_a": "tagshop",
        "url_a": "a",
        "retailer_b": "tagshop",
        "is_same": True,
    }
    labels = [
        pair | {"url_b": url, "labelled_at": at(day)}
        for url, day in [("b", 1), ("b", 12), ("c", 12)]
    ]
    folder = write_tables(tmp_path, products=products, match_labels=labels)
    scores = matching.learn_product_matches(spark, folder).select("label_id", "score")
    assert dict(scores.collect()) == {2: 1, 3: 0}
