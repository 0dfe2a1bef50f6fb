"""Jobs that train a model on data from before a cutoff, save it, and evaluate it on the remaining data.

Later jobs can predict without retraining by using ``warehouse["category_model"]``,
``warehouse["price_model"]`` and :func:`load_match_model`.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from shelfsift.functions.sql import literal, timestamp
from shelfsift.models import categories, matches, prices
from shelfsift.schemas import PRODUCT_KEY
from shelfsift.session import materialize, run_concurrently
from shelfsift.sinks.warehouse import Warehouse

_PRODUCT_COLUMNS = (*PRODUCT_KEY, "locale", "name", "brand_name", "category")


def learn_categories(
    products: DataFrame, warehouse: Warehouse, cutoff: datetime
) -> DataFrame:
    """Predict a category for products that are uncategorized or were inserted at or after ``cutoff``."""
    train_filter = f"category != '' AND insert_date < {timestamp(cutoff)}"
    model = warehouse["category_model"].replace(
        categories.train(products.filter(train_filter))
    )
    scoring_df = products.filter(f"NOT ({train_filter})").select(*_PRODUCT_COLUMNS)
    predictions = materialize(categories.predict(model, scoring_df), "categories")
    warehouse["category_accuracy"].replace(categories.compute_accuracy(predictions))
    return predictions


def learn_prices(
    products: DataFrame, warehouse: Warehouse, cutoff: datetime, currency: str = "SAR"
) -> DataFrame:
    """Predict the expected price of every product in ``currency``, and record suspect prices for review."""
    currency_products = products.filter(f"currency = {literal(currency)}")
    train_df = currency_products.filter(f"insert_date < {timestamp(cutoff)}")
    model = warehouse["price_model"].replace(prices.train(train_df))
    scoring_df = currency_products.select(*_PRODUCT_COLUMNS, "sub_category", "price")
    predictions = materialize(prices.predict(model, scoring_df), "prices")
    warehouse["suspect_prices"].replace(predictions.filter("is_suspect"))
    return predictions


def learn_matches(
    labels: DataFrame, products: DataFrame, warehouse: Warehouse, cutoff: datetime
) -> DataFrame:
    """Score the pairs labelled at or after ``cutoff``, and report precision and recall."""
    pairs = materialize(matches.with_pair_attributes(labels, products), "pairs")
    train_filter = f"labelled_at < {timestamp(cutoff)}"
    model = matches.train(pairs.filter(train_filter))
    predictions = matches.predict(model, pairs.filter(f"NOT {train_filter}"))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse["match_accuracy"].replace(
            matches.compute_metrics(predictions)
        ),
        lambda: model and _save_match_model(model, warehouse),
    )
    return predictions


def _save_match_model(model: LogisticRegressionModel, warehouse: Warehouse) -> None:
    """Save to a new folder and then update the pointer, so readers never see a partially written model."""
    folder = f"match_model_files/{uuid.uuid4().hex}"
    model.save(warehouse.path(folder))
    warehouse["match_model"].replace(
        warehouse.spark.sql(f"SELECT {literal(folder)} AS folder")
    )


def load_match_model(warehouse: Warehouse) -> LogisticRegressionModel:
    """Load the most recently saved match model."""
    folder = warehouse["match_model"].read().first().folder
    return LogisticRegressionModel.load(warehouse.path(folder))
