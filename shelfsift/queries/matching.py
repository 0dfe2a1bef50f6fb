"""Product matching and machine learning queries over the catalog."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfsift.operators.matching import group_matching_products
from shelfsift.operators.namesakes import find_best_name_matches
from shelfsift.plans import learning
from shelfsift.schemas import PRODUCT_KEY
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import read_table

# Default training cutoffs: models are trained on products and labels from before these timestamps.
PRODUCT_CUTOFF = datetime(2024, 2, 15, tzinfo=UTC)
LABEL_CUTOFF = datetime(2024, 3, 11, tzinfo=UTC)


def group_same_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored product to a group of matching products across locales and shops."""
    labels = read_table(spark, data_dir, "match_labels")
    return group_matching_products(read_table(spark, data_dir, "products"), labels)


def similar_product_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find each product's closest name match at another shop."""
    return find_best_name_matches(read_table(spark, data_dir, "products"), threshold)


def predict_category(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = PRODUCT_CUTOFF,
) -> DataFrame:
    """Predict categories from names for products outside the training set."""
    products = read_table(spark, data_dir, "products")
    predictions = learning.learn_categories(
        products, Warehouse.at(spark, output), cutoff
    )
    return predictions.select(
        *PRODUCT_KEY, "category", "predicted_category", "confidence"
    )


def flag_misread_prices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = PRODUCT_CUTOFF,
) -> DataFrame:
    """Predict each product's price and flag stored prices that are off by more than a factor of ten."""
    products = read_table(spark, data_dir, "products")
    predictions = learning.learn_prices(products, Warehouse.at(spark, output), cutoff)
    return predictions.select(*PRODUCT_KEY, "price", "expected_price", "is_suspect")


def learn_product_matches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = LABEL_CUTOFF,
) -> DataFrame:
    """Train on pairs labelled before ``cutoff`` and predict the match probability of each later pair."""
    labels = read_table(spark, data_dir, "match_labels")
    products = read_table(spark, data_dir, "products")
    predictions = learning.learn_matches(
        labels, products, Warehouse.at(spark, output), cutoff
    )
    return predictions.select("label_id", "is_same", "score", "predicted_same")
