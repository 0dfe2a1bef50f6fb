"""Estimate product prices to detect stored prices whose separators were parsed incorrectly.

Each token (name word, brand, category or product type) has a median log price and an interquartile
range. A product's expected log price is a weighted mean over its tokens, favouring those with the
lowest spread. Some training prices are themselves off by a factor of 100 or 1,000; medians and
quartiles are robust to these outliers, so they are still detected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsift.models.features import normalize_label, tokenize_name
from shelfsift.operators.rows import aggregate, join_lookup, with_sql
from shelfsift.schemas import PRODUCT_KEY

# Flag prices that differ from the expected price by more than this factor.
OUTLIER_FACTOR = 10

# Interquartile range of log price in a mixed catalog. Used as a prior with the weight of one example
# per token, so that a few identical prices do not produce zero variance.
_PRIOR_SPREAD = 2.0
_PRECISION_POWER = 4

# Downweight tokens with only one or two examples, where a single wrong price can be the median.
_SUPPORT_WEIGHT = "pow(0.01, greatest(3 - n, 0))"

# Every product has the empty token, which is the fallback when no other token is known.
_TOKENS = f"""
    {tokenize_name("name")} || array(
        '',
        'brand ' || {normalize_label("brand_name")},
        'category ' || {normalize_label("category")},
        'kind ' || {normalize_label("substring_index(sub_category, '/', -1)")})
"""


def train(products: DataFrame) -> DataFrame:
    """Compute the median ``log_price`` and the ``weight`` of each ``token`` from products with a positive price."""
    occurrences = products.filter("price > 0").selectExpr(
        "ln(price) AS log_price",
        "floor(100 * ln(price)) AS band",
        f"explode({_TOKENS}) AS token",
    )
    # Bin prices into 1% bands, so even the most frequent token has only a few thousand rows to sort.
    histogram = with_sql(
        aggregate(
            occurrences, ["token", "band"], n="count(*)", log_price="min(log_price)"
        ),
        reached="sum(n) OVER (PARTITION BY token ORDER BY band) / sum(n) OVER (PARTITION BY token)",
    )
    stats = aggregate(
        histogram,
        ["token"],
        n="sum(n)",
        log_price=_quantile(0.5),
        spread=f"{_quantile(0.75)} - {_quantile(0.25)}",
    )
    variance = f"((n - 1) * spread * spread + {_PRIOR_SPREAD**2}) / n"
    return stats.selectExpr(
        "token",
        "log_price",
        f"{_SUPPORT_WEIGHT} * pow({variance}, -{_PRECISION_POWER}) AS weight",
    )


def _quantile(probability: float) -> str:
    return f"min(log_price) FILTER (WHERE reached >= {probability})"


def predict(model: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``expected_price`` and ``is_suspect`` to the products. Both are null if the model is empty."""
    tokens = products.selectExpr(*PRODUCT_KEY, f"explode({_TOKENS}) AS token")
    expected_prices = aggregate(
        join_lookup(tokens, model, ["token"], "inner"),
        PRODUCT_KEY,
        expected_price="round(exp(sum(weight * log_price) / sum(weight)), 2)",
    )
    too_low = f"price < expected_price / {OUTLIER_FACTOR}"
    too_high = f"price > expected_price * {OUTLIER_FACTOR}"
    joined = products.join(expected_prices, list(PRODUCT_KEY), "left")
    return with_sql(joined, is_suspect=f"{too_low} OR {too_high}")
