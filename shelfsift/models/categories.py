"""Predict a product's category from its name, brand and locale by weighted token voting.

A token's vote for a category is the fraction of its products in that category, raised to a high power.
One discriminative token, such as 'kettle', therefore outweighs many weak ones, such as brand and colour.
Naive Bayes accumulates those weak signals and has twice the error rate on names this short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsift.models.features import tokenize_name
from shelfsift.operators.rows import aggregate, join_lookup, with_sql
from shelfsift.schemas import PRODUCT_KEY

_VOTE_POWER = 4

# Category names differ by locale, so tokens are scoped to their locale. The empty word is the fallback
# for names with no known words, and this token is the fallback for locales with no training data.
_ANY_LOCALE = "'*'"
_WORDS = tokenize_name("name || ' ' || brand_name")
_TOKENS = f"transform({_WORDS} || array(''), word -> locale || ' ' || word) || array({_ANY_LOCALE})"


def train(products: DataFrame) -> DataFrame:
    """Compute the category ``shares`` of each ``token`` from the products that have a category."""
    occurrences = products.filter("category != ''").selectExpr(
        "category", f"explode({_TOKENS}) token"
    )
    shares = with_sql(
        aggregate(occurrences, ["token", "category"], n="count(*)"),
        share="n / (1 + sum(n) OVER (PARTITION BY token))",
        place="row_number() OVER (PARTITION BY token ORDER BY n DESC, category)",
    )
    return aggregate(
        # Every product has the fallback tokens, which only need their most frequent category.
        shares.filter(
            f"place = 1 OR NOT (token = {_ANY_LOCALE} OR endswith(token, ' '))"
        ),
        ["token"],
        shares="collect_list(struct(category, share))",
    )


def predict(model: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` to the products. Both are null if the model is empty.

    Confidence is the predicted category's highest token share, multiplied by its fraction of all votes.
    """
    tokens = products.selectExpr(*PRODUCT_KEY, f"explode({_TOKENS}) AS token")
    shares = join_lookup(tokens, model, ["token"], "inner").selectExpr(
        "*", "inline(shares)"
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    vote_sql = f"CAST(if(token = {_ANY_LOCALE}, 0, pow(share, {_VOTE_POWER})) AS decimal(25,24))"
    category_votes = aggregate(
        shares, [*PRODUCT_KEY, "category"], votes=f"sum({vote_sql})", share="max(share)"
    )
    top_categories = aggregate(
        category_votes,
        PRODUCT_KEY,
        winner="max(struct(votes, share, category))",
        all_votes="sum(votes)",
    )
    vote_fraction_sql = (
        "coalesce(try_divide(CAST(winner.votes AS double), all_votes), 1)"
    )
    predictions = top_categories.selectExpr(
        *PRODUCT_KEY,
        "winner.category AS predicted_category",
        f"round(winner.share * {vote_fraction_sql}, 6) AS confidence",
    )
    return products.join(predictions, list(PRODUCT_KEY), "left")


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy per locale over the products that have a category."""
    return aggregate(
        predictions.filter("category != ''"),
        ["locale"],
        n_products="count(*)",
        accuracy="count_if(predicted_category = category) / count(*)",
    )
