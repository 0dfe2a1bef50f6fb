"""Match products across retailers with a classifier trained on labelled pairs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfsift.functions import text
from shelfsift.models.features import normalize_label, tokenize_name
from shelfsift.operators.rows import aggregate, with_sql

# Brand and series names use Latin script in every locale; product types and colours are translated.
_IS_LATIN_WORD = text.matches("word", r"\A\p{IsLatin}+\z")
_IS_ARABIC = text.matches("name", r"\p{IsArabic}")

_PRODUCT_ATTRIBUTES = f"""named_struct(
    'words', {tokenize_name("name")},
    'latin', filter({tokenize_name("name")}, word -> {_IS_LATIN_WORD}),
    'is_arabic', {_IS_ARABIC},
    'code', {text.model_code("name")},
    'brand', nullif({normalize_label("brand_name")}, ''),
    'category', nullif(category, ''),
    'log_price', if(price > 0, ln(price), NULL))
"""


def _overlap_ratio(field: str, denominator: str) -> str:
    return f"try_divide(size(array_intersect(a.{field}, b.{field})), {denominator})"


_WORD_SIMILARITY = _overlap_ratio("words", "size(array_union(a.words, b.words))")

# Each feature is symmetric in products a and b. Nulls are treated as 0.
_SIGNALS = (
    _WORD_SIMILARITY,
    _overlap_ratio("latin", "least(size(a.latin), size(b.latin))"),
    "size(array_intersect(a.latin, b.latin)) >= 2",
    "size(array_intersect(a.latin, b.latin)) >= 3",
    "least(size(array_except(a.latin, b.latin)), size(array_except(b.latin, a.latin)), 3)",
    "a.is_arabic != b.is_arabic",
    "a.is_arabic OR b.is_arabic",
    "a.code = b.code",
    "a.code != b.code",
    "a.brand = b.brand",
    "a.brand != b.brand",
    "a.category = b.category",
    "a.category != b.category AND a.is_arabic = b.is_arabic",
    "if(abs(a.log_price - b.log_price) > 2, 2, abs(a.log_price - b.log_price))",
)
_FEATURES = [f"coalesce(CAST({signal} AS double), 0)" for signal in _SIGNALS]


def with_pair_attributes(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Join product attributes to each pair as structs ``a`` and ``b``, dropping pairs with an unknown product."""
    for side in "ab":
        join_keys = [f"retailer_{side}", f"url_{side}"]
        attributes = products.selectExpr("retailer", "url", _PRODUCT_ATTRIBUTES).toDF(
            *join_keys, side
        )
        pairs = pairs.join(attributes, join_keys)
    return pairs


def train(pairs: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression on pairs with attributes. Return None unless ``is_same`` contains both classes."""
    if pairs.select("is_same").distinct().count() < 2:
        return None
    features = array_to_vector(expr(f"array({', '.join(_FEATURES)})")).alias("features")
    training_data = pairs.select(features, expr("CAST(is_same AS double) AS label"))
    estimator = LogisticRegression(
        family="binomial", regParam=0.002, maxIter=30, tol=1e-4
    )
    return estimator.fit(training_data)


def predict(model: LogisticRegressionModel | None, pairs: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted_same`` to pairs with attributes. Without a model, use word Jaccard similarity."""
    if model is None:
        score_sql = f"coalesce({_WORD_SIMILARITY}, 0)"
    else:
        # There are few coefficients, so inline them in the query plan and score with plain arithmetic.
        weighted_features = zip(
            model.coefficients.toArray().tolist(), _FEATURES, strict=True
        )
        terms = [
            f"{model.intercept}D",
            *(f"{weight}D * {feature}" for weight, feature in weighted_features),
        ]
        score_sql = f"round(1 / (1 + exp(-({' + '.join(terms)}))), 6)"
    return with_sql(with_sql(pairs, score=score_sql), predicted_same="score >= 0.5")


def compute_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy, precision and recall of predictions on labelled pairs."""
    true_positives_sql = "count_if(is_same AND predicted_same)"
    return aggregate(
        predictions,
        [],
        n_pairs="count(*)",
        accuracy="try_divide(count_if(is_same = predicted_same), count(*))",
        precision=f"try_divide({true_positives_sql}, count_if(predicted_same))",
        recall=f"try_divide({true_positives_sql}, count_if(is_same))",
    )
