"""Collocation extraction: find frequent phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsift.llm.frames import stepwise
from shelfsift.operators.rows import aggregate, with_sql
from shelfsift.session import materialize, session_settings

# Enables window group limit pushdown for any k, so each task keeps only its local top-k phrases per language.
_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


@stepwise
def top_collocations(
    phrases: DataFrame, *, places: int = 2000, nested_percent: int = 80
) -> DataFrame:
    """Return the top multi-word phrases per language from :func:`~shelfsift.llm.phrases.frequent_phrases`.

    A phrase that occurs ``a`` times is split into two parts that occur ``l`` and ``r`` times. ``score`` is the
    minimum Dice coefficient over all splits, in integer millionths; ties go to the first split. A phrase is
    dropped if a longer phrase containing it accounts for at least ``nested_percent`` percent of its occurrences.

    ``rank`` runs from 1 to ``places``, ordered by score, then ``a``, then the phrase's bytes. ``n`` is the
    language's total word count. The arithmetic is exact for all counts. Languages with no qualifying
    phrases are omitted, other columns are ignored, and empty input returns an empty DataFrame.
    """
    phrases = phrases.select("lang", "phrase", "n_words", "count")
    scored = _with_weakest_split(_drop_nested_phrases(phrases, nested_percent), phrases)
    rank = "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)"
    with session_settings(phrases.sparkSession, {_WINDOW_GROUP_LIMIT_KEY: str(places)}):
        top_phrases = materialize(
            with_sql(scored, rank=rank).filter(f"rank <= {places}"), "ranks"
        )
    totals = phrases.filter("n_words = 0").selectExpr("lang", "count AS n")
    return top_phrases.join(totals, "lang").selectExpr(
        "lang", "CAST(rank AS long)", "phrase", "a", "l", "r", "n", "score"
    )


def _first_words(n_words: str) -> str:
    return f"substring_index(phrase, ' ', {n_words})"


def _last_words(n_words: str) -> str:
    return f"substring_index(phrase, ' ', -({n_words}))"


def _cast_to_decimal(count: str) -> str:
    return f"CAST({count} AS decimal(20,0))"


def _drop_nested_phrases(phrases: DataFrame, nested_percent: int) -> DataFrame:
    """Return the multi-word phrases that are not subsumed by a longer phrase.

    Extending a phrase never increases its count, so only one-word extensions need to be checked.
    """
    subphrase_expr = f"explode(array({_first_words('n_words - 1')}, {_last_words('n_words - 1')})) AS phrase"
    subphrases = phrases.filter("n_words > 2").selectExpr(
        "lang", "count", subphrase_expr
    )
    extension_counts = aggregate(subphrases, ["lang", "phrase"], around="max(count)")
    joined = phrases.filter("n_words > 1").join(
        extension_counts, ["lang", "phrase"], "left"
    )
    standalone = joined.filter(
        f"around IS NULL OR 100 * {_cast_to_decimal('around')} < {nested_percent} * {_cast_to_decimal('count')}"
    )
    return standalone.selectExpr("lang", "phrase", "n_words", "count AS a")


def _with_weakest_split(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    splits = with_sql(candidates, cut="explode(sequence(1, n_words - 1))")
    for count_column, part_expr in {
        "l": _first_words("cut"),
        "r": _last_words("n_words - cut"),
    }.items():
        counts = phrases.selectExpr(
            "lang", "phrase AS part", f"count AS {count_column}"
        )
        splits = (
            with_sql(splits, part=part_expr).join(counts, ["lang", "part"]).drop("part")
        )
    scored = with_sql(
        splits,
        score=f"2000000 * {_cast_to_decimal('a')} div ({_cast_to_decimal('l')} + r)",
    )
    weakest = aggregate(
        scored, ["phrase", "lang", "a"], weakest="min(struct(score, cut, l, r))"
    )
    return weakest.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )
