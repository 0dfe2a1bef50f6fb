import math
import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from shelfsift.llm.mixing import mix_sources, repetition_rates, word_count
from shelfsift.llm.queries import source_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, get_executed_plan, table
from tests.rows import setting


def compute_exact_targets(
    sizes, weights=(5, 2, 1), total_share=Fraction(3, 2), max_repeats=2
):
    """Compute source targets with exact fractions, redistributing the excess until none exceeds its cap."""
    weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(weights))
    )
    targets, excess = dict.fromkeys(sizes, 0), total_share * sum(sizes.values())
    while excess and (
        uncapped := [
            source for source in sizes if targets[source] < max_repeats * sizes[source]
        ]
    ):
        per_weight = excess / sum(weights[source] for source in uncapped)
        targets |= {
            source: targets[source] + per_weight * weights[source]
            for source in uncapped
        }
        excess = sum(
            max(targets[source] - max_repeats * sizes[source], 0) for source in sizes
        )
        targets = {
            source: min(targets[source], max_repeats * sizes[source])
            for source in sizes
        }
    return pytest.approx(
        {source: float(target) for source, target in targets.items()}, rel=1e-12
    )


def collect_targets(spark, sizes, weights, **options):
    sizes_df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    return {
        row.source: row.target
        for row in repetition_rates(sizes_df, weights, **options).collect()
    }


def test_assigns_weights_in_source_order_and_redistributes_excess(spark):
    rng = random.Random(3)
    names = [None, "", "Z", "\uffff", "\U0001f600", *(f"host{n}" for n in range(2000))]
    sizes = {name: int(rng.paretovariate(0.7)) - 1 for name in names}
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert collect_targets(
            spark, sizes, [5, 2, 1], total_share=1.5, most_repeats=2
        ) == compute_exact_targets(sizes)


def test_named_weights_exclude_unlisted_sources_and_may_underfill_budget(spark):
    sizes = {"web": 900, "books": 60, None: 30, "spam": 10}
    weights = {"web": 1, "books": 1, None: 0.1}
    expected = {"web": 760 / 1.1, "books": 240, None: 76 / 1.1, "spam": 0}
    assert collect_targets(spark, sizes, weights) == pytest.approx(expected)
    assert collect_targets(spark, sizes, {None: 1}) == {
        "web": 0,
        "books": 0,
        None: 120,
        "spam": 0,
    }


@pytest.mark.parametrize("weights", [[], {}, [-1], [math.nan], {"web": math.inf}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        collect_targets(spark, {"web": 1}, weights)


def test_fractional_rate_sets_extra_copy_probability(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'web' AS source")

    def sample_copies(rate, df=docs_df, seed=0):
        mixed_df = mix_sources(
            df, spark.sql(f"SELECT 'web' AS source, {rate}D AS rate"), seed=seed
        )
        return {(row.doc_id, row["copy"]) for row in mixed_df.collect()}

    sampled = sample_copies(2.3)
    assert Counter(copy for _, copy in sampled) == {
        0: 20_000,
        1: 20_000,
        2: pytest.approx(6000, abs=260),
    }
    assert (
        sampled
        == sample_copies(2.3, docs_df.repartition(7))
        != sample_copies(2.3, seed=1)
    )
    assert sample_copies(0.3) < sample_copies(2) < sampled < sample_copies(2.4)


def test_corpus_mix_meets_targets(spark, corpus):
    rows = table(corpus, "documents")
    doc_sizes = {row["doc_id"]: len(row["text"].encode().split()) for row in rows}
    source_sizes = Counter()
    for row in rows:
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    mix = source_mix(spark, corpus).collect()
    assert sorted((row.doc_id, row.size) for row in mix) == sorted(doc_sizes.items())
    assert {row.source: row.source_size for row in mix} == source_sizes
    assert {row.source: row.target for row in mix} == compute_exact_targets(
        source_sizes
    )
    for source in source_sizes:
        source_rows = [row for row in mix if row.source == source]
        full_copies, fraction = divmod(source_rows[0].target / source_sizes[source], 1)
        assert all(
            row.taken
            in (full_copies * row.size, math.ceil(full_copies + fraction) * row.size)
            for row in source_rows
        )
        stddev = math.sqrt(
            fraction * (1 - fraction) * sum(row.size**2 for row in source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= 4 * stddev
        )
    assert sorted(source_mix(spark, corpus).collect()) == sorted(mix)


def test_mixes_edge_case_rows_without_shuffling_text(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, "one", "no id"],
        ids=[*range(len(EDGE_CASE_TEXTS)), 4, None],
    )
    extra_columns = [
        "CAST(NULL AS string) AS source",
        "1 AS rate",
        "2 AS copy",
        "3 AS own_source",
        "map(1, 2) AS target",
    ]
    input_df = docs_df.selectExpr("*", *extra_columns).withColumn("size", word_count())
    assert [row.size for row in input_df.collect()] == [0, 0, 0, 2, 1, 2, 2, 1, 1, 2]
    rates_df = repetition_rates(input_df, [1], total_share=2)
    assert rates_df.collect() == [(None, 11, 22, 2)]
    mixed_df = mix_sources(input_df, rates_df)
    passthrough_df = input_df.drop("copy")
    assert mixed_df.columns == [
        *passthrough_df.columns,
        "copy",
    ] and "Exchange hashpartitioning" not in get_executed_plan(mixed_df)
    assert mixed_df.collect() == [
        (*row, copy) for row in passthrough_df.collect() for copy in (0, 1)
    ]
    assert [
        row["copy"]
        for row in mix_sources(input_df, rates_df.limit(0), keep_unused=True).collect()
    ] == [None] * 10
    assert (
        mix_sources(
            input_df.limit(0), repetition_rates(input_df.limit(0), [1])
        ).collect()
        == []
    )
    assert collect_targets(spark, {"null": None, "negative": -5, "web": 4}, [1]) == {
        "null": 0,
        "negative": 0,
        "web": 4,
    }
