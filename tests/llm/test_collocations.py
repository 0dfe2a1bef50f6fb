import pickle
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from shelfsift.llm import phrases
from shelfsift.llm.bloom import BloomFilter
from shelfsift.llm.collocations import top_collocations
from shelfsift.llm.phrases import frequent_phrases
from shelfsift.llm.queries import phrase_collocations, get_query_sql
from shelfsift.llm.tallies import find_frequent_items, build_item_counts, pack_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.rows import setting


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string").selectExpr(
            "*", "1 AS count"
        )
    )


def count_phrases_brute_force(rows, min_count):
    counts = Counter(
        (lang or "und", " ".join(words[start : start + length]), length)
        for lang, text in rows
        for segment in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode())
        for words in [re.findall("[^ \t]+", segment)]
        for start in range(len(words))
        for length in range(min(4, len(words) - start) + 1)
    )
    return sorted(
        (*phrase, count) for phrase, count in counts.items() if count >= min_count
    )


def random_rows(seed):
    rng = random.Random(seed)
    fragments = ["a ", "A\t", "b  ", "é ", "É ", "c ", "d\xa0", ". ", ",", "\x0c"]
    rows = [
        (rng.choice([None, "und", "en"]), "".join(rng.choices(fragments, k=60)))
        for _ in range(150)
    ]
    return [*rows, ("fr", "seen in one text only. " * 6)]


def run_phrase_count(spark, rows, **options):
    """Return the frequent phrases and the number of full passes needed to find them."""
    with patch.object(phrases, "_full_pass", wraps=phrases._full_pass) as full_pass_spy:
        return (
            collect_sorted_tuples(
                frequent_phrases(make_corpus_df(spark, rows), **options)
            ),
            full_pass_spy.call_count,
        )


@pytest.mark.parametrize(
    "share, filter_bytes, passes",
    [(1, 1 << 20, [1]), (0, 1 << 20, [4]), (0.3, 1, [1, 2, 3, 4])],
)
def test_counts_are_exact_regardless_of_sampled_candidates(
    spark, share, filter_bytes, passes
):
    rows = random_rows(1)
    actual, n_passes = run_phrase_count(
        spark, rows, least_count=5, sample_share=share, filter_bytes=filter_bytes
    )
    assert actual == count_phrases_brute_force(rows, 5) and n_passes in passes


def test_full_pass_counts_only_candidates_and_negative_border(spark):
    def make_docs(*texts):
        return spark.createDataFrame(
            [("en", text) for text in texts], "lang string, text string"
        )

    candidate_filter = BloomFilter.empty(1 << 16).extended(
        phrases._count_fingerprints(make_docs("a b", "c"), 3)
    )
    extended_filter = candidate_filter.extended(
        phrases._count_fingerprints(make_docs("d", "b c"), 3)
    )

    def get_counted_phrases(*filters):
        counts = phrases._full_pass(
            make_docs("a b c d"), *filters, n_buckets=3, least_count=1, most_words=4
        )
        return {row.phrase for row in counts.collect()}

    assert get_counted_phrases(candidate_filter, None) == {"", "a", "b", "c", "a b"} | {
        "d",
        "b c",
    }
    assert get_counted_phrases(extended_filter, candidate_filter) == {"c d", "a b c"}


def test_counts_are_exact_when_bucket_exceeds_memory_limit(spark):
    items = pa.array([b"", b"rare", *[b"common"] * 2])
    (block,) = pack_counts(
        build_item_counts(
            np.zeros(4, np.int64), pa.repeat("en", 4), items, np.ones(4, np.int64)
        )
    )
    blocks = spark.createDataFrame(pa.Table.from_batches([block] * 30))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        assert collect_sorted_tuples(
            find_frequent_items(blocks, least_count=60, most_held=20)
        ) == [("en", "common", 60)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(40_000).selectExpr("id", "xxhash64(id) AS fingerprint")
    bloom_filter = (
        BloomFilter.empty(1 << 16)
        .extended(hashes.filter("id < 10000"))
        .extended(hashes.filter("id < 20000"))
    )
    matches = bloom_filter.holds(
        np.array([row.fingerprint for row in hashes.collect()]).view(np.uint64)
    )
    assert (
        bloom_filter.slots.nbytes == 1 << 16
        and matches[:20_000].all()
        and matches[20_000:].mean() < 0.01
    )


def test_broadcast_filters_do_not_require_shelfsift_on_executors(spark):
    with phrases._broadcast_filters(
        spark.range(1), BloomFilter.empty(1), None
    ) as broadcast:
        assert b"shelfsift" not in pickle.dumps(broadcast.value)


def test_phrase_collocations_match_reference_sql(spark, corpus):
    expected = run_duckdb_query(corpus, get_query_sql("phrase_collocations"))
    assert (
        len(expected) > 100
        and collect_sorted_tuples(phrase_collocations(spark, corpus)) == expected
    )


def collect_top_collocations(spark, counts, **options):
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    df = spark.createDataFrame(
        rows, "lang string, phrase string, n_words int, count long"
    )
    return [
        row[2:]
        for row in collect_sorted_tuples(
            top_collocations(with_conflicting_columns(df), **options)
        )
    ]


def test_drops_nested_phrases_and_breaks_ties_by_split_point_count_and_bytes(spark):
    counts = {"": 999, "a": 60, "b": 70, "c": 61, "a b": 50, "b c": 51, "a b c": 40}
    counts |= {"x": 30, "y": 60, "\uffff": 30, "\U0001f600": 30}
    counts |= {"x \U0001f600": 15, "x \uffff": 15, "y y": 30}
    assert collect_top_collocations(spark, counts, places=4) == [
        ("b c", 51, 70, 61, 999, 778_625),
        ("a b c", 40, 60, 51, 999, 720_720),
        ("y y", 30, 60, 60, 999, 500_000),
        ("x \uffff", 15, 30, 30, 999, 500_000),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    max_long = 2**63 - 1
    assert (
        collect_top_collocations(
            spark, {"": max_long, "a": max_long, "b": max_long, "a b": max_long - 1}
        )[0][-1]
        == 999_999
    )


def test_handles_edge_case_rows(spark):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "la " * 900_000, "..."]] * 2
    assert run_phrase_count(spark, rows, least_count=2)[0] == count_phrases_brute_force(
        rows, 2
    )
    assert (
        top_collocations(frequent_phrases(make_corpus_df(spark, rows[:3]))).collect()
        == []
    )
    assert top_collocations(frequent_phrases(make_corpus_df(spark, []))).collect() == []
