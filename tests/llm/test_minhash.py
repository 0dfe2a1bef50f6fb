import random
import re
from itertools import combinations

import pytest

from shelfsift.llm import minhash
from shelfsift.llm.components import find_connected_components
from shelfsift.llm.minhash import (
    drop_near_duplicates,
    match_threshold,
    near_duplicate_groups,
)
from shelfsift.llm.queries import document_duplicates, get_query_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    documents,
    replace_random_words,
    lowest_reachable,
    random_words,
    tile_rows,
    collect_sorted_tuples,
)


def deduplicate_brute_force(texts, shingle_size, threshold_percent):
    def get_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = list(map(get_shingles, texts))
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    component_ids = lowest_reachable(range(len(texts)), edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in component_ids
    ]


def make_edge_cases():
    """Return shuffled texts that are difficult to deduplicate.

    Includes a cluster near the similarity threshold, a transitive chain, pairs at and just below
    the threshold, and edge-case strings.
    """
    original = random_words(1, 200)
    chain = [random_words(2, 150)]
    boundary_words = random_words(3, 102)
    cluster = [
        replace_random_words(original, seed, 1 + seed % 8) for seed in range(150)
    ]
    # Similar to each other, but below the threshold against the cluster members that lead their posting lists.
    outliers = [original[:length] for length in (140, 141, 150)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], 1000 + seed, 3))
    word_lists = [
        *cluster,
        *outliers,
        *chain,
        boundary_words,
        boundary_words[:87],
        boundary_words[16:],
        *[random_words(4, 60)] * 80,
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["ONE\tTwo", "É x y", "é x y", "a a a a", "a a a"]
    )
    random.Random(0).shuffle(texts)
    return texts


def test_corpus_duplicates_match_reference_sql(spark, corpus):
    assert collect_sorted_tuples(
        document_duplicates(spark, corpus)
    ) == run_duckdb_query(corpus, get_query_sql("document_duplicates"))


@pytest.mark.parametrize("has_leaders", [True, False])
def test_edge_cases_match_brute_force(spark, monkeypatch, has_leaders):
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", 20_000)
    if not has_leaders:
        monkeypatch.setattr(
            minhash,
            "_links_to_leaders",
            lambda *_: spark.createDataFrame([], "a long, b long"),
        )
    texts = make_edge_cases()
    groups_df = near_duplicate_groups(
        documents(spark, texts), shingle_words=3, percent=85
    )
    assert collect_sorted_tuples(groups_df) == deduplicate_brute_force(texts, 3, 85)


def test_loose_cluster_is_tiled_once_and_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", 40_000)
    texts = [
        " ".join(replace_random_words(random_words(1, 200), seed, 4))
        for seed in range(400)
    ]
    with tile_rows(minhash) as row_counts:
        groups_df = near_duplicate_groups(
            documents(spark, texts), shingle_words=3, percent=85
        )
    assert collect_sorted_tuples(groups_df) == deduplicate_brute_force(
        texts, 3, 85
    ) and row_counts[0] < 15 * len(texts)


def test_drop_near_duplicates_preserves_columns_and_compares_full_text(spark):
    prefix = random_words(5, 30_000)
    body = random_words(6, 100_000)
    texts = [
        " ".join(words)
        for words in (
            prefix + body,
            prefix + replace_random_words(body, 1, 50),
            prefix + body[::-1],
        )
    ]
    texts += ["twice", "twice", "this", "that", None, "no id"]
    docs_df = documents(spark, texts, [-5, 2**62, 3, 4, 4, 5, 5, 6, None])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [-5, 3, 4, 5, 6]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_match_threshold_follows_binomial_tail():
    assert [
        match_threshold(4, 0.5, probability) for probability in (0.01, 0.1, 0.32)
    ] == [1, 1, 2]
    assert match_threshold(128, 1.0, 1e-5) == 128


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=40
    )
    assert dict(components_df.collect()) == lowest_reachable(
        {node for edge in edges for node in edge}, edges
    )
