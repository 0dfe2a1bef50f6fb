from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from shelfsift.llm import binary_codes
from shelfsift.llm.binary_codes import (
    quantize_vectors,
    estimate_cosines,
    near_duplicate_vectors,
    random_rotation,
)
from shelfsift.llm.queries import embedding_duplicates, get_query_sql
from shelfsift.llm.tiles import compare_in_tiles
from shelfsift.session import materialize
from tests.llm.corpora import (
    run_duckdb_query,
    lowest_reachable,
    get_executed_plan,
    tile_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def collect_near_duplicates(spark, rows, **options):
    embeddings = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    return collect_sorted_tuples(
        near_duplicate_vectors(embeddings, label_column="label", **options)
    )


def test_embedding_duplicates_match_reference_sql(spark, corpus):
    assert collect_sorted_tuples(
        embedding_duplicates(spark, corpus)
    ) == run_duckdb_query(corpus, get_query_sql("embedding_duplicates"))


@pytest.mark.parametrize("cosine", [0.3, 0.98])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(cosine):
    rng = np.random.default_rng(7)
    vector = np.eye(48)[0]
    pair = np.stack([vector, make_vector_at_cosine(rng, vector, cosine)])
    errors = []
    std_errors = []
    for seed in range(500):
        codes = pa.record_batch(
            quantize_vectors(pair @ random_rotation(48, seed), seed)
        )
        estimate, std_error = estimate_cosines(codes[:1], codes[1:], cosine)
        errors.append(estimate.item() - cosine)
        std_errors.append(std_error.item())
    assert abs(np.mean(errors)) < 4 * np.std(errors) / np.sqrt(500)
    assert np.max(np.abs(errors) / std_errors) < 4


def test_clusters_chains_and_near_threshold_pairs_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((300, 40)))
    vectors += [
        make_vector_at_cosine(rng, vectors[0], rng.uniform(0.985, 0.995))
        for _ in range(200)
    ]
    vectors += [
        5 * make_vector_at_cosine(rng, vectors[n], 0.98 + (-1) ** n * 1e-9)
        for n in range(1, 101)
    ]
    for _ in range(30):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.985))
    vectors += [vectors[310]] * 60
    vectors += [
        make_vector_at_cosine(rng, vectors[200], rng.uniform(0.996, 1))
        for _ in range(200)
    ]
    vectors += [
        make_vector_at_cosine(rng, vectors[200], rng.uniform(0.97, 0.99))
        for _ in range(60)
    ]
    labels = np.array([int(vec_id % 25 == 7) for vec_id in range(len(vectors))])

    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = lowest_reachable(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    rows = [
        (vec_id, vector.tolist(), int(labels[vec_id]))
        for vec_id, vector in enumerate(vectors)
    ]
    assert collect_near_duplicates(spark, rows, cell_rows=24) == [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in components
    ]


def test_tight_cluster_is_counted_without_pairwise_comparison(spark):
    size = 30_000
    embedding_expr = (
        "transform(sequence(1, 16), n -> sin(n) + hash(id, n) / 1e11) AS embedding"
    )
    cluster = spark.range(size).selectExpr("id AS vec_id", embedding_expr)
    with patch(
        "shelfsift.llm.binary_codes.compare_in_tiles", side_effect=expect_no_tiles
    ):
        assert collect_sorted_tuples(near_duplicate_vectors(cluster)) == [
            (n, size - 1, 0, n == 0) for n in range(size)
        ]


def expect_no_tiles(members, *others):
    assert members.isEmpty()
    return compare_in_tiles(members, *others)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        (31, [1e-300, 2e-300], 1),
        (None, [1.0, 2.0], 1),
    ]
    assert collect_near_duplicates(spark, rows) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert collect_near_duplicates(spark, []) == []


def test_loose_cluster_is_tiled_once_and_counts_each_edge_once(spark):
    rng = np.random.default_rng(1)
    unit_vectors = np.array(
        [
            make_vector_at_cosine(rng, np.ones(64), rng.uniform(0.985, 0.994))
            for _ in range(1000)
        ]
    )
    with tile_rows(binary_codes) as counts:
        actual = collect_near_duplicates(
            spark,
            [
                (vec_id, vector.tolist(), 0)
                for vec_id, vector in enumerate(unit_vectors)
            ],
            cell_rows=50,
        )
    assert [row[1] for row in actual] == (
        (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    ).tolist()
    assert counts[0] < 12 * len(unit_vectors)


def test_tables_are_not_auto_broadcast(spark):
    def record_plan_and_materialize(df, label):
        plans.append(get_executed_plan(df))
        return materialize(df, label)

    plans = []
    rows = [(vec_id, [1.0, vec_id // 2.0, 0.001 * vec_id], 0) for vec_id in range(4)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    with patch.object(binary_codes, "materialize", record_plan_and_materialize), patch(
        "pyspark.sql.functions.broadcast", lambda df: df
    ):
        assert collect_near_duplicates(spark, rows) == [
            (0, 1, 0, True),
            (1, 1, 0, False),
            (2, 1, 2, True),
            (3, 1, 2, False),
        ]
    assert plans and not [plan for plan in plans if "BroadcastExchange" in plan]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold
