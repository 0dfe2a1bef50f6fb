import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from shelfsift.llm import graph_walk, node_blocks
from shelfsift.llm.descent import build_graph, save_graph
from shelfsift.llm.neighbours import measure_recall, nearest_neighbours, search_graph
from shelfsift.llm.node_blocks import (
    LINK_DTYPE,
    MESSAGE_SCHEMA,
    BlockLayout,
    make_links,
    merge_neighbour_lists,
    pack_messages,
    pack_top_candidates,
    unpack_messages,
)
from shelfsift.llm.queries import embedding_neighbours
from tests.llm.corpora import table, collect_sorted_tuples, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result_rows, matrix, query_ids, k):
    """Validate the order and scores of the results, then return recall@k against the exact neighbours."""
    hits = 0
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        _, ranks, ids, actual_scores = zip(
            *(row for row in result_rows if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and query_id not in ids
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12)
        assert list(zip(actual_scores, ids)) == sorted(
            zip(actual_scores, ids), key=lambda pair: (-pair[0], pair[1])
        )
        hits += len(
            set(ids)
            & set(
                [
                    vec_id
                    for vec_id in np.argsort(-scores, kind="stable")
                    if vec_id != query_id
                ][:k]
            )
        )
    return hits / (k * len(query_ids))


def test_recall_on_corpus(spark, corpus):
    matrix = np.array(
        [
            row["embedding"]
            for row in sorted(
                table(corpus, "embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    result_df = embedding_neighbours(spark, corpus)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            collect_sorted_tuples(result_df), matrix, range(0, len(matrix), 20), 20
        )
        >= 0.99
    )


def test_recall_with_varying_norms_dense_cluster_and_duplicates(spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.standard_normal((2500, 32)) * rng.uniform(0.5, 1.5, (2500, 1))
    cluster = random_vectors[0] + 0.1 * rng.standard_normal((500, 32))
    matrix = rng.permutation(
        np.vstack([random_vectors, cluster, np.tile(random_vectors[1], (1500, 1))])
    )
    embeddings_df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 30 = 0"), k=10, degree=16, beam=48
    )
    assert (
        compute_recall(
            collect_sorted_tuples(result_df), matrix, range(0, len(matrix), 30), 10
        )
        >= 0.93
    )


def find_exact_neighbours(matrix, query_ids, k):
    """Return the exact top-k neighbours of each query, summing each dot product from left to right."""
    rows = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return rows


def test_recall_with_large_near_duplicate_cluster(spark):
    matrix = np.random.default_rng(0).standard_normal((2400, 32))
    matrix[:800] = matrix[0] + 1e-3 * matrix[:800]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    embeddings_df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    # So few queries fall in the cluster that mean recall would hide their misses.
    result_rows = collect_sorted_tuples(
        nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id < 4 OR vec_id >= 2300")
        )
    )
    assert [row for row in result_rows if row[0] < 4] == find_exact_neighbours(
        matrix, range(4), 20
    )
    assert compute_recall(result_rows, matrix, range(2300, 2400), 20) >= 0.99


def test_falls_back_to_exact_search_when_recall_stalls(spark, monkeypatch):
    matrix = np.random.default_rng(0).standard_normal((2200, 8))
    matrix[::7] = matrix[0]
    embeddings_df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    low_recall_df = spark.createDataFrame(
        [(0, 1, 1, 0.0)], "query_id long, rank int, vec_id long, score double"
    )
    monkeypatch.setattr("shelfsift.llm.neighbours.build_graph", lambda *_, **__: None)
    monkeypatch.setattr(
        "shelfsift.llm.neighbours.search_graph", lambda *_, **__: low_recall_df
    )
    assert collect_sorted_tuples(
        nearest_neighbours(embeddings_df, embeddings_df, k=3)
    ) == find_exact_neighbours(matrix, range(2200), 3)


@pytest.fixture(scope="module")
def chain(spark):
    """Return vectors, queries and a graph whose positive nodes form a path and whose negative nodes are isolated."""
    schema = "vec_id long, vector array<double>"
    vectors_df = spark.createDataFrame(
        [(n, [float(n)]) for n in range(-4, 8) if n], schema
    )
    queries_df = spark.createDataFrame(
        [(100, [0.5]), *((n, [-0.5]) for n in range(101, 200))], schema
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(node_blocks, "_ROWS_WORTH_A_TASK", 3)
        graph = build_graph(vectors_df)
    codes = graph.blocks.codes_of(
        graph.nodes.filter("vec_id > 0").toArrow().sort_by("vec_id").to_batches()[0]
    )
    links = make_links(codes["node"][1:], codes["node"][:-1])
    block_ids = links["owner"] // graph.blocks.size
    messages = [
        *pack_messages("links", links, block_ids).to_pylist(),
        *pack_messages("codes", codes[:-1], block_ids).to_pylist(),
    ]
    return (
        vectors_df,
        queries_df,
        save_graph(
            graph.nodes, graph.blocks, spark.createDataFrame(messages, MESSAGE_SCHEMA)
        ),
    )


def test_search_continues_after_other_queries_converge(chain):
    result_df = search_graph(*chain, k=7, beam=16)
    assert [
        row[2] for row in collect_sorted_tuples(result_df.filter("query_id = 100"))
    ] == [7, 6, 5, 4, 3, 2, 1]
    assert result_df.filter("query_id > 100").count() == 99 * 4


def test_replicating_skewed_block_preserves_all_visits(chain, monkeypatch):
    _, queries_df, graph = chain
    monkeypatch.setattr(graph_walk, "_VISIT_BYTES", 60)
    monkeypatch.setattr(node_blocks, "_ROWS_WORTH_A_TASK", 25)
    result_df = graph_walk.beam_search(graph, queries_df, 16).select(
        "query_id", "score"
    )
    expected = [(100, n) for n in range(1, 8)] + [
        (query_id, n) for query_id in range(101, 200) for n in range(1, 5)
    ]
    assert collect_sorted_tuples(result_df) == expected


def test_candidate_expansion_shuffles_visits_but_not_graph(spark, chain):
    graph = chain[2]
    visits_df = spark.createDataFrame(
        [("visits", 0, bytes(LINK_DTYPE.itemsize), 0)], f"{MESSAGE_SCHEMA}, sender long"
    )
    (candidates_df,) = graph_walk._expand_candidates(graph, visits_df, graph.blocks, 16)
    plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_hub_node_receives_only_top_candidates():
    groups = (
        make_links(np.array([7, 7, n]), np.array([n, 3, 7]), np.array([n, 1e6, 1.0]))
        for n in range(100, 5000)
    )
    (messages,) = pack_top_candidates(
        groups, BlockLayout(n_rows=5000, dimensions=1, size=1000), 3
    )
    assert messages["block"].to_pylist() == [0, 1, 2, 3, 4]
    assert unpack_messages(messages, "links", LINK_DTYPE).tolist() == [
        *[(7, 3, 1e6, True), (7, 4999, 4999, True), (7, 4998, 4998, True)],
        *((n, 7, 1, True) for n in range(100, 5000)),
    ]


def test_batched_neighbour_list_merge_matches_full_sort(monkeypatch):
    monkeypatch.setattr(node_blocks, "_LINKS_AT_ONCE", 50)
    rng = np.random.default_rng(0)
    scores = rng.integers(-5, 5, (20, 40)).astype(float)
    owners = rng.integers(0, 19, 600)
    nodes = rng.integers(0, 40, 600)
    links = make_links(owners, nodes, scores[owners, nodes], np.arange(600) >= 60)
    codes = np.zeros(20, BlockLayout(n_rows=20, dimensions=1, size=20).code_type)
    codes["node"], codes["to_beat"] = range(20), -np.inf
    existing_links, expected = set(zip(owners[:60], nodes[:60])), []
    for owner in range(19):
        top_nodes = sorted(
            set(nodes[owners == owner]), key=lambda node: (-scores[owner, node], node)
        )[:6]
        expected += [
            (owner, node, scores[owner, node], (owner, node) not in existing_links)
            for node in top_nodes
        ]
    assert (
        merge_neighbour_lists(codes, np.array_split(links, 30), 6).tolist() == expected
    )
    assert codes["to_beat"].tolist() == [*(link[2] for link in expected[5::6]), -np.inf]


def test_block_layout_unpickles_on_executor_without_library(tmp_path):
    script = "import pickle, sys; assert pickle.load(sys.stdin.buffer).count == 3"
    pickled_layout = cloudpickle.dumps(BlockLayout(n_rows=5, dimensions=1, size=2))
    subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_layout,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )


def test_handles_invalid_vectors_ties_and_unindexed_queries(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [1.0, 5.0]),
        (4, [-2.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows + list(enumerate(invalid_vectors, 10)), SCHEMA)
    )
    queries_df = spark.createDataFrame(
        [rows[1], (7, [0.0, 1.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    assert collect_sorted_tuples(nearest_neighbours(embeddings_df, queries_df)) == [
        *[(2, 1, 1, 1.0), (2, 2, 3, 1.0), (2, 3, 4, -2.0)],
        *[(7, 1, 3, 5.0), (7, 2, 1, 0.0), (7, 3, 2, 0.0), (7, 4, 4, 0.0)],
    ]


@pytest.mark.parametrize(
    "copies, expected", [(0, []), (2, [(0, 1, 1, 4.0), (1, 1, 0, 4.0)])]
)
def test_handles_empty_input_or_single_distinct_vector(spark, copies, expected):
    embeddings_df = spark.createDataFrame(list(enumerate([[2.0]] * copies)), SCHEMA)
    assert (
        collect_sorted_tuples(nearest_neighbours(embeddings_df, embeddings_df))
        == expected
    )


def test_queries_only_match_vectors_of_same_dimension(spark):
    rows = [(1, [1.0]), (2, [2.0]), (3, [3.0]), (4, [1.0, 1.0]), (5, [2.0, 3.0])]
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (1, 4)")
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 3, 3.0),
        (1, 2, 2, 2.0),
        (4, 1, 5, 5.0),
    ]


def test_measure_recall_detects_missing_neighbour(spark):
    vectors_df = spark.createDataFrame(
        [(n, [float(n)]) for n in range(1, 6)], "vec_id long, vector array<double>"
    )
    neighbours_df = spark.createDataFrame(
        [(1, 5), (1, 2)], "query_id long, vec_id long"
    )
    assert (
        measure_recall(
            neighbours_df, vectors_df, vectors_df.filter("vec_id = 1"), k=2, probes=10
        )
        == 0.5
    )
