"""Tests for graph traversals, on random graphs and edge cases."""

import random
from unittest.mock import patch

import pyarrow as pa
import pytest

from shelfsift.operators import graph


def table(spark, column_names, rows):
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


def test_find_chain_ends_handles_terminal_nodes_and_cycles(spark):
    rng = random.Random(1)
    targets = {node: rng.randrange(404) for node in range(400)}

    def follow_chain(node):
        for hops in range(len(targets) + 1):
            if node not in targets:
                return node, hops
            node = targets[node]
        return None, None

    expected = [(node, *follow_chain(node)) for node in targets]
    assert {end is None for _, end, _ in expected} == {True, False}
    chain_ends = graph.find_chain_ends(table(spark, "node target", targets.items()))
    assert sorted(map(tuple, chain_ends.collect())) == expected


def test_long_chain_converges_in_few_iterations(spark):
    links = spark.range(5000).selectExpr(
        "id AS source", "id + 1 AS target", "id AS link_id"
    )
    with patch.object(graph, "materialize", wraps=graph.materialize) as materialize_spy:
        depths = graph.compute_shortest_depths(spark.range(1).toDF("node"), links)
    assert dict(depths.collect()) == {node: node for node in range(5001)}
    assert materialize_spy.call_count < 20


@pytest.mark.parametrize("seed", range(2))
def test_shortest_depths_match_bfs_regardless_of_link_ids(spark, seed):
    rng = random.Random(seed)
    links = [
        (n, n + rng.randint(-6, 8), rng.random()) for n in range(60) for _ in range(2)
    ]
    expected, queue = {}, [(0, 0), (1, 0), (999, 0)]
    for node, depth in queue:
        if node not in expected:
            expected[node] = depth
            queue += [
                (target, depth + 1) for source, target, _ in links if source == node
            ]
    start_nodes = table(spark, "node", [(0,), (1,), (1,), (999,)])
    depths = graph.compute_shortest_depths(
        start_nodes, table(spark, "source target link_id", links)
    )
    assert sorted(map(tuple, depths.collect())) == sorted(expected.items())


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 900) for leaf in range(500, 600)),
        (950, 950),
    ]
    components = graph.connected_components(table(spark, "a b", edges))
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 900], 500
    )
    assert sorted(map(tuple, components.collect())) == sorted(expected.items())


def test_find_nearest_starts_breaks_ties_by_lowest_label(spark):
    start_nodes = spark.createDataFrame(
        [(1, "c"), (2, "b"), (3, "a")], "node long, label string"
    )
    edges = [
        (1, 4),
        (2, 4),
        (4, 6),
        (1, 5),
        (5, 6),
        (3, 7),
        (7, 8),
        (8, 6),
        (6, 1),
        (9, 6),
    ]
    links = spark.createDataFrame(
        [(*edge, 0) for edge in edges], "source long, target long, link_id long"
    )
    actual = {
        row.node: (row.depth, row.label)
        for row in graph.find_nearest_starts(start_nodes, links).collect()
    }
    assert actual == dict(enumerate(zip([0, 0, 0, 1, 1, 2, 1, 2], "cbabcbaa"), start=1))
