"""Approximate nearest-neighbour search by inner product, using greedy search over an NN-descent graph.

:mod:`shelfsift.llm.descent` builds the graph and :mod:`shelfsift.llm.graph_walk` searches it, both using
half-precision vectors. This module reranks the candidates on the original vectors and measures recall.
Both the graph and the queries remain distributed throughout.

Queries fall back to tiled brute-force search when the graph or half precision is not accurate enough.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, xxhash64

from shelfsift.llm.batches import (
    Batches,
    iter_chunk_slices,
    offsets_to_parent_indices,
    find_run_bounds,
    rebatch_by_group,
)
from shelfsift.llm.descent import Graph, build_graph
from shelfsift.llm.frames import repartition_and_sort, stepwise
from shelfsift.llm.graph_walk import beam_search
from shelfsift.llm.node_blocks import MAX_CHUNK_ELEMENTS
from shelfsift.llm.vectors import (
    FINGERPRINT,
    IS_VALID_VECTOR,
    select_unique_vectors,
    to_matrix,
)
from shelfsift.operators.rows import aggregate, union_all, with_sql
from shelfsift.session import materialize

_SCORED_SCHEMA = "query_id long, vec_id long, score double"

# Half-precision rounding can change the difference between two scores by this fraction of the nodes' norm.
_ROUNDING_TOLERANCE = 2.0**-9

# Approximate number of queries, and of vectors, in each exact-search tile.
_TILE_SIDE = 2048


@stepwise
def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    degree: int = 32,
    beam: int = 160,
    least_recall: float = 0.93,
    probes: int = 200,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, one-based ``rank``, ``vec_id``, ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by lowest
    id. The row with the query's own id is excluded. Recall is measured against brute force on up to
    ``probes`` queries, and the beam width is doubled until recall reaches ``least_recall``. If recall stops
    improving, all queries fall back to exact search, which costs O(queries * rows). Exact search is always
    used for queries whose top candidates are too close to rank in half precision.

    Vectors that are null, zero or contain a null or non-finite component are dropped, as are rows with a
    null id. Rows that share an id are deduplicated, keeping the one with the lowest hash. A query is compared
    only with vectors of the same dimension, and returns all of them if there are fewer than ``k``. Other
    columns are not read, and the result is empty if either input is empty.
    """
    vectors, queries = (
        materialize(
            select_unique_vectors(df, id_column, vector_column).filter(IS_VALID_VECTOR),
            "vectors",
        )
        for df in (embeddings, queries)
    )

    def search(vectors: DataFrame, queries: DataFrame) -> DataFrame:
        graph = build_graph(vectors, degree=degree)
        beam_width = max(beam, 2 * (k + 1))
        previous_recall = -1.0
        while True:
            neighbours = search_graph(vectors, queries, graph, k=k, beam=beam_width)
            recall = measure_recall(neighbours, vectors, queries, k=k, probes=probes)
            if recall >= least_recall:
                return neighbours
            if recall <= previous_recall:
                return find_exact_neighbours(vectors, queries, k=k)
            beam_width = 2 * beam_width
            previous_recall = recall

    dimensions = [
        dim for (dim,) in queries.select(F.size("vector")).distinct().collect()
    ] or [0]
    return union_all(
        search(*(df.filter(F.size("vector") == dim) for df in (vectors, queries)))
        for dim in dimensions
    )


@stepwise
def search_graph(
    vectors: DataFrame, queries: DataFrame, graph: Graph, *, k: int, beam: int
) -> DataFrame:
    """Search the :func:`build_graph` graph of ``vectors``, returning the same schema as :func:`nearest_neighbours`.

    A query is *tied* if its candidates at ranks ``k + 1`` and ``2 * (k + 1)`` score within rounding error.
    In such a dense cluster, rounding determines the graph edges and the beam, so both may miss the true
    nearest neighbours. Tied queries therefore fall back to exact search.
    """
    nodes = graph.nodes.selectExpr(
        "node", "vec_id", f"{_ROUNDING_TOLERANCE} * length AS slack"
    )
    hits = beam_search(graph, queries, beam).join(nodes, "node")
    sorted_hits = aggregate(
        hits,
        ["query_id"],
        seen="sort_array(collect_list(struct(score, slack, vec_id)), false)",
    )
    cutoff_hit = f"get(seen, {k})"
    tail_hit = f"get(seen, {min(beam, 2 * (k + 1)) - 1})"
    lower_bound = (
        f"array_min(transform(slice(seen, 1, {k + 1}), one -> one.score - one.slack))"
    )
    candidates = with_sql(sorted_hits, assured=lower_bound).selectExpr(
        "query_id AS vec_id",
        f"coalesce({cutoff_hit}.score - {tail_hit}.score <= {cutoff_hit}.slack, false) AS is_tied",
        f"filter(seen, (one, place) -> place <= {k} OR one.score + one.slack >= assured).vec_id AS nodes",
    )
    with_hits = materialize(queries.join(candidates, "vec_id"), "asked")
    reranked = _rerank_candidates(with_hits.filter("NOT is_tied"), vectors, k)
    tied = with_hits.filter("is_tied")
    return (
        reranked
        if tied.isEmpty()
        else reranked.unionByName(find_exact_neighbours(vectors, tied, k=k))
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, *, k: int
) -> DataFrame:
    """Compare every query with every vector, returning the top ``k`` in the same schema as :func:`search_graph`.

    Both inputs are partitioned into blocks of bounded size, and each pair of blocks is processed as one tile.
    """
    vector_blocks, query_blocks = (
        max(math.ceil(df.count() / _TILE_SIDE), 1) for df in (vectors, queries)
    )

    def to_tiles(
        df: DataFrame, num_blocks: int, num_other_blocks: int, is_query: bool
    ) -> DataFrame:
        block = f"pmod(xxhash64(vec_id), {num_blocks})"
        other_block = f"explode(sequence(0L, {num_other_blocks - 1}))"
        x, y = (other_block, block) if is_query else (block, other_block)
        replicated = df.selectExpr("vec_id", "vector", f"{x} AS x", f"{y} AS y")
        return replicated.selectExpr(
            f"y * {vector_blocks} + x AS tile",
            f"{is_query} AS is_query",
            "vec_id",
            "vector",
        )

    members = to_tiles(vectors, vector_blocks, query_blocks, False).unionByName(
        to_tiles(queries, query_blocks, vector_blocks, True)
    )
    tiles = repartition_and_sort(members, "tile", "is_query")
    return _rank_top_k(
        tiles.mapInArrow(partial(_top_k_per_tile, k + 1), _SCORED_SCHEMA), k
    )


def _top_k_per_tile(size: int, batches: Batches) -> Batches:
    """Yield the top ``size`` vectors and their exact scores for each query in each tile."""
    for rows, bounds in rebatch_by_group(batches, "tile"):
        ids = rows["vec_id"].to_numpy()
        matrix = to_matrix(rows["vector"])
        is_query = rows["is_query"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(bounds.tolist()):
            split = end - is_query[start:end].sum()
            if split == start:
                continue
            step = math.ceil(MAX_CHUNK_ELEMENTS / (split - start))
            for offset in range(split, end, step):
                query_idx, vector_idx, scores = _find_top_k_pairs(
                    matrix[offset:end][:step], matrix[start:split], size
                )
                order = np.lexsort((ids[start + vector_idx], -scores, query_idx))
                starts = find_run_bounds(query_idx[order])
                top_idx = order[
                    np.arange(len(order)) - starts[offsets_to_parent_indices(starts)]
                    < size
                ]
                columns = {
                    "query_id": ids[offset + query_idx],
                    "vec_id": ids[start + vector_idx],
                    "score": scores,
                }
                yield pa.record_batch(columns).take(top_idx)


def _find_top_k_pairs(
    queries: np.ndarray, rows: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of pairs that may be in a query's top ``size``.

    Matrix multiplication has no fixed summation order, so it is used only for pruning. The remaining pairs
    are summed left to right, as in Spark, so identical vectors get identical scores regardless of position.
    """
    approx_scores = queries @ rows.T
    error = np.outer(
        np.abs(queries).sum(axis=1),
        np.abs(rows).max(axis=1) * 2 * rows.shape[1] * np.finfo(float).eps,
    )
    cutoff_idx = max(len(rows) - size, 0)
    threshold = np.partition(approx_scores - error, cutoff_idx, axis=1)[
        :, cutoff_idx, None
    ]
    query_idx, vector_idx = np.nonzero(~(approx_scores + error < threshold))
    return (
        query_idx,
        vector_idx,
        sum(a[query_idx] * b[vector_idx] for a, b in zip(queries.T, rows.T)),
    )


def _rerank_candidates(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Rescore each query's candidate ``nodes`` on the original vectors and return the top ``k``."""
    # Among duplicate vectors only the lowest ids can reach the top k. Keep one extra, as one may be the query.
    row_num = row_number().over(Window.partitionBy("fingerprint").orderBy("vec_id"))
    lowest = (
        with_sql(vectors, fingerprint=FINGERPRINT)
        .withColumn("place", row_num)
        .filter(col("place") <= k + 1)
    )
    nodes = aggregate(
        lowest,
        ["fingerprint"],
        node="min(vec_id)",
        ids="collect_list(vec_id)",
        vector="first(vector)",
    )
    pairs = queries.selectExpr(
        "vec_id AS query_id", "vector AS query", "explode(nodes) AS node"
    ).join(nodes, "node")
    score = "aggregate(zip_with(query, vector, (a, b) -> double(a) * double(b)), 0D, (total, x) -> total + x)"
    scored = pairs.selectExpr("query_id", "ids", f"{score} AS score").selectExpr(
        "*", "explode(ids) AS vec_id"
    )
    return _rank_top_k(scored, k)


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scored.filter("vec_id != query_id").select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def measure_recall(
    neighbours: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int,
    probes: int,
) -> float:
    """Compute recall@k of ``neighbours`` against brute force, on up to ``probes`` queries sampled by hash."""
    sample = queries.orderBy(xxhash64("vec_id")).limit(probes).toArrow()
    if not sample.num_rows:
        return 1.0
    query_ids = sample["vec_id"].to_numpy()
    matrix = to_matrix(sample["vector"].combine_chunks())

    def find_top_k_per_chunk(batches: Batches) -> Batches:
        for rows in (
            batch[span]
            for batch in batches
            for span in iter_chunk_slices(batch["vector"], MAX_CHUNK_ELEMENTS)
        ):
            rows = rows.sort_by("vec_id")
            scores = np.einsum("qd,rd->qr", matrix, to_matrix(rows["vector"]))
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(query_ids, top_idx.shape[1]),
                    "vec_id": rows["vec_id"].take(top_idx.ravel()),
                    "score": np.take_along_axis(scores, top_idx, axis=1).ravel(),
                }
            )

    scored = vectors.mapInArrow(find_top_k_per_chunk, _SCORED_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    nearest = (
        scored.filter("vec_id != query_id")
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    ground_truth = set(nearest.select("query_id", "vec_id").collect())
    retrieved = (
        neighbours.filter(col("query_id").isin(query_ids.tolist()))
        .select("query_id", "vec_id")
        .collect()
    )
    return (
        len(ground_truth.intersection(retrieved)) / len(ground_truth)
        if ground_truth
        else 1.0
    )
