"""Near-duplicate detection for embeddings, using binary quantization of randomly rotated vectors.

Uses the RaBitQ estimator (Gao and Long, SIGMOD 2024). A unit vector is randomly rotated
and stored as its sign bits, with one correction factor: the inner product of the vector and its code.
The inner product of the code and another vector, divided by that factor, is an unbiased estimate of their cosine
similarity with a known error bound. Only pairs whose upper bound reaches the threshold are recomputed exactly.

Codes are compared within random-hyperplane LSH cells, so the work grows about linearly with the rows per label.
Full vectors are shuffled only to the cells where their code is part of a candidate pair.

Hyperplanes cannot split a dense cluster of near duplicates. However, vectors within half the threshold angle of one
leader are all linked to each other, so the links inside such a *ball* are counted without pairwise comparison.
The codes of a looser cluster are compared once, in a dedicated cell.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfsift.llm.batches import (
    Batches,
    iter_chunk_slices,
    build_list_column,
    flatten_list_column,
    offsets_to_parent_indices,
    pack_matrix_rows,
    unpack_matrix_rows,
)
from shelfsift.llm.components import union_roots, find_connected_components
from shelfsift.llm.frames import named, stepwise
from shelfsift.llm.tiles import (
    PairBatches,
    compare_in_tiles,
    find_dense_clusters,
    get_tile_side_bounds,
    assign_tiles,
)
from shelfsift.llm.vectors import (
    FINGERPRINT,
    IS_VALID_VECTOR,
    normalize_rows,
    compute_lsh_buckets,
    select_unique_vectors,
    to_matrix,
)
from shelfsift.operators.graph import relabel_by_component
from shelfsift.operators.rows import (
    aggregate,
    broadcast_if_small,
    join_lookup,
    with_sql,
)
from shelfsift.session import materialize, session_settings

_MAX_CHUNK_ELEMENTS = 1 << 20

# The query side of a pair, which is multiplied by the other side's signs, is quantized to four bits per component.
_MAX_QUANTIZATION_LEVEL = 15

# Shrinks a ball's radius enough that rounding errors cannot link a pair below the threshold.
_ROUNDING_MARGIN = 1e-9

# Spark's size estimates treat a vector as one number and a code exploded over its cells as one row, and each broadcast
# table takes a whole memory page on the driver, however small it is. So broadcast only tables with a known row count.
_DISABLE_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
_MAX_BROADCAST_ROWS = 200_000


@stepwise
def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    miss_chance: float = 1e-6,
    cell_rows: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Cluster near duplicates, returning ``vec_id``, its direct link count ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``threshold``. Each connected component is identified by its lowest id, which is the vector kept. LSH and the
    estimator each miss a pair at the threshold with probability at most ``miss_chance``. Cells hold about
    ``cell_rows`` vectors; larger ones are compared block by block, never truncated.

    Vectors that have a null label, are null or zero, or contain a null or non-finite value are never
    linked. Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the lowest hash.
    Other columns are not read, and empty input produces empty output.
    """
    if not 0 < threshold < 1 or not 0 < miss_chance < 1 or cell_rows < 1:
        raise ValueError(
            "The threshold and the chance must lie between 0 and 1, and cells must hold a row"
        )
    label = named(label_column) if label_column else lit(0)
    rows = select_unique_vectors(
        embeddings, id_column, vector_column, label.alias("label")
    )
    rows = with_sql(
        rows,
        fingerprint=f"if(label IS NOT NULL AND {IS_VALID_VECTOR}, {FINGERPRINT}, NULL)",
    )
    with session_settings(embeddings.sparkSession, _DISABLE_AUTO_BROADCAST_CONF):
        return materialize(
            _linked(materialize(rows, "rows"), threshold, miss_chance, cell_rows),
            "members",
        )


def _linked(
    rows: DataFrame, threshold: float, miss_chance: float, cell_rows: int
) -> DataFrame:
    """Compute :func:`near_duplicate_vectors` for materialized rows, where only valid rows have a ``fingerprint``."""
    # Deduplicate identical vectors into one node, identified by their lowest id.
    valid_rows = rows.filter("fingerprint IS NOT NULL")
    nodes = aggregate(
        valid_rows,
        ["fingerprint", "label"],
        node="min(vec_id)",
        copies="count(*)",
        vector="first(vector)",
    )
    nodes = materialize(with_sql(nodes, dimension="size(vector)"), "nodes")
    codes = materialize(
        _encode_nodes(nodes, threshold, miss_chance, cell_rows), "codes"
    )
    balls = materialize(_assign_balls(codes, nodes, threshold, 2 * cell_rows), "balls")
    links = compare_in_tiles(
        _build_tiles(codes, balls, 2 * cell_rows),
        nodes.select("node", "copies", "vector"),
        partial(_find_candidate_pairs, threshold, miss_chance),
        partial(_compute_exact_links, threshold),
        "node long, n_links long, root long",
    )
    links = materialize(links, "links").unionByName(balls)

    components = find_connected_components(
        links.filter("node != root").selectExpr("node AS a", "root AS b")
    )
    link_counts = nodes.join(
        aggregate(links, ["node"], n_links="sum(n_links)"), "node", "left"
    ).selectExpr(
        "fingerprint",
        "label",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "node AS component_id",
    )
    members = join_lookup(
        rows.drop("vector"),
        relabel_by_component(link_counts, "component_id", components),
        ["fingerprint", "label"],
    )
    members = members.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return with_sql(members, kept="vec_id = component_id")


def random_rotation(dimension: int, seed: int = 0) -> np.ndarray:
    """Return a random angle-preserving matrix whose output dimension is rounded up to a multiple of 64."""
    gaussian = np.random.default_rng(seed).standard_normal(
        (-(-dimension // 64) * 64, dimension)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


def quantize_vectors(
    rotated: np.ndarray, seed: int = 0
) -> dict[str, pa.Array | np.ndarray]:
    """Quantize rotated unit vectors to ``signs`` with a correction ``factor``, and to ``levels`` with a ``step`` size.

    Levels use stochastic rounding, which keeps the estimates unbiased.
    """
    dimension = rotated.shape[1]
    steps = 2 * np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
    levels = (
        rotated / steps[:, None]
        + _MAX_QUANTIZATION_LEVEL / 2
        + np.random.default_rng([seed, 1]).random(dimension)
    )
    levels = levels.clip(0, _MAX_QUANTIZATION_LEVEL).astype(np.uint8)
    return {
        "signs": pack_matrix_rows(np.packbits(rotated > 0, axis=1)),
        "factor": (np.abs(rotated).sum(axis=1) / math.sqrt(dimension)).astype(
            np.float32
        ),
        "levels": pack_matrix_rows(
            levels[:, : dimension // 2] << 4 | levels[:, dimension // 2 :]
        ),
        "step": steps.astype(np.float32),
    }


def estimate_cosines(
    left: pa.RecordBatch, right: pa.RecordBatch, true_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated cosine of each left-right code pair and its error scale ``sigma``, assuming ``true_cosine``.

    The probability of underestimating by ``z * sigma`` is at most ``exp(-z**2 / 2)``.
    """
    signs = (
        np.unpackbits(unpack_matrix_rows(left["signs"], np.uint8), axis=1).astype(
            np.float32
        )
        * 2
        - 1
    )
    packed = unpack_matrix_rows(right["levels"], np.uint8)
    levels = (
        np.hstack([packed >> 4, packed & _MAX_QUANTIZATION_LEVEL]).astype(np.float32)
        - _MAX_QUANTIZATION_LEVEL / 2
    )
    factors = left["factor"].to_numpy()[:, None]
    steps = right["step"].to_numpy()
    dimension = signs.shape[1]
    variances = (
        np.maximum(1 - factors**2, 0) * (1 - true_cosine**2) / (dimension - 1)
        + steps**2 / 4
    )
    return (
        signs @ levels.T * steps / (factors * math.sqrt(dimension)),
        np.sqrt(variances) / factors,
    )


def _materialize_summary(table: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow table and broadcast it if its row count is small enough."""
    return broadcast_if_small(materialize(table, label), _MAX_BROADCAST_ROWS)


def _encode_nodes(
    nodes: DataFrame, threshold: float, miss_chance: float, cell_rows: int
) -> DataFrame:
    """Compute each node's code and LSH cells. Larger labels get more hyperplanes, and more tables to preserve recall."""
    collision_prob = 1 - math.acos(threshold) / math.pi

    def encode_batches(batches: Batches) -> Batches:
        rotations: dict[int, np.ndarray] = {}
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["vector"], _MAX_CHUNK_ELEMENTS)
        ):
            shapes = np.stack(
                [chunk["dimension"].to_numpy(), chunk["bits"].to_numpy()], axis=1
            )
            for dimension, bits in np.unique(shapes, axis=0).tolist():
                if dimension not in rotations:
                    rotations[dimension] = random_rotation(dimension)
                group = chunk.filter((shapes == (dimension, bits)).all(axis=1))
                normalized, _ = normalize_rows(to_matrix(group["vector"]))
                n_tables = (
                    math.ceil(
                        math.log(miss_chance) / math.log1p(-(collision_prob**bits))
                    )
                    if bits
                    else 1
                )
                cells = build_list_column(
                    np.arange(len(normalized) + 1) * n_tables,
                    compute_lsh_buckets(normalized, n_tables, bits).ravel(),
                )
                codes = quantize_vectors(normalized @ rotations[dimension])
                yield pa.record_batch(
                    {
                        "node": group["node"],
                        "space": group["space"],
                        "cells": cells,
                        **codes,
                    }
                )

    spaces = aggregate(
        nodes,
        ["label", "dimension"],
        space="min(node)",
        bits=f"greatest(0, ceil(log2(count(*) / {cell_rows})))",
    )
    spaces = _materialize_summary(spaces, "spaces")
    nodes_with_space = join_lookup(nodes, spaces, ["label", "dimension"], "inner").drop(
        "fingerprint", "label", "copies"
    )
    schema = "node long, space long, cells array<long>, signs binary, factor float, levels binary, step float"
    return nodes_with_space.mapInArrow(encode_batches, schema)


def _assign_buckets(codes: DataFrame) -> DataFrame:
    """Explode each code into one row per LSH table, with a ``bucket`` key for its cell in that table."""
    return with_sql(
        codes.selectExpr("*", "posexplode(cells) AS (number, cell)"),
        bucket="xxhash64(space, number, cell)",
        earlier_cells="slice(cells, 1, number)",
    ).drop("space", "cells", "number", "cell")


def _assign_balls(
    codes: DataFrame, nodes: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each ``node`` in a ball, with its ``n_links`` within the ball and the ball's lowest node as ``root``.

    A node in buckets larger than a block is tested against one leader: a random member of its largest bucket.
    """
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    def filter_near_leader(batches: Batches) -> Batches:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["vector"], _MAX_CHUNK_ELEMENTS)
        ):
            (node_values, offsets), (leader_values, _) = _normalize_vectors(
                chunk["vector"]
            ), _normalize_vectors(chunk["leader_vector"])
            cosines = np.add.reduceat(node_values * leader_values, offsets[:-1])
            yield chunk.select(["node", "copies", "leader"]).filter(
                cosines >= min_cosine
            )

    members = _assign_buckets(codes).select("node", "bucket")
    buckets = aggregate(
        members, ["bucket"], size="count(*)", leader="min_by(node, xxhash64(node))"
    )
    skewed_members = join_lookup(
        members,
        _materialize_summary(buckets.filter(f"size > {block_rows}"), "buckets"),
        ["bucket"],
        "inner",
    )
    candidates = aggregate(
        skewed_members, ["node"], leader="max(struct(size, leader)).leader"
    )
    candidates = candidates.join(nodes.select("node", "copies", "vector"), "node")
    pairs = join_lookup(
        candidates,
        nodes.selectExpr("node AS leader", "vector AS leader_vector"),
        ["leader"],
        "inner",
    )
    ball_members = materialize(
        pairs.mapInArrow(filter_near_leader, "node long, copies long, leader long"),
        "near",
    )
    balls = aggregate(ball_members, ["leader"], root="min(node)", size="sum(copies)")
    return join_lookup(ball_members, balls, ["leader"], "inner").selectExpr(
        "node", "size - copies AS n_links", "root"
    )


def _build_tiles(codes: DataFrame, balls: DataFrame, block_rows: int) -> DataFrame:
    """Assign codes to tiles. Codes that need no comparison share a ``label``; single-label buckets get no tiles."""
    labelled = with_sql(
        codes.join(balls.select("node", "root"), "node", "left"),
        label="coalesce(root, node)",
    )
    dense_clusters = find_dense_clusters(
        with_sql(_assign_buckets(labelled), weight="1"), block_rows
    )
    codes_with_cluster = join_lookup(labelled, dense_clusters, ["label"])
    cell_codes = with_sql(codes_with_cluster, root="coalesce(crowd, root)")
    cluster_codes = with_sql(
        codes_with_cluster.filter("crowd IS NOT NULL"), cells="array(crowd)"
    )
    members = _assign_buckets(
        cell_codes.unionByName(cluster_codes).drop("label", "crowd")
    )
    root_counts = aggregate(
        members, ["bucket", "root"], size="count(*)", in_ball="count(root)"
    )
    block_counts = aggregate(
        root_counts,
        ["bucket"],
        size="sum(size)",
        largest="max(struct(in_ball, root)).root",
        largest_blocks=f"greatest(1, ceil(max(in_ball) / {block_rows}))",
        other_blocks=f"ceil((sum(size) - max(in_ball)) / {block_rows})",
    ).filter(f"size > {block_rows} OR other_blocks = 0")
    block_counts = _materialize_summary(block_counts, "blocks")
    members_with_blocks = join_lookup(members, block_counts, ["bucket"]).fillna(
        1, ["largest_blocks", "other_blocks"]
    )
    return assign_tiles(
        with_sql(
            members_with_blocks.filter("other_blocks > 0"), label="coalesce(root, node)"
        ).drop("root", "size")
    )


def _find_candidate_pairs(
    threshold: float, miss_chance: float, rows: pa.RecordBatch, bounds: np.ndarray
) -> PairBatches:
    """Yield pairs whose cosine may reach the threshold, only in their first shared cell. Skip pairs within a ball."""
    z_score = math.sqrt(-2 * math.log(miss_chance))
    labels = rows["label"].to_numpy()
    for (start, end), left_end, right_start in zip(
        pairwise(bounds), *get_tile_side_bounds(rows, bounds)
    ):
        estimate, sigma = estimate_cosines(
            rows[start:left_end], rows[right_start:end], threshold
        )
        left, right = np.nonzero(estimate + z_score * sigma >= threshold)
        right += right_start - start
        is_candidate = (left < right) & (labels[start + left] != labels[start + right])
        left = left[is_candidate]
        right = right[is_candidate]
        for cells in (
            rows["earlier_cells"][start:end]
            .flatten()
            .to_numpy()
            .reshape(end - start, -1)
            .T
        ):
            cells_differ = cells[left] != cells[right]
            left = left[cells_differ]
            right = right[cells_differ]
        if len(left):
            yield start + left, start + right


def _normalize_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalise vectors of varying dimensions and return their flattened values and offsets."""
    values, offsets = flatten_list_column(vectors)
    scaled = values.to_numpy().astype(np.float64)
    row_indices = offsets_to_parent_indices(offsets)
    scaled /= np.maximum.reduceat(np.abs(scaled), offsets[:-1])[row_indices]
    return (
        scaled / np.sqrt(np.add.reduceat(scaled**2, offsets[:-1]))[row_indices],
        offsets,
    )


def _compute_exact_links(
    threshold: float, rows: pa.RecordBatch, pairs: PairBatches
) -> pa.RecordBatch:
    """Verify candidate pairs and return each linked node's link count and component ``root`` within this batch."""
    normalized, offsets = _normalize_vectors(rows["vector"])
    copies = rows["copies"].to_numpy()
    n_links = np.zeros(rows.num_rows, np.int64)
    roots = np.arange(rows.num_rows)
    for left_indices, right_indices in pairs:
        # The rows of a tile are contiguous and have the same dimension.
        start = left_indices.min()
        end = right_indices.max() + 1
        tile = normalized[offsets[start] : offsets[end]].reshape(end - start, -1)
        n_chunks = len(left_indices) * tile.shape[1] // _MAX_CHUNK_ELEMENTS + 1
        for left, right in zip(
            np.array_split(left_indices, n_chunks),
            np.array_split(right_indices, n_chunks),
        ):
            is_link = (
                np.einsum("ij,ij->i", tile[left - start], tile[right - start])
                >= threshold
            )
            left, right = left[is_link], right[is_link]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = union_roots(roots, left, right)
    links = pa.record_batch(
        {"node": rows["node"], "n_links": n_links, "root": rows["node"].take(roots)}
    )
    return links.filter(n_links > 0)
