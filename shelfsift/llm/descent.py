"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, WWW 2011).

A neighbour of a neighbour is likely to be a neighbour, so each iteration self-joins the neighbour lists:
the forward and reverse neighbours of a node (the *hub*) are compared pairwise and become candidates for
each other's lists. All joins operate on blocks of nodes; see :mod:`shelfsift.llm.node_blocks`.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsift.llm.batches import (
    Batches,
    iter_chunk_slices,
    build_list_column,
    offsets_to_parent_indices,
    find_run_bounds,
    rebatch_by_group,
)
from shelfsift.llm.frames import get_shuffle_partitions, repartition_and_sort
from shelfsift.llm.node_blocks import (
    LINK_DTYPE,
    MAX_CHUNK_ELEMENTS,
    MESSAGE_SCHEMA,
    SMALL_BATCH_CONF,
    BlockLayout,
    top_k_links,
    first_k_links,
    join_blocks,
    make_links,
    merge_neighbour_lists,
    index_and_encode_vectors,
    pack_messages,
    pack_top_candidates,
    buffer_links,
    sort_by_field,
    unpack_messages,
)
from shelfsift.llm.vectors import FINGERPRINT, compute_lsh_buckets
from shelfsift.operators.rows import aggregate, join_lookup, with_sql
from shelfsift.session import materialize, session_settings, temporary_folder

# Initial neighbours are the best matches from one random group and one bucket per hyperplane LSH table.
_SEED_TABLES, _SEED_GROUP = 16, 512

# Sentinel scores that distinguish a hub's forward neighbours from its reverse neighbours.
_LISTED, _LISTING = 1.0, 0.0


@dataclass(frozen=True)
class Graph:
    """A nearest-neighbour graph stored in the shared scratch directory.

    Identical vectors are deduplicated to one row of ``nodes``: a ``node`` index, their smallest ``vec_id``, and
    their ``fingerprint``, ``length`` and ``code``. ``parcels`` holds each block's links and the codes of their
    target nodes. It is bucketed by block into ``buckets`` buckets, so a search never shuffles it.
    """

    nodes: DataFrame
    blocks: BlockLayout
    parcels: DataFrame
    buckets: int


def build_graph(
    vectors: DataFrame, *, degree: int = 32, convergence_threshold: float = 0.1
) -> Graph:
    """Build the graph from valid vectors of equal dimension with unique ids (``vec_id``, ``vector``).

    Each node is linked to its ``degree`` nearest neighbours and up to ``degree`` reverse neighbours. The loop
    stops once the fraction of links replaced in an iteration is at most ``convergence_threshold``. Each
    iteration is materialized, so losing an executor recomputes at most part of one.
    """
    fingerprinted = with_sql(vectors, fingerprint=FINGERPRINT)
    deduplicated = aggregate(
        fingerprinted, ["fingerprint"], vec_id="min(vec_id)", vector="first(vector)"
    )
    with_norms = with_sql(
        deduplicated, length="aggregate(vector, 0D, (total, x) -> hypot(total, x))"
    )
    nodes, blocks = index_and_encode_vectors(with_norms, 2 * degree)

    def pack_codes(batches: Batches) -> Batches:
        return (
            blocks.addressed("codes", blocks.codes_of(batch), "node")
            for batch in batches
            if batch.num_rows
        )

    def merge_candidates(*inputs: DataFrame) -> DataFrame:
        return materialize(
            join_blocks(blocks, inputs, partial(_merge_block, blocks, degree)), "lists"
        )

    def gather_hubs(neighbour_lists: DataFrame, only_fresh: bool) -> list[DataFrame]:
        members = with_sql(neighbour_lists.where("kind = 'members'"), kind="'links'")
        hubs = materialize(
            join_blocks(
                blocks,
                [members],
                partial(_gather_hub_members, blocks, degree, only_fresh),
            ),
            "hubs",
        )
        code_requests = with_sql(hubs.where("kind = 'wanted'"), kind="'links'")
        codes = join_blocks(
            blocks,
            [neighbour_lists.where("kind = 'codes'"), code_requests],
            _send_codes,
        )
        return [hubs.where("kind = 'links'"), codes]

    with session_settings(vectors.sparkSession, SMALL_BATCH_CONF):
        neighbour_lists = merge_candidates(
            nodes.select("node", "code").mapInArrow(pack_codes, MESSAGE_SCHEMA),
            _generate_seed_candidates(nodes, blocks, degree),
        )
        while True:
            candidates = join_blocks(
                blocks,
                gather_hubs(neighbour_lists, only_fresh=True),
                partial(_meet, blocks, degree),
            )
            neighbour_lists = merge_candidates(
                neighbour_lists.where("kind != 'members'"), candidates
            )
            if _fresh_link_fraction(neighbour_lists) <= convergence_threshold:
                links, codes = gather_hubs(neighbour_lists, only_fresh=False)
                return save_graph(nodes, blocks, links.unionByName(codes))


def save_graph(nodes: DataFrame, blocks: BlockLayout, messages: DataFrame) -> Graph:
    """Write the messages as a bucketed table, drop its catalog entry, and return a graph backed by its files."""
    spark = nodes.sparkSession
    table_name = f"graph_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(2 * blocks.count, get_shuffle_partitions(nodes), max_buckets)
    writer = (
        messages.select("kind", "block", "records")
        .repartition(n_buckets, "block")
        .write.bucketBy(n_buckets, "block")
    )
    writer.saveAsTable(
        table_name, format="parquet", path=temporary_folder(spark, "graph")
    )
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return Graph(nodes, blocks, bucketed, n_buckets)


def _generate_seed_candidates(
    nodes: DataFrame, blocks: BlockLayout, degree: int
) -> DataFrame:
    """Find each node's top candidates within bounded-size groups: one random group and one per LSH table."""
    n_bits = math.ceil(math.log2(max(blocks.n_rows / _SEED_GROUP, 1)))

    def add_lsh_buckets(batches: Batches) -> Batches:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["code"], MAX_CHUNK_ELEMENTS)
        ):
            buckets = compute_lsh_buckets(
                blocks.codes_of(chunk)["unit"].astype(np.float32), _SEED_TABLES, n_bits
            )
            yield chunk.append_column(
                "cells",
                build_list_column(
                    np.arange(chunk.num_rows + 1) * _SEED_TABLES, buckets.ravel()
                ),
            )

    def score_groups(batches: Batches) -> Iterator[np.ndarray]:
        for batch, bounds in rebatch_by_group(batches, "group"):
            codes = blocks.codes_of(batch)
            max_candidates = batch["most"].to_numpy()
            for start, end in pairwise(bounds.tolist()):
                group = codes[start:end]
                unit_vectors = group["unit"].astype(np.float32)
                scores = unit_vectors @ unit_vectors.T * group["length"]
                np.fill_diagonal(scores, -np.inf)
                k = min(max_candidates[start], len(group) - 1)
                top_idx = np.argpartition(-scores, k, axis=1)[:, :k]
                top_scores = np.take_along_axis(scores, top_idx, axis=1)
                yield make_links(
                    group["node"].repeat(k),
                    group["node"][top_idx.ravel()],
                    top_scores.ravel(),
                )

    hashed = nodes.select("node", "code").mapInArrow(
        add_lsh_buckets, "node long, code binary, cells array<long>"
    )
    members = hashed.selectExpr(
        "node", "code", "posexplode(array_prepend(cells, 0L)) AS (number, cell)"
    )
    split_counts = aggregate(
        members, ["number", "cell"], parts=f"ceil(count(*) / {_SEED_GROUP})"
    )
    groups = join_lookup(
        members,
        materialize(split_counts.where("parts > 1"), "sizes"),
        ["number", "cell"],
    ).selectExpr(
        "xxhash64(number, cell, pmod(xxhash64(node, number), parts)) AS group",
        "node",
        "code",
        f"if(number = 0, {degree}, {degree // 4 + 1}) AS most",
    )
    sorted_groups = repartition_and_sort(groups, "group", "node")
    return sorted_groups.mapInArrow(
        lambda batches: pack_top_candidates(score_groups(batches), blocks, degree),
        MESSAGE_SCHEMA,
    )


def _merge_block(
    blocks: BlockLayout,
    degree: int,
    block: int,
    codes: np.ndarray,
    links: Iterator[np.ndarray],
) -> Batches:
    """Yield a block's updated neighbour lists and codes, plus its forward and reverse links as hub ``members``.

    Reverse links are sampled before the shuffle so that a high in-degree node does not become a hot key.
    """
    neighbour_lists = merge_neighbour_lists(codes, links, degree)
    forward_links = make_links(
        neighbour_lists["owner"],
        neighbour_lists["node"],
        _LISTED,
        neighbour_lists["fresh"],
    )
    reverse_links = make_links(
        neighbour_lists["node"],
        neighbour_lists["owner"],
        _LISTING,
        neighbour_lists["fresh"],
    )
    neighbour_lists["fresh"] = False
    yield blocks.addressed(
        "members",
        np.concatenate([forward_links, _sample_links(reverse_links, degree)]),
        "owner",
    )
    yield blocks.addressed("links", neighbour_lists, "owner")
    yield blocks.addressed("codes", codes, "node")


def _sample_links(links: np.ndarray, size: int) -> np.ndarray:
    """Sample up to ``size`` links per owner by hash, so resampling partial samples equals sampling all links."""
    return first_k_links(
        links,
        pd.util.hash_array(
            pd.util.hash_array(links["owner"]) ^ links["node"].view("u8")
        ),
        size,
    )


def _gather_hub_members(
    blocks: BlockLayout,
    degree: int,
    only_fresh: bool,
    block: int,
    codes: np.ndarray,
    links: Iterator[np.ndarray],
) -> Batches:
    """Yield the members of a block's hubs, and one code request per distinct member.

    With ``only_fresh``, skip hubs whose members have all been compared already.
    """
    forward_links = []
    reverse_links = np.empty(0, LINK_DTYPE)
    for chunk in buffer_links(links):
        forward_links.append(chunk[chunk["score"] == _LISTED])
        reverse_links = _sample_links(
            np.concatenate([reverse_links, chunk[chunk["score"] == _LISTING]]), degree
        )
    members = top_k_links(np.concatenate([*forward_links, reverse_links]), 2 * degree)
    if only_fresh:
        members = members[np.isin(members["owner"], members["owner"][members["fresh"]])]
    members["score"] = 0.0
    yield blocks.addressed("links", members, "owner")
    yield blocks.addressed(
        "wanted", make_links(np.unique(members["node"]), block), "owner"
    )


def _send_codes(
    block: int, codes: np.ndarray, requests: Iterator[np.ndarray]
) -> Batches:
    """Send the code of each request's ``owner`` to the block given in its ``node`` field."""
    chunk_size = math.ceil(MAX_CHUNK_ELEMENTS / codes.itemsize)
    for chunk in (
        batch[start : start + chunk_size]
        for batch in requests
        for start in range(0, len(batch), chunk_size)
    ):
        yield pack_messages(
            "codes",
            codes.take(np.searchsorted(codes["node"], chunk["owner"])),
            chunk["node"],
        )


def _meet(
    blocks: BlockLayout,
    degree: int,
    block: int,
    codes: np.ndarray,
    links: Iterator[np.ndarray],
) -> Batches:
    """Run a block's local join: compare each hub's members pairwise and emit candidates that improve their lists."""
    members = sort_by_field(np.concatenate(list(links)), "owner")
    nodes = codes["node"].copy()
    unit_vectors = codes["unit"].astype(np.float32)
    bounds = find_run_bounds(members["owner"])
    hub_idx = offsets_to_parent_indices(bounds)
    slot = np.arange(len(members)) - bounds[hub_idx]
    shape = len(bounds) - 1, 2 * degree
    member_idx = np.full(shape, -1)
    is_fresh = np.zeros(shape, bool)
    member_idx[hub_idx, slot], is_fresh[hub_idx, slot] = (
        np.searchsorted(nodes, members["node"]),
        members["fresh"],
    )
    off_diagonal = ~np.eye(2 * degree, dtype=bool)

    def find_candidates(hubs: slice) -> np.ndarray:
        node_idx, fresh = member_idx[hubs], is_fresh[hubs]
        member_vectors = unit_vectors[node_idx]
        # Pad empty slots with NaN. Comparisons with NaN are false, so they are never a source or a target.
        norms, thresholds = (
            np.where(node_idx < 0, np.nan, codes[field][node_idx])
            for field in ("length", "to_beat")
        )
        scores = member_vectors @ member_vectors.transpose(0, 2, 1) * norms[:, None]
        # Skip pairs where both members were present in the previous iteration, as they were already compared.
        is_candidate = (
            (scores > thresholds[..., None])
            & (fresh[:, None] | fresh[..., None])
            & off_diagonal
        )
        row, source, target = np.unravel_index(
            np.flatnonzero(is_candidate), is_candidate.shape
        )
        return make_links(
            nodes[node_idx[row, source]],
            nodes[node_idx[row, target]],
            scores[row, source, target],
        )

    chunk_size = math.ceil(
        MAX_CHUNK_ELEMENTS / (2 * degree * max(2 * degree, blocks.dimensions))
    )
    return pack_top_candidates(
        (
            find_candidates(slice(start, start + chunk_size))
            for start in range(0, shape[0], chunk_size)
        ),
        blocks,
        degree,
    )


def _fresh_link_fraction(neighbour_lists: DataFrame) -> float:
    def count_links(batches: Batches) -> Batches:
        for members in (
            unpack_messages(batch, "members", LINK_DTYPE) for batch in batches
        ):
            is_fresh = members["fresh"][members["score"] == _LISTED]
            yield pa.record_batch(
                {"n_fresh": [int(is_fresh.sum())], "n_links": [len(is_fresh)]}
            )

    counts = neighbour_lists.where("kind = 'members'").mapInArrow(
        count_links, "n_fresh long, n_links long"
    )
    return counts.selectExpr("try_divide(sum(n_fresh), sum(n_links))").first()[0] or 0.0
