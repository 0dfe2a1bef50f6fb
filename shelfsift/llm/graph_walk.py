"""Batched greedy beam search over a nearest-neighbour graph.

At each hop, queries are routed to the blocks of their unexpanded (fresh) nodes, which return the neighbours
that improve their beams. Only the queries are shuffled; the graph is read from its bucketed table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from shelfsift.llm.batches import (
    Batches,
    iter_range_chunks,
    iter_chunk_slices,
    find_run_bounds,
)
from shelfsift.llm.descent import Graph
from shelfsift.llm.node_blocks import (
    LINK_DTYPE,
    MAX_CHUNK_ELEMENTS,
    MESSAGE_SCHEMA,
    SMALL_BATCH_CONF,
    BlockLayout,
    join_blocks,
    make_links,
    merge_neighbour_lists,
    index_and_encode_vectors,
    pack_messages,
    pack_top_candidates,
    sort_by_field,
    unpack_messages,
)
from shelfsift.llm.vectors import FINGERPRINT
from shelfsift.operators.rows import aggregate, join_lookup, union_all, with_sql
from shelfsift.session import materialize, session_settings

# A query's entry points are its top matches in a sample of the nodes, and its own vector if that is in the graph.
_ENTRY_SAMPLE, _ENTRIES = 256, 4

# A block that receives more bytes of visits than this in one hop is replicated, and its visits are salted.
_VISIT_BYTES = 1 << 25


def beam_search(graph: Graph, queries: DataFrame, beam: int) -> DataFrame:
    """Return the top ``beam`` nodes found per query (``vec_id``, ``vector``) as ``query_id``, ``node``, ``score``.

    The score is the inner product of the normalized query and the node, computed from their codes. A query
    converges when a hop adds no new node to its beam, and is excluded from later hops.
    """
    node_lookup = graph.nodes.selectExpr("fingerprint", "node AS own_node")
    joined = join_lookup(
        with_sql(queries, fingerprint=FINGERPRINT), node_lookup, ["fingerprint"]
    )
    encoded_queries, blocks = index_and_encode_vectors(joined.drop("fingerprint"), beam)
    entry_sample = (
        graph.nodes.orderBy(xxhash64("vec_id"))
        .limit(_ENTRY_SAMPLE)
        .select("node", "code")
        .toArrow()
    )
    inputs = [
        encoded_queries.mapInArrow(
            partial(_initialize_queries, blocks, entry_sample), MESSAGE_SCHEMA
        )
    ]
    hops = []
    with session_settings(queries.sparkSession, SMALL_BATCH_CONF):
        while True:
            hops.append(
                materialize(
                    join_blocks(
                        blocks,
                        inputs,
                        partial(_advance_beams, blocks, graph.blocks, beam),
                    ),
                    "hop",
                )
            )
            candidates = _expand_candidates(
                graph, hops[-1].filter("kind IN ('visitors', 'visits')"), blocks, beam
            )
            if not candidates:
                break
            inputs = [hops[-1].filter("kind IN ('codes', 'links')"), *candidates]
    results = (
        union_all(hops)
        .filter("kind = 'settled'")
        .mapInArrow(_unpack_settled_links, "owner long, node long, score double")
    )
    return results.join(
        encoded_queries.selectExpr("node AS owner", "vec_id AS query_id"), "owner"
    ).drop("owner")


def _initialize_queries(
    blocks: BlockLayout, sample: pa.Table, batches: Batches
) -> Batches:
    """Yield the query codes and the links to each query's entry points."""
    if not sample.num_rows:
        return
    entry_codes = blocks.codes_of(sample.combine_chunks().to_batches()[0])
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["code"], MAX_CHUNK_ELEMENTS)
    ):
        codes = blocks.codes_of(chunk)
        scores = (
            codes["unit"].astype(np.float32)
            @ entry_codes["unit"].astype(np.float32).T
            * entry_codes["length"]
        )
        top_idx = np.argsort(-scores, axis=1)[:, :_ENTRIES]
        nodes = entry_codes["node"][top_idx]
        scores = np.take_along_axis(scores, top_idx, axis=1)
        own_nodes = chunk["own_node"].fill_null(pa.array(nodes[:, 0])).to_numpy()
        is_missing = (nodes != own_nodes[:, None]).all(axis=1)
        nodes[is_missing, -1], scores[is_missing, -1] = (
            own_nodes[is_missing],
            codes["length"][is_missing],
        )
        links = make_links(
            codes["node"].repeat(nodes.shape[1]), nodes.ravel(), scores.ravel()
        )
        yield blocks.addressed("codes", codes, "node")
        yield blocks.addressed("links", links, "owner")


def _advance_beams(
    blocks: BlockLayout,
    node_blocks: BlockLayout,
    beam: int,
    block: int,
    codes: np.ndarray,
    links: Iterator[np.ndarray],
) -> Batches:
    """Merge candidates into the beams of a query block, and route each query to the blocks of its new nodes."""
    beams = merge_neighbour_lists(codes, links, beam)
    visits = make_links(beams["owner"][beams["fresh"]], beams["node"][beams["fresh"]])
    is_active = np.isin(beams["owner"], visits["owner"])
    beams["fresh"] = False
    yield blocks.addressed("settled", beams[~is_active], "owner")
    yield blocks.addressed("links", beams[is_active], "owner")
    yield blocks.addressed(
        "codes", codes[np.isin(codes["node"], visits["owner"])], "node"
    )

    routing_keys = visits["node"] // node_blocks.size * len(codes) + np.searchsorted(
        codes["node"], visits["owner"]
    )
    target_blocks, query_idx = np.divmod(np.unique(routing_keys), len(codes))
    yield pack_messages("visitors", codes.take(query_idx), target_blocks)
    yield node_blocks.addressed("visits", visits, "node")


def _expand_candidates(
    graph: Graph, visits: DataFrame, blocks: BlockLayout, beam: int
) -> list[DataFrame]:
    """Expand the visited nodes into candidate messages. Return an empty list if there are no visits."""
    replica_counts = aggregate(
        visits, ["block"], copies=f"ceil(sum(length(records)) / {_VISIT_BYTES})"
    )
    max_replicas = replica_counts.agg(F.max("copies")).first()[0]
    node_blocks = graph.blocks
    if not max_replicas:
        return []

    def expand_block(host: pa.Table, query_messages: pa.Table) -> pa.Table:
        candidates = pack_top_candidates(
            _find_better_neighbours(node_blocks, host, query_messages), blocks, beam
        )
        return pa.Table.from_batches(
            [blocks.addressed("links", np.empty(0, LINK_DTYPE), "owner"), *candidates]
        )

    def cogroup_and_expand(
        graph_messages: DataFrame, query_messages: DataFrame, *keys: str
    ) -> DataFrame:
        return (
            graph_messages.groupBy(*keys)
            .cogroup(query_messages.groupBy(*keys))
            .applyInArrow(expand_block, MESSAGE_SCHEMA)
        )

    if max_replicas == 1:
        return [
            cogroup_and_expand(
                graph.parcels, visits.repartition(graph.buckets, "block"), "block"
            )
        ]
    skewed_blocks = materialize(replica_counts.filter("copies > 1"), "crowded")
    unskewed_visits = visits.join(skewed_blocks, "block", "left_anti")
    replicated_blocks = with_sql(
        graph.parcels.join(skewed_blocks, "block"),
        copy="explode(sequence(0L, copies - 1))",
    )
    salted_visits = with_sql(
        visits.join(skewed_blocks, "block"), copy="pmod(xxhash64(sender), copies)"
    )
    return [
        cogroup_and_expand(
            graph.parcels, unskewed_visits.repartition(graph.buckets, "block"), "block"
        ),
        cogroup_and_expand(
            replicated_blocks.drop("copies"),
            salted_visits.drop("copies"),
            "block",
            "copy",
        ),
    ]


def _find_better_neighbours(
    blocks: BlockLayout, host: pa.Table, query_messages: pa.Table
) -> Iterator[np.ndarray]:
    """For each query routed to the graph block ``host``, yield its visited nodes' neighbours that improve its beam."""
    if not (host.num_rows and query_messages.num_rows):
        return
    links, visits = (
        sort_by_field(unpack_messages(*side, LINK_DTYPE), "owner")
        for side in [(host, "links"), (query_messages, "visits")]
    )
    codes, query_codes = (
        sort_by_field(unpack_messages(*side, blocks.code_type), "node")
        for side in [(host, "codes"), (query_messages, "visitors")]
    )
    node_vectors = codes["unit"].astype(np.float32)
    query_vectors = query_codes["unit"].astype(np.float32)
    link_targets = np.searchsorted(codes["node"], links["node"])
    visit_queries = np.searchsorted(query_codes["node"], visits["owner"])
    starts, ends = (
        np.searchsorted(links["owner"], visits["node"], side)
        for side in ("left", "right")
    )
    for visit_idx, link_idx in iter_range_chunks(
        starts, ends - starts, math.ceil(MAX_CHUNK_ELEMENTS / blocks.dimensions)
    ):
        pair_keys = np.sort(
            visit_queries[visit_idx] * len(codes) + link_targets[link_idx]
        )
        query_idx, target_idx = np.divmod(
            pair_keys[find_run_bounds(pair_keys)[:-1]], len(codes)
        )
        scores = (
            np.einsum(
                "ij,ij->i",
                query_vectors.take(query_idx, 0),
                node_vectors.take(target_idx, 0),
            )
            * codes["length"][target_idx]
        )
        better_idx = np.flatnonzero(scores > query_codes["to_beat"][query_idx])
        yield make_links(
            query_codes["node"][query_idx[better_idx]],
            codes["node"][target_idx[better_idx]],
            scores[better_idx],
        )


def _unpack_settled_links(batches: Batches) -> Batches:
    for links in (unpack_messages(batch, "settled", LINK_DTYPE) for batch in batches):
        yield pa.record_batch(
            {field: links[field].copy() for field in ("owner", "node", "score")}
        )
