"""Link graph traversals implemented as joins.

Crawls produce long pagination and redirect chains, so one iteration per link would be slow at any
data size. These algorithms use pointer jumping, where the iteration count is logarithmic in the length
of the longest chain. Each iteration is materialized to the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfsift.operators.rows import aggregate, join_lookup, union_all
from shelfsift.session import materialize

# Each pass multiplies the distance covered by this value plus one.
_JUMPS_PER_PASS = 3

# Maximum number of edge relaxation steps before switching back to pointer jumping.
_STEPS_BETWEEN_JUMPS = 4


def find_chain_ends(pointers: DataFrame) -> DataFrame:
    """Find the terminal node of each chain, given one ``(node, target)`` row per node.

    Returns ``node``, ``chain_end`` (the first node reached that has no outgoing pointer) and ``hops``.
    The last two are null for a node that leads into a cycle.
    """
    pointers = materialize(pointers.select("node", "target"), "pointers")
    active = pointers.selectExpr("node", "target", "1L AS hops", "false AS has_ended")
    resolved_dfs: list[DataFrame] = []
    while True:
        pointer_lookup = union_all([active, *resolved_dfs]).selectExpr(
            "node AS reached", "struct(target, hops, has_ended) AS onward"
        )
        for _ in range(_JUMPS_PER_PASS):
            active = _jump_pointers(active, pointer_lookup)
        state = materialize(active, "chains")
        resolved_dfs.append(state.filter("has_ended"))
        active = state.filter("NOT has_ended")
        # Each pass resolves at least the shortest active chain. If none is resolved, only cycles remain.
        if active.isEmpty() or resolved_dfs[-1].isEmpty():
            chain_ends = union_all(resolved_dfs).selectExpr(
                "node", "target AS chain_end", "hops"
            )
            return union_all([chain_ends, active.select("node")])


def _jump_pointers(active: DataFrame, pointer_lookup: DataFrame) -> DataFrame:
    # Resolved chains often share a terminal node, so use their own node as the join key to avoid skew.
    joined = active.join(
        pointer_lookup, expr("if(has_ended, node, target) = reached"), "left"
    )
    is_resolved = "has_ended OR onward IS NULL"
    return joined.selectExpr(
        "node",
        f"if({is_resolved}, target, onward.target) AS target",
        f"if({is_resolved}, hops, hops + onward.hops) AS hops",
        f"{is_resolved} OR onward.has_ended AS has_ended",
    )


def compute_shortest_depths(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node reachable from ``starts`` with its shortest path length (``depth``).

    ``starts`` has the column ``node``. ``links`` has ``source``, ``target`` and ``link_id``, which
    is lower for links that were discovered earlier.

    A crawler discovers most pages by their shortest path first, so depths are initialized along each
    node's earliest incoming link and then corrected by edge relaxation until they converge. The result
    is exact regardless of the link IDs, which only affect the speed of convergence.
    """
    starts = materialize(starts.selectExpr("node", "0L AS depth").distinct(), "starts")
    incoming_links = links.filter("source != target").join(
        starts, expr("target = node"), "left_anti"
    )
    links = materialize(
        aggregate(incoming_links, ["source", "target"], link_id="min(link_id)"), "links"
    )
    parents = aggregate(
        links, ["target"], parent="min_by(source, struct(link_id, source))"
    )
    parents = parents.withColumnRenamed("target", "node")
    while True:
        state = materialize(_compute_depths_from_parents(parents, starts), "depths")
        changed = state.filter("depth IS NOT NULL")
        for _ in range(_STEPS_BETWEEN_JUMPS):
            state = materialize(_relax_edges(state, changed, links), "depths")
            changed = state.filter("is_changed")
            if changed.isEmpty():
                return state.filter("depth IS NOT NULL").select("node", "depth")
        parents = state.filter("parent IS NOT NULL").select("node", "parent")


def find_nearest_starts(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Like :func:`compute_shortest_depths`, but add the lowest ``label`` among each node's nearest start nodes.

    ``starts`` has one row per ``node``. Each node points to a predecessor on a shortest path from a start
    node, and switches predecessors for as long as doing so yields a lower label.
    """
    links = materialize(links, "links")
    depths = compute_shortest_depths(starts, links)
    link_depths = links.join(
        depths.selectExpr("node AS source", "depth + 1 AS depth"), "source"
    )
    shortest_path_links = link_depths.selectExpr(
        "source", "target AS node", "depth"
    ).join(depths, ["node", "depth"])
    predecessors = materialize(shortest_path_links.select("node", "source"), "choices")
    pointers = aggregate(predecessors, ["node"], target="min(source)")
    while True:
        chain_ends = find_chain_ends(pointers).join(
            starts.selectExpr("node AS chain_end", "label"), "chain_end"
        )
        labels = materialize(
            chain_ends.select("node", "label").unionByName(
                starts.select("node", "label")
            ),
            "labels",
        )
        candidates = predecessors.join(
            labels.withColumnRenamed("node", "source"), "source"
        )
        best_candidates = aggregate(
            candidates, ["node"], best="min(struct(label, source))"
        )
        if best_candidates.join(labels, "node").filter("best.label < label").isEmpty():
            return depths.join(labels, "node")
        pointers = best_candidates.selectExpr("node", "best.source AS target")


def _compute_depths_from_parents(parents: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each node with its parent and its depth along the parent chain (null if no start is reached)."""
    chain_ends = find_chain_ends(parents.withColumnRenamed("parent", "target"))
    reachable = chain_ends.join(
        starts.selectExpr("node AS chain_end"), "chain_end", "left_semi"
    )
    return union_all(
        [
            parents.join(reachable.selectExpr("node", "hops AS depth"), "node", "left"),
            starts,
        ]
    )


def _relax_edges(state: DataFrame, changed: DataFrame, links: DataFrame) -> DataFrame:
    candidates = links.join(changed, expr("source = node")).selectExpr(
        "target AS node", "depth + 1 AS depth", "source AS parent", "true AS is_changed"
    )
    current = state.selectExpr("node", "depth", "parent", "false AS is_changed")
    best_expr = "min(struct(depth IS NULL AS is_unreached, depth, is_changed, parent))"
    return aggregate(current.unionByName(candidates), ["node"], best=best_expr).select(
        "node", "best.depth", "best.parent", "best.is_changed"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the lowest node in its ``component``, given undirected edges ``(a, b)``.

    The lowest node itself has no output row. In each pass, every node is merged with its lowest neighbour,
    and the resulting trees are contracted to single nodes.
    """
    merge_maps: list[DataFrame] = []
    while True:
        ordered_edges = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges = materialize(ordered_edges.distinct(), "edges")
        if edges.isEmpty():
            break
        min_neighbours = aggregate(edges, ["a"], target="min(b)").withColumnRenamed(
            "a", "node"
        )
        merge_map = find_chain_ends(min_neighbours).selectExpr(
            "node", "chain_end AS component"
        )
        merge_maps.append(merge_map)
        edges = relabel_by_component(
            relabel_by_component(edges, "a", merge_map), "b", merge_map
        )

    components = edges.selectExpr("a AS node", "b AS component")
    for merge_map in reversed(merge_maps):
        # Later passes merged the components of earlier ones, and have far fewer rows.
        later_components = (
            materialize(components, "components")
            if merge_map is not merge_maps[-1]
            else components
        )
        components = relabel_by_component(
            merge_map, "component", later_components
        ).unionByName(later_components)
    return components


def relabel_by_component(
    df: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component label, leaving unmatched nodes unchanged."""
    labels = components.selectExpr(f"node AS {column}", "component AS new_label")
    joined = join_lookup(df, labels, [column])
    return joined.withColumn(column, expr(f"coalesce(new_label, {column})")).drop(
        "new_label"
    )
