"""Connected components: groups of directly or transitively linked rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsift.operators.graph import connected_components, relabel_by_component
from shelfsift.operators.rows import aggregate
from shelfsift.session import materialize


def find_connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` of the materialized links ``(a, b)`` with the smallest node id in its ``component``.

    Each task first contracts a bounded partition of the links to star graphs in memory. This resolves most
    duplicate clusters; only stars that share a node need the joins in ``connected_components``.
    """
    n_tasks = links.count() // links_per_task + 1
    partitions = links.selectExpr(
        "a", "b", f"pmod(xxhash64(a, b), {n_tasks}) AS share"
    ).groupBy("share")
    stars = partitions.applyInArrow(_contract_to_stars, "node long, centre long")
    centres = materialize(
        aggregate(stars, ["node"], centres="collect_set(centre)"), "stars"
    )
    components = centres.selectExpr("node", "array_min(centres) AS component")
    centre_links = centres.filter("size(centres) > 1").selectExpr(
        "array_min(centres) AS a", "explode(centres) AS b"
    )
    return (
        components
        if centre_links.isEmpty()
        else relabel_by_component(
            components, "component", connected_components(centre_links)
        )
    )


def _contract_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return pa.table(
        {
            "node": nodes,
            "centre": nodes[union_roots(np.arange(len(nodes)), *np.split(indices, 2))],
        }
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the links ``(left, right)`` into the union-find ``roots`` and return each row's smallest connected row."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
