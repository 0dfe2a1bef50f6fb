"""Pairwise comparison within buckets of any size, in bounded memory and without materializing pairs.

Each bucket is split into blocks, and each pair of blocks forms a tile. The first pass reads only compact
sketches and keeps the members that appear in a candidate pair. Only those are joined to their full
text or vector for the second pass. Pairs are only generated locally within a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsift.llm.batches import Batches, rebatch_by_group
from shelfsift.llm.frames import repartition_and_sort
from shelfsift.operators.rows import aggregate, join_lookup, with_sql
from shelfsift.session import materialize

# Row indices of candidate pairs, in batches of bounded size.
PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def find_dense_clusters(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign a cluster id, ``crowd``, to each ``label`` that occurs in a dense ``bucket``.

    A bucket is dense if its total ``weight``, excluding its largest label, exceeds ``block_weight``.
    Loosely similar members collide in many buckets and would be tiled in each. Instead, a cluster is tiled
    once as its own bucket and treated as a single label in all others. Its id is the minimum label hash
    in those buckets, which is the same for nearly all of its members.
    """
    label_weights = aggregate(members, ["bucket", "label"], weight="sum(weight)")
    buckets = aggregate(
        label_weights,
        ["bucket"],
        loose="sum(weight) - max(weight)",
        crowd="min(xxhash64(label))",
    )
    dense_labels = join_lookup(
        label_weights, buckets.filter(f"loose > {block_weight}"), ["bucket"], "inner"
    )
    return materialize(aggregate(dense_labels, ["label"], crowd="min(crowd)"), "crowds")


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each ``node`` of a ``bucket`` to every ``tile`` it belongs to.

    Nodes with the same ``label`` need not be compared. Nodes with the bucket's ``largest`` label are hashed
    into ``largest_blocks`` blocks that are not paired with each other, and the rest into ``other_blocks``.
    ``is_left`` and ``is_right`` mark a node's side of the tile; both are true for a block paired with itself.
    """
    block_sql = """if(label = largest,
        other_blocks - 1 + pmod(xxhash64(node), largest_blocks),
        pmod(xxhash64(node), other_blocks))"""
    partner_count_sql = (
        "if(block < other_blocks, other_blocks - 1 + largest_blocks, other_blocks)"
    )
    paired = with_sql(members, block=block_sql)
    paired = with_sql(
        paired, partner=f"explode(sequence(0L, CAST({partner_count_sql} AS long) - 1))"
    )
    return with_sql(
        paired,
        tile="xxhash64(bucket, least(block, partner), greatest(block, partner))",
        is_left="block <= partner",
        is_right="block >= partner",
    ).drop("bucket", "block", "partner", "largest", "largest_blocks", "other_blocks")


def get_tile_side_bounds(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offset of each tile's left rows and the start offset of its right rows."""
    left_counts, right_counts = (
        np.add.reduceat(
            batch[side].to_numpy(zero_copy_only=False).astype(np.int64), bounds[:-1]
        )
        for side in ("is_left", "is_right")
    )
    return bounds[:-1] + left_counts, bounds[1:] - right_counts


def compare_in_tiles(
    members: DataFrame,
    contents: DataFrame,
    find_candidates: Callable[[pa.RecordBatch, np.ndarray], PairBatches],
    verify_pairs: Callable[[pa.RecordBatch, PairBatches], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``verify_pairs`` to the candidate pairs of every tile and return the results.

    ``members`` comes from :func:`assign_tiles` and is joined to ``contents`` on ``node``. ``find_candidates``
    receives complete tiles and their bounds, and must evaluate each pair using only its two rows.
    """

    def filter_candidates(batches: Batches) -> Batches:
        for batch, bounds in rebatch_by_group(batches, "tile"):
            is_candidate = np.zeros(batch.num_rows, bool)
            for left, right in find_candidates(batch, bounds):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def verify_batches(batches: Batches) -> Batches:
        for batch, bounds in rebatch_by_group(batches, "tile"):
            yield verify_pairs(batch, find_candidates(batch, bounds))

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return repartition_and_sort(df, "tile", "is_right", "node")

    candidates = partition_by_tile(members).mapInArrow(
        filter_candidates, members.schema
    )
    return partition_by_tile(candidates.join(contents, "node")).mapInArrow(
        verify_batches, schema
    )
