"""Exact counting of high-cardinality short strings, of which only a few are frequent.

Nearly all items occur once or twice, so Spark's partial aggregation would fill and spill a hash table
in every task for no benefit. Instead, tasks pre-aggregate their counts and pack them into one row per
bucket and group. Each bucket is then summed in one task, and only its frequent items are emitted as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfsift.llm.batches import (
    Batches,
    build_binary_column,
    flatten_binary_column,
    build_list_column,
    find_run_bounds,
)
from shelfsift.operators.rows import aggregate

# ``items`` is newline-delimited, so items must not contain newlines. ``counts`` holds one uint32 per item.
BLOCK_SCHEMA = "bucket long, group string, items binary, counts binary"


def build_item_counts(
    buckets: np.ndarray, groups: pa.Array, items: pa.Array, counts: np.ndarray
) -> pa.Table:
    """Build a table of item counts per group. Equal items within a group must have the same bucket."""
    return pa.table(
        {
            "bucket": buckets.view(np.int64),
            "group": groups,
            "item": items,
            "count": counts,
        }
    )


def pack_counts(counts: pa.Table) -> Batches:
    """Sum the counts and pack them into one block per bucket and group."""
    for batch in _sum_counts([counts]).combine_chunks().to_batches() if counts else ():
        buckets = batch["bucket"].to_numpy()
        groups = batch["group"].dictionary_encode()
        block_keys = buckets * len(groups.dictionary) + groups.indices.to_numpy()
        order = np.argsort(block_keys)
        bounds = find_run_bounds(block_keys[order])
        yield pa.record_batch(
            {
                "bucket": buckets[order[bounds[:-1]]],
                "group": batch["group"].take(order[bounds[:-1]]),
                "items": pc.binary_join(
                    build_list_column(bounds, batch["item"].take(order)), b"\n"
                ),
                "counts": build_binary_column(
                    4 * bounds, batch["count"].to_numpy()[order].astype(np.uint32)
                ),
            }
        )


def find_frequent_items(
    blocks: DataFrame, least_count: int, most_held: int = 1_500_000
) -> DataFrame:
    """Return each ``group`` and ``item`` whose total ``count`` across all blocks is at least ``least_count``.

    A task buffers about ``most_held`` counts. For larger buckets it emits partial sums for Spark to merge.
    """

    def aggregate_bucket(bucket: tuple[pa.Scalar], batches: Batches) -> Batches:
        buffer, is_complete = [], True
        for batch in batches:
            if sum(map(len, buffer)) > most_held:
                yield from _sum_counts(buffer).to_batches()
                buffer, is_complete = [], False
            buffer.append(_unpack_counts(batch))
        totals = _sum_counts(buffer)
        yield from totals.filter(
            totals["count"].to_numpy() >= (least_count if is_complete else 0)
        ).to_batches()

    partial_sums = blocks.groupBy("bucket").applyInArrow(
        aggregate_bucket, "group string, item binary, count long"
    )
    totals = aggregate(partial_sums, ["item", "group"], count="sum(count)").filter(
        col("count") >= least_count
    )
    return totals.selectExpr("group", "CAST(item AS string)", "count")


def _unpack_counts(blocks: pa.RecordBatch) -> pa.Table:
    items = pc.split_pattern(blocks["items"], b"\n")
    counts = flatten_binary_column(blocks["counts"])[0].view(np.uint32).astype(np.int64)
    groups = blocks["group"].take(pc.list_parent_indices(items))
    return pa.table({"group": groups, "item": items.flatten(), "count": counts})


def _sum_counts(tables: Sequence[pa.Table]) -> pa.Table:
    keys = [name for name in tables[0].column_names if name != "count"]
    totals = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"})
