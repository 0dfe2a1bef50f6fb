"""Placing rows on shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a number from the hash of its name and the row's key, scaled by its
weight, and the best draw wins (the straws of CRUSH; Weil et al., SC 2006). Draws do not depend on
each other, so changing weights moves rows only into or out of the subtrees whose weight changed.
Built-in functions only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    expr,
    get,
    lit,
    ln,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from shelfsift.functions.sql import literal
from shelfsift.llm.frames import named, get_shuffle_partitions
from shelfsift.operators.rows import aggregate, with_sql

_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. It takes a share of the rows in proportion to its ``weight``.

    Shards of a later ``generation`` draw as subtrees of their own, beside the older parts of their
    region and rack. So the older weights stay as they are, and no row moves between older shards.
    """

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


class ShardTree:
    """The shards that rows are placed on."""

    def __init__(self, shards: Sequence[Shard]):
        if len({shard.number for shard in shards}) < len(shards):
            raise ValueError("Shard numbers must differ")
        if not all(0 <= shard.weight < math.inf for shard in shards) or not any(
            shard.weight for shard in shards
        ):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive"
            )
        self.shards = tuple(shards)

    @classmethod
    def regular(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> ShardTree:
        """A tree of equal shards, numbered from 0."""
        places = product(
            range(regions), range(racks_per_region), range(shards_per_rack)
        )
        return cls(
            [
                Shard(number, f"region-{a}", f"rack-{b}")
                for number, (a, b, _) in enumerate(places)
            ]
        )

    def grown(
        self, region: str, rack: str, count: int = 1, weight: float = 1.0
    ) -> ShardTree:
        """The tree with more shards in a new or existing rack. Rows move only into these."""
        first = max(shard.number for shard in self.shards) + 1
        generation = max(shard.generation for shard in self.shards) + 1
        return ShardTree(
            [
                *self.shards,
                *(
                    Shard(first + n, region, rack, weight, generation)
                    for n in range(count)
                ),
            ]
        )

    def reweighted(self, weights: dict[int, float]) -> ShardTree:
        """The tree with new weights for some shard numbers. A weight of 0 drains a shard."""
        return ShardTree(
            [
                replace(shard, weight=weights.get(shard.number, shard.weight))
                for shard in self.shards
            ]
        )

    def place(self, key: Column) -> Column:
        """The ``region``, ``rack`` and ``shard`` of a key. Keys are hashed as text, so 7 and '7' agree."""
        paths = {
            (f"{shard.region}@{shard.generation}", shard.rack, str(shard.number)): shard
            for shard in self.shards
            if shard.weight
        }
        key_hash, chosen, parents = xxhash64(key.cast("string")), lit(0), [()]
        for depth in (1, 2, 3):
            weights: dict[tuple[str, ...], float] = {}
            for path, shard in paths.items():
                weights[path[:depth]] = weights.get(path[:depth], 0) + shard.weight
            children: dict[tuple[str, ...], list[str]] = {
                parent: [] for parent in parents
            }
            for node, (path, weight) in enumerate(weights.items()):
                name = f"xxhash64({', '.join(map(literal, path))})"
                children[path[:-1]].append(
                    f"named_struct('node', {node}, 'name', {name}, 'weight', {float(weight)}D)"
                )
            level = expr(
                f"array({', '.join(f'array({", ".join(some)})' for some in children.values())})"
            )
            chosen, parents = _select_weighted_child(
                get(level, chosen), key_hash
            ), list(weights)
        leaves = (
            f"named_struct('region', {literal(leaf.region)}, 'rack', {literal(leaf.rack)}, 'shard', {leaf.number})"
            for leaf in paths.values()
        )
        return get(expr(f"array({', '.join(leaves)})"), chosen)


def _select_weighted_child(children: Column, key_hash: Column) -> Column:
    """The child with the highest ``ln(u) / weight``, which each is in proportion to its weight."""

    def draw(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(child["name"], key_hash), 11) + 1
        ) / float(2**53)
        return struct(ln(uniform) / child["weight"], child["node"].alias("node"))

    return array_max(transform(children, draw))["node"]


def assign_shards(
    rows: DataFrame, tree: ShardTree, key_column: str = "doc_id"
) -> DataFrame:
    """The rows with their ``region``, ``rack`` and ``shard``, and their ``slot`` there, gapless from 0.

    Slots follow a hash of the key, so a shard reads in shuffled order. They are counted within slices
    of that order and then offset, so that no task sorts a whole shard.

    Rows with equal keys, null included, share a shard and take consecutive slots, in the order of a
    hash of their contents. Columns of the four names are replaced, and an empty table gives an empty one.
    """
    others = rows.drop("region", "rack", "shard", "slot").columns
    key = named(key_column)
    slices = _SLICES_PER_TASK * get_shuffle_partitions(rows) // len(tree.shards) + 1
    placed = rows.select(
        struct(*map(named, others)).alias("row"),
        key.alias("key"),
        xxhash64(lit("slot"), key.cast("string")).alias("draw"),
        tree.place(key).alias("place"),
    ).select("row", "key", "draw", "place.*")
    placed = with_sql(placed, slice=f"shiftright(draw, {64 - slices.bit_length()})")
    earlier = Window.partitionBy("shard").orderBy("slice")
    offsets = aggregate(placed, ["shard", "slice"], size="count(*)").select(
        "shard",
        "slice",
        (F.sum("size").over(earlier) - col("size")).alias("first_slot"),
    )
    # The offsets have one row per shard and slice, however many rows there are.
    sliced = placed.join(broadcast(offsets), ["shard", "slice"])
    contents = xxhash64(col("row").cast("string"))
    within = row_number().over(
        Window.partitionBy("shard", "slice").orderBy("draw", "key", contents)
    )
    return sliced.select(
        "row.*",
        "region",
        "rack",
        "shard",
        (col("first_slot") + within - 1).alias("slot"),
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write the rows of :func:`assign_shards` as Parquet to a new folder, by region, rack and shard.

    Each file is in slot order.
    """
    levels = ("region", "rack", "shard")
    assigned.sortWithinPartitions(*levels, "slot").write.partitionBy(*levels).parquet(
        folder
    )
