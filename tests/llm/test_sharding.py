import math
import zlib
from collections import Counter, defaultdict
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import col

from shelfsift.llm.queries import document_shards
from shelfsift.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, get_executed_plan, table

TREE = ShardTree.regular(regions=3, racks_per_region=2, shards_per_rack=2)
NUM_KEYS = 60_000


def count_shard_moves(spark, old_tree, new_tree):
    """Count the keys assigned to each (old shard, new shard) pair, including keys that do not move."""
    assignments_df = spark.range(NUM_KEYS).select(
        *(tree.place(col("id"))["shard"] for tree in (old_tree, new_tree))
    )
    return Counter(map(tuple, assignments_df.collect()))


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    assignments = sorted((row.shard, row.slot) for row in rows)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = TREE.reweighted({0: 3, 5: 0, 7: 0.5}).grown(
        "region-0", "rack-1", count=2, weight=2
    )
    key_counts = count_shard_moves(spark, tree, tree)
    total_weight = sum(shard.weight for shard in tree.shards)
    for shard in tree.shards:
        assert key_counts[shard.number, shard.number] == pytest.approx(
            NUM_KEYS * shard.weight / total_weight, rel=0.08
        )


def test_adding_shard_only_moves_rows_to_new_shard(spark):
    old_tree = TREE
    for shard_number, (region, rack) in enumerate(
        [("region-1", "rack-0"), ("region-1", "new"), ("new", "new")], 12
    ):
        new_tree = old_tree.grown(region, rack)
        assert {
            new
            for old, new in count_shard_moves(spark, old_tree, new_tree)
            if old != new
        } == {shard_number}
        old_tree = new_tree


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    rack_moves = {
        move
        for move in count_shard_moves(spark, TREE, TREE.reweighted({0: 1.5, 1: 0.5}))
        if move[0] != move[1]
    }
    assert rack_moves == {(1, 0)}
    region_moves = {
        move
        for move in count_shard_moves(spark, TREE, TREE.reweighted({0: 2}))
        if move[0] != move[1]
    }
    assert {new for _, new in region_moves} <= {0, 1, 2, 3}


def test_assigns_corpus_documents_to_shards(spark, corpus):
    result_df = document_shards(spark, corpus)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "SinglePartition" not in get_executed_plan(result_df)
    rows = result_df.collect()
    texts = {row["doc_id"]: row["text"].encode() for row in table(corpus, "documents")}
    expected = [
        (doc_id, len(texts[doc_id]) + 8, zlib.crc32(texts[doc_id]), "key")
        for doc_id in sorted(texts)
    ]
    assert sorted(row[:4] for row in rows) == expected
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(rows)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS, ids=[None, None, 1, 1, -(2**63), 2**63 - 1, 5, 6]
    )
    write_shards(assign_shards(docs_df, TREE), str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    written_counts = Counter((row.doc_id, row.text, row["a.b"]) for row in written_rows)
    assert written_counts == Counter((*row[:2], "x") for row in docs_df.collect())
    assert len({(row.doc_id, row.shard) for row in written_rows}) == 6
    assert_contiguous_slots(written_rows)
    assert assign_shards(docs_df.limit(0), TREE).collect() == []


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b"), Shard(0, "a", "c")]]
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_assignments_match_reference_tree_traversal(spark):
    def hash_values(*values):
        parts = (
            value.encode() if isinstance(value, str) else value.to_bytes(8, "little")
            for value in values
        )
        return reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)

    def select_shard(key, shards, depth=1):
        subtrees = defaultdict(list)
        for shard in shards:
            subtrees[
                (f"{shard.region}@{shard.generation}", shard.rack, str(shard.number))[
                    :depth
                ]
            ].append(shard)

        def compute_rendezvous_score(path):
            uniform = (
                (hash_values(hash_values(*path), hash_values(str(key))) >> 11) + 1
            ) / 2**53
            return math.log(uniform) / sum(shard.weight for shard in subtrees[path])

        selected_shards = subtrees[max(subtrees, key=compute_rendezvous_score)]
        return (
            selected_shards[0].number
            if depth == 3
            else select_shard(key, selected_shards, depth + 1)
        )

    tree = TREE.reweighted({0: 3, 7: 0.5}).grown("region-0", "rack-1", count=2)
    assigned_rows = assign_shards(spark.range(500), tree, "id").collect()
    assert {row.id: row.shard for row in assigned_rows} == {
        key: select_shard(key, tree.shards) for key in range(500)
    }


def test_slots_for_duplicate_ids_are_independent_of_row_order(spark):
    forward_rows, reversed_rows = (
        assign_shards(documents(spark, texts, [1] * 4), TREE).collect()
        for texts in ("abcd", "dcba")
    )
    assert sorted(forward_rows) == sorted(reversed_rows)
