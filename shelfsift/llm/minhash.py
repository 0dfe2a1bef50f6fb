"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each document is indexed by the (coordinate, value) pairs of its signature, called keys. Two documents
form a candidate pair if enough of their keys collide, and are linked if the exact Jaccard similarity
of their shingle sets meets the threshold. Three optimizations shrink the join without losing candidates:

- Prefix filtering: candidates must share one of their rarest keys, so only those posting lists are
  merged. Most documents have so many unique keys that they are pruned entirely.
- Early termination: the remaining, longer posting lists are probed only for the pairs already found,
  and a pair is dropped as soon as it cannot reach the threshold.
- Leader clustering: each member of a posting list is first compared only with its most representative
  member. This links a group of duplicates in linear time, and the merge then skips pairs within the group.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from shelfsift.llm.batches import (
    Batches,
    iter_chunk_slices,
    build_list_column,
    flatten_list_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_bounds,
    iter_text_chunks,
)
from shelfsift.llm.components import find_connected_components
from shelfsift.llm.frames import (
    select_id_and_text,
    named,
    deduplicate_by_id,
    stepwise,
    sanitize_text,
)
from shelfsift.llm.tiles import (
    PairBatches,
    compare_in_tiles,
    find_dense_clusters,
    get_tile_side_bounds,
    assign_tiles,
)
from shelfsift.llm.words import TokenizedTexts, reduce_sliding_windows
from shelfsift.operators.graph import relabel_by_component
from shelfsift.operators.rows import aggregate, join_lookup, with_sql
from shelfsift.session import materialize

# The low bits of a key store its coordinate index.
_COORDINATE_MASK = 1023

_CHUNK_BYTES = 1 << 19
_PAIRS_PER_CHUNK = 1 << 16
_COORDINATES_PER_CHUNK = 32

# Target size of a posting-list block and the fixed overhead per document, both in shingles.
_BLOCK_SHINGLES = 300_000
_DOCUMENT_SHINGLES = 1000


@stepwise
def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    coordinates: int = 128,
    miss_chance: float = 1e-5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag.

    Text is split on ASCII whitespace, with A to Z lowercased. Shingles are n-grams of ``shingle_words``
    words; a shorter text forms a single shingle. Documents are linked if the Jaccard similarity of their
    shingle sets is at least ``percent`` percent. Each connected component is identified by its lowest
    id, which is the document kept. A pair exactly at the threshold is missed with probability at most
    ``miss_chance``; pairs below it are never linked.

    Null or blank texts have no shingles and are never linked. Rows with a null id are dropped.
    Rows that share an id are deduplicated, keeping the one with the lowest text hash.
    Other columns are not read, and empty input produces empty output.
    """
    if (
        shingle_words < 1
        or not 0 < percent <= 100
        or not 0 < coordinates <= _COORDINATE_MASK + 1
    ):
        raise ValueError(
            "Expected at least one word, 1 to 100 percent and 1 to 1024 coordinates"
        )
    matches = match_threshold(coordinates, percent / 100, miss_chance)
    texts = with_sql(
        select_id_and_text(documents, id_column, text_column),
        text_hash="xxhash64(text)",
    )
    members = _screened(texts, shingle_words, coordinates, matches)
    deduped_texts = deduplicate_by_id(texts, "doc_id", col("text_hash")).drop(
        "text_hash"
    )
    candidates = materialize(
        members.filter("prefix IS NOT NULL").join(deduped_texts, "doc_id"), "suspects"
    )

    leader_links = materialize(
        _links_to_leaders(candidates, matches, shingle_words, percent), "links"
    )
    remaining_links = compare_in_tiles(
        _tile_unresolved_lists(candidates, find_connected_components(leader_links)),
        candidates.select("node", "text"),
        partial(_find_colliding_pairs, matches, percent),
        partial(_verify_candidate_pairs, shingle_words, percent),
        "a long, b long",
    )
    components = find_connected_components(
        leader_links.unionByName(materialize(remaining_links, "links"))
    )

    members = members.selectExpr(
        "doc_id", "n_shingles", "coalesce(node, doc_id) AS component_id"
    )
    return with_sql(
        relabel_by_component(members, "component_id", components),
        kept="doc_id = component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Keep one row per group found by :func:`near_duplicate_groups`, preserving all input columns."""
    groups = near_duplicate_groups(
        documents, id_column=id_column, text_column=text_column, **options
    )
    retained_ids = groups.filter("kept").select(col("doc_id").alias(id_column))
    deduped_docs = deduplicate_by_id(
        documents, id_column, xxhash64(sanitize_text(text_column))
    )
    return deduped_docs.join(retained_ids, id_column, "left_semi").select(
        *map(named, documents.columns)
    )


def match_threshold(coordinates: int, similarity: float, miss_chance: float) -> int:
    """Return the highest collision threshold whose false-negative rate at ``similarity`` is within ``miss_chance``."""
    probabilities = (
        math.comb(coordinates, count)
        * similarity**count
        * (1 - similarity) ** (coordinates - count)
        for count in range(coordinates)
    )
    return max(
        1, sum(cumulative <= miss_chance for cumulative in accumulate(probabilities))
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit fingerprints of each text's distinct shingles."""
    sets = []
    for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES):
        words = TokenizedTexts(pc.ascii_lower(texts[chunk_slice]))
        hashes = words.fingerprints()
        shingles = reduce_sliding_windows(hashes, shingle_words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < shingle_words:
                sets.append(reduce_sliding_windows(hashes[start:end], end - start))
            else:
                sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
                sets.append(
                    sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                )
    return sets


@stepwise
def _screened(
    texts: DataFrame, shingle_words: int, coordinates: int, matches: int
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``node``, the lowest id with the same non-empty shingle set.

    ``signature`` and ``prefix`` are populated only for nodes that may have a near-duplicate.
    """
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, signature array<long>"
    sketches = texts.mapInArrow(
        partial(_compute_sketches, shingle_words, coordinates), schema
    )
    sketches = materialize(
        deduplicate_by_id(sketches, "doc_id", col("text_hash")), "sketches"
    )
    nodes = deduplicate_by_id(
        sketches.filter("n_shingles > 0"), "digest", col("doc_id")
    )
    nodes = materialize(
        nodes.selectExpr("digest", "doc_id AS node", "signature"), "sets"
    )
    candidates = materialize(_apply_prefix_filter(nodes, matches), "prefixes").join(
        nodes.drop("digest"), "node"
    )
    members = join_lookup(
        sketches.select("doc_id", "n_shingles", "digest"),
        nodes.drop("signature"),
        ["digest"],
    )
    return members.drop("digest").join(
        candidates.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )


def _compute_sketches(
    shingle_words: int, coordinates: int, batches: Batches
) -> Batches:
    multipliers = np.random.default_rng(0).integers(
        2**64, size=coordinates, dtype=np.uint64
    ) | np.uint64(1)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        sets = shingle_sets(chunk["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles, starts = (
            np.concatenate(sets),
            lengths_to_offsets(sizes[sizes > 0])[:-1],
        )
        min_hashes = np.stack(
            [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers],
            axis=1,
        )
        keys = min_hashes.view(np.int64) << _COORDINATE_MASK.bit_length() | np.arange(
            coordinates
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_shingles": sizes,
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signature": build_list_column(
                    lengths_to_offsets(sizes > 0) * coordinates, keys.ravel()
                ),
            }
        )


def _apply_prefix_filter(nodes: DataFrame, matches: int) -> DataFrame:
    """Return nodes with at least ``matches`` shared keys, each with a ``prefix`` of its rarest shared keys.

    ``commonness`` is the total length of a node's posting lists, highest for the original in a group of duplicates.
    """
    postings = nodes.selectExpr("node", "explode(signature) AS key")
    shared_keys = materialize(
        aggregate(postings, ["key"], length="count(*)").filter("length > 1"), "lists"
    )
    by_node = postings.join(shared_keys, "key").repartition("node")
    ranked = aggregate(
        by_node,
        ["node"],
        keys="sort_array(collect_list(struct(length, key))).key",
        commonness="sum(length)",
    )
    return ranked.filter(f"size(keys) >= {matches}").selectExpr(
        "node", "commonness", f"slice(keys, 1, size(keys) - {matches} + 1) AS prefix"
    )


def _links_to_leaders(
    candidates: DataFrame, matches: int, shingle_words: int, percent: int
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Batches:
        for pairs in iter_text_chunks(batches, _CHUNK_BYTES):
            leaders = pairs["leader_text"].dictionary_encode()
            leader_sets = shingle_sets(leaders.dictionary, shingle_words)
            sets = zip(
                shingle_sets(pairs["text"], shingle_words), leaders.indices.to_pylist()
            )
            is_link = [
                _meets_jaccard_threshold(shingles, leader_sets[leader], percent)
                for shingles, leader in sets
            ]
            yield pairs.select(["a", "b"]).filter(is_link)

    postings = candidates.selectExpr(
        "node AS a", "commonness", "explode(prefix) AS key"
    )
    leaders = aggregate(postings, ["key"], b="min(struct(-commonness, a)).a")
    pairs = (
        join_lookup(postings, leaders, ["key"], "inner")
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )
    pairs = pairs.join(
        candidates.selectExpr("node AS a", "signature", "text"), "a"
    ).join(
        candidates.selectExpr(
            "node AS b", "signature AS leader_signature", "text AS leader_text"
        ),
        "b",
    )
    colliding_pairs = pairs.filter(
        f"size(array_intersect(signature, leader_signature)) >= {matches}"
    )
    return colliding_pairs.select("a", "b", "text", "leader_text").mapInArrow(
        verify_pairs, "a long, b long"
    )


def _tile_unresolved_lists(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Tile the posting lists that still span multiple components, first merging the lists of each dense cluster."""
    labelled = candidates.selectExpr(
        "node",
        "node AS label",
        "n_shingles",
        "prefix",
        "transform(signature, key -> hash(key)) AS values",
    )
    labelled = materialize(
        relabel_by_component(labelled, "label", components), "labelled"
    )
    labelled = with_sql(
        labelled, group="label", weight=f"n_shingles + {_DOCUMENT_SHINGLES}"
    )
    dense_clusters = find_dense_clusters(
        with_sql(labelled, bucket="explode(prefix)"), _BLOCK_SHINGLES
    )
    with_clusters = join_lookup(labelled, dense_clusters, ["label"])
    list_members = with_sql(with_clusters, label="coalesce(crowd, label)")
    cluster_members = with_sql(
        with_clusters.filter("crowd IS NOT NULL"), prefix="array(crowd)"
    )
    postings = list_members.unionByName(cluster_members).selectExpr(
        "*", "posexplode(prefix) AS (place, bucket)"
    )
    label_weights = aggregate(postings, ["bucket", "label"], weight="sum(weight)")
    bucket_stats = aggregate(
        label_weights,
        ["bucket"],
        largest="max(struct(weight, label)).label",
        largest_blocks=f"ceil(max(weight) / {_BLOCK_SHINGLES})",
        other_blocks=f"ceil((sum(weight) - max(weight)) / {_BLOCK_SHINGLES})",
    )
    rarer_coords_expr = f"transform(slice(prefix, 1, place), key -> CAST(key & {_COORDINATE_MASK} AS short))"
    members = with_sql(postings, rarer=rarer_coords_expr).drop("prefix", "place")
    tiles = assign_tiles(
        join_lookup(
            members, bucket_stats.filter("other_blocks > 0"), ["bucket"], "inner"
        )
    )
    return tiles.selectExpr(
        "tile",
        "is_left",
        "is_right",
        "node",
        "group AS label",
        "n_shingles",
        "values",
        "rarer",
    )


def _find_colliding_pairs(
    matches: int, percent: int, rows: pa.RecordBatch, bounds: np.ndarray
) -> PairBatches:
    """Yield cross-component pairs with at least ``matches`` collisions, each from its rarest shared posting list."""
    labels = rows["label"].to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    signatures = rows["values"].flatten().to_numpy().reshape(rows.num_rows, -1)
    coordinates = signatures.shape[1]
    rarer_coords, offsets = flatten_list_column(rows["rarer"])
    is_rarer = np.zeros(signatures.shape, bool)
    is_rarer[offsets_to_parent_indices(offsets), rarer_coords.to_numpy()] = True

    row_indices = np.arange(rows.num_rows)
    tiles = offsets_to_parent_indices(bounds)
    left_ends, right_starts = get_tile_side_bounds(rows, bounds)
    range_starts = np.maximum(row_indices + 1, right_starts[tiles])
    counts = np.where(
        row_indices < left_ends[tiles], bounds[1:][tiles] - range_starts, 0
    )
    for start, end in pairwise(
        find_run_bounds(lengths_to_offsets(counts)[:-1] // _PAIRS_PER_CHUNK)
    ):
        left = np.repeat(row_indices[start:end], counts[start:end])
        right = concat_ranges(range_starts[start:end], counts[start:end])
        size_mask = 100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(
            sizes[left], sizes[right]
        )
        is_candidate = size_mask & (labels[left] != labels[right])
        mismatches = np.zeros(len(left), np.int64)
        for coord_start in range(0, coordinates, _COORDINATES_PER_CHUNK):
            left = left[is_candidate]
            right = right[is_candidate]
            mismatches = mismatches[is_candidate]
            coord_slice = slice(coord_start, coord_start + _COORDINATES_PER_CHUNK)
            collides = signatures[left, coord_slice] == signatures[right, coord_slice]
            mismatches += (~collides).sum(axis=1)
            is_candidate = (mismatches <= coordinates - matches) & ~(
                collides & is_rarer[left, coord_slice]
            ).any(axis=1)
        yield left[is_candidate], right[is_candidate]


def _verify_candidate_pairs(
    shingle_words: int, percent: int, rows: pa.RecordBatch, pairs: PairBatches
) -> pa.RecordBatch:
    """Link components whose pairs meet the Jaccard threshold, using union-find to skip those already merged."""
    sets = shingle_sets(rows["text"], shingle_words)
    labels = rows["label"].to_pylist()
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while label in parents:
            parents[label] = parents.get(parents[label], parents[label])
            label = parents[label]
        return label

    for left_indices, right_indices in pairs:
        for left, right in zip(left_indices.tolist(), right_indices.tolist()):
            left_root = find_root(labels[left])
            right_root = find_root(labels[right])
            if left_root != right_root and _meets_jaccard_threshold(
                sets[left], sets[right], percent
            ):
                parents[max(left_root, right_root)] = min(left_root, right_root)
    return pa.record_batch(
        {
            "a": pa.array(parents.keys(), pa.int64()),
            "b": pa.array(parents.values(), pa.int64()),
        }
    )


def _meets_jaccard_threshold(
    shingles: np.ndarray, other: np.ndarray, percent: int
) -> bool:
    merged = np.sort(np.concatenate([shingles, other]), kind="stable")
    intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return 100 * intersection_size >= percent * (len(merged) - intersection_size)
