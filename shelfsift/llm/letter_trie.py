"""Frequency-vector trie for finding word pairs at edit distance 1 within a single task.

A word's frequency vector counts its letters by group. One edit inserts, deletes or substitutes a letter,
so the vectors of matching words differ by at most one increment and at most one decrement. The trie
branches on one count per level, and the search prunes a path as soon as it exceeds either limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfsift.llm.batches import (
    flatten_binary_column,
    iter_range_chunks,
    lengths_to_offsets,
    offsets_to_parent_indices,
    lookup_sorted,
    find_run_bounds,
)
from shelfsift.llm.words import combined

# Code points are grouped modulo this value, giving two Latin letters per group and spreading out other scripts.
LETTER_GROUPS = 13

# Number of nodes, words or letters processed per vectorised step.
_CHUNK_SIZE = 1 << 16

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


class Letters:
    """The flattened code points of a column of non-empty words."""

    def __init__(self, words: pa.Array):
        self.codes = np.frombuffer(
            flatten_binary_column(words)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(self.lengths)
        self.starts = offsets[:-1]
        self.ends = offsets[1:]
        self.word = offsets_to_parent_indices(offsets)
        self.places = np.arange(len(self.codes)) - self.starts[self.word]

    def frequency_vectors(self) -> np.ndarray:
        """Return a matrix of letter counts with one row per word and one column per letter group."""
        flat_indices = self.word * LETTER_GROUPS + self.codes % LETTER_GROUPS
        counts = np.bincount(flat_indices, minlength=len(self.lengths) * LETTER_GROUPS)
        return counts.astype(np.min_scalar_type(counts.max(initial=0))).reshape(
            -1, LETTER_GROUPS
        )

    def running_hash(self, positions: np.ndarray) -> np.ndarray:
        """Return prefix sums of (letter, position) hashes. The difference of two sums is a substring hash."""
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            combined(self.codes + np.uint64(1), positions.view(np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums

    def remainders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and hashes for each word and each of its distinct single-deletion variants."""
        sums = self.running_hash(self.places)
        shifted_sums = self.running_hash(self.places - 1)
        deletions = find_run_bounds(self.word, self.codes)[:-1]
        words = self.word[deletions]
        deletion_hashes = (
            sums[deletions]
            - sums[self.starts[words]]
            + shifted_sums[self.ends[words]]
            - shifted_sums[deletions + 1]
        )
        word_hashes = sums[self.ends] - sums[self.starts]
        return np.concatenate([np.arange(len(word_hashes)), words]), np.concatenate(
            [word_hashes, deletion_hashes]
        )

    def agreement(
        self, first: np.ndarray, second: np.ndarray, max_lengths: np.ndarray, step: int
    ) -> np.ndarray:
        """Count consecutive matching letters from each pair of offsets, moving by ``step``, up to ``max_lengths``."""
        match_lengths = max_lengths.copy()
        active = np.arange(len(max_lengths))
        for i in range(max_lengths.max(initial=0)):
            is_equal = (
                self.codes[first[active] + step * i]
                == self.codes[second[active] + step * i]
            )
            match_lengths[active[~is_equal]] = i
            if not len(active := active[is_equal & (max_lengths[active] > i + 1)]):
                break
        return match_lengths


@dataclass(frozen=True)
class _TrieLevel:
    """The nodes at one depth, ordered by parent and count.

    Attributes:
        first_child: The offset of each parent's first child, followed by the total number of nodes at this level.
        counts: The letter count on the edge leading to each node.
        edges: Each node's parent and count, encoded as a single integer key.
        is_home: Whether the node is on or below its shard's own prefix path.
    """

    first_child: np.ndarray
    counts: np.ndarray
    edges: np.ndarray
    is_home: np.ndarray


class FrequencyTrie:
    """One trie per shard of words, with shard boundaries given by ``bounds``.

    A shard owns the subtree under one prefix and holds replicas of the subtrees that exceed that prefix by one
    letter, at level ``spent_at``. Two replicated words from the same subtree are compared only in their owning shard.
    """

    def __init__(self, words: pa.Array, bounds: np.ndarray, spent_at: np.ndarray):
        self.letters = Letters(words)
        vectors = self.letters.frequency_vectors()
        node_ids = offsets_to_parent_indices(bounds)
        self._order = np.lexsort([*vectors.T[::-1], node_ids])
        self._n_roots = len(bounds) - 1
        self._base = int(vectors.max()) + 2
        self._levels: list[_TrieLevel] = []
        for depth, counts in enumerate(vectors[self._order].T):
            child_bounds = find_run_bounds(node_ids, counts)
            starts = child_bounds[:-1]
            edges = node_ids[starts] * self._base + counts[starts]
            is_home = spent_at[self._order[starts]] > depth
            self._levels.append(
                _TrieLevel(
                    np.searchsorted(child_bounds, bounds),
                    counts[starts],
                    edges,
                    is_home,
                )
            )
            bounds = child_bounds
            node_ids = offsets_to_parent_indices(child_bounds)
        self._leaf_starts = bounds[:-1]
        self._leaf_sizes = np.diff(bounds)
        self._leaf = np.empty_like(node_ids)
        self._leaf[self._order] = node_ids
        self._leaf_lengths = self.letters.lengths[self._order[self._leaf_starts]]

    def near_leaves(self) -> Pairs:
        """Yield each pair of leaves within the edit budget once, using a vectorised depth-first search.

        ``costs`` is 0 while the paths are identical, 1 once the first has an extra letter, and 2 once it also lacks one.
        """
        roots = np.arange(self._n_roots)
        stack = [(0, roots, roots, np.zeros(self._n_roots, np.int8))]
        while stack:
            depth, nodes, paired_nodes, costs = stack.pop()
            if depth == LETTER_GROUPS:
                yield nodes, paired_nodes
                continue
            level = self._levels[depth]
            child_starts = level.first_child[nodes]
            for pair_indices, children in iter_range_chunks(
                child_starts, level.first_child[nodes + 1] - child_starts, _CHUNK_SIZE
            ):
                stack.append(
                    (
                        depth + 1,
                        *self._affordable(
                            level,
                            children,
                            paired_nodes[pair_indices],
                            costs[pair_indices],
                        ),
                    )
                )

    def _affordable(
        self,
        level: _TrieLevel,
        nodes: np.ndarray,
        parents: np.ndarray,
        costs: np.ndarray,
    ) -> list[np.ndarray]:
        """Pair ``nodes`` with the children of ``parents`` within the remaining edit budget, and update the costs."""
        exact_edges = parents * self._base + level.counts[nodes]
        matches = []
        for delta, is_allowed in (
            (0, (costs > 0) | level.is_home[nodes]),
            (-1, costs == 0),
            (1, costs == 1),
        ):
            allowed = np.flatnonzero(is_allowed)
            found, paired_nodes = lookup_sorted(
                level.edges, exact_edges[allowed] + delta
            )
            matches.append(
                (
                    nodes[allowed[found]],
                    paired_nodes,
                    costs[allowed[found]] + abs(delta),
                )
            )
        return [np.concatenate(column) for column in zip(*matches, strict=True)]

    def near_words(self) -> Pairs:
        """Yield each pair of words at edit distance 1 once.

        A single edit leaves half of a word unchanged, so each word is verified only against words in a candidate
        leaf that share its prefix or suffix. This avoids all-pairs comparison in leaves with many anagrams.
        """
        letters = self.letters
        lengths = self._leaf_lengths
        forward = letters.running_hash(letters.places)
        backward = letters.running_hash(letters.lengths[letters.word] - letters.places)

        def hash_prefix(words: np.ndarray, leaves: np.ndarray) -> np.ndarray:
            return (
                forward[letters.starts[words] + lengths[leaves] // 2]
                - forward[letters.starts[words]]
            )

        def hash_suffix(words: np.ndarray, leaves: np.ndarray) -> np.ndarray:
            return (
                backward[letters.ends[words]]
                - backward[letters.ends[words] - (lengths[leaves] + 1) // 2]
            )

        lookups = {True: self._lookup(hash_prefix), False: self._lookup(hash_suffix)}
        for words, leaves in self._words_with_near_leaves():
            for has_same_prefix, lookup in lookups.items():
                for first, second in lookup(words, leaves):
                    yield self._verified(first, second, has_same_prefix)

    def _words_with_near_leaves(self) -> Pairs:
        """For each candidate leaf pair, yield the words of the smaller leaf paired with the larger leaf."""
        for pair in self.near_leaves():
            smaller, larger = np.where(
                self._leaf_sizes[pair[0]] <= self._leaf_sizes[pair[1]], pair, pair[::-1]
            )
            for pair_indices, positions in iter_range_chunks(
                self._leaf_starts[smaller], self._leaf_sizes[smaller], _CHUNK_SIZE
            ):
                yield self._order[positions], larger[pair_indices]

    def _lookup(self, hash_fn: Callable[..., np.ndarray]) -> Callable[..., Pairs]:
        """Build a lookup function that pairs each word with all words in a given leaf that share its ``hash_fn`` hash."""
        keys = hash_fn(np.arange(len(self._leaf)), self._leaf) + self._leaf.view(
            np.uint64
        )
        sort_order = np.argsort(keys)
        bounds = find_run_bounds(keys[sort_order])
        unique_keys = keys[sort_order[bounds[:-1]]]
        bucket_sizes = np.diff(bounds)

        def lookup(words: np.ndarray, leaves: np.ndarray) -> Pairs:
            found, buckets = lookup_sorted(
                unique_keys, hash_fn(words, leaves) + leaves.view(np.uint64)
            )
            for query_indices, positions in iter_range_chunks(
                bounds[buckets], bucket_sizes[buckets], _CHUNK_SIZE
            ):
                first = words[found[query_indices]]
                second = sort_order[positions]
                is_unique_pair = (first < second) | (
                    self._leaf[first] != self._leaf[second]
                )
                yield first[is_unique_pair], second[is_unique_pair]

        return lookup

    def _verified(
        self, first: np.ndarray, second: np.ndarray, has_same_prefix: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose common prefix and suffix leave at most one letter of the longer word unmatched."""
        letters = self.letters
        lengths = letters.lengths[first], letters.lengths[second]
        prefix_lengths = letters.agreement(
            letters.starts[first], letters.starts[second], np.minimum(*lengths), step=1
        )
        remaining = np.maximum(*lengths) - 1 - prefix_lengths
        suffix_lengths = letters.agreement(
            letters.ends[first] - 1, letters.ends[second] - 1, remaining, step=-1
        )
        is_match = (suffix_lengths == remaining) & (
            (prefix_lengths >= lengths[1] // 2) == has_same_prefix
        )
        return first[is_match], second[is_match]
