"""Map rare spellings to common words at edit distance one.

Similar words are found with a distributed frequency-vector trie (see :mod:`~shelfsift.llm.letter_trie`).
Its top levels are traversed by shuffling: each word is routed by its letter counts, and at each level a
copy spends its one-edit budget to follow the count minus one. Two similar words thus share exactly one
shard, keyed by their element-wise minimum counts, where a task searches the remaining levels.
Only oversized shards are split further.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from shelfsift.llm.batches import Batches, rebatch_by_group
from shelfsift.llm.frames import (
    select_id_and_text,
    repartition_and_sort,
    stepwise,
    sanitize_text,
)
from shelfsift.llm.letter_trie import LETTER_GROUPS, FrequencyTrie, Letters
from shelfsift.llm.words import combined
from shelfsift.operators.rows import aggregate, union_all, with_sql
from shelfsift.session import materialize

# Trie levels traversed by each shuffle, starting from the root.
_LEVEL_RANGES = (range(0, 5), range(5, 9), range(9, LETTER_GROUPS))

# Sentinel ``spent_at`` value for a word whose edit budget is unspent: one past the last level.
_BUDGET_UNSPENT = LETTER_GROUPS


def extract_words(
    documents: DataFrame,
    least_length: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``least_length`` Latin-1 letters, lowercasing A-Z.

    Null and empty texts yield no words. Duplicate rows and rows with a null id are included.
    """
    pattern = rf"[A-Za-zÀ-ÿ]{{{max(least_length, 1)},}}"
    words = select_id_and_text(documents, id_column, text_column).selectExpr(
        "doc_id", f"explode(regexp_extract_all(text, r'{pattern}', 0)) AS word"
    )
    # translate() is slow, so skip it for words that are already lowercase, as most are.
    lowercase_sql = f"translate(word, '{ascii_uppercase}', '{ascii_lowercase}')"
    return with_sql(words, word=f"if(lower(word) = word, word, {lowercase_sql})")


@stepwise
def spelling_variants(
    occurrences: DataFrame,
    *,
    least_length: int = 7,
    least_count: int = 2,
    dominance: int = 10,
    word_column: str = "word",
    letters_per_shard: int = 500_000,
) -> DataFrame:
    """Find the canonical spelling of each distinct ``word`` that meets the minimum length and count ``n``.

    ``n_near`` is the number of similar words, meaning those that differ by one inserted, deleted or
    substituted code point. ``form`` is the most frequent of them, with ties broken lexicographically,
    provided its count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null.
    ``root`` is the end of the chain of forms, which may be the word itself.

    Each input row is one occurrence, so duplicates are counted. Null and empty words are ignored, and
    there is no maximum word length. Other columns are not read. Empty input returns an empty DataFrame.
    ``letters_per_shard`` limits memory use per task and does not affect the result.

    Raises:
        ValueError: If ``dominance`` is not greater than 1, since forms could then contain cycles.
    """
    if dominance <= 1:
        raise ValueError("A form must be commoner than its variants")
    words = occurrences.select(sanitize_text(word_column).alias("word")).filter(
        length("word") >= max(least_length, 1)
    )
    vocabulary = materialize(
        aggregate(words, ["word"], n="count(*)").filter(col("n") >= least_count),
        "vocabulary",
    )
    shard_matches = repartition_and_sort(
        _shard_vocabulary(vocabulary, letters_per_shard), "shard"
    ).mapInArrow(
        partial(_find_similar_words, dominance=dominance),
        "word string, n long, n_near long, form string, form_n long",
    )
    merged = aggregate(
        union_all([shard_matches, vocabulary]),
        ["word", "n"],
        n_near="coalesce(sum(n_near), 0)",
        best="min(struct(-form_n AS rarity, form)) FILTER (WHERE form IS NOT NULL)",
    )
    forms = materialize(
        merged.selectExpr("word", "best.form", "n", "n_near", "-best.rarity AS form_n"),
        "forms",
    )
    # Only frequent words can be another word's form, so only they can be intermediate nodes in a chain.
    roots = _resolve_chain_roots(
        forms.filter(f"form IS NOT NULL AND n >= {dominance * least_count}")
    )
    resolved = _advance_roots(with_sql(forms, root="coalesce(form, word)"), roots)
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def _shard_vocabulary(vocabulary: DataFrame, letters_per_shard: int) -> DataFrame:
    """Replicate each word to every ``shard`` that may contain a similar word.

    ``spent_at`` is the level at which the copy spent its edit budget. Shards that are still oversized at the
    leaves consist of anagrams. They are split by single-deletion key, of which similar words share exactly one.
    """
    pending = with_sql(vocabulary, shard="0L", spent_at=f"{_BUDGET_UNSPENT}Y")
    shards = []
    for levels in _LEVEL_RANGES:
        rows = materialize(
            _map_batches(pending, partial(_descend, levels=levels)), "subtrees"
        )
        shard_sizes = aggregate(
            rows, ["shard"], letters="sum(length(word))", words="count(*)"
        )
        oversized = materialize(
            shard_sizes.filter(f"letters > {letters_per_shard} AND words > 1"),
            "crowded",
        )
        if oversized.isEmpty():
            return union_all([*shards, rows])
        shards.append(rows.join(oversized, "shard", "left_anti"))
        pending = rows.join(oversized, "shard", "left_semi")
    return union_all([*shards, _map_batches(pending, _split_anagrams)])


def _map_batches(
    rows: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    return rows.mapInArrow(lambda batches: map(transform, batches), rows.schema)


def _build_shard_batch(
    rows: pa.RecordBatch, indices: np.ndarray, shards: np.ndarray, spent_at: np.ndarray
) -> pa.RecordBatch:
    columns = {name: rows[name].take(indices) for name in ("word", "n")}
    return pa.record_batch(
        {**columns, "shard": shards.view(np.int64), "spent_at": spent_at}
    ).select(rows.column_names)


def _descend(rows: pa.RecordBatch, levels: range) -> pa.RecordBatch:
    indices = np.arange(len(rows))
    vectors = Letters(rows["word"]).frequency_vectors()
    shards = rows["shard"].to_numpy().view(np.uint64)
    spent_at = rows["spent_at"].to_numpy()
    for level in levels:
        counts = vectors[indices, level].astype(np.uint64)
        to_replicate = np.flatnonzero((spent_at == _BUDGET_UNSPENT) & (counts > 0))
        shards = combined(
            np.append(shards, shards[to_replicate]),
            np.append(counts, counts[to_replicate] - 1) + 1,
        )
        indices = np.append(indices, indices[to_replicate])
        spent_at = np.append(spent_at, np.full(len(to_replicate), level, np.int8))
    return _build_shard_batch(rows, indices, shards, spent_at)


def _split_anagrams(rows: pa.RecordBatch) -> pa.RecordBatch:
    indices, deletion_hashes = Letters(rows["word"]).remainders()
    shards = combined(
        rows["shard"].to_numpy().view(np.uint64)[indices], deletion_hashes
    )
    return _build_shard_batch(
        rows, indices, shards, rows["spent_at"].to_numpy()[indices]
    )


def _find_similar_words(batches: Batches, dominance: int) -> Batches:
    """Yield the match count and best form for each word that has similar words in a shard."""
    for rows, bounds in rebatch_by_group(batches, "shard"):
        frequency_order = pc.sort_indices(
            rows, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        ranks = np.argsort(frequency_order)
        n_near = np.zeros(len(rows), np.int64)
        best_rank = ranks.copy()
        for pair in FrequencyTrie(
            rows["word"], bounds, rows["spent_at"].to_numpy()
        ).near_words():
            for indices, neighbours in (pair, pair[::-1]):
                np.add.at(n_near, indices, 1)
                np.minimum.at(best_rank, indices, ranks[neighbours])
        indices = np.flatnonzero(n_near)
        counts = rows["n"].to_numpy()
        best_indices = frequency_order[best_rank[indices]]
        form_indices = pa.array(
            best_indices, mask=counts[best_indices] < dominance * counts[indices]
        )
        yield pa.record_batch(
            {
                "word": rows["word"].take(indices),
                "n": counts[indices],
                "n_near": n_near[indices],
                "form": rows["word"].take(form_indices),
                "form_n": rows["n"].take(form_indices),
            }
        )


def _resolve_chain_roots(forms: DataFrame) -> DataFrame:
    """Resolve each ``word`` to the ``root`` of its chain by pointer jumping, doubling the distance each pass."""
    roots = materialize(forms.selectExpr("word", "form AS root"), "chains")
    while not roots.join(
        roots.selectExpr("word AS root"), "root", "left_semi"
    ).isEmpty():
        roots = materialize(_advance_roots(roots, roots), "chains")
    return roots


def _advance_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(
        roots.selectExpr("word AS root", "root AS further"), "root", "left"
    )
    return with_sql(joined, root="coalesce(further, root)").drop("further")
