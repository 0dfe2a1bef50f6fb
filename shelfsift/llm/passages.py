"""Removal of duplicate passages using sharded Aho-Corasick automata.

1. Filter. Identical word windows have the same *anchor* (minimizer), the minimum hash of their shorter
   n-grams. There are far fewer anchors than windows, and only windows with a duplicate anchor are candidates.
2. Verify. Duplicate windows that always co-occur are chained into a passage. The passage is extracted
   from its first and last occurrences, and is accepted only if the two texts match.
3. Locate. Documents are partitioned into shards of bounded size, with similar ones co-located. Each shard
   compiles the passages that can occur in it into automata, and streams its documents through them.

After filtering, even a passage found in a third of all documents is only one row per shard in each shuffle.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from shelfsift.llm.batches import (
    Batches,
    iter_chunk_slices,
    flatten_list_column,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_bounds,
    iter_text_chunks,
)
from shelfsift.llm.frames import (
    select_id_and_text,
    named,
    deduplicate_by_id,
    get_shuffle_partitions,
    repartition_and_sort,
    stepwise,
    sanitize_text,
)
from shelfsift.llm.words import TokenizedTexts, reduce_sliding_windows
from shelfsift.operators.rows import aggregate, join_lookup
from shelfsift.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 2 << 20

# Bytes of passage text per automaton. The automaton uses roughly 30 times as much memory.
_AUTOMATON_BYTES = 2 << 20

# An automaton scans a node's edges linearly, so each word is encoded as two characters from small
# alphabets rather than one from a large alphabet. Disjoint alphabets keep matches on word boundaries.
_FIRST_LETTERS, _SECOND_ALPHABET = 64, 0x10000

_REMOVAL_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("n_removed", pa.int64()),
        ("kept_text", pa.string()),
    ]
)


def remove_repeated_passages(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Remove the passages found by :func:`repeated_passages` from each text and add ``n_removed``.

    Texts without a duplicate passage, including nulls, are unchanged. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the row with the lowest text hash. An existing
    ``n_removed`` column is replaced, and empty input produces empty output.
    """
    removals = repeated_passages(
        documents, id_column=id_column, text_column=text_column, **options
    )
    deduplicated = deduplicate_by_id(
        documents, id_column, xxhash64(sanitize_text(text_column))
    ).drop("n_removed")
    keyed = deduplicated.select(
        named(id_column).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    columns = {name: col("row")[name] for name in deduplicated.columns}
    columns[text_column] = coalesce("kept_text", columns[text_column])
    columns["n_removed"] = coalesce("n_removed", lit(0))
    return keyed.join(removals, "doc_id", "left").select(
        *(value.alias(name) for name, value in columns.items())
    )


@stepwise
def repeated_passages(
    documents: DataFrame,
    *,
    window: int = 50,
    shard_words: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find documents with ``window`` consecutive words that also occur elsewhere in the same or another document.

    Words are split on ASCII whitespace and compared exactly. Every occurrence is reported, including
    the first. Returns ``doc_id``, the duplicate ``spans`` as word indices, their total length
    ``n_removed``, and ``kept_text``, the text without those words and their trailing whitespace.

    Null texts and texts shorter than the window produce no row. Rows with a null id are ignored. Rows that
    share an id count as one document, the one with the lowest text hash, and do not match each other.
    """
    if window < 1 or shard_words < 1:
        raise ValueError("The window and the shards must hold at least one word")
    candidates = _suspects(
        select_id_and_text(documents, id_column, text_column), window, shard_words
    )
    schema = (
        "fingerprint long, shard int, copies int, first_doc long, first_start int, last_doc long,"
        " last_start int, lowest_next int, highest_next int"
    )
    windows = materialize(
        candidates.mapInArrow(partial(_preaggregate_window_counts, window), schema),
        "windows",
    )
    runs = materialize(_chain_windows(windows, window), "runs")
    passages = materialize(_verify_passages(runs, candidates), "passages")
    shard_passages = (
        windows.select("fingerprint", "shard")
        .join(passages, "fingerprint")
        .select("shard", "passage")
    )
    shards = (
        candidates.select("shard", "doc_id", "text")
        .groupBy("shard")
        .cogroup(shard_passages.groupBy("shard"))
    )
    return shards.applyInArrow(
        _remove_shard_passages,
        "doc_id long, spans array<struct<start: long, end: long>>, n_removed long, kept_text string",
    )


@stepwise
def _suspects(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return documents with duplicate anchors and their window ranges (``stretches``), partitioned by ``shard``."""
    schema = "doc_id long, n_words int, anchor long, start int, length int"
    anchors = materialize(
        texts.filter("doc_id IS NOT NULL").mapInArrow(
            partial(_extract_anchors, window), schema
        ),
        "anchors",
    )
    duplicate_anchors = (
        aggregate(anchors, ["anchor"], copies="count(*)")
        .filter("copies > 1")
        .drop("copies")
    )
    candidates = aggregate(
        join_lookup(anchors, duplicate_anchors, ["anchor"], "left_semi").repartition(
            "doc_id"
        ),
        ["doc_id"],
        stretches="collect_list(struct(start, length))",
        n_words="max(n_words)",
        kin="min(anchor)",
    )
    candidates = materialize(candidates, "stretches")

    # Duplicate documents usually have the same minimum anchor. Co-locate them so they share a shard's passages.
    total_words = candidates.agg(F.sum("n_words")).first()[0] or 1
    n_shards = max(get_shuffle_partitions(texts), total_words // shard_words + 1)
    salt_counts = aggregate(
        candidates, ["kin"], parts=f"ceil(sum(n_words) / {total_words / n_shards / 2}D)"
    )
    assignments = join_lookup(candidates, salt_counts, ["kin"], "inner").selectExpr(
        "doc_id",
        "stretches",
        f"CAST(pmod(hash(kin) + pmod(xxhash64(doc_id), parts), {n_shards}) AS int) AS shard",
    )
    return repartition_and_sort(
        deduplicate_by_id(texts, "doc_id", xxhash64("text")).join(
            assignments, "doc_id"
        ),
        "shard",
        "doc_id",
    )


def _extract_anchors(window: int, batches: Batches) -> Batches:
    """Emit one row per range of consecutive windows anchored on the same n-gram occurrence."""
    ngram_size = max(1, window // 3)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        words = TokenizedTexts(chunk["text"])
        ngram_hashes = reduce_sliding_windows(words.fingerprints(), ngram_size).view(
            np.int64
        )
        counts = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        rows = np.repeat(np.arange(len(counts)), counts)
        anchors = reduce_sliding_windows(
            ngram_hashes, window - ngram_size + 1, np.minimum
        )[starts]
        # A range ends when its anchor slides out of the window, even if the next anchor has the same hash.
        anchor_expires = ngram_hashes[starts] == anchors
        bounds = find_run_bounds(
            rows, anchors, np.cumsum(anchor_expires) - anchor_expires
        )
        starts = starts[bounds[:-1]]
        rows = rows[bounds[:-1]]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "n_words": words.counts[rows].astype(np.int32),
                "anchor": anchors[bounds[:-1]],
                "start": (starts - words.offsets[rows]).astype(np.int32),
                "length": np.diff(bounds).astype(np.int32),
            }
        )


def _preaggregate_window_counts(window: int, batches: Batches) -> Batches:
    """Pre-aggregate candidate window counts within each shard before the shuffle."""
    for batch in batches:
        for start, end in pairwise(find_run_bounds(batch["shard"].to_numpy())):
            yield from (
                _count_windows(chunk, window)
                for chunk in iter_text_chunks([batch[start:end]], 2 * _CHUNK_BYTES)
            )


def _count_windows(documents: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts(documents["text"])
    hashes = words.fingerprints()
    ranges, offsets = flatten_list_column(documents["stretches"])
    lengths = ranges.field("length").to_numpy()
    positions = concat_ranges(ranges.field("start").to_numpy(), lengths)
    rows = np.repeat(offsets_to_parent_indices(offsets), lengths)
    is_candidate = np.zeros(len(hashes), bool)
    is_candidate[
        (words.offsets[rows] + positions)[positions + window <= words.counts[rows]]
    ] = True

    starts = np.flatnonzero(is_candidate)
    rows = offsets_to_parent_indices(words.offsets)[starts]
    doc_ids = documents["doc_id"].to_numpy()[rows]
    fingerprints = reduce_sliding_windows(hashes, window).view(np.int64)[starts]
    positions = (starts - words.offsets[rows]).astype(np.int32)
    has_next = positions + window < words.counts[rows]
    next_word_hashes = np.where(
        has_next, hashes.take(starts + window, mode="clip"), 0
    ).astype(np.int32)

    order = np.lexsort((doc_ids, fingerprints))
    bounds = find_run_bounds(fingerprints[order])
    first = order[bounds[:-1]]
    last = order[bounds[1:] - 1]
    window_stats = {
        "fingerprint": fingerprints[first],
        "shard": documents["shard"].take(rows[first]),
        "copies": np.diff(bounds).astype(np.int32),
        "first_doc": doc_ids[first],
        "first_start": positions[first],
        "last_doc": doc_ids[last],
        "last_start": positions[last],
        "lowest_next": np.minimum.reduceat(next_word_hashes[order], bounds[:-1]),
        "highest_next": np.maximum.reduceat(next_word_hashes[order], bounds[:-1]),
    }
    # Sort by first occurrence so that the position columns compress well.
    return pa.record_batch(window_stats).take(np.argsort(first))


def _chain_windows(window_counts: DataFrame, window: int) -> DataFrame:
    """Chain duplicate windows that always co-occur into runs, with their ``length`` and first and last positions.

    A window is chained to its predecessor if the predecessor is always followed by the same word and both
    have the same count. Any occurrence of one window therefore implies an occurrence of the whole run.
    """
    duplicates = aggregate(
        window_counts,
        ["fingerprint"],
        copies="sum(copies)",
        doc_id="min(first_doc)",
        start="min_by(first_start, first_doc)",
        other_doc="max(last_doc)",
        other_start="max_by(last_start, last_doc)",
        goes_on_alike="min(lowest_next) = max(highest_next)",
    ).filter("copies > 1")
    doc_spec = Window.partitionBy("doc_id").orderBy("start")
    is_chained = (
        lag("goes_on_alike").over(doc_spec)
        & (lag("start").over(doc_spec) == col("start") - 1)
        & (lag("copies").over(doc_spec) == col("copies"))
    )
    flagged = duplicates.withColumn("opens_run", ~coalesce(is_chained, lit(False)))
    cumulative_spec = doc_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = flagged.withColumn(
        "run_start", F.max(when(col("opens_run"), col("start"))).over(cumulative_spec)
    )
    return aggregate(
        runs,
        ["doc_id", "run_start"],
        fingerprint="min_by(fingerprint, start)",
        length=f"CAST(count(*) + {window - 1} AS int)",
        other_doc="min(other_doc)",
        other_start="min(other_start)",
    )


def _verify_passages(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``passage`` of each run whose two occurrences match, keyed by its first window's ``fingerprint``."""
    occurrences = runs.selectExpr(
        "fingerprint",
        "length",
        "stack(2, doc_id, run_start, other_doc, other_start) AS (doc_id, start)",
    )
    occurrences_by_doc = aggregate(
        occurrences,
        ["doc_id"],
        places="collect_list(struct(fingerprint, start, length))",
    )
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    texts = candidates.join(occurrences_by_doc, "doc_id").select(
        "places", words.alias("words")
    )
    passages = texts.selectExpr("words", "inline(places)").selectExpr(
        "fingerprint", "array_join(slice(words, start + 1, length), ' ') AS passage"
    )
    return (
        aggregate(passages, ["fingerprint", "passage"], places="count(*)")
        .filter("places > 1")
        .drop("places")
    )


def _remove_shard_passages(documents: pa.Table, passages: pa.Table) -> pa.Table:
    """Remove a shard's passages from its documents, returning one row per matched document."""
    words = TokenizedTexts(documents["text"].combine_chunks())
    encoded_words = words.spellings().dictionary_encode()
    encoded_text = _encode_word_ids(encoded_words.indices)
    passages = passages["passage"].unique()
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    for chunk_slice in iter_chunk_slices(passages, _AUTOMATON_BYTES):
        automaton = _build_automaton(passages[chunk_slice], encoded_words.dictionary)
        for start, end in pairwise(words.offsets.tolist()):
            for last_char_index, length in automaton.iter(
                encoded_text[2 * start : 2 * end]
            ):
                match_end = start + last_char_index // 2 + 1
                coverage_deltas[match_end - length] += 1
                coverage_deltas[match_end] -= 1

    is_covered = np.cumsum(coverage_deltas[:-1]) > 0
    rows = offsets_to_parent_indices(words.offsets)
    spans: dict[int, list[tuple[int, int]]] = {}
    for start, end in pairwise(find_run_bounds(rows, is_covered).tolist()):
        if is_covered[start]:
            spans.setdefault(int(rows[start]), []).append((start, end))
    doc_ids = documents["doc_id"].to_pylist()
    return pa.Table.from_pylist(
        [
            {"doc_id": doc_ids[row], **_remove_spans(words, row, spans[row])}
            for row in spans
        ],
        _REMOVAL_SCHEMA,
    )


def _build_automaton(passages: pa.Array, vocabulary: pa.Array) -> ahocorasick.Automaton:
    """Build an automaton that reports the passage's word count at the end of each match."""
    words = TokenizedTexts(passages)
    encoded_text = _encode_word_ids(
        pc.index_in(words.spellings(), vocabulary).fill_null(len(vocabulary))
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for start, end in pairwise(words.offsets.tolist()):
        automaton.add_word(encoded_text[2 * start : 2 * end], end - start)
    automaton.make_automaton()
    return automaton


def _encode_word_ids(word_ids: pa.Array) -> str:
    high, low = np.divmod(word_ids.to_numpy(), _FIRST_LETTERS)
    return (
        np.stack([low + 1, high + _SECOND_ALPHABET], axis=1)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )


def _remove_spans(
    words: TokenizedTexts, row: int, spans: list[tuple[int, int]]
) -> dict:
    first_word, end_word = words.offsets[row : row + 2].tolist()
    position, text_end = words.text_offsets[row : row + 2]
    kept_bytes = bytearray()
    for start, end in spans:
        kept_bytes += words.data[position : words.starts[start]].tobytes()
        position = words.starts[end] if end < end_word else text_end
    kept_bytes = (
        kept_bytes + words.data[position:text_end].tobytes()
        if position < text_end
        else kept_bytes.rstrip()
    )
    return {
        "spans": [(start - first_word, end - first_word) for start, end in spans],
        "n_removed": sum(end - start for start, end in spans),
        "kept_text": kept_bytes.decode(),
    }
