"""Sampling-based frequent phrase mining with exact counts per language (based on Toivonen, 1996).

Phrases are proposed from a sample using a lowered support threshold. The negative border consists of
phrases that are not proposed but whose subphrases all are. A full pass counts both sets as candidates.
Every other phrase contains a border phrase, so the result is complete if no border phrase is frequent.
Otherwise, the frequent border phrases are added to the proposed set and another pass counts only the new
border, until no new ones are found. These passes read only the clauses around the first pass's frequent
border phrases, so the full corpus is scanned just twice.

The proposed set is broadcast as a fixed-size Bloom filter. The border is never materialised: tasks
identify border phrases on the fly. A false positive is simply an extra proposed phrase. A saturated
filter therefore causes more phrases to be counted, at worst all of them, but counts are keyed by
phrase text and are always exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from shelfsift.llm.batches import (
    Batches,
    build_binary_column,
    flatten_binary_column,
    build_list_column,
    offsets_to_parent_indices,
    iter_text_chunks,
)
from shelfsift.llm.bloom import BloomFilter
from shelfsift.llm.frames import named, get_shuffle_partitions, stepwise, sanitize_text
from shelfsift.llm.languages import UNDETERMINED
from shelfsift.llm.tallies import (
    BLOCK_SCHEMA,
    find_frequent_items,
    build_item_counts,
    pack_counts,
)
from shelfsift.llm.words import TokenizedTexts, combined
from shelfsift.operators.rows import aggregate, union_all
from shelfsift.session import materialize, session_settings

# Phrases never span these characters.
_CLAUSE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

# Lowercases ASCII letters and maps every clause delimiter to a newline.
_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + _CLAUSE_DELIMITERS).encode(),
    (ascii_lowercase + "\n" * len(_CLAUSE_DELIMITERS)).encode(),
)

_CHUNK_BYTES = 2 << 20

# With the Bloom filters loaded, a task lacks the memory for several copies of a large text batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# This much text yields roughly as many candidates as one task can aggregate at once.
_TEXT_BYTES_PER_BUCKET = 4 << 20


@stepwise
def frequent_phrases(
    documents: DataFrame,
    *,
    least_count: int = 30,
    most_words: int = 4,
    text_column: str = "text",
    language_column: str = "lang",
    sample_share: float = 0.1,
    filter_bytes: int = 16 << 20,
) -> DataFrame:
    """Find every ``phrase`` of up to ``most_words`` words that occurs at least ``least_count`` times in its ``lang``.

    ``n_words`` is the phrase length, and ``count`` includes overlapping occurrences. Words are split on
    spaces and tabs, ASCII-lowercased, and joined with a single space. Phrases never span a line break
    or any of ``.,;:!?``. The count of the empty phrase is the total word count of its language.

    A null language is treated as 'und'. Null and empty texts have no words, long texts are not truncated,
    and duplicate rows are all counted. Other columns are not read, and empty input produces empty output.

    ``sample_share`` and ``filter_bytes`` affect performance but not the result. Only the Bloom filter is
    broadcast, and it prunes well as long as it has about two bytes per phrase proposed from the sample.
    """
    language = make_valid_utf8(
        coalesce(named(language_column).cast("string"), lit(UNDETERMINED))
    )
    texts = documents.select(
        language.alias("lang"), sanitize_text(text_column).alias("text")
    )
    sample = texts.sample(float(sample_share), seed=0)
    sample_size = Observation()
    sample = sample.observe(sample_size, F.sum(octet_length("text")).alias("bytes"))
    # Maximum-length phrases are never subphrases of a candidate, so they do not need to be in the filter.
    sample_counts = aggregate(
        _count_fingerprints(sample, most_words - 1), ["fingerprint"], count="sum(count)"
    )
    sample_threshold = max(2, int(0.8 * sample_share * least_count))
    proposed = BloomFilter.empty(filter_bytes).extended(
        sample_counts.filter(col("count") >= sample_threshold)
    )
    corpus_bytes = (
        sample_size.get["bytes"] / sample_share if proposed.slots.any() else 0
    )
    n_buckets = max(
        int(corpus_bytes / _TEXT_BYTES_PER_BUCKET), 4 * get_shuffle_partitions(texts)
    )

    earlier, pass_results = None, []
    while proposed != earlier:
        if len(pass_results) == 1:
            texts = _find_border_clauses(texts, proposed, earlier, most_words)
        pass_results.append(
            _full_pass(texts, proposed, earlier, n_buckets, least_count, most_words)
        )
        # Re-adding a proposed phrase is a no-op, so only frequent border phrases change the filter.
        extendable = (
            pass_results[-1]
            .filter(f"n_words < {most_words}")
            .selectExpr("lang", "phrase AS text")
        )
        earlier = proposed
        proposed = proposed.extended(_count_fingerprints(extendable, most_words - 1))
    return union_all(pass_results)


def _full_pass(
    texts: DataFrame,
    proposed: BloomFilter,
    earlier: BloomFilter | None,
    n_buckets: int,
    least_count: int,
    most_words: int,
) -> DataFrame:
    """Return the frequent proposed and border phrases, excluding those counted with the ``earlier`` filter."""

    def count_candidates(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield from pack_counts(
                _TokenizedChunk(chunk, most_words).new_counts(
                    *_load_broadcast_filters(broadcast), n_buckets
                )
            )

    with _broadcast_filters(texts, proposed, earlier) as broadcast:
        totals = find_frequent_items(
            _with_lang_hash(texts).mapInArrow(count_candidates, BLOCK_SCHEMA),
            least_count,
        )
        n_words = "regexp_count(item, '[^ ]+') AS n_words"
        return materialize(
            totals.selectExpr("group AS lang", "item AS phrase", n_words, "count"),
            "phrases",
        )


def _find_border_clauses(
    texts: DataFrame, proposed: BloomFilter, earlier: BloomFilter, most_words: int
) -> DataFrame:
    """Return one text row for each clause that contains a phrase from the new negative border.

    Every frequent phrase not yet counted contains such a phrase, so it can only occur in these clauses.
    """

    def extract_clauses(batches: Batches) -> Batches:
        return (
            _TokenizedChunk(chunk, most_words).new_clauses(
                *_load_broadcast_filters(broadcast)
            )
            for chunk in iter_text_chunks(batches, _CHUNK_BYTES)
        )

    with _broadcast_filters(texts, proposed, earlier) as broadcast:
        return materialize(
            _with_lang_hash(texts).mapInArrow(
                extract_clauses, "lang string, text string"
            ),
            "clauses",
        )


@contextmanager
def _broadcast_filters(
    texts: DataFrame, *filters: BloomFilter | None
) -> Iterator[Broadcast]:
    """Broadcast only the filters' bit arrays, since executors without this library cannot unpickle the class."""
    broadcast = texts.sparkSession.sparkContext.broadcast(
        [None if bloom is None else bloom.slots for bloom in filters]
    )
    try:
        with session_settings(texts.sparkSession, _SMALL_BATCH_CONF):
            yield broadcast
    finally:
        broadcast.destroy()


def _load_broadcast_filters(broadcast: Broadcast) -> list[BloomFilter | None]:
    return [None if slots is None else BloomFilter(slots) for slots in broadcast.value]


def _count_fingerprints(texts: DataFrame, most_words: int) -> DataFrame:
    """Return each phrase's ``fingerprint`` with its partial ``count`` per chunk of texts."""

    def count_partition(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            for fingerprints, within_clause in _TokenizedChunk(
                chunk, most_words
            ).phrases:
                distinct, counts = np.unique(
                    fingerprints[within_clause], return_counts=True
                )
                yield pa.record_batch(
                    {"fingerprint": distinct.view(np.int64), "count": counts}
                )

    return _with_lang_hash(texts).mapInArrow(
        count_partition, "fingerprint long, count long"
    )


def _with_lang_hash(texts: DataFrame) -> DataFrame:
    return texts.withColumn("lang_hash", xxhash64("lang"))


class _TokenizedChunk:
    """A chunk of texts tokenised into words and split into clauses at delimiters.

    Attributes:
        phrases: One pair of arrays per phrase length, starting at 1: the fingerprint of the phrase at
            each word position, and whether that phrase lies within a single clause.
    """

    def __init__(self, batch: pa.RecordBatch, most_words: int):
        data, offsets = flatten_binary_column(batch["text"])
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        self._words = words = TokenizedTexts(build_binary_column(offsets, normalized))
        self._languages = batch["lang"]
        self._text = offsets_to_parent_indices(words.offsets)
        self._spellings = words.spellings()
        self._goes_on = continues_clause = np.ones(len(words.starts) + 1, bool)
        continues_clause[words.offsets] = continues_clause[
            np.searchsorted(words.starts, np.flatnonzero(normalized == ord("\n")))
        ] = False

        hashes, self.phrases = words.fingerprints(), []
        fingerprints = combined(
            batch["lang_hash"].to_numpy().view(np.uint64)[self._text], hashes
        )
        within_clause = np.ones(len(hashes), bool)
        for length in range(1, most_words + 1):
            self.phrases.append((fingerprints, within_clause))
            fingerprints = combined(fingerprints[:-1], hashes[length:])
            within_clause = within_clause[:-1] & continues_clause[length:-1]

    def new_counts(
        self, proposed: BloomFilter, earlier: BloomFilter | None, n_buckets: int
    ) -> pa.Table:
        """Count the proposed and border phrases that were not already counted with the ``earlier`` filter."""
        count_tables = [self._word_totals()] if earlier is None else []
        for length, (starts, fingerprints) in enumerate(
            self._new_candidates(proposed, earlier), 1
        ):
            texts = pc.binary_join_element_wise(
                *(self._spellings.take(starts + offset) for offset in range(length)),
                b" ",
            )
            languages = self._languages.take(self._text[starts])
            count_tables.append(
                build_item_counts(
                    fingerprints % n_buckets, languages, texts, np.ones_like(starts)
                )
            )
        return pa.concat_tables(count_tables)

    def new_clauses(
        self, proposed: BloomFilter, earlier: BloomFilter
    ) -> pa.RecordBatch:
        """Return the language and text of each clause containing a phrase that :meth:`new_counts` would count."""
        bounds = np.flatnonzero(~self._goes_on)
        starts = np.concatenate(
            [starts for starts, _ in self._new_candidates(proposed, earlier)]
        )
        clause_indices = np.unique(np.searchsorted(bounds, starts, side="right") - 1)
        texts = pc.binary_join(
            build_list_column(bounds, self._spellings).take(clause_indices), b" "
        ).cast(pa.string())
        return pa.record_batch(
            {
                "lang": self._languages.take(self._text[bounds[clause_indices]]),
                "text": texts,
            }
        )

    def _new_candidates(
        self, proposed: BloomFilter, earlier: BloomFilter | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        counted_masks = (
            repeat(np.False_) if earlier is None else self._candidates(earlier)
        )
        for (fingerprints, _), is_candidate, was_counted in zip(
            self.phrases, self._candidates(proposed), counted_masks
        ):
            starts = np.flatnonzero(is_candidate & ~was_counted)
            yield starts, fingerprints[starts]

    def _candidates(self, proposed: BloomFilter) -> Iterator[np.ndarray]:
        """Yield one mask per phrase length, marking the start positions of proposed and border phrases."""
        has_proposed_subphrases = np.True_
        for fingerprints, within_clause in self.phrases:
            yield (is_candidate := within_clause & has_proposed_subphrases)
            is_proposed = is_candidate.copy()
            is_proposed[is_candidate] = proposed.holds(fingerprints[is_candidate])
            has_proposed_subphrases = is_proposed[:-1] & is_proposed[1:]

    def _word_totals(self) -> pa.Table:
        """Return each text's word count as a count of the empty phrase."""
        counts = self._words.counts
        return build_item_counts(
            np.zeros_like(counts), self._languages, pa.repeat(b"", len(counts)), counts
        )
