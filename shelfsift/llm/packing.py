"""Harmonic bin packing of documents into training sequences.

A piece with a length between ``capacity / (k + 1)`` and ``capacity / k`` belongs to size class ``k``,
and a sequence of that class has exactly ``k`` slots. This needs no search for a fitting bin, so each task
packs its own documents as it tokenises them, with one open sequence per size class and no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, rpad
from pyspark.sql.pandas.types import from_arrow_schema

from shelfsift.llm.batches import Batches, flatten_list_column, iter_text_chunks
from shelfsift.llm.bpe import INDEX_BYTES, BpeTokenizer
from shelfsift.llm.frames import select_id_and_text
from shelfsift.operators.rows import aggregate

# Pieces in this size class or higher are short enough to be packed greedily in arrival order.
_MAX_SIZE_CLASS = 16

_SEQUENCES_PER_BATCH = 512

_PIECE_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                "doc_id",
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
            )
        ),
        ("ids", pa.binary()),
    ]
)


class Piece(NamedTuple):
    """A contiguous span of tokens from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder, which may be empty."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    documents: DataFrame,
    tokenizer: BpeTokenizer,
    *,
    end_id: int,
    capacity: int = 2048,
    slack: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    A document is split if it exceeds the capacity or would leave more than ``slack`` tokens of its
    slot unused. Its head then exactly fills a slot of the next size class. With ``slack=capacity``,
    documents that fit in a sequence are never split, at the cost of more padding.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian 32-bit integers. Each task
    processes its documents in id order, so packing is deterministic across task retries.

    A null or empty text produces only ``end_id``. Rows with a null or duplicate id are packed normally.
    Other columns are not read, and empty input produces empty output.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("The capacity must be positive and the slack not negative")

    def tokenize(batches: Batches) -> Iterator[Piece]:
        for chunk in iter_text_chunks(batches, INDEX_BYTES):
            ids, offsets = flatten_list_column(tokenizer.encode(chunk["text"]))
            ids = np.insert(ids.to_numpy(), offsets[1:], end_id).astype("<u4")
            bounds = (offsets + np.arange(len(offsets))).tolist()
            for doc_id, (start, end) in zip(
                chunk["doc_id"].to_pylist(), pairwise(bounds)
            ):
                # Copy the slice so that a piece in an open sequence does not keep its whole chunk in memory.
                yield Piece(doc_id, end - start, 0, ids[start:end].copy())

    def pack_partition(batches: Batches) -> Batches:
        sequences = harmonic_bin_pack(tokenize(batches), capacity, slack)
        for sequence_batch in batched(
            enumerate(sequences, TaskContext.get().partitionId() << 32),
            _SEQUENCES_PER_BATCH,
        ):
            rows = [
                row
                for sequence_id, pieces in sequence_batch
                for row in _piece_rows(sequence_id, pieces)
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], _PIECE_SCHEMA
            )

    texts = select_id_and_text(documents, id_column, text_column).sortWithinPartitions(
        "doc_id", "text"
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def harmonic_bin_pack(
    documents: Iterable[Piece], capacity: int, slack: int
) -> Iterator[list[Piece]]:
    """Pack documents into sequences, yielding each sequence's pieces as soon as it is full.

    At the end of the input, the open sequences of all size classes are repacked greedily, so that
    a task leaves only one partially filled sequence.
    """
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    mixed_bin: list[Piece] = []
    remaining_capacity = capacity

    def pack_greedily(piece: Piece) -> Iterator[list[Piece]]:
        nonlocal mixed_bin, remaining_capacity
        while len(piece.ids):
            if len(piece.ids) > remaining_capacity and remaining_capacity <= slack:
                yield mixed_bin
                mixed_bin, remaining_capacity = [], capacity
            head, piece = piece.cut(remaining_capacity)
            mixed_bin.append(head)
            remaining_capacity -= len(head.ids)

    for remainder in documents:
        while len(remainder.ids) > capacity // _MAX_SIZE_CLASS:
            n_slots = capacity // len(remainder.ids)
            if n_slots == 0 or capacity // n_slots - len(remainder.ids) > slack:
                n_slots += 1
            head, remainder = remainder.cut(capacity // n_slots)
            open_bins[n_slots].append(head)
            if len(open_bins[n_slots]) == n_slots:
                yield open_bins.pop(n_slots)
        yield from pack_greedily(remainder)

    for n_slots in sorted(open_bins):
        for piece in open_bins[n_slots]:
            yield from pack_greedily(piece)
    if mixed_bin:
        yield mixed_bin


def _piece_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for doc_id, doc_tokens, start, ids in pieces:
        yield doc_id, start, len(ids), doc_tokens, sequence_id, offset, ids.tobytes()
        offset += len(ids)


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the start ``offsets`` of the pieces, and ``ids``. The ids
    are padded to ``capacity`` unless the token count is already a power of two.
    """
    sequences = aggregate(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="array_sort(collect_list(struct(offset, ids)))",
    )
    ids = expr("aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part))")
    padded_bytes = expr(
        f"CAST(4 * if(bit_count(n_tokens) = 1, n_tokens, {capacity}) AS int)"
    )
    padded = rpad(ids, padded_bytes, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        padded.alias("ids"),
    )
