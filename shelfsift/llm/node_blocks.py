"""Block-partitioned vectors and neighbour lists, used to build and search the neighbour graph.

Vectors are indexed in random-hyperplane LSH bucket order, so nearby vectors tend to share a block.
Blocks have a bounded size. A *code* stores a vector's norm and its unit vector quantised to float16.
A *link* is an edge from an ``owner`` to a neighbouring ``node``, with a ``score`` and a ``fresh`` flag
that marks links added in the last iteration.

Codes and links are shuffled as *messages*: rows that pack many ``records`` of one ``kind`` for one
``block``. A block therefore receives each code once, however many of its nodes need it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfsift.llm.batches import (
    Batches,
    offsets_to_parent_indices,
    pack_matrix_rows,
    find_run_bounds,
    unpack_matrix_rows,
)
from shelfsift.llm.frames import apply_in_chunks, numbered, get_shuffle_partitions
from shelfsift.llm.vectors import normalize_rows, compute_lsh_buckets, to_matrix
from shelfsift.operators.rows import union_all
from shelfsift.session import materialize

MESSAGE_SCHEMA = "kind string, block long, records binary"
LINK_DTYPE = np.dtype(
    [("owner", "i8"), ("node", "i8"), ("score", "f8"), ("fresh", "?")]
)

MAX_CHUNK_ELEMENTS = 1 << 20

# Limit memory use: message rows are large, and each batch is copied several times on its way into a task.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "32",
}

_ELEMENTS_PER_BLOCK = 1 << 25
_ROWS_WORTH_A_TASK = 512
_LINKS_AT_ONCE = 1 << 19
_MESSAGE_BYTES = 1 << 17
_ORDER_BITS = 32

# Keep a double's sign, exponent and top 20 mantissa bits. Codes are less precise than that anyway,
# and the zeroed bits compress away in the shuffle.
_SCORE_MASK = np.uint64(0xFFFFFFFF00000000)

# Maps (block id, codes sorted by node, chunks of links) to output messages.
BlockStep = Callable[[int, np.ndarray, Iterator[np.ndarray]], Batches]


@dataclass(frozen=True)
class BlockLayout:
    """Partitioning of ``n_rows`` vectors of equal dimension, indexed from 0, into blocks of ``size``.

    The class is serialised to executors with all its methods, so they must not depend on anything
    outside this subpackage.
    """

    n_rows: int
    dimensions: int
    size: int

    @property
    def count(self) -> int:
        """The number of blocks, which is one if there are no vectors."""
        return max(math.ceil(self.n_rows / self.size), 1)

    @property
    def code_type(self) -> np.dtype:
        """The dtype of a node's code, including the score threshold for entering its neighbour list."""
        return np.dtype(
            [
                ("node", "i8"),
                ("to_beat", "f8"),
                ("length", "f8"),
                ("unit", "f2", (self.dimensions,)),
            ]
        )

    def codes_of(self, batch: pa.RecordBatch) -> np.ndarray:
        """Convert rows from :func:`index_and_encode_vectors` to code records for nodes with no neighbours yet."""
        packed = unpack_matrix_rows(batch["code"], np.uint16)
        codes = np.empty(batch.num_rows, self.code_type)
        codes["node"], codes["to_beat"] = batch["node"], -np.inf
        codes["length"], codes["unit"] = packed[:, :4].copy().view(
            np.float64
        ).ravel(), packed[:, 4:].view(np.float16)
        return codes

    def addressed(self, kind: str, records: np.ndarray, field: str) -> pa.RecordBatch:
        """Pack records into messages, routing each to the block of the node id in ``field``."""
        return pack_messages(kind, records, records[field] // self.size)


def join_blocks(
    layout: BlockLayout, message_dfs: Iterable[DataFrame], step: BlockStep
) -> DataFrame:
    """Join ``codes`` and ``links`` messages by block, apply ``step`` to each block, and add its id as ``sender``.

    A block's codes are loaded into memory. Its links are streamed, since a node's in-degree is unbounded.
    """

    def process_partition(batches: Batches) -> Batches:
        slices = (
            batch[a:b]
            for batch in batches
            for a, b in pairwise(find_run_bounds(batch["block"].to_numpy()))
        )
        for block_id, block_batches in groupby(
            slices, key=lambda batch: batch["block"][0].as_py()
        ):
            codes = []
            for last_batch in block_batches:
                codes.append(unpack_messages(last_batch, "codes", layout.code_type))
                if last_batch["kind"][-1].as_py() != "codes":
                    break
            links = (
                unpack_messages(batch, "links", LINK_DTYPE)
                for batch in chain([last_batch], block_batches)
            )
            for output in step(
                block_id, sort_by_field(np.concatenate(codes), "node"), links
            ):
                yield output.append_column(
                    "sender", pa.repeat(block_id, output.num_rows)
                )

    messages = union_all(df.select("kind", "block", "records") for df in message_dfs)
    partitioned = messages.repartitionById(
        min(layout.count, get_shuffle_partitions(messages)), col("block").cast("int")
    )
    return partitioned.sortWithinPartitions("block", "kind").mapInArrow(
        process_partition, f"{MESSAGE_SCHEMA}, sender long"
    )


def index_and_encode_vectors(
    df: DataFrame, links_per_row: int
) -> tuple[DataFrame, BlockLayout]:
    """Replace ``vector`` with a ``node`` id and a ``code``, and return the result with its block layout.

    Blocks are sized to fit one code per link in memory, and are smaller if cores would otherwise be idle.
    """

    def encode(vectors: pa.Array) -> pa.Array:
        unit_vectors, norms = normalize_rows(to_matrix(vectors))
        return pack_matrix_rows(
            np.hstack(
                [
                    norms[:, None].view(np.uint16),
                    unit_vectors.astype(np.float16).view(np.uint16),
                ]
            )
        )

    def assign_buckets(vectors: pa.Array) -> pa.Array:
        return pa.array(
            compute_lsh_buckets(
                normalize_rows(to_matrix(vectors))[0], 1, _ORDER_BITS
            ).ravel()
        )

    columns = {
        "code": apply_in_chunks(col("vector"), encode, "binary", MAX_CHUNK_ELEMENTS),
        "cell": apply_in_chunks(
            col("vector"), assign_buckets, "long", MAX_CHUNK_ELEMENTS
        ),
    }
    encoded = materialize(df.withColumns(columns).drop("vector"), "codes")
    indexed = numbered(encoded, col("cell"), col("vec_id")).drop("cell")
    nodes = materialize(indexed.withColumnRenamed("place", "node"), "nodes")
    n_rows, dimensions = nodes.selectExpr(
        "count(*)", "coalesce(max(length(code)) div 2 - 4, 1)"
    ).first()
    rows_per_core = max(
        math.ceil(n_rows / df.sparkSession.sparkContext.defaultParallelism),
        _ROWS_WORTH_A_TASK,
    )
    return nodes, BlockLayout(
        n_rows,
        dimensions,
        max(min(_ELEMENTS_PER_BLOCK // (links_per_row * dimensions), rows_per_core), 1),
    )


def pack_messages(
    kind: str, records: np.ndarray, block_ids: np.ndarray
) -> pa.RecordBatch:
    """Serialise records into messages grouped by destination block.

    Payloads are byte-transposed for better compression: the first byte of every record, then the second, and so on.
    """
    order = np.argsort(block_ids, kind="stable")
    data = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    block_ids = block_ids[order]
    bounds = find_run_bounds(
        block_ids, np.arange(len(block_ids)) * records.itemsize // _MESSAGE_BYTES
    )
    payloads = pa.array(
        [data[start:end].T.tobytes() for start, end in pairwise(bounds)], pa.binary()
    )
    return pa.record_batch(
        {
            "kind": pa.repeat(kind, len(payloads)),
            "block": block_ids[bounds[:-1]],
            "records": payloads,
        }
    )


def unpack_messages(
    messages: pa.RecordBatch | pa.Table, kind: str, dtype: np.dtype
) -> np.ndarray:
    """Deserialise the records from all messages of the given kind."""
    record_size = dtype.itemsize
    payloads = messages["records"].filter(pc.equal(messages["kind"], kind))
    data = (
        np.frombuffer(payload.as_buffer(), np.uint8)
        .reshape(record_size, -1)
        .T.tobytes()
        for payload in payloads
    )
    return np.frombuffer(bytearray().join(data), dtype)


def sort_by_field(records: np.ndarray, field: str) -> np.ndarray:
    """Return the records stably sorted by ``field``."""
    return records.take(np.argsort(records[field], kind="stable"))


def make_links(
    owner: np.ndarray,
    node: np.ndarray | int,
    score: np.ndarray | float = 0.0,
    fresh: np.ndarray | bool = True,
) -> np.ndarray:
    """Build link records from their fields."""
    links = np.empty(len(owner), LINK_DTYPE)
    links["owner"], links["node"], links["fresh"] = owner, node, fresh
    links["score"] = (np.asarray(score, np.float64).view(np.uint64) & _SCORE_MASK).view(
        np.float64
    )
    return links


def top_k_links(links: np.ndarray, size: int) -> np.ndarray:
    """Deduplicate links and return the top ``size`` per owner, sorted by owner and descending score.

    A link that was already in the owner's neighbour list is not marked ``fresh``.
    """
    pair_keys = (
        pd.factorize(links["owner"], sort=True)[0] * (links["node"].max(initial=0) + 1)
        + links["node"]
    )
    order = np.argsort(pair_keys)
    group_starts = find_run_bounds(pair_keys[order])[:-1]
    distinct = links.take(order[group_starts])
    distinct["score"] = np.maximum.reduceat(links["score"][order], group_starts)
    distinct["fresh"] = np.logical_and.reduceat(links["fresh"][order], group_starts)
    return first_k_links(distinct, -distinct["score"], size)


def first_k_links(links: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """Return the ``size`` links with the lowest ``order`` per owner, sorted by owner."""
    sort_indices = np.lexsort((order, links["owner"]))
    bounds = find_run_bounds(links["owner"][sort_indices])
    return links.take(
        sort_indices[
            np.arange(len(sort_indices)) - bounds[offsets_to_parent_indices(bounds)]
            < size
        ]
    )


def buffer_links(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small link arrays into chunks of bounded size."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += len(part)
        if n_buffered >= _LINKS_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def pack_top_candidates(
    offers: Iterable[np.ndarray], layout: BlockLayout, size: int
) -> Batches:
    """Pack candidate links into messages for their owners, keeping the top ``size`` per owner in each chunk.

    A vector with a large norm appears in most neighbour lists, so it receives candidates from most groups.
    Pruning before the shuffle keeps it from becoming a hot key, and drops nothing that could enter its list.
    """
    return (
        layout.addressed("links", top_k_links(chunk, size), "owner")
        for chunk in buffer_links(offers)
    )


def merge_neighbour_lists(
    codes: np.ndarray, links: Iterable[np.ndarray], size: int
) -> np.ndarray:
    """Merge a block's existing and candidate links, keeping the top ``size`` per owner.

    Updates the ``to_beat`` threshold in ``codes`` in place for nodes whose neighbour list is full.
    """
    neighbours = np.empty(0, LINK_DTYPE)
    for chunk in buffer_links(links):
        neighbours = top_k_links(np.concatenate([neighbours, chunk]), size)
    bounds = find_run_bounds(neighbours["owner"])
    kth_links = neighbours[bounds[1:][np.diff(bounds) == size] - 1]
    codes["to_beat"][np.searchsorted(codes["node"], kth_links["owner"])] = kth_links[
        "score"
    ]
    return neighbours
