"""A fixed-size Bloom filter over 64-bit fingerprints, built with Spark and queried inside tasks.

All bits for a fingerprint are in one 64-bit slot, so a lookup costs a single memory access.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned

# The low bits of a fingerprint select three bits within a slot, and the remaining bits select the slot.
_MASK_BITS = 18

# Number of partitions the slots are split into. Each is built by one task.
_NUM_PARTS = 64


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A probabilistic set with no false negatives and a false positive rate that grows as it fills."""

    slots: np.ndarray

    @classmethod
    def empty(cls, n_bytes: int) -> BloomFilter:
        """Create an empty filter of ``n_bytes`` rounded down to a power of two, with at least one slot per partition."""
        return cls(
            np.zeros(1 << max(n_bytes // 8, _NUM_PARTS).bit_length() - 1, np.uint64)
        )

    def __eq__(self, other: object) -> bool:
        return isinstance(other, BloomFilter) and np.array_equal(
            self.slots, other.slots
        )

    def holds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the fingerprints that the filter might contain."""
        slot_indices, masks = _compute_slots_and_masks(fingerprints, len(self.slots))
        return self.slots[slot_indices] & masks == masks

    def extended(self, df: DataFrame) -> BloomFilter:
        """Return a copy with the values of the ``fingerprint`` column added. Only the final bitmaps are collected."""
        n_slots = len(self.slots)

        def build_partition(
            key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            partition_slots = np.zeros(n_slots // _NUM_PARTS, np.uint64)
            for batch in batches:
                slot_indices, masks = _compute_slots_and_masks(
                    batch["fingerprint"].to_numpy().view(np.uint64), n_slots
                )
                np.bitwise_or.at(partition_slots, slot_indices // _NUM_PARTS, masks)
            yield pa.record_batch(
                {"part": [key[0].as_py()], "bits": [partition_slots.tobytes()]}
            )

        keyed_df = df.select(
            "fingerprint",
            (shiftrightunsigned("fingerprint", _MASK_BITS) % _NUM_PARTS).alias("part"),
        )
        slots = self.slots.copy()
        for partition_id, bits in (
            keyed_df.groupBy("part")
            .applyInArrow(build_partition, "part long, bits binary")
            .collect()
        ):
            slots[partition_id::_NUM_PARTS] |= np.frombuffer(bits, np.uint64)
        return BloomFilter(slots)


def _compute_slots_and_masks(
    fingerprints: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = np.zeros(len(fingerprints), np.uint64)
    for shift in range(0, _MASK_BITS, 6):
        masks |= np.uint64(1) << (fingerprints >> shift & 63)
    return (fingerprints >> _MASK_BITS & n_slots - 1).view(np.int64), masks
