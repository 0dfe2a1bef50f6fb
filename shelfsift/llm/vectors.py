"""Shared helpers for the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from shelfsift.llm.frames import named, deduplicate_by_id

# SQL predicate: all components of ``vector`` are finite and at least one is nonzero.
IS_VALID_VECTOR = "coalesce(forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0), false)"

# 128-bit hash of ``vector``, used as a grouping and join key.
FINGERPRINT = "struct(xxhash64(vector) AS high, xxhash64(1, vector) AS low)"


def select_unique_vectors(
    df: DataFrame, id_column: str, vector_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``vec_id``, ``vector`` and any extra columns, keeping the row with the lowest hash per id."""
    vector = named(vector_column)
    if df.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    vectors = df.select(
        named(id_column).cast("long").alias("vec_id"),
        vector.alias("vector"),
        *extra_columns,
    )
    return deduplicate_by_id(vectors, "vec_id", xxhash64(*vectors.columns))


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as the rows of a float64 matrix. Requires at least one vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms, scaling first to avoid overflow and underflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / max_abs
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / norms, (norms * max_abs).ravel()


def compute_lsh_buckets(
    matrix: np.ndarray, num_tables: int, num_bits: int
) -> np.ndarray:
    """Compute each row's LSH bucket in each hash table, using ``num_bits`` random hyperplanes per table."""
    planes = np.random.default_rng(1).standard_normal(
        (matrix.shape[1], num_tables * num_bits)
    )
    return (matrix @ planes > 0).reshape(len(matrix), num_tables, num_bits) @ (
        1 << np.arange(num_bits)
    )
