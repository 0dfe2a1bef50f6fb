"""Compact log summaries that can be updated incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsift.functions.sql import is_tuple_in
from shelfsift.operators.rows import collect_partitions
from shelfsift.operators.sketches import (
    fingerprint_captures,
    merge_sketches,
    product_sketches,
)
from shelfsift.schemas import RUN
from shelfsift.sinks.warehouse import Warehouse


def record_captures(fetches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append fingerprints of newly captured addresses and return the full table."""
    table = warehouse["captured_addresses"]
    fingerprints = fingerprint_captures(fetches)
    table.append(
        table.lacking(
            fingerprints,
            fingerprints.columns,
            is_tuple_in(RUN, collect_partitions(fetches, RUN)),
        )
    )
    return table.read()


def record_products(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the updated products into the sketches for each shop and nightly run, and return all sketches."""
    table = warehouse["product_sketches"]
    sketches = product_sketches(updates)
    if table.exists():
        sketches = merge_sketches(table.read().unionByName(sketches))
    return table.replace(sketches)
