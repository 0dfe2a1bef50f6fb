"""Track the first and last row per key of a stream in Spark's state store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions.sql import struct_of
from shelfsift.operators.rows import aggregate, with_key_hash, with_sql

# In a streaming query this is the checkpointed start time of the micro-batch, so it is stable across restarts.
_BATCH_TIMESTAMP = "unix_micros(current_timestamp())"

# Among duplicate rows, both aggregates keep the earliest arrival.
_FIRST_LAST_AGGREGATES = {
    "first": "min(struct(place, arrived, row))",
    "last": "max(struct(place, -arrived AS arrived, row))",
}


def track_first_last_rows(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str], *positions: str
) -> DataFrame:
    """Return, per key, a struct of the non-key columns of the row at each of ``positions`` ('first' or 'last').

    The state holds one entry per key, and partial aggregation reduces a hot key to one row per task. In update
    mode a micro-batch emits a key only if one of its tracked rows changed, so late or duplicate rows produce
    no redundant output. ``order_by`` must uniquely order the distinct rows of each key.
    """
    row_struct = struct_of(name for name in stream.columns if name not in keys)
    timestamped = with_sql(
        with_key_hash(stream, keys),
        place=struct_of(order_by),
        arrived=_BATCH_TIMESTAMP,
        row=row_struct,
    )
    state = aggregate(
        timestamped,
        ["key_hash", *keys],
        **{position: _FIRST_LAST_AGGREGATES[position] for position in positions},
    )
    changed_in_batch = " OR ".join(
        f"abs({position}.arrived) = {_BATCH_TIMESTAMP}" for position in positions
    )
    return state.filter(changed_in_batch).selectExpr(
        *keys, *(f"{position}.row AS {position}" for position in positions)
    )
