"""DataFrame helpers shared by the other operators, designed to tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfsift.functions.sql import identifier, struct_of

# The values of a table's partition columns.
Partition = tuple[str, ...]


def with_sql(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    computed = {
        name: f"{sql} AS {identifier(name)}" for name, sql in expressions.items()
    }
    if computed.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *computed.values())
    existing = {name: identifier(name) for name in df.columns}
    return df.selectExpr(*(existing | computed).values())


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any named aggregates over the whole group.

    Implemented as an aggregation, so each task shuffles one row per key regardless of skew.
    """
    return _one_per_key(df, keys, "min_by", order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return the last row per key by ``order_by``. See :func:`first_per_key`."""
    return _one_per_key(df, keys, "max_by", order_by, aggregates)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order_by: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    if "key_hash" not in keys:
        hashed = with_key_hash(df, keys)
        return _one_per_key(
            hashed, ["key_hash", *keys], agg_func, order_by, aggregates
        ).drop("key_hash")
    value_struct = struct_of(name for name in df.columns if name not in keys)
    aggregated = aggregate(
        df,
        keys,
        chosen=f"{agg_func}({value_struct}, {struct_of(order_by)})",
        **aggregates,
    )
    columns = [
        name if name in keys else f"chosen.{identifier(name)}" for name in df.columns
    ]
    return aggregated.selectExpr(*columns, *aggregates)


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``key_hash``, for use as the leading key in sort-based aggregations and joins.

    Sorting is fastest when the eight-byte sort prefixes differ, but every URL starts with 'https://'.
    """
    return with_sql(df, key_hash=f"xxhash64({', '.join(keys)})")


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one log row per ID, assuming that rows with the same ID are identical.

    Spark applies the limit in each task before the shuffle. On wide text rows this takes half
    the time of ``dropDuplicates``, and unlike ``distinct`` it allows column pruning.
    """
    row_number = f"row_number() OVER (PARTITION BY {id_column} ORDER BY {id_column})"
    return with_sql(df, copy=row_number).filter("copy = 1").drop("copy")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has at most one row per key. Key comparison is null-safe.

    Adaptive query execution only splits a skewed key across tasks if both sides of the join come
    directly from a shuffle, which a freshly aggregated ``lookup`` would not. Packing the join keys
    into a single struct forces that shuffle.
    """
    value_columns = [identifier(name) for name in lookup.columns if name not in keys]
    keyed_lookup = lookup.selectExpr(f"{struct_of(keys)} AS lookup_key", *value_columns)
    return df.join(keyed_lookup, expr(f"{struct_of(keys)} = lookup_key"), how).drop(
        "lookup_key"
    )


def diff_rows(
    current: DataFrame, previous: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows inserted, updated or deleted since ``previous``. ``is_withdrawn`` flags deletes.

    Both inputs must have at most one row per key. Key comparison is null-safe.
    """
    keyed_current, keyed_previous = (
        df.selectExpr(
            f"{struct_of(keys)} AS key", f"{struct_of(current.columns)} AS {alias}"
        )
        for alias, df in (("now", current), ("before", previous))
    )
    joined = with_key_hash(keyed_current, ["key"]).join(
        with_key_hash(keyed_previous, ["key"]), ["key_hash", "key"], "full"
    )
    changed = with_sql(
        joined.filter("NOT now <=> before"),
        row="coalesce(now, before)",
        is_withdrawn="now IS NULL",
    )
    return changed.select("row.*", "is_withdrawn")


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> list[Partition]:
    """Collect the distinct partition values (e.g. runs or retailers): one tuple per partition, not per row."""
    return [tuple(row) for row in df.select(*columns).distinct().collect()]


def broadcast_if_small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Assumes that rows are narrow."""
    return broadcast(df) if df.offset(max_rows).isEmpty() else df


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent filter pushdown on the given columns, without changing the rows.

    Pushing down a filter on an expensive derived column copies the column's whole expression into
    the filter. A filter cannot be pushed below the generator that produces its column.
    """
    other_columns = [identifier(name) for name in df.columns if name not in columns]
    with_barrier = df.selectExpr(*other_columns, f"inline(array({struct_of(columns)}))")
    return with_barrier.selectExpr(*map(identifier, df.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
