"""Helpers for checking query results against reference SQL or brute-force implementations."""

from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow.parquet as pq

from shelfsift.queries import sql_statements

SQL = sql_statements()


def to_multiset(rows, columns):
    """Return a multiset of the rows' normalized values in ``columns``, ignoring order but counting duplicates."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return round(value, 9) if isinstance(value, float) else value

    return Counter(tuple(normalize(row[name]) for name in columns) for row in rows)


def assert_same_rows(df, expected):
    actual_counts = to_multiset(df.collect(), df.columns)
    expected_counts = to_multiset(expected, df.columns)
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not surplus and not missing, f"{df.columns}: {surplus[:3]=}, {missing[:3]=}"
