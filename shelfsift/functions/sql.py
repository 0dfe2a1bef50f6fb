"""Building blocks for composing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime


def literal(value: str) -> str:
    """Quote and escape a value as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    # Spark would expand ${name} as a configuration variable, even inside quotes.
    return "'" + escaped.replace("${", "$\\{") + "'"


def timestamp(dt: datetime) -> str:
    """Build a timestamp literal that is independent of the session time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"The time {dt} needs a time zone")
    return f"TIMESTAMP_LTZ '{dt.isoformat()}'"


def format_utc_timestamp(timestamp_expr: str, pattern: str) -> str:
    """Format a timestamp in UTC with second precision, regardless of the session time zone."""
    utc_timestamp = f"timestampadd(SECOND, unix_seconds({timestamp_expr}), TIMESTAMP_NTZ '1970-01-01')"
    return f"date_format({utc_timestamp}, {literal(pattern)})"


def identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    quoted = "`" + name.replace("`", "``") + "`"
    # Variable substitution can be escaped in a string literal, but not inside backticks.
    return f"IDENTIFIER({literal(quoted)})" if "${" in name else quoted


def struct_of(columns: Iterable[str]) -> str:
    """Combine the named columns into a struct for null-safe, field-by-field comparison."""
    return f"struct({', '.join(map(identifier, columns))})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` is one of the given strings; false if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def is_tuple_in(columns: Iterable[str], choices: Iterable[Iterable[str]]) -> str:
    """Like :func:`is_in`, but match a tuple of string columns against the choices."""
    in_list = ", ".join(
        f"array({', '.join(map(literal, choice))})" for choice in choices
    )
    return f"array({', '.join(columns)}) IN ({in_list})" if in_list else "false"


def case_when(branches: Iterable[tuple[str, str]], default: str) -> str:
    """Build a CASE expression from ``(condition, value)`` branches, falling back to ``default``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {default} END" if when_clauses else default


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def flat_map(array: str, name: str, body: str) -> str:
    """Apply ``body`` to each element and flatten the results. A null input array is treated as empty."""
    return f"flatten(transform(coalesce({array}, array()), {name} -> {body}))"


def string_map(entries: Mapping[str, str]) -> str:
    """Build a ``map<string,string>`` with literal keys."""
    pairs = (
        f"{literal(key)}, CAST({value} AS string)" for key, value in entries.items()
    )
    return f"map({', '.join(pairs)})"
