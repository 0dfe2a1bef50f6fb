"""Parsing and serialization of the JSON documents in shop responses.

Spark parses JSON numbers as doubles, even when the target type is string. These helpers quote
numbers before parsing to preserve their original digits.
"""

from __future__ import annotations

from collections.abc import Mapping

from shelfsift.functions.sql import case_when, let, literal
from shelfsift.functions.text import extract, extract_all, matches

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Unicode noncharacter that distinguishes a quoted number from a string of digits.
_NUMBER_SENTINEL = "﷐"


def parsed(text: str, data_type: str) -> str:
    """Parse a JSON object as the given struct or map type; null unless the entire text is valid.

    Numeric fields must be declared as strings.
    """
    return _parse_json_object(text, _quote_numbers(text), data_type)


def _parse_json_object(text: str, parser_input: str, data_type: str) -> str:
    # from_json ignores trailing content and may return partial results for malformed input. Only a
    # single valid value parses both when followed by another key and as the sole element of an array.
    wrapped = f"""'{{"document":' || {parser_input} || ',"complete":true}}'"""
    schema = literal(f"document {data_type}, complete boolean")
    document = let(
        "wrapper",
        f"from_json({wrapped}, {schema}, map({_STRICT_JSON_OPTIONS}))",
        "if(wrapper.complete, wrapper.document, NULL)",
    )
    return f"if({starts_like_json_object(text)} AND json_array_length('[' || {text} || ']') = 1, {document}, NULL)"


def _quote_numbers(text: str, sentinel: str = "") -> str:
    next_number_pattern = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'
    return f"""regexp_replace({text}, {literal(next_number_pattern)}, '$1"{sentinel}$2"')"""


def parsed_start(text: str, data_type: str) -> str:
    """Like :func:`parsed`, but parse the leading JSON object and ignore trailing content."""
    corrupt_record = f"from_json({text}, 'flaw string', map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'flaw')).flaw"
    document = f"from_json({_quote_numbers(text)}, {literal(data_type)})"
    return f"if({starts_like_json_object(text)} AND {corrupt_record} IS NULL, {document}, NULL)"


def starts_like_json_object(text: str) -> str:
    """Check whether the first non-whitespace character is an opening brace."""
    return matches(text, r"\A\s*\{")


def extract_string_entries(text: str) -> str:
    """Extract the top-level ``(key, value)`` entries with string values, in document order.

    Returns null if the text is not a valid JSON object.
    """
    entries = f"map_entries({_parse_json_object(text, text, 'map<string,variant>')})"
    string_entries = (
        f"filter({entries}, entry -> schema_of_variant(entry.value) = 'STRING')"
    )
    entry_struct = (
        "named_struct('key', entry.key, 'value', CAST(entry.value AS string))"
    )
    return f"transform({string_entries}, entry -> {entry_struct})"


def extract_json_member(text: str, key: str) -> str:
    """Extract the object or array under a top-level key as JSON text, preserving number formatting."""
    member_json = f"from_json({_quote_numbers(text, _NUMBER_SENTINEL)}, {literal(f'`{key}` string')}).`{key}`"
    return f"regexp_replace({member_json}, {literal(f'"{_NUMBER_SENTINEL}({_NUMBER})"')}, '$1')"


def canonicalize_json(text: str, replacements: Mapping[str, str]) -> str:
    """Minify a valid JSON object and recursively sort its keys by code point.

    Number formatting is preserved, and duplicate keys keep their last value. ``replacements`` maps
    top-level keys to SQL expressions for their new JSON text, which can reference the original as ``value``.
    """
    tokens = extract_all(
        text, rf"(?:{_STRING}\s*+:\s*+)?(?:{_STRING}|[\[\]{{}}]|[^\s,\]}}]++)", 0
    )
    key_value_pattern = rf"(?s)\A(?:({_STRING})\s*+:\s*+)?(.*)"
    key_text, value_text = (
        _normalize_escapes(extract("token", key_value_pattern, group))
        for group in (1, 2)
    )
    token_struct = f"named_struct('key', {key_text}, 'value', {value_text})"

    def build_frame(
        key: str,
        members: str = "CAST(array() AS array<struct<name: string, written: string>>)",
    ) -> str:
        return f"array(named_struct('key', {key}, 'members', {members}))"

    def append_member(depth: int, key: str, value: str) -> str:
        """Pop ``depth`` frames off the stack of open containers and append a value to the new top frame."""
        is_top_level = f"size(open) = {depth + 2}"
        new_value = case_when(
            [
                (f"{is_top_level} AND name = {literal(name)}", sql)
                for name, sql in replacements.items()
            ],
            "value",
        )
        new_member = f"named_struct('name', name, 'written', if(name IS NULL, '', {key} || ':') || {new_value})"
        members = f"array_append(filter(open[{depth}].members, old -> name IS NULL OR old.name != name), {new_member})"
        stack = f"{build_frame(f'open[{depth}].key', members)} || slice(open, {depth + 2}, size(open))"
        return let(
            "name",
            f"get(from_json('[' || {key} || ']', 'array<string>'), 0)",
            let("value", value, stack),
        )

    container_json = """if(part.value = ']', '[' || array_join(open[0].members.written, ',') || ']',
                     '{' || array_join(sort_array(open[0].members).written, ',') || '}')"""
    next_stack = case_when(
        [
            ("part.value IN ('{', '[')", f"{build_frame('part.key')} || open"),
            (
                "part.value IN ('}', ']')",
                append_member(1, "open[0].key", container_json),
            ),
        ],
        append_member(0, "part.key", "part.value"),
    )
    final_stack = f"aggregate(transform({tokens}, token -> {token_struct}), {build_frame(literal(''))}, (open, part) -> {next_stack})"
    return f"{final_stack}[0].members[0].written"


def _normalize_escapes(token: str) -> str:
    """Re-serialize a JSON token to remove unnecessary escape sequences."""
    normalized = extract(
        "to_json(from_json('[' || written || ']', 'array<string>'))", r"(?s)\[(.*)\]"
    )
    return let(
        "written",
        token,
        f"if(contains(written, {literal('\\')}), {normalized}, written)",
    )
