"""Compile JSON Schema constraints into Spark SQL conditions on variant values."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from shelfsift.functions.sql import is_in, literal

Schema = Mapping[str, Any] | bool

# Maps each JSON type to a pattern matching the prefix of its schema_of_variant() result.
_TYPE_NAMES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
    "array": "ARRAY",
    "object": "OBJECT",
}

# Maps each limit keyword to (applicable JSON type, SQL expression template, comparison operator).
_LIMIT_KEYWORDS = {
    "minimum": ("number", "try_cast({} AS double)", ">="),
    "maximum": ("number", "try_cast({} AS double)", "<="),
    "exclusiveMinimum": ("number", "try_cast({} AS double)", ">"),
    "exclusiveMaximum": ("number", "try_cast({} AS double)", "<"),
    "minLength": ("string", "length(try_cast({} AS string))", ">="),
    "maxLength": ("string", "length(try_cast({} AS string))", "<="),
    "minItems": ("array", "size(try_cast({} AS array<variant>))", ">="),
    "maxItems": ("array", "size(try_cast({} AS array<variant>))", "<="),
}

_ANNOTATION_KEYWORDS = {
    "$comment",
    "$id",
    "$schema",
    "default",
    "description",
    "examples",
    "format",
    "title",
}


def conforms_to_schema(value: str, schema: Schema, depth: int = 0) -> str:
    """Build a SQL condition validating a variant against the schema. Unsupported keywords raise ``ValueError``."""
    if isinstance(schema, bool):
        return str(schema).lower()
    conditions = [
        _build_keyword_condition(value, keyword, schema, depth)
        for keyword in schema
        if keyword not in _ANNOTATION_KEYWORDS
    ]
    return _all_of(conditions)


def _build_keyword_condition(
    value: str, keyword: str, schema: Mapping[str, Any], depth: int
) -> str:
    rule, item = schema[keyword], f"item_{depth}"
    fields = f"try_cast({value} AS map<string,variant>)"
    if keyword in _LIMIT_KEYWORDS:
        json_type, sql_template, operator = _LIMIT_KEYWORDS[keyword]
        return _if_of_type(
            value, json_type, f"{sql_template.format(value)} {operator} {float(rule)}D"
        )
    match keyword:
        case "type":
            return " OR ".join(
                _has_type(value, name)
                for name in ([rule] if isinstance(rule, str) else rule)
            )
        case "enum" | "const":
            choices = [
                literal(json.dumps(choice))
                for choice in (rule if keyword == "enum" else [rule])
            ]
            return (
                " OR ".join(
                    f"to_json({value}) = to_json(parse_json({text}))"
                    for text in choices
                )
                or "false"
            )
        case "anyOf":
            return " OR ".join(
                conforms_to_schema(value, subschema, depth) for subschema in rule
            )
        case "allOf":
            return _all_of(
                [conforms_to_schema(value, subschema, depth) for subschema in rule]
            )
        case "pattern":
            return _if_of_type(
                value, "string", f"try_cast({value} AS string) RLIKE {literal(rule)}"
            )
        case "items":
            checks = f"forall(try_cast({value} AS array<variant>), {item} -> {conforms_to_schema(item, rule, depth + 1)})"
            return _if_of_type(value, "array", checks)
        case "required":
            checks = [f"map_contains_key({fields}, {literal(key)})" for key in rule]
            return _if_of_type(value, "object", _all_of(checks))
        case "properties":
            field_schemas = (
                (f"{fields}[{literal(key)}]", subschema)
                for key, subschema in rule.items()
            )
            checks = [
                f"{field} IS NULL OR {conforms_to_schema(field, subschema, depth)}"
                for field, subschema in field_schemas
            ]
            return _if_of_type(value, "object", _all_of(checks))
        case "additionalProperties":
            is_declared = is_in(f"{item}.key", schema.get("properties", ()))
            is_valid = f"{is_declared} OR {conforms_to_schema(f'{item}.value', rule, depth + 1)}"
            return _if_of_type(
                value, "object", f"forall(map_entries({fields}), {item} -> {is_valid})"
            )
    raise ValueError(f"Unsupported JSON Schema keyword: {keyword}")


def _has_type(value: str, json_type: str) -> str:
    if json_type == "integer":
        return f"({_has_type(value, 'number')} AND try_cast({value} AS double) % 1 = 0)"
    return f"schema_of_variant({value}) RLIKE '^({_TYPE_NAMES[json_type]})'"


def _if_of_type(value: str, json_type: str, condition: str) -> str:
    return f"if({_has_type(value, json_type)}, {condition}, true)"


def _all_of(conditions: list[str]) -> str:
    return f"({' AND '.join(f'({condition})' for condition in conditions) or 'true'})"
