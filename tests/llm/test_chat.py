"""All chat turns and tools in this module are synthetic test data."""

import json
import random
from collections import Counter, defaultdict

import pytest

from shelfsift.functions.sql import literal
from shelfsift.llm.chat import (
    MESSAGE_ORDER,
    build_conversation_records,
    link_tool_calls,
)
from shelfsift.llm.json_schema import conforms_to_schema
from tests.llm.corpora import get_executed_plan, with_conflicting_columns

TOOLS = {
    "add": {"type": "object", "properties": {"n": {"type": "integer"}}},
    "any": True,
}


def call(call_id, *depends_on, name="add", arguments=None):
    fields = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments or {},
    }
    return f"<tool_call>{json.dumps(fields)}</tool_call>"


def result(call_id, content="ok"):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def run_link_tool_calls(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return link_tool_calls(with_conflicting_columns(turns), TOOLS)


def test_calls_are_linked_and_ordered_by_their_dependencies(spark):
    rows = [
        (1, 3, "assistant", "Done." + call("e", "d") + call("a")),
        (1, 2, "tool", result("d") + result("c") + result("b") + result("a", "first")),
        (
            1,
            1,
            "assistant",
            call("d", "b", "c") + "\n" + call("c", "a") + call("b", "a") + call("a"),
        ),
        (1, 4, "tool", result("a", "second") + result("e")),
        (1, 0, "user", "Hi"),
    ]
    records = build_conversation_records(run_link_tool_calls(spark, rows * 2))
    (record,) = records.collect()
    messages = json.loads(record.record)["messages"]
    steps = [
        msg.get("tool_call", {}).get("id")
        or msg.get("tool_call_id", "").upper()
        or msg["content"]
        for msg in messages
    ]
    assert steps == [
        "Hi",
        "a",
        "A",
        "c",
        "b",
        "C",
        "B",
        "d",
        "D",
        "Done.",
        "e",
        "a",
        "E",
        "A",
    ]
    assert [msg["content"] for msg in messages if msg.get("tool_call_id") == "a"] == [
        "first",
        "second",
    ]
    assert (record.n_messages, record.n_calls, record.problems) == (14, 6, [])
    assert "ShuffledHashJoin" in get_executed_plan(
        records
    ) and "Python" not in get_executed_plan(records)


def test_linking_random_logs_matches_reference_implementation(spark):
    rng, rows, expected = random.Random(2), [], set()
    for conv_id in range(6):
        open_calls = defaultdict(list)
        for turn in sorted(rng.sample(range(30_000), 300)):
            ids = rng.choices("ab", k=rng.randint(1, 3))
            events = [
                (call_id, f"{conv_id}.{turn}.{index}")
                for index, call_id in enumerate(ids)
            ]
            if rng.random() < 0.5:
                rows.append(
                    (
                        conv_id,
                        turn,
                        "assistant",
                        "".join(
                            call(tool_call_id, name=marker)
                            for tool_call_id, marker in events
                        ),
                    )
                )
                for call_id, marker in events:
                    open_calls[call_id].append((turn, marker))
            else:
                rows.append(
                    (conv_id, turn, "tool", "".join(result(*event) for event in events))
                )
                expected |= {
                    (*(open_calls[tool_call_id] or [(turn, None)]).pop(), marker)
                    for tool_call_id, marker in events
                }
    results = [
        (row.turn, json.loads(row.message))
        for row in run_link_tool_calls(spark, rows).filter("is_result").collect()
    ]
    assert Counter(
        (turn, msg.get("name"), msg["content"]) for turn, msg in results
    ) == Counter(expected)


def test_preserves_valid_results_and_normalizes_numbers(spark):
    bodies = [
        '{"id":"a","content":null,"is_error":true,"error":"timeout"}',
        '{"id":"b","content":"a \\"tag\\": </tool_result>, <tool_result>"}',
        '{"id":"cut off',
        '{"id":"c","content":[100, 1e2, 1.0E+2, 0.00001, 1e-05, 1e30, -25e-31, "1e2", true]}',
    ]
    calls = (
        call("a")
        + call("b")
        + '<tool_call>{"id":"c","name":"any","retries":2e0}</tool_call>'
    )
    rows = [
        (1, 0, "assistant", calls),
        (
            1,
            1,
            "tool",
            "".join(f"<tool_result>{body}</tool_result>" for body in bodies),
        ),
    ]
    (row,) = build_conversation_records(run_link_tool_calls(spark, rows)).collect()
    *_, retried, failed, tagged, numbers, truncated = json.loads(
        row.record, parse_int=str, parse_float=str
    )["messages"]
    assert retried["tool_call"]["other"] == {"retries": "2"}
    assert (failed["content"], failed["other"]) == (
        None,
        {"error": "timeout", "is_error": True},
    )
    assert (tagged["content"], truncated["content"]) == (
        'a "tag": </tool_result>, <tool_result>',
        bodies[2],
    )
    assert numbers["content"] == ["100"] * 3 + ["0.00001"] * 2 + [
        f"1{'0' * 30}",
        f"-0.{'0' * 29}25",
        "1e2",
        True,
    ]


def test_equivalent_conversations_serialize_to_identical_json(spark):
    argument_variants = [
        '{"b": [1.50, {"y": null, "x": "\\u00e9"}], "a": 2}',
        json.dumps('{"a":2.0,"b":[1.5,{"x":"é","y":null}]}'),
    ]
    rows = [
        row
        for conv_id, arguments in enumerate(argument_variants)
        for row in [
            (
                conv_id,
                0,
                "assistant",
                f'<tool_call> {{"name":"any", "arguments":{arguments}, "id":"k"}} </tool_call>',
            ),
            (conv_id, 1, "tool", result("k", {"z": 1, "q": '"\n'})),
        ]
    ]
    first, second = (
        row.record
        for row in build_conversation_records(
            run_link_tool_calls(spark, rows)
        ).collect()
    )
    assert (
        first
        == second
        == json.dumps(
            json.loads(first), sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
    )
    assert json.loads(first)["messages"][0]["tool_call"]["arguments"] == {
        "a": 2,
        "b": [1.5, {"x": "é", "y": None}],
    }


def test_flags_invalid_messages_without_dropping_them(spark):
    cases = [
        (call("a", name="nope"), result("a"), [["unknown_tool"], []]),
        (call("a", arguments={"n": "1"}), result("a"), [["invalid_arguments"], []]),
        (call("a"), result("b"), [["no_result"], ["no_call"]]),
        (
            call("a", "b") + call("b", "a"),
            result("a") + result("b"),
            [["circular_dependency"]] * 2 + [[], []],
        ),
        (call("a", "gone"), result("a"), [["unknown_dependency"], []]),
        (
            '<tool_call>{"id": "a", "na',
            "<tool_result>[]</tool_result>",
            [["malformed", "no_result"], ["malformed", "no_call"]],
        ),
    ]
    roles = ("assistant", "tool")
    rows = [
        (n, turn, role, case[turn])
        for n, case in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    messages = (
        run_link_tool_calls(spark, rows).orderBy("conv_id", *MESSAGE_ORDER).collect()
    )
    assert [row.problems for row in messages] == [
        problems for case in cases for problems in case[2]
    ]
    assert [json.loads(row.message)["content"] for row in messages[-2:]] == [
        '{"id": "a", "na',
        "[]",
    ]


def test_handles_edge_case_rows_and_long_conversations(spark):
    long_text = "word " * 500_000
    rows = [
        (None, None, None, None),
        (None, 1, "assistant", call("a")),
        (None, 2, "tool", result("a")),
    ]
    rows += [
        (1, turn, "user", text)
        for turn, text in [
            (0, call("quoted")),
            (0, long_text),
            (1, ""),
            (2, "x"),
            (9, "y"),
        ]
    ]
    rows += [
        (2, 511, "user", "Why?"),
        (2, 512, "assistant", "So."),
        (2, 9000, "user", "Thanks."),
    ]
    exchange = [
        ("user", "Add."),
        ("assistant", call("a")),
        ("tool", result("a")),
        ("assistant", "Done."),
    ]
    rows += [(3, 3 * index, *turn) for index, turn in enumerate(exchange * 3)]
    messages = run_link_tool_calls(spark, rows)
    unsplit, split = (
        build_conversation_records(messages, n).orderBy("conv_id", "section").collect()
        for n in (None, 5)
    )
    short_records = [
        (None, 0, 3, 1, ["no_role", "no_turn"]),
        (1, 0, 5, 0, []),
        (2, 0, 3, 0, []),
    ]
    assert [tuple(row)[:5] for row in unsplit] == [*short_records, (3, 0, 12, 3, [])]
    assert [tuple(row)[:5] for row in split] == [
        *short_records,
        *((3, section, 4, 1, []) for section in (0, 2, 4)),
    ]
    assert [msg["content"] for msg in json.loads(unsplit[1].record)["messages"]] == [
        call("quoted"),
        long_text,
        "",
        "x",
        "y",
    ]
    assert build_conversation_records(run_link_tool_calls(spark, [])).collect() == []


def test_schema_keywords(spark):
    nested = {
        "properties": {"a.b": {"items": {"items": {"type": "null"}}}},
        "additionalProperties": {"type": "string"},
    }
    cases = [
        ({"type": "integer"}, [1, 2.0, 10**30], [1.5, "1", True, None]),
        (
            {"type": ["string", "null"], "minLength": 1, "maxLength": 2},
            ["é", None],
            ["", "abc", 1],
        ),
        ({"minimum": 1, "exclusiveMaximum": 2}, [1, 1.5, "0"], [0, 2]),
        (
            {"enum": ["a", 1, {"x": [True]}]},
            ["a", 1.0, {"x": [True]}],
            ["1", {"x": []}],
        ),
        (
            {"type": "array", "minItems": 1, "items": {"pattern": "^a"}},
            [["ab", 3]],
            [[], ["b"], {}],
        ),
        ({"required": ["it's"], "description": "x"}, [{"it's": None}, 5], [{}]),
        (nested, [{"a.b": [[None]], "c": "d"}, {}], [{"a.b": [[0]]}, {"c": 1}]),
        ({"anyOf": [{"type": "boolean"}, {"allOf": [{"const": 3}]}]}, [False, 3], [4]),
    ]
    checks = [
        (
            conforms_to_schema(f"parse_json({literal(json.dumps(value))})", schema),
            is_valid,
        )
        for schema, valid_values, invalid_values in cases
        for is_valid, values in ((True, valid_values), (False, invalid_values))
        for value in values
    ]
    assert list(spark.range(1).selectExpr(*(sql for sql, _ in checks)).first()) == [
        is_valid for _, is_valid in checks
    ]
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema("value", {"oneOf": []})
