"""Convert chat logs to canonical JSON and link each tool call to its result, using only built-in functions.

A log has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Calls appear in assistant
turns and results in tool turns, any number per turn and in any order::

    <tool_call>{"id": "b", "name": "convert", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": ...}</tool_result>

Extra keys of a call or result are preserved under ``other``. Canonical JSON has no whitespace, sorted keys
at every depth, and numbers of up to 38 digits without exponent or trailing zeros, so that equivalent
conversations serialize to identical strings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfsift.functions.sql import case_when, is_in, let, literal
from shelfsift.functions.text import extract_all, matches
from shelfsift.llm.json_schema import Schema, conforms_to_schema
from shelfsift.operators.rows import aggregate, join_lookup, union_all, with_sql
from shelfsift.session import materialize

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# A closing tag inside a complete JSON string is treated as text. An unclosed tag extends to the end of the turn.
_CALL, _RESULT = (
    literal(
        rf'(?s)<{tag}>((?:{_JSON_STRING}(?=\s*[,:\]}}])|[^"<\\]++|\\[^<]|(?!</{tag}>).)*+)(?:</{tag}>|\z)'
    )
    for tag in ("tool_call", "tool_result")
)

# Sort key for a conversation's messages. Text has level -1, and calls sort before results of the same level.
MESSAGE_ORDER = ("turn", "level", "is_result", "position", "message")

_TURNS_PER_CHUNK = 4096

# Columns used to match calls to results. An event without an id gets a surrogate key that matches no other.
_EVENT_COLUMNS = (
    "conv_id",
    "id",
    "if(id IS NULL, xxhash64(turn, position, body, is_call), 0) AS stand_in",
    "is_call",
    f"turn div {_TURNS_PER_CHUNK} AS stretch",
    "struct(turn, NOT is_call AS is_result, position, xxhash64(body) AS body) AS moment",
)


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per text, call and result, with ``conv_id``, the :data:`MESSAGE_ORDER` columns and ``problems``.

    ``message`` is canonical JSON, and ``tools`` maps each tool to the JSON Schema of its arguments. A call's
    ``level`` is the length of its longest dependency chain within its turn. A result inherits its
    call's turn and level, so the order is topological. A result is matched to the latest pending call
    with the same id, in its own turn or an earlier one, so a retry is paired with the result that follows it.

    Invalid input is flagged, not dropped. The problem codes are 'malformed' (not a JSON object with an id
    and, for a call, a name), 'unknown_tool', 'invalid_arguments', 'circular_dependency', 'unknown_dependency'
    (no such call up to this turn), 'no_result', 'no_call', 'no_role' and 'no_turn'. Null turn numbers
    sort first, null text is treated as empty, duplicate rows count once, and rows with a null ``conv_id``
    form their own conversation. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    turns = turns.selectExpr(
        "conv_id",
        "CAST(turn AS long) AS turn",
        "CAST(role AS string) AS role",
        "coalesce(CAST(text AS string), '') AS text",
    )
    events = _with_join_key(
        union_all([_extract_tool_calls(turns, tools), _extract_tool_results(turns)])
    )
    calls = events.filter("is_call").select("link", "needs", "call")
    results = events.filter("NOT is_call").select("link", "result")
    linked = _flag_missing_dependencies(calls).join(
        results.hint("shuffle_hash"), "link", "full"
    )

    call_problems = """array_compact(array(
        call.problem,
        if(call.level IS NULL, 'circular_dependency', NULL),
        if(lacks_dependency, 'unknown_dependency', NULL),
        if(result IS NULL, 'no_result', NULL)))"""
    result_message = """to_json(named_struct(
        'content', parse_json(result.content), 'name', call.name, 'other', parse_json(result.other),
        'role', 'tool', 'tool_call_id', result.id))"""
    result_problems = (
        "array_compact(array(result.problem, if(call IS NULL, 'no_call', NULL)))"
    )
    message_structs = f"""filter(array(
        named_struct('is_result', false, 'message', call.message, 'problems', {call_problems}),
        named_struct('is_result', true, 'message', {result_message}, 'problems', {result_problems})
    ), one -> if(one.is_result, result IS NOT NULL, call IS NOT NULL))"""
    tool_messages = linked.selectExpr(
        "link.conv_id",
        "if(call IS NULL, result.turn, call.turn) AS turn",
        f"coalesce(call.level, {2**31 - 1}) AS level",
        "coalesce(call.position, result.position) AS position",
        f"inline({message_structs})",
    )
    messages = union_all([_extract_texts(turns), tool_messages])
    return with_sql(
        messages,
        problems="if(turn IS NULL, array_append(problems, 'no_turn'), problems)",
    )


def build_conversation_records(
    messages: DataFrame, split_threshold: int | None = None
) -> DataFrame:
    """Collect the messages from :func:`link_tool_calls` into one ordered JSON ``record`` per conversation.

    Also returns ``n_messages``, ``n_calls`` and the distinct ``problems``. Message text is shuffled once.

    Each record is built in a single task. If conversation length is unbounded, use the message rows directly
    or set ``split_threshold``. A conversation with more messages than that gets one record per ``section``.
    Sections start at the first user turn in each range of ``split_threshold`` turn numbers, so an exchange
    is never split. Otherwise ``section`` is 0.
    """
    sections = (
        with_sql(messages, section="0L")
        if split_threshold is None
        else _assign_sections(messages, split_threshold)
    )
    sorted_messages = (
        f"sort_array(collect_list(struct({', '.join(MESSAGE_ORDER)}))).message"
    )
    return aggregate(
        sections.repartition("conv_id", "section").distinct(),
        ["conv_id", "section"],
        n_messages="count(*)",
        n_calls="count_if(level >= 0 AND NOT is_result)",
        problems="sort_array(array_distinct(flatten(collect_set(problems))))",
        record=f"""'{{"messages":[' || array_join({sorted_messages}, ',') || ']}}'""",
    )


def _assign_sections(messages: DataFrame, split_threshold: int) -> DataFrame:
    messages = materialize(
        with_sql(messages, span=f"greatest(turn, 0) div {split_threshold}"), "messages"
    )
    is_user_message = """level = -1 AND endswith(message, '"role":"user"}')"""
    spans = aggregate(
        messages,
        ["conv_id", "span"],
        size="count(*)",
        opening=f"min(if({is_user_message}, turn, NULL))",
    )
    preceding_window = "PARTITION BY conv_id ORDER BY span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    spans = with_sql(
        spans,
        size="sum(size) OVER (PARTITION BY conv_id)",
        continued=f"max(if(opening IS NULL, NULL, span)) OVER ({preceding_window})",
    )
    joined = join_lookup(
        messages,
        spans.filter(f"size > {split_threshold}").drop("size"),
        ["conv_id", "span"],
    )
    section = "if(turn >= opening, span, coalesce(continued, 0))"
    return with_sql(joined, section=section).drop("span", "opening", "continued")


def _extract_texts(turns: DataFrame) -> DataFrame:
    """Extract each turn's text outside its call and result tags. Turns containing only those tags are omitted."""
    without_tags = case_when(
        [
            (
                "role = 'assistant' AND contains(text, '<tool_call>')",
                f"regexp_replace(text, {_CALL}, '')",
            ),
            (
                "role = 'tool' AND contains(text, '<tool_result>')",
                f"regexp_replace(text, {_RESULT}, '')",
            ),
        ],
        "NULL",
    )
    text_turns = with_sql(turns, rest=f"btrim({without_tags}, ' \t\r\n')").filter(
        "rest IS DISTINCT FROM ''"
    )
    return text_turns.selectExpr(
        "conv_id",
        "turn",
        "-1 AS level",
        "false AS is_result",
        "0 AS position",
        "to_json(named_struct('content', coalesce(rest, text), 'role', role)) AS message",
        "if(role IS NULL, array('no_role'), array()) AS problems",
    )


def _extract_tag_bodies(turns: DataFrame, role: str, pattern: str) -> DataFrame:
    """Return the distinct turns of a role that contain tool tags, with the ``bodies`` matching ``pattern``."""
    tagged_turns = turns.filter(f"role = '{role}' AND contains(text, '<tool_')")
    return tagged_turns.selectExpr(
        "conv_id", "turn", f"regexp_extract_all(text, {pattern}) AS bodies"
    ).distinct()


def _get_variant_field(variant: str, field: str, data_type: str = "string") -> str:
    return f"try_variant_get({variant}, '$.{field}', '{data_type}')"


def _extract_extra_fields(variant: str, *known_keys: str) -> str:
    """Return SQL that removes the known keys from a JSON object, yielding null if no keys remain."""
    extra_fields = f"map_filter(try_cast({variant} AS map<string,variant>), (key, field) -> NOT {is_in('key', known_keys)})"
    return let(
        "rest", extra_fields, "if(size(rest) > 0, to_variant_object(rest), NULL)"
    )


def _parse_json_variant(json: str) -> str:
    """Return SQL that parses JSON to a variant, or null. Exponents are expanded to avoid parsing them as doubles."""
    exponent = r"[eE][-+]?[0-9]"
    decimal_casts = [
        f"try_cast(token AS decimal(38, {scale}))" for scale in (0, 18, 37)
    ]
    decimal_cases = [
        (f"double({cast}) = try_cast(token AS double)", f"to_json({cast}::variant)")
        for cast in decimal_casts
    ]
    expanded_token = f"if({matches('token', f'^-?[0-9][0-9.]*{exponent}')}, {case_when(decimal_cases, 'token')}, token)"
    tokens = extract_all(json, f"(?s){_JSON_STRING}|[-+.0-9eE]++|.", 0)
    expanded_json = f"array_join(transform({tokens}, token -> {expanded_token}), '')"
    return f"try_parse_json(if({matches(json, '[0-9]' + exponent)}, {expanded_json}, {json}))"


def _with_join_key(events: DataFrame) -> DataFrame:
    """Add the ``link`` join key to calls and results, and materialize them.

    Pairing works like bracket matching: among events with the same id and nesting depth (number of
    pending calls), each result immediately follows its call.
    """
    id_keys = ["conv_id", "id", "stand_in"]
    with_depth = _with_running_sum(
        materialize(events, "events"), id_keys, "if(is_call, 1, -1)", "depth"
    )
    with_depth = materialize(
        with_sql(with_depth, depth="depth - int(is_call)"), "events"
    )
    numbered = _with_running_sum(with_depth, [*id_keys, "depth"], "int(is_call)", "nth")
    return materialize(
        with_sql(numbered, link="struct(conv_id, id, stand_in, depth, nth)"), "events"
    )


def _with_running_sum(
    events: DataFrame, keys: Sequence[str], value_expr: str, output_column: str
) -> DataFrame:
    """Add a running sum per key, computed in chunks because an unbounded conversation may reuse a single id."""
    partition_by = ", ".join(keys)
    chunk_keys = [*keys, "stretch"]
    chunk_offsets = aggregate(
        events, chunk_keys, total=f"sum({value_expr})"
    ).selectExpr(
        *chunk_keys,
        f"sum(total) OVER (PARTITION BY {partition_by} ORDER BY stretch) - total AS earlier",
    )
    local_sum = f"sum({value_expr}) OVER (PARTITION BY {partition_by}, stretch ORDER BY moment ROWS UNBOUNDED PRECEDING)"
    joined = join_lookup(events, chunk_offsets.filter("earlier != 0"), chunk_keys)
    return with_sql(
        joined, **{output_column: f"coalesce(earlier, 0) + {local_sum}"}
    ).drop("earlier")


def _extract_tool_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    dependencies = f"array_compact(coalesce({_get_variant_field('json', 'depends_on', 'array<string>')}, array()))"
    node = let(
        "json",
        "try_parse_json(body)",
        f"named_struct('id', {_get_variant_field('json', 'id')}, 'needs', {dependencies})",
    )
    graphs = with_sql(
        _extract_tag_bodies(turns, "assistant", _CALL),
        graph=f"transform(bodies, body -> {node})",
    )
    calls = with_sql(graphs, levels=_levels("graph")).selectExpr(
        "conv_id",
        "turn",
        "posexplode(arrays_zip(bodies, graph, levels)) AS (position, one)",
    )
    calls = calls.selectExpr(
        "conv_id",
        "turn",
        "position",
        "one.graph.*",
        "one.levels AS level",
        "one.bodies AS body",
        "true AS is_call",
    )
    calls = with_sql(calls, json=_parse_json_variant("body"))
    calls = with_sql(
        calls,
        name=_get_variant_field("json", "name"),
        given=_get_variant_field("json", "arguments", "variant"),
    )
    # Many logs store the arguments as a JSON-encoded string.
    decoded_arguments = f"if(schema_of_variant(given) = 'STRING', {_parse_json_variant('CAST(given AS string)')}, NULL)"
    calls = with_sql(
        calls,
        arguments=f"coalesce({decoded_arguments}, given, parse_json('{{}}'))",
        depends_on="nullif(needs, array())",
        other=_extract_extra_fields("json", "arguments", "depends_on", "id", "name"),
    )

    schema_checks = [
        (
            f"name = {literal(name)}",
            f"if({conforms_to_schema('arguments', schema)}, NULL, 'invalid_arguments')",
        )
        for name, schema in tools.items()
    ]
    problem = case_when(
        [("id IS NULL OR name IS NULL", "'malformed'"), *schema_checks],
        "'unknown_tool'",
    )
    message = """if(id IS NULL OR name IS NULL,
        to_json(named_struct('content', body, 'role', 'assistant')),
        to_json(named_struct('role', 'assistant', 'tool_call', struct(arguments, depends_on, id, name, other))))"""
    return calls.selectExpr(
        *_EVENT_COLUMNS,
        "needs",
        f"struct(turn, level, position, name, {message} AS message, {problem} AS problem) AS call",
    )


def _levels(graph: str) -> str:
    """Return SQL for the topological level of each ``(id, needs)`` in an array; null in or downstream of a cycle.

    Each step selects the calls with no unresolved dependencies and removes them from the other calls' ``needs``.
    """
    initial_state = f"""transform({graph}, one -> named_struct(
        'id', one.id,
        'needs', filter(one.needs, need -> array_contains({graph}.id, need)),
        'level', CAST(NULL AS int)))"""
    is_ready = "one.level IS NULL AND size(one.needs) = 0"
    next_state = f"""transform(state, one -> named_struct(
        'id', one.id,
        'needs', filter(one.needs, need -> NOT array_contains(ready, need)),
        'level', if({is_ready}, step, one.level)))"""
    step_expr = let(
        "ready", f"array_compact(filter(state, one -> {is_ready}).id)", next_state
    )
    steps = f"sequence(0, size(filter({graph}, one -> size(one.needs) > 0)))"
    return f"aggregate({steps}, {initial_state}, (state, step) -> {step_expr}).level"


def _flag_missing_dependencies(calls: DataFrame) -> DataFrame:
    """Add ``lacks_dependency``, true if a call depends on an id with no call in the same or an earlier turn."""
    first_calls = aggregate(
        calls.select("link.conv_id", "link.id", "call.turn"),
        ["conv_id", "id"],
        at="min(struct(turn))",
    )
    first_turns = first_calls.selectExpr(
        "struct(conv_id, id) AS needed", "at.turn AS made_at"
    )
    dependencies = calls.selectExpr("link", "call.turn", "explode(needs) AS id")
    joined = with_sql(dependencies, needed="struct(link.conv_id, id)").join(
        with_sql(first_turns, is_made="true"), "needed", "left"
    )
    missing = joined.filter("is_made IS NULL OR made_at > turn").selectExpr(
        "link", "true AS lacks_dependency"
    )
    return calls.drop("needs").join(missing.distinct(), "link", "left")


def _extract_tool_results(turns: DataFrame) -> DataFrame:
    results = _extract_tag_bodies(turns, "tool", _RESULT).selectExpr(
        "conv_id", "turn", "posexplode(bodies) AS (position, body)", "false AS is_call"
    )
    results = with_sql(
        with_sql(results, json=_parse_json_variant("body")),
        id=_get_variant_field("json", "id"),
    )
    results = with_sql(
        results,
        content=f"to_json(if(id IS NULL, CAST(body AS variant), {_get_variant_field('json', 'content', 'variant')}))",
        other=f"if(id IS NULL, NULL, to_json({_extract_extra_fields('json', 'content', 'id')}))",
        problem="if(id IS NULL, 'malformed', NULL)",
    )
    return results.selectExpr(
        *_EVENT_COLUMNS, "struct(turn, position, id, content, other, problem) AS result"
    )
