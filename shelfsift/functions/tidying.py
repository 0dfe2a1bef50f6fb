"""Normalize malformed HTML so that any element can be matched by a non-recursive regex.

A single pass over a page's tags maintains a stack of open elements. It numbers each start tag and
inserts a numbered end tag wherever the element is closed, whether by its own end tag, by an
ancestor's end tag, or implicitly by another start tag::

    <ul><li>a<li><b>b</ul>   becomes   <1:ul><2:li>a</2 li><3:li><4:b>b</4 b></3 li></1 ul></ul>

This supports arbitrary nesting depth. Original end tags are kept to identify explicitly closed elements.
"""

from __future__ import annotations

from shelfsift.functions.sql import case_when, is_in, let
from shelfsift.functions.text import extract, extract_all, matches

# Tag names grouped by their HTML closing rules.
VOID = "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"
_SIBLING_CLOSED_TAGS = ("li", "dt|dd", "td|th", "tr")
_LIST_TAGS = "ul|ol|dl|table"
_BLOCK_TAGS = f"p|div|h1|h2|h3|h4|h5|h6|form|nav|header|footer|main|section|article|aside|{_LIST_TAGS}"
_RAW_TEXT_TAGS = "script|style|textarea"

TAG_NAME_END = r"[\s/>]"
_TAG_REST = r"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+"""
_PLAIN_TAG = r"""</?[a-z](?:[^<>=]+|=\s*+(?:"[^"<>]*"|'[^'<>]*'|(?!["'])))*+>"""
_UP_TO_LEAF_END = rf"(?!(?:{VOID}){TAG_NAME_END})([^\s/>]++)[^<]*+</(?=\1>)"
_TAG_TOKEN = rf"(?i)<(?:{_UP_TO_LEAF_END})?((?<=</)[^>]*+>|/?[^\s/>]*+)"
_COMMENT = r"<!--.*?(?:-->|\z)"

# Spark copies the aggregate() accumulator at every step, so tags are processed in chunks of this size.
_TAGS_PER_RUN = 64


def tidy_html(html: str) -> str:
    """Strip comments, scripts and other non-content markup, then number the remaining elements."""
    return let("visible", _strip_invisible_markup(html), _number_elements("visible"))


def extract_scripts(html: str) -> str:
    """Extract and concatenate the source of all scripts in raw, unnormalized HTML."""
    script_pattern = rf"<script(?={TAG_NAME_END}){_TAG_REST}>(.*?)(?:</script\s*>|\z)"
    return f"array_join({extract_all(html, f'(?is)(?=<)(?:{_COMMENT}|{script_pattern})')}, ' ')"


def _strip_invisible_markup(html: str) -> str:
    """Keep only tags and text, escaped so that every '<' starts a tag and every tag ends at its first '>'."""
    raw_text_pattern = f"({_RAW_TEXT_TAGS})(?={TAG_NAME_END})"
    invisible_pattern = rf"{_COMMENT}|<{raw_text_pattern}{_TAG_REST}>.*?(?:</\1\s*>|\z)|<[!?][^>]*>|</?[a-z]{_TAG_REST}\z"
    plain_markup_pattern = (
        f"(?:[^<]+|(?!<(?:{_RAW_TEXT_TAGS}){TAG_NAME_END}){_PLAIN_TAG})++"
    )
    segments = extract_all(
        html,
        f"(?is){invisible_pattern}|({plain_markup_pattern}|</?[a-z]{_TAG_REST}>|<)",
        2,
    )
    escaped_tag_body = "replace(replace(substr(piece, 2, length(piece) - 2), '<', '&lt;'), '>', '&gt;')"
    escaped_segment = case_when(
        [
            (matches("piece", rf"(?i)\A(?:(?!<)|{_PLAIN_TAG})"), "piece"),
            ("piece = '<'", "'&lt;'"),
        ],
        f"'<' || {escaped_tag_body} || '>'",
    )
    return f"array_join(transform({segments}, piece -> {escaped_segment}), '')"


def _number_elements(html: str) -> str:
    """Replace each '<' with a *marker* containing any end tags to insert before the tag, and the tag's number.

    The ``open`` stack is a string of pending end tags, innermost first. Most elements are text-only leaves.
    A leaf's start and end tags are processed in one step, flagged by a '>' suffix on its name, and it is never pushed.
    """
    is_end_tag = "startswith(name, '/')"
    is_leaf = "endswith(name, '>')"
    skip_push = f"{is_leaf} OR {is_end_tag} OR {is_in('name', VOID.split('|'))}"
    stack_entry = f"if({skip_push}, '', '</' || state.number || ' ' || name || '>')"
    start_marker = "'<' || state.number || ':\\n'"
    tag_marker = case_when(
        [
            (
                is_leaf,
                f"{start_marker} || '</' || state.number || ' ' || name || '<\\n'",
            ),
            (is_end_tag, "'<\\n'"),
        ],
        start_marker,
    )
    state_after_tag = f"""named_struct(
        'open', {stack_entry} || if(ended = '', state.open, replace(state.open, ended)),
        'marks', state.marks || ended || {tag_marker},
        'number', state.number + 1)"""
    state_after_chunk = f"""aggregate(
        transform(slice(names, run * {_TAGS_PER_RUN} + 1, {_TAGS_PER_RUN}), name -> lower(name)),
        named_struct('open', before.open, 'marks', '', 'number', before.number),
        (state, name) -> {let("ended", _closed_stack_prefix("name", "state.open"), state_after_tag)},
        state -> named_struct('open', state.open, 'marks', before.marks || state.marks, 'number', state.number))"""
    markers = f"""aggregate(
        sequence(0, CAST(size(names) div {_TAGS_PER_RUN} AS int)),
        named_struct('open', '', 'marks', '', 'number', 1),
        (before, run) -> {state_after_chunk}).marks"""
    markers = let("names", extract_all(html, _TAG_TOKEN, 2), markers)
    return f"array_join(zip_with(split({html}, '<'), split({markers}, '\\n'), (piece, mark) -> piece || mark), '')"


def _closed_stack_prefix(tag_name: str, stack: str) -> str:
    """Return the prefix of the stack that a tag closes. For end tags, ``tag_name`` starts with '/'."""

    def is_start_tag(tags: str) -> str:
        return is_in(
            tag_name,
            [tag + leaf_suffix for tag in tags.split("|") for leaf_suffix in ("", ">")],
        )

    def get_prefix_through(entry: str) -> str:
        return f"if(contains({stack}, {entry}), substring_index({stack}, {entry}, 1) || {entry}, '')"

    def get_prefix_through_sibling(tags: str) -> str:
        is_any_open = " OR ".join(
            f"contains({stack}, ' {tag}>')" for tag in f"{tags}|p".split("|")
        )
        closed_prefix = extract(
            stack,
            rf"\A(?:(?:</\d+ (?!(?:{tags}|{_LIST_TAGS})>)[^>]*>)*+</\d+ (?:{tags})>|.*? p>|)",
            0,
        )
        return f"if({is_any_open}, {closed_prefix}, '')"

    return case_when(
        [
            (
                f"startswith({tag_name}, '/')",
                get_prefix_through(f"replace({tag_name}, '/', ' ') || '>'"),
            ),
            (is_start_tag(_BLOCK_TAGS), get_prefix_through("' p>'")),
            *(
                (is_start_tag(tags), get_prefix_through_sibling(tags))
                for tags in _SIBLING_CLOSED_TAGS
            ),
        ],
        "''",
    )
