"""Extract elements, attributes and text from malformed HTML using Spark's regex functions.

Pages must first be normalized with :func:`~shelfsift.functions.tidying.tidy_html`. A *path* of
:func:`tag` and :func:`child` steps then works like a CSS selector::

    ul.products-grid > li   is   tag("ul", "products-grid"), child("li")

A path matches *elements*: the markup from a start tag to its numbered end tag. Elements can be
queried in turn, which scopes field extraction to a single product card. Values are returned
verbatim, without decoding entities.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from shelfsift.functions.sql import flat_map
from shelfsift.functions.text import extract, extract_all, matches, remove_matches
from shelfsift.functions.tidying import TAG_NAME_END, VOID

_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))?"""


@dataclass(frozen=True)
class AttributeMatcher:
    """Matches ``text`` in an attribute value, using a pattern that starts at the opening quote."""

    text: str
    pattern: str


def containing(substring: str) -> AttributeMatcher:
    """Match attribute values that contain the substring."""
    return AttributeMatcher(
        substring, rf"""(?:"[^"]*|'[^']*|[^\s>"']*){re.escape(substring)}"""
    )


def starting_with(prefix: str) -> AttributeMatcher:
    """Match attribute values that start with the prefix."""
    return AttributeMatcher(prefix, f"""["']?{re.escape(prefix)}""")


def _equal_to(value: str) -> AttributeMatcher:
    return AttributeMatcher(
        value, r"""(?:"{0}"|'{0}'|{0}[\s>])""".format(re.escape(value))
    )


def _containing_word(word: str) -> AttributeMatcher:
    return AttributeMatcher(
        word, rf"""(?:"(?:[^"]*\s)?|'(?:[^']*\s)?)?{re.escape(word)}[\s"'>]"""
    )


@dataclass(frozen=True)
class SelectorStep:
    """One step of a selector path.

    Attributes:
        opening: A regex assertion that succeeds just after the '<' of a matching start tag.
        clue: A literal substring of every matching tag, used as a prefilter, or ''.
        is_child: Whether to match direct children only.
    """

    opening: str
    clue: str
    is_child: bool = False

    def without(self, class_name: str) -> SelectorStep:
        """Return a copy of this step that excludes elements with the given class."""
        return replace(
            self, opening=f"{self.opening}(?!{tag(classes=class_name).opening})"
        )


def tag(
    name: str | None = None, classes: str = "", **attributes: str | AttributeMatcher
) -> SelectorStep:
    """Build a step that matches descendants with the given tag name and all given classes and attributes.

    Underscores in attribute names are converted to hyphens.
    """
    matchers = [
        ("class", _containing_word(class_name)) for class_name in classes.split()
    ]
    for key, value in attributes.items():
        matchers.append(
            (
                key.replace("_", "-"),
                _equal_to(value) if isinstance(value, str) else value,
            )
        )
    name_pattern = rf"(?=\d++:{re.escape(name)}{TAG_NAME_END})" if name else r"(?=\d)"
    attrs_pattern = "".join(
        f"(?={_attribute_prefix_pattern(key)}(?-i:{matcher.pattern}))"
        for key, matcher in matchers
    )
    return SelectorStep(
        name_pattern + attrs_pattern,
        max((matcher.text for _, matcher in matchers), key=len, default=""),
    )


def child(
    name: str | None = None, classes: str = "", **attributes: str | AttributeMatcher
) -> SelectorStep:
    """Like :func:`tag`, but match direct children only."""
    return replace(tag(name, classes, **attributes), is_child=True)


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex that matches from the tag name up to an attribute's value, skipping other attributes."""
    escaped_name = re.escape(name)
    return rf"[^\s/>]++(?:[\s/]*+(?!{escaped_name}[\s/>=]){_ATTRIBUTE})*+[\s/]*{escaped_name}\s*=\s*+"


def _content_pattern(number: str, stop_pattern: str = "(?!)") -> str:
    """Build a regex for content up to the end tag identified by group ``number``, or a ``stop_pattern`` tag."""
    return rf"(?:[^<]++|<(?!/\k<{number}> |{stop_pattern}))*+"


def _element_pattern(step: SelectorStep, number: str = "n") -> str:
    """Build a regex for an element matching the step, from just after its '<' through its end tag."""
    void_pattern = rf"\d++:(?:{VOID})(?={TAG_NAME_END})[^>]*>"
    return rf"{step.opening}(?>{void_pattern}|(?<{number}>\d++){_content_pattern(number)}(?:<[^>]*>)?)"


def _card_pattern(step: SelectorStep) -> str:
    """Like :func:`_element_pattern`, but stop at the next matching element, or at the footer if unclosed."""
    has_end_tag = f"(?={_content_pattern('n')}<[^>]*></[a-z])"
    unclosed_content = _content_pattern(
        "n", rf"{step.opening}|\d++:footer{TAG_NAME_END}"
    )
    return rf"{step.opening}(?<n>\d++)(?>{has_end_tag}{_content_pattern('n', step.opening)}|{unclosed_content})"


def _tag_search_pattern(step: SelectorStep, pattern: str) -> str:
    """Build a regex that applies ``pattern`` after the '<' of each candidate start tag for the step.

    In Java, a literal search is about ten times faster than trying a pattern at every tag, so this
    finds ``step.clue`` first and then looks behind for the preceding bracket. The lookbehind always
    succeeds at the nearest bracket; the empty group ``fits`` records whether the pattern matched there.
    """
    if not step.clue:
        return f"(?i)<(?={pattern})"
    lookbehind = f"(?:<(?=(?:{pattern}(?<fits>))?)|>)[^<>]{{0,{2**30}}}"
    return rf"{re.escape(step.clue)}(?i)(?<={lookbehind})\k<fits>[^>]*"


_ANY_TAG = tag()


def select(markup: str, *path: SelectorStep) -> str:
    """Return an array of all elements matching the path in a normalized page or an element."""
    return _select(markup, path, distinct=True)


def cards(markup: str, *path: SelectorStep) -> str:
    """Like :func:`select`, but each element stops before the next match, even if its end tag is missing."""
    return _select(markup, path, distinct=True, found_as=_card_pattern)


def _select(
    markup: str,
    path: Sequence[SelectorStep],
    distinct: bool,
    found_as: Callable[[SelectorStep], str] = _element_pattern,
) -> str:
    step, *rest = path
    if step.is_child:
        children = extract_all(markup, f"(?i)<({_element_pattern(_ANY_TAG)})")
        elements = (
            f"filter({children}, node -> {matches('node', '(?i)^' + step.opening)})"
        )
    elif distinct and rest and not rest[0].is_child:
        # Keep only the outermost matches so the next step does not return duplicates.
        elements = extract_all(markup, f"(?i)<({_element_pattern(step)})")
    else:
        elements = extract_all(
            markup,
            _tag_search_pattern(
                step, f"({_element_pattern(step) if rest else found_as(step)})"
            ),
        )
    return (
        flat_map(elements, "node", _select("node", rest, distinct, found_as))
        if rest
        else elements
    )


def first(markup: str, *path: SelectorStep) -> str:
    """Return the first element matching the path, or '' if none does. An empty path returns ``markup``."""
    if not path:
        return markup
    if _is_single_search(path):
        return extract(
            markup, _tag_search_pattern(path[0], f"({_element_pattern(path[0])})")
        )
    return f"coalesce(get({_select(markup, path, distinct=False)}, 0), '')"


def last(markup: str, *path: SelectorStep) -> str:
    """Return the last element matching the path, or '' if none does."""
    return f"coalesce(try_element_at({select(markup, *path)}, -1), '')"


def has(markup: str, step: SelectorStep) -> str:
    """Check whether any descendant matches the step."""
    return matches(markup, _tag_search_pattern(step, step.opening))


def text(markup: str, *path: SelectorStep) -> str:
    """Extract the text of the first matching element, excluding the text of its children."""
    return remove_matches(
        first(markup, *path), rf"(?i)\A[^>]*>|<(?:/[^>]*>|{_element_pattern(_ANY_TAG)})"
    )


def extract_attribute(name: str, markup: str, *path: SelectorStep) -> str:
    """Extract an attribute from the first matching element; '' if the element or attribute is missing."""
    value_pattern = (
        _attribute_prefix_pattern(name) + r"""["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    )
    if _is_single_search(path):
        return extract(
            markup,
            _tag_search_pattern(path[0], f"{path[0].opening}(?:{value_pattern})?"),
        )
    return extract(first(markup, *path), rf"(?i)\A{value_pattern}")


def _is_single_search(path: Sequence[SelectorStep]) -> bool:
    return len(path) == 1 and not path[0].is_child


def definitions(markup: str) -> str:
    """Pair each ``dt`` with its next ``dd`` sibling, returning an array of ``(term, definition)`` structs.

    Consecutive terms share a definition. A missing definition is returned as ''.
    """
    term_pattern = _element_pattern(tag("dt"))
    sibling_pattern = f"<(?!{tag('dd').opening}){_element_pattern(_ANY_TAG, 'sibling')}"
    skip_pattern = f"(?:[^<]+|</[a-z]|{sibling_pattern})*+"
    terms = extract_all(markup, f"(?i)<(?=({term_pattern}))")
    definition_pattern = _element_pattern(tag("dd"), "definition")
    values = extract_all(
        markup, f"(?i)<(?={term_pattern}{skip_pattern}(?:<({definition_pattern}))?)", 3
    )
    pair = "named_struct('term', term, 'definition', definition)"
    return f"zip_with({terms}, {values}, (term, definition) -> {pair})"
