"""SQL expression builders for malformed retailer URLs: raw spaces, double slashes and invalid escapes.

``parse_url`` rejects such URLs, so their components are extracted with regular expressions.
"""

from __future__ import annotations

import re

from shelfsift.functions.sql import case_when, let, literal
from shelfsift.functions.text import extract, matches

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = r"\A[^/]*//[^/?#]*+"
_HAS_DOT_SEGMENT = rf"{_ORIGIN}[^?#]*?/\.\.?(?:[/?#]|\z)"


def resolve_url(link: str, base: str) -> str:
    """Resolve a link against a base URL according to RFC 3986.

    Both must be trimmed. A link with a scheme is returned unchanged; any other link resolves to null
    unless the base has a scheme and a host. Nothing is escaped or normalised beyond '.' and '..' segments.
    """
    prefix = case_when(
        [
            (f"startswith({link}, '//')", extract(base, f"^{_SCHEME}", 0)),
            (f"startswith({link}, '/')", extract(base, _ORIGIN, 0)),
        ],
        extract(base, f"{_ORIGIN}(?:/[^?#]*(?=/))?", 0) + " || '/'",
    )
    resolved = let(
        "joined",
        f"{prefix} || {link}",
        f"if({matches('joined', _HAS_DOT_SEGMENT)}, {_remove_dot_segments('joined')}, joined)",
    )
    return case_when(
        [
            (f"{link} IS NULL OR {matches(link, '^' + _SCHEME)}", link),
            (f"{base} IS NULL OR NOT {matches(base, f'^{_SCHEME}//[^/?#]')}", "NULL"),
            (f"startswith({link}, '?')", f"{extract(base, '^[^?#]*', 0)} || {link}"),
            (f"startswith({link}, '#')", f"substring_index({base}, '#', 1) || {link}"),
        ],
        resolved,
    )


def _remove_dot_segments(url: str) -> str:
    path = extract(url, f"{_ORIGIN}/([^?#]*)")
    trailing_dots = literal(r"(?<![^/])\.\.?\z")
    segments = f"split(regexp_replace({path}, {trailing_dots}, '$0/'), '/')"
    merge_expr = case_when(
        [
            ("segment = '.'", "kept"),
            ("segment = '..'", "slice(kept, 1, greatest(size(kept) - 1, 0))"),
        ],
        "array_append(kept, segment)",
    )
    resolved_segments = f"aggregate({segments}, CAST(array() AS array<string>), (kept, segment) -> {merge_expr})"
    origin, suffix = extract(url, _ORIGIN, 0), extract(url, "(?s)[?#].*", 0)
    return f"{origin} || '/' || array_join({resolved_segments}, '/') || {suffix}"


def host(url: str) -> str:
    """Extract the lowercase host without user info or port, or null if the URL has no host."""
    hostname = extract(url, rf"^{_SCHEME}//(?:[^/?#]*@)?+(\[[^\]/?#]*\]|[^/?#:]*)")
    return f"nullif(lower({hostname}), '')"


def is_on_site(url: str, domain: str) -> str:
    """Check whether the URL's host is the domain or a subdomain of it. A null domain matches any URL."""
    matches_domain = f"endswith('.' || {host(url)}, '.' || lower({domain}))"
    return f"if({domain} IS NULL, true, coalesce({matches_domain}, false))"


def fill_url_template(template: str, key: str) -> str:
    """Replace '{}' in a URL template with the key. The result is null if either is null."""
    return f"replace({template}, '{{}}', {key})"


def strip_query(url: str) -> str:
    """Remove the first '?' and everything after it from the URL."""
    return f"substring_index({url}, '?', 1)"


def _query_param_prefix_pattern(name: str) -> str:
    return rf"\A[^?#]*\?(?:[^#]*?&)??{re.escape(name)}(?![^=&#])"


def get_query_param(url: str, name: str) -> str:
    """Extract the value of the first query parameter named exactly ``name``, or '' if it is absent."""
    return extract(url, _query_param_prefix_pattern(name) + "=?([^&#]*)")


def remove_query_param(url: str, name: str) -> str:
    """Remove a query parameter, preserving the order of the rest and dropping the '?' if none remain."""
    query = extract(url, r"^[^?#]*\?([^#]*)")
    is_other_param = f"substring_index(pair, '=', 1) != {literal(name)}"
    other_params = (
        f"array_join(filter(split({query}, '&'), pair -> {is_other_param}), '&')"
    )
    new_query = let("others", other_params, "if(others = '', '', '?' || others)")
    return (
        f"({extract(url, '^[^?#]*', 0)} || {new_query} || {extract(url, '(?s)#.*', 0)})"
    )


def set_query_param(
    url: str, name: str, value: str, *, drop_later: bool = False
) -> str:
    """Set a query parameter, appending it if it is absent.

    If the parameter already exists, ``drop_later`` truncates the URL after it.
    """
    prefix_pattern = _query_param_prefix_pattern(name)
    suffix = "''" if drop_later else extract(url, f"(?s){prefix_pattern}[^&#]*(.*)")
    replaced = f"{extract(url, prefix_pattern, 0)} || '=' || ({value}) || {suffix}"
    without_fragment = f"substring_index({url}, '#', 1)"
    appended = (
        f"{without_fragment} || if(contains({without_fragment}, '?'), '&', '?') || {literal(name + '=')}"
        f" || ({value}) || {extract(url, '(?s)#.*', 0)}"
    )
    return f"if({matches(url, prefix_pattern)}, {replaced}, {appended})"


def image_path(directory: str | None, retailer: str, code: str, image_url: str) -> str:
    """Build the storage path of a product image: ``directory/retailer/code.extension``.

    ``code`` must be trimmed; if it is null, the hash of the image URL is used instead. The
    path is '' for products without an image, and for all products if ``directory`` is None.
    """
    if directory is None:
        return "''"
    stem = f"coalesce(replace({code}, '/', '_'), sha2({image_url}, 256))"
    path = extract(image_url, f"^(?:{_SCHEME})?(?://[^/?#]*)?([^?#]*)")
    extension = extract(f"substring_index({path}, '/', -1)", r"(?s)\A\.*+.*(\.[^.]*)\z")
    folder = f"{literal(directory.rstrip('/') + '/')} || {retailer} || '/'"
    return f"coalesce({folder} || {stem} || {extension}, '')"
