"""Pagination strategies for listing pages."""

from __future__ import annotations

from shelfsift.functions import documents, markup, urls
from shelfsift.functions.sql import string_map
from shelfsift.functions.text import matches
from shelfsift.shops.profile import Layout, html_page

BY_LINK = "link"
BY_COUNTER = "counter"
BY_BODY = "body"

_NEXT_PAGE = """
    if(try_cast(record.page AS int) < try_cast(record.last_page AS int),
       try_cast(record.page AS int) + 1,
       NULL)
"""


def paginate_by_link(link_element: str, *, fits: str = "true") -> Layout:
    """Build a pager that follows the href of ``link_element`` in the HTML ``page``."""
    return html_page(
        BY_LINK, {"link": markup.extract_attribute("href", link_element)}, fits=fits
    )


def paginate_by_counter(
    schema: str,
    current: str,
    last: str,
    *,
    fits: str = "true",
    drop_later: bool = False,
) -> Layout:
    """Build a pager that increments the 'page' query parameter up to the last page reported in the JSON response.

    ``drop_later`` removes any query parameters after 'page'.
    """
    next_url = urls.set_query_param(
        "page_url", "page", _NEXT_PAGE, drop_later=drop_later
    )
    return Layout(
        BY_COUNTER,
        document=documents.parsed("body", f"struct<{schema}>"),
        fits=f"page IS NOT NULL AND {fits}",
        records=f"array({string_map({'page': current, 'last_page': last})})",
        columns={"next_page": _NEXT_PAGE, "next_url": next_url},
    )


def paginate_by_body(schema: str, search: str, last: str, *, fits: str) -> Layout:
    """Build a pager that POSTs the query object echoed under the response's ``search`` key, until the last page.

    The query's ``page`` is incremented, and both ``page`` and ``limit`` are sent as strings. Other keys are unchanged.
    """
    fields = {
        "page": f"page.{search}.page",
        "last_page": last,
        "search": documents.extract_json_member("body", search),
    }
    string_overrides = {
        "page": f"""'"' || {_NEXT_PAGE} || '"'""",
        "limit": f"""if({matches("value", "^[-0-9]")}, '"' || value || '"', value)""",
    }
    return Layout(
        BY_BODY,
        document=documents.parsed(
            "body", f"struct<{schema}, {search} struct<page: string>>"
        ),
        fits=fits,
        records=f"array({string_map(fields)})",
        columns={
            "next_page": _NEXT_PAGE,
            "http_method": "'POST'",
            "next_url": "search_url",
            "request_body": f"if(record.page IS NULL, NULL, {documents.canonicalize_json('record.search', string_overrides)})",
        },
    )
