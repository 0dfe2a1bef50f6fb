"""User-defined Python parse callbacks for shops that cannot be described declaratively.

A callback takes a :class:`Page` and yields items and :class:`Request` objects. An item is a mapping from
offer columns to strings or numbers, with ``link`` and ``image_link`` for links that are relative to the page.
Callbacks run in a UDTF within the tasks that read the pages. Tasks may be retried, so a callback should
depend only on its input page.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, udtf

from shelfsift.functions import urls
from shelfsift.functions.sql import struct_of, string_map
from shelfsift.functions.text import trim_to_null
from shelfsift.operators.cards import PLAIN_FIELDS
from shelfsift.operators.cleaning import with_image_paths, with_prices
from shelfsift.operators.pages import SETTINGS
from shelfsift.operators.rows import with_sql
from shelfsift.schemas import ADDRESS, RUN

# Pickle the classes and the UDTF by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hash of the run and address columns, used as a single key.
ADDRESS_KEY = f"sha2(to_json({struct_of([*RUN, *ADDRESS])}), 256)"


@dataclass(frozen=True)
class Page:
    """A captured page, with its shop's ``settings`` and the ``context`` of the originating request."""

    url: str
    body: str
    locale: str
    settings: Mapping[str, str | None]
    context: Mapping[str, Any]


@dataclass(frozen=True)
class Request:
    """A request to pass the run's page with this address and ``stage`` to the named callback.

    ``context`` must be JSON-serializable. A request that matches no captured page is not followed.
    """

    url: str
    callback: str
    context: Mapping[str, Any] = field(default_factory=dict)
    stage: str = "listing"
    http_method: str = "GET"
    request_body: str | None = None


Callbacks = Mapping[str, Callable[[Page], Iterable[Mapping[str, Any] | Request] | None]]


def with_yields(visits: DataFrame, callbacks: Callbacks) -> DataFrame:
    """Run each page's ``callback`` with its JSON ``context``, emitting a row per yielded value without the body.

    ``kind`` is 'item' or 'request', ``pos`` is the index per page and kind, and ``fields`` holds the values
    as strings. Each page ends with a 'done' row, or an 'error' row if the callback raised. Values yielded
    before an error are kept.
    """

    @udtf(returnType="kind string, pos int, fields map<string,string>", useArrow=True)
    class RunCallback:
        def eval(
            self,
            callback: str,
            url: str,
            body: str,
            locale: str,
            settings: str,
            context: str,
        ):
            page = Page(url, body, locale, json.loads(settings), json.loads(context))
            yield from _invoke_callback(callbacks, callback, page)

    visits = with_sql(
        visits, settings=f"to_json({string_map({name: name for name in SETTINGS})})"
    ).drop(*SETTINGS)
    arguments = (
        col(name).outer()
        for name in ("callback", "url", "body", "locale", "settings", "context")
    )
    return visits.lateralJoin(RunCallback(*arguments)).drop(
        "body", "settings", "context"
    )


def _invoke_callback(
    callbacks: Callbacks, name: str, page: Page
) -> Iterator[tuple[str, int | None, dict[str, str]]]:
    counts = Counter()
    try:
        for output in callbacks[name](page) or ():
            if isinstance(output, Mapping):
                kind, fields = "item", output
            else:
                kind, fields = "request", vars(output) | {
                    "context": json.dumps(dict(output.context))
                }
            yield kind, counts[kind], {
                _text(key): _text(value)
                for key, value in fields.items()
                if value is not None
            }
            counts[kind] += 1
    except (Exception, SystemExit) as error:
        yield "error", None, {"error": _text(f"{type(error).__name__}: {error}")}
    else:
        yield "done", None, {}


def _text(value: object) -> str:
    """Convert a value to a string, replacing lone surrogates because Arrow rejects them."""
    return str(value).encode(errors="replace").decode()


def extract_requests(callback_outputs: DataFrame) -> DataFrame:
    """Return the yielded requests with their ``address`` key and source ``response_id`` and ``pos``."""
    field_exprs = (
        f"fields.{name} AS {name}"
        for name in (*ADDRESS, "stage", "callback", "context")
    )
    requests = callback_outputs.filter("kind = 'request'").selectExpr(
        *RUN, "response_id", "pos", *field_exprs
    )
    return with_sql(requests, address=ADDRESS_KEY).drop(*RUN, *ADDRESS)


def extract_results(
    callback_outputs: DataFrame, image_directory: str | None
) -> DataFrame:
    """Return the yielded items as cleaned offers with an ``outcome``, plus a rejected row for each ``error``."""
    metadata_cols = ("response_id", "pos", *RUN, "fetched_at", "hops")
    records = callback_outputs.filter("kind = 'item'").selectExpr(
        *metadata_cols,
        "url AS page_url",
        f"{trim_to_null('url')} AS link_base",
        f"transform_values(fields, (name, written) -> {trim_to_null('written')}) AS record",
    )
    items = with_sql(
        records,
        **{name: f"record.{name}" for name in (*PLAIN_FIELDS, "currency")},
        url=f"coalesce(record.url, {urls.resolve_url('record.link', 'link_base')})",
        image_url=f"coalesce(record.image_url, {urls.resolve_url('record.image_link', 'link_base')})",
        found_on="coalesce(record.found_on, page_url)",
        price_text="record.price",
        old_price_text="record.old_price",
    ).drop("page_url", "link_base", "record")
    errors = callback_outputs.filter("kind = 'error'").selectExpr(
        *metadata_cols,
        "url AS found_on",
        "'callback_error' AS reject_reason",
        "fields.error AS error",
    )
    findings = with_image_paths(with_prices(items), image_directory).unionByName(
        errors, allowMissingColumns=True
    )
    return with_sql(
        findings, outcome="if(reject_reason IS NULL, 'accepted', 'rejected')"
    )
