"""Example callbacks for a shop with an embedded menu and a JSON feed. Use them as a template for your own."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from typing import Any

from pyspark import cloudpickle

from shelfsift.operators.callbacks import Page, Request

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_menu(page: Page) -> Iterator[Request]:
    """Yield a listing request for each third-level menu item, using the titles on its path as categories."""
    base_url = page.settings["base_url"]
    api_prefix = page.settings["api_prefix"]
    try:
        navigation, _ = _create_json_decoder().raw_decode(
            page.body.partition("window.nav=")[2].lstrip()
        )
    except ValueError:
        return
    for category in _get_list(navigation, "menu"):
        for section in _get_list(category, "children"):
            for leaf in _get_list(section, "children"):
                if (link := _text(leaf, "url")) and None not in (base_url, api_prefix):
                    sub_category = "/".join(
                        filter(None, [_text(section, "title"), _text(leaf, "title")])
                    )
                    categories = {
                        "category": _text(category, "title"),
                        "sub_category": sub_category,
                    }
                    yield Request(base_url + api_prefix + link, "listing", categories)


def parse_listing(page: Page) -> Iterator[dict[str, Any] | Request]:
    """Yield the page's products, then any next-page request. Raise on malformed JSON or a missing product name."""
    feed = _create_json_decoder().decode(page.body)
    base_url, api_prefix, image_template = (
        page.settings[name] for name in ("base_url", "api_prefix", "image_template")
    )
    for product in _get_list(feed, "data"):
        name, link, image_key = (
            _text(product, key) for key in ("name", "link", "imageKey")
        )
        if name is None:
            raise ValueError(f"Product {_text(product, 'sku')} has no name")
        yield {
            **page.context,
            "ean": _text(product, "sku"),
            "name": name,
            "brand_name": _text(product, "brand", "name"),
            "price": _text(product, "price"),
            "old_price": _text(product, "offerPrice"),
            "discount": _text(product, "discount"),
            "currency": "SAR",
            "url": base_url and link and base_url + link,
            "image_url": image_template
            and image_key
            and image_template.replace("{}", image_key),
            "found_on": api_prefix and page.url.replace(f"/{api_prefix}", ""),
            "specs": "\n".join(
                filter(None, map(_text, _get_list(product, "highlights")))
            ),
        }
    counters = [_text(feed, "search", "page"), _text(feed, "pages")]
    if all(re.fullmatch(r"[-+]?[0-9]+", counter or "") for counter in counters):
        current_page, last_page = map(int, counters)
        if current_page < last_page:
            yield Request(
                _with_page_number(page.url, current_page + 1), "listing", page.context
            )


FEED_CALLBACKS = {"menu": parse_menu, "listing": parse_listing}


def _create_json_decoder() -> json.JSONDecoder:
    """Create a decoder that keeps numbers as strings to preserve price precision and rejects NaN as invalid JSON."""
    return json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)


def _get_nested(value: Any, *keys: str) -> Any:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _get_list(value: Any, key: str) -> list[Any]:
    return field if isinstance(field := _get_nested(value, key), list) else []


def _text(value: Any, *keys: str) -> str | None:
    return (
        field.strip() or None
        if isinstance(field := _get_nested(value, *keys), str)
        else None
    )


def _with_page_number(url: str, page_number: int) -> str:
    url_without_fragment, separator, fragment = url.partition("#")
    path, has_query, query = url_without_fragment.partition("?")
    params = query.split("&") if has_query else []
    index = [*(param.partition("=")[0] for param in params), "page"].index("page")
    params[index : index + 1] = [f"page={page_number}"]
    return f"{path}?{'&'.join(params)}{separator}{fragment}"
