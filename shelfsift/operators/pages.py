"""Parse captured responses into pages, and explode pages into records.

Response bodies make up nearly all of the data, so they are parsed in the task that reads them. Only
the extracted text is shuffled, and no downstream step needs the body.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from enum import StrEnum

from pyspark.sql import DataFrame

from shelfsift.functions import urls
from shelfsift.functions.sql import case_when, is_in, let, literal
from shelfsift.functions.text import decoded, trim_to_null
from shelfsift.functions.tidying import tidy_html
from shelfsift.operators.rows import (
    aggregate,
    broadcast_if_small,
    first_per_key,
    with_sql,
)
from shelfsift.schemas import ADDRESS, RUN
from shelfsift.shops.profile import HTML_PAGE, Layout, Shop

PAGE_COLUMNS = ("response_id", *RUN, "run_mode", "stage", *ADDRESS, "fetched_at")

IS_USABLE = "status = 200 AND body IS NOT NULL"

# The shop settings that layouts and crawl rules may refer to.
SETTINGS = (
    "base_url",
    "listing_page",
    "allowed_domain",
    "api_prefix",
    "image_template",
    "detail_template",
    "search_url",
)


class Part(StrEnum):
    """A section of a page that can be parsed.

    A parsed page has a ``struct<layout, records>`` column of this name, null if the part cannot be parsed.
    """

    MENU = "menu"
    CARDS = "cards"
    PAGER = "pager"
    PRODUCT = "product"
    SPECS = "spec_lines"

    def layouts(self, shop: Shop) -> list[Layout]:
        """Return the shop's layouts for this part, in the order they are tried."""
        candidates = {
            Part.MENU: [shop.menu],
            Part.CARDS: shop.cards,
            Part.PAGER: shop.pagers,
            Part.PRODUCT: [shop.details and shop.details.product],
            Part.SPECS: [shop.details and shop.details.specs],
        }
        return [layout for layout in candidates[self] if layout]

    def is_expected(self, shop: Shop) -> str:
        """Return a SQL predicate matching the shop's responses that may contain this part."""
        if self in (Part.PRODUCT, Part.SPECS):
            stages = ["detail"]
        elif shop.menus_among_listings:
            stages = ["menu", "listing"]
        else:
            stages = ["menu" if self is Part.MENU else "listing"]
        return f"{belongs_to_shops([shop])} AND {is_in('stage', stages)}"


def belongs_to_shops(shops: Sequence[Shop]) -> str:
    """Return a SQL predicate matching rows that belong to one of the shops."""
    return is_in("retailer", [shop.retailer for shop in shops])


def by_shop(
    shops: Sequence[Shop], get_expr: Callable[[Shop], str | None], default: str
) -> str:
    """Build a CASE expression with a branch per shop, using ``default`` where ``get_expr`` returns None."""
    return case_when(
        [
            (belongs_to_shops([shop]), get_expr(shop))
            for shop in shops
            if get_expr(shop)
        ],
        default,
    )


def select_pages(responses: DataFrame, **body_exprs: str) -> DataFrame:
    """Select the first captured response with status 200 and a body for each run and address.

    The body is replaced by the ``body_exprs`` columns before deduplication.
    Parsing the few duplicate captures as well is far cheaper than shuffling all bodies.
    """
    valid_responses = responses.filter(IS_USABLE)
    projected = valid_responses.selectExpr(
        *PAGE_COLUMNS, *(f"{sql} AS {name}" for name, sql in body_exprs.items())
    )
    return keep_first_capture(projected)


def keep_first_capture(pages: DataFrame) -> DataFrame:
    """Deduplicate captures by run and address, keeping the lowest response ID."""
    return first_per_key(pages, [*RUN, *ADDRESS], ["response_id"])


def may_contain_parts(shops: Sequence[Shop], parts: Sequence[Part]) -> str:
    """Return a SQL predicate matching responses whose shop and stage have one of the parts."""
    predicates = [
        part.is_expected(shop) for shop in shops for part in parts if part.layouts(shop)
    ]
    return f"({' OR '.join(predicates) or 'false'})"


def prune_responses(responses: DataFrame, predicate: str) -> DataFrame:
    """Filter responses to the runs and stages needed to resolve the pages matching ``predicate``.

    A pass over the narrow columns finds them, and predicate pushdown avoids reading all other bodies.
    Another stage is kept only if it has a capture of the same address as a matching response.
    """
    successful = with_sql(
        responses.filter("status = 200"), address=f"xxhash64({', '.join(ADDRESS)})"
    )
    addresses = aggregate(
        successful,
        [*RUN, "address"],
        stages="collect_set(stage)",
        is_wanted=f"any({predicate})",
    )
    required_runs = (
        addresses.filter("is_wanted")
        .selectExpr("retailer", "explode(stages)", "run_id")
        .distinct()
    )
    run_ids = defaultdict(list)
    for retailer, stage, run_id in sorted(required_runs.collect()):
        run_ids[f"retailer = {literal(retailer)} AND stage = {literal(stage)}"].append(
            run_id
        )
    return responses.filter(
        " OR ".join(
            f"{clause} AND {is_in('run_id', run_ids[clause])}" for clause in run_ids
        )
        or "false"
    )


def parse_pages(
    responses: DataFrame,
    shops: Sequence[Shop],
    parts: Sequence[Part],
    cards_where: str = "true",
) -> DataFrame:
    """Parse the shops' responses into pages with a column per part, plus ``listing_key`` and ``page_no``.

    Cards are the most expensive part, so they are only parsed for responses matching ``cards_where``.
    Infinite-scroll shops always have their cards parsed, since these determine where a listing ends.
    """
    part_exprs = {part: _parse_part_expr(part, shops) for part in parts}
    if Part.CARDS in part_exprs:
        is_scroll_shop = belongs_to_shops([shop for shop in shops if shop.scrolls])
        part_exprs[Part.CARDS] = (
            f"if({cards_where} OR {is_scroll_shop}, {part_exprs[Part.CARDS]}, NULL)"
        )
    return select_pages(
        with_html_page(responses.filter(belongs_to_shops(shops)), shops, parts),
        listing_key=by_shop(shops, _listing_key, "CAST(NULL AS string)"),
        page_no=by_shop(shops, _page_number, "CAST(NULL AS int)"),
        **part_exprs,
    )


def classify_pages(responses: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Label each page that may list products with its first matching layout, or 'unknown'."""

    def layout_name_expr(shop: Shop) -> str:
        menu_layouts = Part.MENU.layouts(shop) if shop.menus_among_listings else []
        name_exprs = [
            layout.if_fitting(literal(layout.name))
            for layout in [*menu_layouts, *shop.cards]
        ]
        return f"coalesce({', '.join(name_exprs)}, 'unknown')"

    layout = case_when(
        [(Part.CARDS.is_expected(shop), layout_name_expr(shop)) for shop in shops],
        "NULL",
    )
    with_html = with_html_page(
        responses.filter(belongs_to_shops(shops)), shops, [Part.MENU, Part.CARDS]
    )
    return select_pages(with_html, layout=layout).filter("layout IS NOT NULL")


def with_html_page(
    responses: DataFrame, shops: Sequence[Shop], parts: Sequence[Part]
) -> DataFrame:
    """Add the tidied body, computed once, for responses that a layout of any of the parts parses as HTML."""
    is_html = [
        part.is_expected(shop)
        for shop in shops
        for part in parts
        if any(layout.document == HTML_PAGE for layout in part.layouts(shop))
    ]
    html_expr = (
        f"if({' OR '.join(is_html)}, {tidy_html('body')}, NULL)"
        if is_html
        else "CAST(NULL AS string)"
    )
    return with_sql(responses, **{HTML_PAGE: html_expr})


def _parse_part_expr(part: Part, shops: Sequence[Shop]) -> str:
    def try_layouts(shop: Shop) -> str:
        layouts = part.layouts(shop)
        # With only one possible layout, a well-formed document that does not match is treated as empty.
        has_alternatives = len(layouts) > 1 or (
            shop.menus_among_listings and part in (Part.MENU, Part.CARDS)
        )
        return f"coalesce({', '.join(try_layout(layout, has_alternatives) for layout in layouts)})"

    def try_layout(layout: Layout, has_alternatives: bool) -> str:
        records = (
            layout.records
            if has_alternatives
            else f"if({layout.fits}, {layout.records}, NULL)"
        )
        result_struct = f"""named_struct('layout', {literal(layout.name)},
                                 'is_html', {layout.is_html},
                                 'records', coalesce({records}, array()))"""
        return (
            layout if has_alternatives else replace(layout, fits="page IS NOT NULL")
        ).if_fitting(result_struct)

    raw = case_when(
        [
            (part.is_expected(shop), try_layouts(shop))
            for shop in shops
            if part.layouts(shop)
        ],
        "CAST(NULL AS struct<layout: string, is_html: boolean, records: array<map<string,string>>>)",
    )
    cleaned_value = trim_to_null(f"if(raw.is_html, {decoded('written')}, written)")
    records = f"transform(raw.records, entry -> transform_values(entry, (key, written) -> {cleaned_value}))"
    parsed_struct = f"named_struct('layout', raw.layout, 'records', {records})"
    return let("raw", raw, f"if(raw IS NULL, NULL, {parsed_struct})")


def _listing_key(shop: Shop) -> str | None:
    if shop.listings is None:
        return None
    if shop.listings.ignore_query:
        return urls.strip_query("url")
    return urls.remove_query_param("url", shop.listings.page_parameter)


def _page_number(shop: Shop) -> str | None:
    if shop.listings is None:
        return None
    return f"coalesce(try_cast({urls.get_query_param('url', shop.listings.page_parameter)} AS int), 1)"


def with_listing_key(df: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Add ``listing_key``, the part of ``url`` shared by all pages of a listing."""
    return with_sql(
        df, listing_key=by_shop(shops, _listing_key, "CAST(NULL AS string)")
    )


def with_settings(df: DataFrame, settings: DataFrame | None) -> DataFrame:
    """Left-join the shop settings on retailer and locale. Missing settings are null."""
    if settings is None:
        return with_sql(df, **dict.fromkeys(SETTINGS, "CAST(NULL AS string)"))
    join_keys = ["retailer", "locale"]
    return df.join(
        broadcast_if_small(settings.select(*join_keys, *SETTINGS)), join_keys, "left"
    )


def by_layout(
    part: Part,
    shops: Sequence[Shop],
    defaults: Mapping[str, str],
    get_exprs: Callable[[Layout], Mapping[str, str]] = lambda layout: layout.columns,
) -> dict[str, str]:
    """Build a CASE expression per column that uses the override for the row's ``layout``, or the default."""
    overrides = [
        (
            f"{belongs_to_shops([shop])} AND layout = {literal(layout.name)}",
            get_exprs(layout),
        )
        for shop in shops
        for layout in part.layouts(shop)
    ]
    return {
        name: case_when(
            [
                (condition, exprs[name])
                for condition, exprs in overrides
                if name in exprs
            ],
            default,
        )
        for name, default in defaults.items()
    }


def explode_records(
    pages: DataFrame,
    part: Part,
    shops: Sequence[Shop],
    columns: Mapping[str, str],
    required_field: str | None = None,
) -> DataFrame:
    """Explode a part into one row per record, indexed by ``pos``, with the page's columns and ``columns``.

    The page's URL becomes ``page_url``. Records without ``required_field`` are dropped before indexing.
    """
    records = f"{part}.records"
    if required_field:
        records = f"filter({records}, record -> record.{required_field} IS NOT NULL)"
    page_columns = [name for name in pages.columns if name not in ("url", part)]
    exploded = (
        pages.filter(belongs_to_shops(shops))
        .selectExpr(
            "*", f"{trim_to_null('url')} AS link_base", f"{part}.layout AS layout"
        )
        .selectExpr(
            *page_columns,
            "url AS page_url",
            "link_base",
            "layout",
            f"posexplode({records}) AS (pos, record)",
        )
    )
    return with_sql(exploded, **by_layout(part, shops, columns)).drop(
        "record", "link_base"
    )


def find_unreadable_pages(
    pages: DataFrame, shops: Sequence[Shop], parts: Sequence[Part]
) -> DataFrame:
    """Find pages that should contain one of the parts but are malformed JSON or match none of several layouts."""
    no_layout_matches = " AND ".join(f"{part}.layout IS NULL" for part in parts)
    return pages.filter(f"{may_contain_parts(shops, parts)} AND {no_layout_matches}")
