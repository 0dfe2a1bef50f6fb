"""Operators on a crawl's request and fetch logs: start requests, pending requests and link traversal."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsift.functions import urls
from shelfsift.functions.sql import case_when, literal, struct_of
from shelfsift.operators.graph import find_chain_ends, compute_shortest_depths
from shelfsift.operators.pages import with_settings
from shelfsift.operators.rows import (
    aggregate,
    first_per_key,
    join_lookup,
    union_all,
    with_sql,
    deduplicate_by_id,
)
from shelfsift.schemas import ADDRESS, RUN
from shelfsift.session import materialize

RUN_ADDRESS = (*RUN, *ADDRESS)

IS_CAPTURED = "status BETWEEN 200 AND 399"

# The run and address serialized as JSON, which distinguishes a null body from an empty one.
ADDRESS_JSON = f"to_json({struct_of(RUN_ADDRESS)})"

# Request body the search service expects for a category's first page: 50 results, most popular first.
_INITIAL_SEARCH_BODY = """
    '{"brand":[],"category":' || to_json(array(category))
    || ',"f":{},"filterKey":[],"limit":"50","page":"1","sort":{"by":"popularity","dir":"desc"}}'
"""


def build_start_requests(
    settings: DataFrame, locale: str = "ar", fallback_locale: str = "en"
) -> DataFrame:
    """Build each shop's start requests. ``entry`` is 'site' for a full crawl or 'listing' for one listing.

    A shop is crawled in ``locale`` if available, and otherwise in ``fallback_locale``.
    """
    locale_settings = settings.filter(
        f"locale IN ({literal(locale)}, {literal(fallback_locale)})"
    )
    flagged = with_sql(locale_settings, is_fallback=f"locale != {literal(locale)}")
    shops = first_per_key(flagged, ["retailer"], ["is_fallback"])
    categories = "if(size(start_categories) > 0, array_distinct(array_compact(start_categories)), array(NULL))"
    is_post = "category = post_category"
    site_requests = shops.selectExpr(
        "*", f"explode({categories}) AS category"
    ).selectExpr(
        "retailer",
        "locale",
        "'site' AS entry",
        f"if({is_post}, 'POST', 'GET') AS http_method",
        f"if({is_post}, search_url, start_url || coalesce(category, '')) AS url",
        f"if({is_post}, {_INITIAL_SEARCH_BODY}, NULL) AS request_body",
    )
    listing_requests = shops.filter("listing_page IS NOT NULL").selectExpr(
        "retailer",
        "locale",
        "'listing' AS entry",
        "'GET' AS http_method",
        "listing_page AS url",
    )
    return union_all([site_requests, listing_requests])


def flag_offsite(requests: DataFrame, settings: DataFrame) -> DataFrame:
    """Deduplicate requests, add ``host`` and flag whether each is within its shop's allowed domain."""
    return with_sql(
        with_settings(deduplicate_by_id(requests, "request_id"), settings),
        host=urls.host("url"),
        allowed=urls.is_on_site("url", "allowed_domain"),
    )


def unseen_requests(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the first request for each address that was queued but not successfully fetched in its run.

    ``n_requests`` is the number of times it was queued and ``n_attempts`` the number of failed fetches.
    """
    queued = first_per_key(
        requests.select("request_id", *RUN, "stage", *ADDRESS).distinct(),
        RUN_ADDRESS,
        ["request_id"],
        n_requests="count(*)",
    )
    attempts = aggregate(
        fetches.select("fetch_id", *RUN_ADDRESS, "status").distinct(),
        RUN_ADDRESS,
        is_captured=f"any({IS_CAPTURED})",
        n_attempts="count(*)",
    )
    unseen = join_lookup(queued, attempts, RUN_ADDRESS).filter(
        "is_captured IS NOT TRUE"
    )
    return with_sql(unseen.drop("is_captured"), n_attempts="coalesce(n_attempts, 0)")


def find_reachable_fetches(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the fetches reachable from their run's start requests, with their minimum ``depth``.

    Graph nodes are addresses rather than fetches. Otherwise an address that was both queued and fetched
    many times would produce an edge for every request-fetch pair.
    """
    node_id = f"unhex(sha2({ADDRESS_JSON}, 256))"
    request_links = requests.selectExpr(
        "request_id AS link_id", "parent_fetch_id", f"{node_id} AS target"
    )
    fetch_nodes = fetches.selectExpr(
        "fetch_id", *RUN, "url", f"{node_id} AS node"
    ).distinct()
    parents = fetch_nodes.selectExpr("fetch_id AS parent_fetch_id", "node AS source")
    depths = compute_shortest_depths(
        starts=request_links.filter("parent_fetch_id IS NULL").selectExpr(
            "target AS node"
        ),
        links=request_links.join(parents, "parent_fetch_id"),
    )
    return fetch_nodes.join(depths, "node").selectExpr(
        "fetch_id", *RUN, "url", "CAST(depth AS int)"
    )


def propagate_categories(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Assign each fetch the categories of its ancestor menu link, with the distance in ``hops``.

    A fetch's parent is that of the first request for its address. ``category``, ``sub_category`` and
    ``hops`` are all null if nothing in that chain has a category.
    """
    category_columns = ("category", "sub_category")
    first_requests = first_per_key(
        requests.select(
            *RUN_ADDRESS, "request_id", "parent_fetch_id", *category_columns
        ),
        RUN_ADDRESS,
        ["request_id"],
    )
    fetch_nodes = join_lookup(
        fetches.select("fetch_id", *RUN_ADDRESS).distinct(), first_requests, RUN_ADDRESS
    )
    fetch_nodes = materialize(
        fetch_nodes.select("fetch_id", "parent_fetch_id", *category_columns), "fetches"
    )
    uncategorized = fetch_nodes.filter(
        "category IS NULL AND parent_fetch_id IS NOT NULL"
    )
    chain_ends = find_chain_ends(
        uncategorized.selectExpr("fetch_id AS node", "parent_fetch_id AS target")
    )
    origins = fetch_nodes.join(
        chain_ends.withColumnRenamed("node", "fetch_id"), "fetch_id", "left"
    ).selectExpr(
        "fetch_id",
        "coalesce(chain_end, fetch_id) AS origin",
        "coalesce(hops, 0) AS hops",
    )
    categorized = fetch_nodes.filter("category IS NOT NULL").selectExpr(
        "fetch_id AS origin", *category_columns
    )
    return origins.join(categorized, "origin", "left").selectExpr(
        "fetch_id",
        *category_columns,
        "if(category IS NULL, NULL, CAST(hops AS int)) AS hops",
    )


def followed_redirects(fetches: DataFrame) -> DataFrame:
    """Resolve each redirecting URL in a run to its ``final_url`` and number of ``hops``.

    ``outcome`` is 'landed', 'dead_end' (the run never fetched the final URL successfully) or 'loop'.
    """
    successful_fetches = fetches.filter(
        f"http_method = 'GET' AND {IS_CAPTURED}"
    ).selectExpr(
        *RUN, "url", "fetch_id", "if(status >= 300, redirect_to, NULL) AS redirect_to"
    )
    first_responses = first_per_key(successful_fetches, [*RUN, "url"], ["fetch_id"])
    run_columns = ", ".join(RUN)
    chain_ends = find_chain_ends(
        first_responses.filter("redirect_to IS NOT NULL").selectExpr(
            f"struct({run_columns}, url) AS node",
            f"struct({run_columns}, redirect_to AS url) AS target",
        )
    )
    fetched_urls = successful_fetches.selectExpr(
        f"struct({run_columns}, url) AS chain_end", "true AS has_landed"
    )
    outcome = case_when(
        [("chain_end IS NULL", "'loop'"), ("has_landed", "'landed'")], "'dead_end'"
    )
    return join_lookup(chain_ends, fetched_urls.distinct(), ["chain_end"]).selectExpr(
        "node.*",
        f"{outcome} AS outcome",
        "chain_end.url AS final_url",
        "CAST(hops AS int)",
    )
