"""Backfill incomplete runs with cached pages captured by earlier runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions.sql import is_in, literal
from shelfsift.operators.catalog import FULL_MODE, full_findings
from shelfsift.operators.graph import compute_shortest_depths
from shelfsift.operators.pages import select_pages
from shelfsift.operators.paging import build_follow_up_requests
from shelfsift.operators.rows import (
    aggregate,
    join_lookup,
    collect_partitions,
    with_sql,
)
from shelfsift.schemas import ADDRESS, RUN
from shelfsift.session import materialize
from shelfsift.shops.profile import Shop


def find_cache_candidates(responses: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return the ``response_id`` of every page that each full run captured or can reuse from the cache.

    A run can reuse the latest earlier capture of an address it is missing; ``page_run_id`` is the run
    that captured the page. Only addresses are shuffled. If ``run_id`` is given, the result is limited to
    runs with that ID and later runs are not read.
    """
    shop_key = ["retailer", "locale"]
    is_target_run = f"run_mode = '{FULL_MODE}'"
    if run_id is not None:
        responses = responses.filter(f"run_id <= {literal(run_id)}")
        is_target_run += f" AND run_id = {literal(run_id)}"
    pages = materialize(select_pages(responses), "addresses")
    runs_by_shop = aggregate(
        pages.filter(is_target_run), shop_key, full_runs="collect_set(run_id)"
    )
    page_versions = with_sql(
        join_lookup(pages, runs_by_shop, shop_key, "inner"),
        page_run_id="run_id",
        next_run_id=f"lead(run_id) OVER (PARTITION BY {', '.join([*shop_key, *ADDRESS])} ORDER BY run_id)",
    )
    eligible_runs = "filter(full_runs, night -> night >= page_run_id AND (next_run_id IS NULL OR night < next_run_id))"
    return materialize(
        page_versions.selectExpr(
            "response_id", "page_run_id", f"explode({eligible_runs}) AS run_id"
        ),
        "loans",
    )


def select_responses_to_parse(
    responses: DataFrame, candidates: DataFrame, most_ids: int = 5_000_000
) -> DataFrame:
    """Select the responses that must be parsed for the cache candidates.

    Runs that contribute no pages are not read. Runs used only as a cache source are filtered by response ID
    if there are few enough IDs to broadcast; otherwise parsing them in full is cheaper than shuffling them.
    """
    run_pairs = collect_partitions(candidates, ["run_id", "page_run_id"])
    target_runs = sorted({run_id for run_id, _ in run_pairs})
    source_only_runs = sorted({run_id for _, run_id in run_pairs} - set(target_runs))
    cached_responses = responses.filter(is_in("run_id", source_only_runs))
    cached_ids = candidates.filter(is_in("page_run_id", source_only_runs)).select(
        "response_id"
    )
    if cached_ids.count() <= most_ids:
        cached_responses = cached_responses.join(
            cached_ids.hint("broadcast"), "response_id", "left_semi"
        )
    return responses.filter(is_in("run_id", target_runs)).unionByName(cached_responses)


def with_cached_pages(
    pages: DataFrame, candidates: DataFrame, shops: Sequence[Shop]
) -> DataFrame:
    """Return the pages captured by each run in ``candidates``, plus the cached pages reachable from them.

    A cached page counts as a full-mode page of the run that reuses it and may link to other cached pages,
    which are found in a single graph traversal. A run's own pages are never replaced. The result is materialized.
    """
    join_key = [*RUN, *ADDRESS]
    candidate_pages = with_sql(
        pages.drop("run_id").join(candidates, "response_id"),
        run_mode=f"if(run_id = page_run_id, run_mode, '{FULL_MODE}')",
        node="run_id || ' ' || response_id",
    )
    candidate_pages = materialize(candidate_pages, "cache")

    # Pages past the end of an infinite scroll produce no offers, so reusing them is harmless.
    requests = build_follow_up_requests(candidate_pages, shops, past_repeats=True)
    cached_targets = candidate_pages.filter("run_id != page_run_id").selectExpr(
        *join_key, "node AS target"
    )
    links = join_lookup(requests, cached_targets, join_key, "inner").selectExpr(
        "run_id || ' ' || response_id AS source", "target", "response_id AS link_id"
    )
    captured = candidate_pages.filter("run_id = page_run_id")
    cached = candidate_pages.filter("run_id != page_run_id")
    reachable = _find_reachable_cached_pages(
        materialize(links, "links"), cached.select("node")
    )
    return captured.unionByName(
        materialize(cached.join(reachable, "node", "left_semi"), "borrowed")
    ).drop("node")


def _find_reachable_cached_pages(
    links: DataFrame, cached_nodes: DataFrame
) -> DataFrame:
    """Return each cached ``node`` reachable from a non-cached page, once per link that reaches it.

    Most pages have no outgoing links, so only cached pages that do are traversed, and one join adds the rest.
    """
    cached_sources = cached_nodes.withColumnRenamed("node", "source")
    outlinks = materialize(links.join(cached_sources, "source", "left_semi"), "links")
    direct_targets = links.join(cached_sources, "source", "left_anti").selectExpr(
        "target AS node"
    )
    starts = direct_targets.join(
        outlinks.selectExpr("source AS node"), "node", "left_semi"
    )
    visited = compute_shortest_depths(
        starts,
        outlinks.join(outlinks.selectExpr("source AS target"), "target", "left_semi"),
    )
    reachable_links = outlinks.join(
        visited.selectExpr("node AS source"), "source", "left_semi"
    )
    return direct_targets.unionByName(reachable_links.selectExpr("target AS node"))


def completed_findings(
    pages: DataFrame, shops: Sequence[Shop], image_directory: str | None
) -> DataFrame:
    """Extract findings for backfilled runs, ranking cached pages after a run's own wherever order matters.

    ``page_run_id`` and ``detail_run_id`` identify the runs that captured an offer's listing and product page.
    """
    (id_span,) = pages.selectExpr(
        "coalesce(max(response_id) - min(response_id) + 1, 0)"
    ).first()
    id_offset = f"if(run_id = page_run_id, 0, {id_span}L)"
    ranked_pages = with_sql(pages, response_id=f"response_id + {id_offset}")
    findings = full_findings(
        ranked_pages, shops, image_directory, {"page_run_id": "detail_run_id"}
    )
    return with_sql(findings, response_id=f"response_id - {id_offset}")
