"""Crawl one shop's captured pages with user-defined callbacks.

A callback's requests are known only after it has run, so the crawl is breadth-first, with one Spark job
per hop. The pages are first bucketed by address. Each hop then shuffles only its requests, and the few
requests at the end of long listings scan only the files that can contain a matching page.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfsift.functions.sql import is_in, literal
from shelfsift.operators import catalog
from shelfsift.operators.callbacks import (
    ADDRESS_KEY,
    Callbacks,
    extract_results,
    extract_requests,
    with_yields,
)
from shelfsift.operators.catalog import FULL_MODE
from shelfsift.operators.cleaning import IMAGE_DIRECTORY
from shelfsift.operators.pages import IS_USABLE, with_settings
from shelfsift.operators.rows import first_per_key, collect_partitions, with_sql
from shelfsift.schemas import RUN
from shelfsift.session import materialize, temporary_folder, temporary_scratch
from shelfsift.sinks.buckets import BucketedSnapshotTable
from shelfsift.sinks.versions import AppendOnlyTable
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import filter_runs

# Up to this many addresses are also pushed down as a filter, so the scan can prune buckets and row groups.
_MAX_FILTER_ADDRESSES = 200


def run_callbacks(
    responses: DataFrame,
    settings: DataFrame | None,
    warehouse: Warehouse,
    retailer: str,
    callbacks: Callbacks,
    *,
    start: str = "menu",
    locale: str | None = None,
    run_id: str | None = None,
    image_directory: str | None = IMAGE_DIRECTORY,
) -> tuple[DataFrame, DataFrame]:
    """Crawl the retailer's full runs and return the offers and rejects written for them.

    Every page in the ``start`` stage is passed to the callback of that name. Requests are followed to any
    depth, which is recorded in ``hops``. Each page is visited once, with duplicate requests ranked by fewest
    hops, then earliest capture, then yield order. Items go through the standard offer cleaning. The rejects
    hold the items that fail it, plus pages whose callback raised, as 'callback_error' with their ``error``.

    Raises:
        ValueError: If there is no callback named ``start``. Raised before anything is written.
    """
    if start not in callbacks:
        raise ValueError(f"There is no callback for the stage {start!r} to start from")
    with temporary_scratch(warehouse.spark):
        pages = _bucket_pages_by_address(
            filter_runs(responses, retailers=[retailer], locale=locale, run_id=run_id)
        )
        results = materialize(
            extract_results(
                _follow_requests(pages, settings, callbacks, start), image_directory
            ),
            "findings",
        )
        tables = {
            "callback_offers": catalog.select_accepted_offers(results, [], "hops"),
            "callback_rejects": catalog.select_rejects(results, "hops", "error"),
        }
        offers, rejects = (
            write.read()
            for write in warehouse.write(
                tables, collect_partitions(pages, RUN)
            ).values()
        )
    return offers, rejects


def _bucket_pages_by_address(responses: DataFrame) -> DataFrame:
    """Return the first capture per address for full runs. A single shuffle both deduplicates and buckets."""
    spark = responses.sparkSession
    keyed = with_sql(responses.filter(IS_USABLE), address=ADDRESS_KEY)
    ranked = with_sql(
        keyed, capture="row_number() OVER (PARTITION BY address ORDER BY response_id)"
    )
    pages = ranked.filter(f"capture = 1 AND run_mode = '{FULL_MODE}'")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = BucketedSnapshotTable(
        spark, temporary_folder(spark, "pages"), key="address", buckets=num_buckets
    )
    return table.replace(
        pages.select(
            "address", "response_id", *RUN, "stage", "url", "body", "fetched_at"
        )
    )


def _follow_requests(
    pages: DataFrame, settings: DataFrame | None, callbacks: Callbacks, start: str
) -> DataFrame:
    """Return the callback output for all pages reachable from the ``start`` stage."""
    yields_table = AppendOnlyTable(
        pages.sparkSession, temporary_folder(pages.sparkSession, "yields")
    )
    visits = with_sql(
        pages.filter(is_in("stage", [start])), callback=literal(start), context="'{}'"
    )
    for hops in count():
        yields = with_yields(
            with_settings(with_sql(visits, hops=str(hops)), settings), callbacks
        )
        requests = extract_requests(yields_table.prepare(yields).publish().read())
        addresses = [
            address
            for (address,) in requests.select("address").take(_MAX_FILTER_ADDRESSES + 1)
        ]
        if not addresses:
            return yields_table.read(like=yields)
        unique_requests = first_per_key(
            requests, ["address", "stage"], ["response_id", "pos"]
        )
        unvisited = unique_requests.join(
            yields_table.read(like=yields).filter("pos IS NULL"), "address", "left_anti"
        )
        candidate_pages = (
            pages.filter(is_in("address", addresses))
            if len(addresses) <= _MAX_FILTER_ADDRESSES
            else pages
        )
        visits = _join_requests_to_pages(candidate_pages, unvisited)


def _join_requests_to_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    targets = requests.selectExpr(
        "address AS asked_for", "array(stage) AS stages", "callback", "context"
    )
    # An equality on stage would become a join key that the bucketing does not cover.
    joined = pages.join(
        targets, expr("address = asked_for AND array_contains(stages, stage)")
    )
    return joined.drop("asked_for", "stages")
