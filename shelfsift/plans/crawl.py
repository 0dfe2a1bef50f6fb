"""Jobs over captured pages: the end-to-end crawl in either mode, and the crawl frontier."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from shelfsift.functions.sql import is_tuple_in
from shelfsift.operators import catalog
from shelfsift.operators.cache import (
    completed_findings,
    select_responses_to_parse,
    find_cache_candidates,
    with_cached_pages,
)
from shelfsift.operators.catalog import FULL_MODE, PARTS_BY_MODE
from shelfsift.operators.cleaning import IMAGE_DIRECTORY
from shelfsift.operators.images import wanted_images
from shelfsift.operators.pages import (
    Part,
    belongs_to_shops,
    may_contain_parts,
    parse_pages,
    prune_responses,
    with_settings,
)
from shelfsift.operators.paging import NAVIGATION_PARTS, find_missing_pages
from shelfsift.operators.products import as_products, first_offers
from shelfsift.operators.rows import Partition, collect_partitions
from shelfsift.operators.specs import with_columns_from_specs
from shelfsift.plans.database import SqlCatalog
from shelfsift.plans.images import store_offer_images
from shelfsift.plans.products import insert_offers, quarantine_overlong, refresh_prices
from shelfsift.schemas import RUN
from shelfsift.session import balanced_scans, materialize
from shelfsift.shops import SHOPS, Shop, choose_shops
from shelfsift.sinks.versions import PreparedWrite
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import filter_runs

# Sort keys that determine which of a product's offers is inserted and which price update is the latest.
OFFER_ORDER = ("run_id", "response_id", "pos")
UPDATE_ORDER = ("fetched_at", "response_id", "pos")


@dataclass(frozen=True)
class CrawlResult:
    """The output of a crawl, read back from the warehouse.

    Attributes:
        accepted: The offers in full mode, or the price updates in price-only mode.
        report: The counts for each run.
        products: The updated product table, if the crawl was configured to maintain it.
        images: The outcome for each requested image, if a full crawl was given downloads.
        written: The rows written to each of the crawl's output tables, keyed by table name.
    """

    accepted: DataFrame
    report: DataFrame
    products: DataFrame | None
    images: DataFrame | None
    written: Mapping[str, PreparedWrite]


def run_crawl(
    responses: DataFrame,
    settings: DataFrame | None,
    warehouse: Warehouse,
    *,
    retailers: Iterable[str] | None = None,
    locale: str | None = None,
    run_id: str | None = None,
    mode: str = FULL_MODE,
    images: bool = True,
    image_directory: str = IMAGE_DIRECTORY,
    shops: Sequence[Shop] = SHOPS,
    cache: bool = False,
    spec_columns: bool = False,
    downloads: DataFrame | None = None,
    image_files: DataFrame | None = None,
    initial_products: DataFrame | None = None,
    collation: str | None = None,
    database: SqlCatalog | None = None,
    load_time: datetime | None = None,
) -> CrawlResult:
    """Turn captured pages into offers (mode 'full') or price updates (mode 'prices').

    Each run in the input overwrites its own existing rows in the tables. Other runs are unchanged.

    Args:
        responses: The captured responses. Each run must include everything captured for it so far.
        settings: The ``shops`` table. May be None if the shops' layouts use no settings.
        retailers, locale, run_id: Optional input filters. By default, everything is processed.
        images, image_directory: Whether offers get an image path, and under which directory.
        shops: The shop definitions to select ``retailers`` from.
        cache: Whether full runs fill in missing pages from earlier nightly runs.
        spec_columns: Whether to add a ``specs_`` column per specification key to the offers of shops
            that enable it, after all offers are published.
        downloads, image_files: If given, a full crawl stores its offers' images from ``downloads``,
            skipping those already listed in ``image_files``.
        initial_products: If given, the job also maintains the warehouse's product table, seeding it
            with these rows if it is new. Full mode only inserts; price-only mode only updates.
        collation: The Spark collation under which equal URLs count as one product in that table.
        database: If given, the job maintains its product tables in the same way, matching on exact URLs.
        load_time: The change timestamp recorded in the product table. Defaults to now.

    Raises:
        ValueError: If a retailer or the mode is unknown. Raised before anything is written.
    """
    if mode not in PARTS_BY_MODE:
        raise ValueError(
            f"Unknown mode {mode!r}; choose one of {sorted(PARTS_BY_MODE)}"
        )
    selected_shops = choose_shops(retailers, shops)
    cache = cache and mode == FULL_MODE
    directory = image_directory if images else None
    mode_filter = f"run_mode = '{mode}'"
    captured = filter_runs(
        responses.filter(belongs_to_shops(selected_shops)), locale=locale
    )
    with balanced_scans(warehouse.spark):
        if cache:
            cache_candidates = find_cache_candidates(captured, run_id)
            available_pages = with_settings(
                parse_pages(
                    select_responses_to_parse(captured, cache_candidates),
                    selected_shops,
                    list(Part),
                ),
                settings,
            )
            pages = with_cached_pages(available_pages, cache_candidates, selected_shops)
        else:
            captured = prune_responses(
                filter_runs(captured, run_id=run_id),
                f"{mode_filter} AND {may_contain_parts(selected_shops, PARTS_BY_MODE[mode])}",
            )
            parsed = parse_pages(
                captured, selected_shops, PARTS_BY_MODE[mode], cards_where=mode_filter
            )
            pages = materialize(with_settings(parsed, settings), "pages")
    runs = collect_partitions(pages.filter(mode_filter), RUN)

    if mode == FULL_MODE:
        results = (completed_findings if cache else catalog.full_findings)(
            pages, selected_shops, directory
        )
        lineage_columns = ["page_run_id", "detail_run_id"] if cache else []
        tables = (
            {"uncached_pages": find_missing_pages(pages, selected_shops)}
            if cache
            else {}
        )
        tables |= build_offer_tables(
            materialize(results, "findings"),
            selected_shops,
            warehouse,
            *lineage_columns,
        )
    else:
        tables = build_price_tables(
            materialize(
                catalog.extract_price_results(pages, selected_shops), "findings"
            ),
            warehouse,
        )
    written = warehouse.write(tables, runs)
    accepted = written["offers" if mode == FULL_MODE else "price_updates"].read()
    report = written[f"{mode}_runs"].read().filter(is_tuple_in(RUN, runs))

    products = stored_images = None
    load_time = load_time or datetime.now(UTC)
    load_args = (accepted, initial_products, warehouse, load_time)
    if mode == FULL_MODE:
        if initial_products is not None:
            products = insert_offers(
                *load_args, order=OFFER_ORDER, seen_at="fetched_at", collation=collation
            )
        if database is not None:
            quarantine_overlong(accepted, warehouse)
            candidates = as_products(
                first_offers(accepted, OFFER_ORDER), "fetched_at", load_time
            )
            database.insert(materialize(candidates, "candidates"))
        if downloads is not None:
            stored_images = store_offer_images(
                accepted, OFFER_ORDER, downloads, image_files, warehouse
            )
        if spec_columns:
            _write_spec_columns(accepted, warehouse, selected_shops, runs)
    else:
        if initial_products is not None:
            products = refresh_prices(
                *load_args, order=UPDATE_ORDER, collation=collation
            )
        if database is not None:
            database.refresh_prices(accepted, UPDATE_ORDER, load_time)
    return CrawlResult(accepted, report, products, stored_images, written)


def _write_spec_columns(
    offers: DataFrame,
    warehouse: Warehouse,
    shops: Sequence[Shop],
    runs: Sequence[Partition],
) -> None:
    spec_shops = [shop for shop in shops if shop.spec_columns]
    spec_runs = [
        run for run in runs if run[0] in {shop.retailer for shop in spec_shops}
    ]
    if spec_runs:
        warehouse.write(
            {
                "offers": with_columns_from_specs(
                    offers.filter(belongs_to_shops(spec_shops))
                )
            },
            spec_runs,
        )


def build_offer_tables(
    results: DataFrame, shops: Sequence[Shop], warehouse: Warehouse, *keep: str
) -> dict[str, DataFrame]:
    """Build the output tables of full runs, with the counts last. ``keep`` lists extra offer columns to retain."""
    offers = catalog.select_accepted_offers(results, shops, *keep)
    return {
        "offers": offers,
        "rejects": catalog.select_rejects(results),
        "waiting_offers": catalog.select_pending_offers(results),
        "wanted_images": wanted_images(offers, ["response_id", "pos"], per=RUN),
        "full_runs": warehouse["full_runs"].merged_with(
            catalog.count_outcomes(results), RUN
        ),
    }


def build_price_tables(
    results: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Build the output tables of price-only runs, with the counts last."""
    return {
        "price_updates": catalog.updates_in(results),
        "price_rejects": catalog.select_rejects(results),
        "prices_runs": warehouse["prices_runs"].merged_with(
            catalog.count_outcomes(results), RUN
        ),
    }


def run_frontier(
    responses: DataFrame,
    settings: DataFrame,
    warehouse: Warehouse,
    shops: Sequence[Shop] = SHOPS,
) -> DataFrame:
    """Write the crawl frontier for a fetcher: pages linked from captured pages but missing from their run."""
    needs_detail_pages = f"run_mode = '{FULL_MODE}' AND {belongs_to_shops([shop for shop in shops if shop.details])}"
    parsed = parse_pages(
        responses, shops, NAVIGATION_PARTS, cards_where=needs_detail_pages
    )
    with balanced_scans(warehouse.spark):
        pages = materialize(with_settings(parsed, settings), "pages")
    return warehouse["frontier"].replace(find_missing_pages(pages, shops))
