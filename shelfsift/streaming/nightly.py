"""Nightly job that incrementally updates the product table from new captures."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from shelfsift.functions.sql import is_tuple_in
from shelfsift.operators import catalog, products
from shelfsift.operators.catalog import FULL_MODE, PARTS_BY_MODE, PRICES_MODE
from shelfsift.operators.cleaning import IMAGE_DIRECTORY
from shelfsift.operators.pages import parse_pages, with_settings
from shelfsift.operators.rows import (
    Partition,
    diff_rows,
    first_per_key,
    last_per_key,
    collect_partitions,
    union_all,
)
from shelfsift.plans.crawl import (
    OFFER_ORDER,
    UPDATE_ORDER,
    build_offer_tables,
    build_price_tables,
)
from shelfsift.plans.products import quarantine_overlong
from shelfsift.schemas import ADDRESS, PRODUCT_KEY, RUN
from shelfsift.session import (
    balanced_scans,
    materialize,
    run_concurrently,
    temporary_scratch,
)
from shelfsift.shops import SHOPS, Shop
from shelfsift.sinks.changes import ChangeFeed
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.streaming.landing import process_available_batches

_CAPTURE_KEY = ["response_id", "batch"]
_CARD_KEY = [*PRODUCT_KEY, "response_id", "pos"]


@dataclass(frozen=True)
class _DedupSpec:
    """Rules for deduplicating the eligible findings of all runs of one mode to one row per product in ``table``."""

    table: str
    eligible: Callable[[DataFrame], DataFrame]
    choose: Callable[[DataFrame], DataFrame]

    def revise(
        self,
        warehouse: Warehouse,
        findings: ChangeFeed,
        changes: DataFrame,
        batch_id: int,
    ) -> None:
        """Incrementally update the deduplicated table from a micro-batch's changed findings.

        The existing deduplicated rows represent all unchanged findings. History is only reread for products
        whose selected row was retracted, so the cost of a nightly run does not grow with the history.
        """
        target = warehouse[self.table]
        incoming = self.eligible(changes.filter("NOT is_withdrawn"))
        existing = target.read(incoming, batch_id, among=changes.select(*PRODUCT_KEY))
        existing = materialize(existing, "winners")
        candidates = [incoming, existing.join(changes, _CARD_KEY, "left_anti")]
        retracted_keys = (
            existing.join(changes, _CARD_KEY, "left_semi")
            .join(incoming, _CARD_KEY, "left_anti")
            .select(*PRODUCT_KEY)
        )
        if not retracted_keys.isEmpty():
            candidates.append(
                self.eligible(
                    findings.read(changes.drop("is_withdrawn"), among=retracted_keys)
                )
            )
        target.add(
            diff_rows(self.choose(union_all(candidates)), existing, PRODUCT_KEY),
            batch_id,
        )


_DEDUP_SPECS = {
    FULL_MODE: _DedupSpec(
        "first_offers",
        eligible=lambda findings: products.fitting(
            catalog.select_accepted_offers(findings, shops=[])
        ),
        choose=lambda offers: first_per_key(offers, PRODUCT_KEY, OFFER_ORDER),
    ),
    PRICES_MODE: _DedupSpec(
        "last_page_prices",
        eligible=catalog.updates_in,
        choose=lambda updates: last_per_key(updates, PRODUCT_KEY, UPDATE_ORDER),
    ),
}


@dataclass(frozen=True)
class NightlyRefresh:
    """Keeps the warehouse's product table up to date from a stream of captured responses.

    The first invocation snapshots the existing table, or ``initial_products`` if there is none, as a baseline;
    from then on no other job should write to the table. It always equals that baseline plus each new product's
    first offer from a full run, with each product's latest price from a price-only run applied.

    Each response body is parsed once, on arrival, and the runs affected by a micro-batch are re-evaluated
    from their parsed pages. An offer therefore stays pending until its product page arrives, gets its
    categories from a late menu page, and is superseded by an earlier capture that arrives late. Each
    micro-batch writes only the delta: product cards whose outcome changed, and products to insert or reprice.
    """

    settings: DataFrame
    initial_products: DataFrame
    warehouse: Warehouse
    load_time: datetime
    image_directory: str | None = IMAGE_DIRECTORY
    shops: Sequence[Shop] = SHOPS

    def run(
        self, responses: DataFrame, compact: bool = True, batch_by_batch: bool = True
    ) -> DataFrame:
        """Process the responses that have arrived since the last invocation, and return the product table.

        If ``compact`` is set, finish by writing new snapshots of that table and of the offers, prices and
        quarantined rows of each changed run. Until then, changes are only visible through :meth:`current`.

        A run that spans several micro-batches is evaluated once per batch. To process a backlog, disable
        ``batch_by_batch``: micro-batches are then only parsed, and each affected run is evaluated once at
        the end. The result is the same, and the setting can change between invocations.
        """
        if not (base := self.warehouse["base_products"]).exists():
            base.prepare(
                base.bucketed(self.warehouse["products"].read_or(self.initial_products))
            ).publish()
        # An interrupted evaluation must be retried with its original batch ID, so run it before any later batch.
        self._evaluate_new_pages()
        with balanced_scans(responses.sparkSession):
            process_available_batches(
                responses,
                self.warehouse,
                "nightly",
                partial(self._take_in, batch_by_batch),
            )
        self._evaluate_new_pages()
        if compact:
            with temporary_scratch(self.warehouse.spark):
                save_tasks = (partial(self._save_runs, mode) for mode in _DEDUP_SPECS)
                run_concurrently(self.warehouse.spark, self._save_products, *save_tasks)
        return self.current()

    def current(self) -> DataFrame:
        """Return the product table as of the latest micro-batch."""
        first_offers, last_prices = feeds = [
            self.warehouse[spec.table] for spec in _DEDUP_SPECS.values()
        ]
        has_pending_changes = any(feed.has_unapplied() for feed in feeds)
        base = self.warehouse["base_products"]
        product_table = self.warehouse["products"]
        previous_df = (product_table if product_table.exists() else base).read_or(
            self.initial_products
        )
        if not has_pending_changes:
            return previous_df
        updates = last_prices.read() if last_prices.exists() else None

        def apply_prices(df: DataFrame) -> DataFrame:
            return (
                df
                if updates is None
                else products.apply_updates(df, updates, "fetched_at", self.load_time)
            )

        existing_df = products.carry_forward_dates(
            apply_prices(base.read_or(self.initial_products)),
            previous_df,
            self.load_time,
        )
        if not first_offers.exists():
            return existing_df
        new_df = products.mark_shuffle_side(
            apply_prices(
                products.as_products(first_offers.read(), "fetched_at", self.load_time)
            )
        )
        return products.insert_new(
            existing_df,
            products.carry_forward_dates(new_df, previous_df, self.load_time),
        )

    def _take_in(
        self, should_evaluate: bool, responses: DataFrame, batch_id: int
    ) -> None:
        self.warehouse["pages"].add(
            parse_pages(responses, self.shops, PARTS_BY_MODE[FULL_MODE]), batch_id
        )
        if should_evaluate:
            self._evaluate_new_pages()

    def _evaluate_new_pages(self) -> None:
        """Re-evaluate the runs that have unprocessed pages, recording the changes under the latest batch ID."""
        feed = self.warehouse["pages"]
        applied_batch_id = feed.last_applied()
        batch_id = feed.last_batch()
        if batch_id == applied_batch_id:
            return
        latest_batch_df = feed.changes(after=batch_id - 1)
        runs = collect_partitions(
            feed.changes(latest_batch_df, after=applied_batch_id), RUN
        )
        with temporary_scratch(self.warehouse.spark):
            self._evaluate_runs(
                feed.changes(latest_batch_df).filter(is_tuple_in(RUN, runs)), batch_id
            )
        feed.mark_applied()

    def _evaluate_runs(self, captures: DataFrame, batch_id: int) -> None:
        first_captures = first_per_key(
            captures.select(*RUN, *ADDRESS, *_CAPTURE_KEY),
            [*RUN, *ADDRESS],
            _CAPTURE_KEY,
        )
        duplicate_keys, runs = run_concurrently(
            self.warehouse.spark,
            lambda: materialize(
                captures.select(_CAPTURE_KEY).join(
                    first_captures, _CAPTURE_KEY, "left_anti"
                ),
                "surplus",
            ),
            lambda: collect_partitions(captures, ["run_mode", *RUN]),
        )
        deduplicated_df = captures.join(duplicate_keys, _CAPTURE_KEY, "left_anti").drop(
            "batch", "is_withdrawn"
        )
        pages = with_settings(deduplicated_df, self.settings)
        runs_by_mode = {
            mode: [run[1:] for run in runs if run[0] == mode] for mode in _DEDUP_SPECS
        }
        tasks = (
            partial(self._evaluate, pages, mode, mode_runs, batch_id)
            for mode, mode_runs in runs_by_mode.items()
            if mode_runs
        )
        run_concurrently(self.warehouse.spark, *tasks)

    def _evaluate(
        self, pages: DataFrame, mode: str, runs: list[Partition], batch_id: int
    ) -> None:
        pages = pages.filter(is_tuple_in(RUN, runs))
        if mode == FULL_MODE:
            findings = catalog.full_findings(pages, self.shops, self.image_directory)
        else:
            findings = catalog.extract_price_results(pages, self.shops)
        feed = self.warehouse[f"{mode}_findings"]
        previous_findings = feed.read(findings, batch_id).filter(is_tuple_in(RUN, runs))
        changes = feed.add(diff_rows(findings, previous_findings, feed.keys), batch_id)
        _DEDUP_SPECS[mode].revise(self.warehouse, feed, changes, batch_id)

    def _save_runs(self, mode: str) -> None:
        feed = self.warehouse[f"{mode}_findings"]
        if not feed.has_unapplied():
            return
        changes = feed.unapplied().drop("is_withdrawn")
        runs = collect_partitions(changes, RUN)
        findings = materialize(
            feed.read(changes).filter(is_tuple_in(RUN, runs)), "findings"
        )
        if mode == FULL_MODE:
            tables = build_offer_tables(findings, self.shops, self.warehouse)
            quarantine_overlong(tables["offers"], self.warehouse)
        else:
            tables = build_price_tables(findings, self.warehouse)
        self.warehouse.write(tables, runs)
        feed.mark_applied()

    def _save_products(self) -> None:
        table = self.warehouse["products"]
        feeds = [
            feed
            for spec in _DEDUP_SPECS.values()
            if (feed := self.warehouse[spec.table]).has_unapplied()
        ]
        if feeds or not table.exists():
            table.prepare(self.current()).publish()
        for feed in feeds:
            feed.mark_applied()
            feed.compact()
