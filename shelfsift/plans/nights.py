"""Backfill the product table from pending nightly runs, publishing one snapshot per run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from shelfsift.functions.sql import literal, struct_of
from shelfsift.operators import cleaning, products
from shelfsift.operators.rows import (
    Partition,
    aggregate,
    collect_partitions,
    union_all,
    with_sql,
    deduplicate_by_id,
)
from shelfsift.plans.feed import clean_and_quarantine_offers
from shelfsift.plans.products import FEED_ORDER, LOG_ORDER, quarantine_overlong
from shelfsift.schemas import PRICE_COLUMNS, PRODUCT_KEY
from shelfsift.session import materialize, run_concurrently, temporary_scratch
from shelfsift.sinks.counts import RunningCounts
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import create_empty_df, filter_runs

_REPORT_SCHEMA = """
    run_id string, retailer string, n_items bigint, n_rejected bigint, n_inserted bigint, n_changed bigint,
    n_unmatched bigint, n_products bigint, price_sum decimal(28,2)
"""

_PRICE_STRUCT = struct_of(PRICE_COLUMNS)


def apply_nightly_runs(
    raw_offers: DataFrame,
    updates: DataFrame,
    initial_products: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
) -> DataFrame:
    """Apply pending runs from the offer and update logs in order, and return :func:`read_nightly_reports`.

    Each run inserts new products from its offers and then applies its own price updates. Its snapshot
    and metrics are published atomically, so readers never see a partial run and a later session can
    resume where this one stopped.
    """
    offer_partitions, update_partitions = (
        set(collect_partitions(log, ["run_id", "retailer"]))
        for log in (raw_offers, updates)
    )
    applied_runs = collect_partitions(read_nightly_reports(warehouse), ["run_id"])
    for run_id in sorted(
        {
            run_id
            for run_id, _ in offer_partitions | update_partitions
            if (run_id,) not in applied_runs
        }
    ):
        retailers = sorted(
            partition[1:]
            for partition in offer_partitions | update_partitions
            if partition[0] == run_id
        )
        run_offers = (
            filter_runs(raw_offers, run_id=run_id)
            if any(partition[0] == run_id for partition in offer_partitions)
            else None
        )
        with temporary_scratch(warehouse.spark):
            existing_products = warehouse["products"].read_or(initial_products)
            _apply_nightly_run(
                run_id,
                retailers,
                run_offers,
                filter_runs(updates, run_id=run_id),
                existing_products,
                warehouse,
                load_time,
            )
    return read_nightly_reports(warehouse)


def read_nightly_reports(warehouse: Warehouse) -> DataFrame:
    """Return metrics for each applied run, with one row per retailer that had an offer or update in it.

    ``n_items`` and ``n_rejected`` count valid and rejected offers, ``n_inserted`` and ``n_changed`` count
    inserted and repriced products, and ``n_unmatched`` counts updates with no matching product.
    ``n_products`` and ``price_sum`` describe the product table after the run.
    """
    if not (report_paths := warehouse["products"].reports("nights")):
        return create_empty_df(warehouse.spark, _REPORT_SCHEMA)
    return warehouse.spark.read.schema(_REPORT_SCHEMA).parquet(report_paths[-1])


def _apply_nightly_run(
    run_id: str,
    retailers: Sequence[Partition],
    raw_offers: DataFrame | None,
    updates: DataFrame,
    existing_products: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
) -> None:
    update_counts = aggregate(
        deduplicate_by_id(updates, "update_id"), PRODUCT_KEY, n_updates="count(*)"
    )
    latest_updates = products.last_updates(updates, LOG_ORDER)
    # Count all updates as unmatched, then subtract those that match a product as the snapshot is written.
    count_dfs = [
        aggregate(
            updates, ["retailer"], n_unmatched="count(DISTINCT struct(update_id))"
        )
    ]
    write_metrics = RunningCounts(
        ["retailer"],
        retailers,
        n_inserted="int(is_new)",
        n_changed=f"int(was != {_PRICE_STRUCT})",
        n_unmatched="-n_updates",
        n_products="1",
        price_sum="price",
    )

    def annotate_and_reprice(df: DataFrame, is_new: str) -> DataFrame:
        annotated_products = with_sql(
            products.extended(df, update_counts), is_new=is_new, was=_PRICE_STRUCT
        )
        return products.apply_updates(
            annotated_products, latest_updates, "fetched_at", load_time
        )

    merged_products, quarantine_tasks = (
        annotate_and_reprice(existing_products, is_new="false"),
        [],
    )
    if raw_offers is not None:
        cleaned_offers = clean_and_quarantine_offers(raw_offers, warehouse)
        valid_offers = cleaning.select_valid_offers(cleaned_offers)
        quarantine_tasks.append(lambda: quarantine_overlong(valid_offers, warehouse))
        candidates = products.as_products(
            products.first_offers(valid_offers, FEED_ORDER), "scraped_at", load_time
        )
        merged_products = products.insert_new(
            merged_products, annotate_and_reprice(candidates, is_new="true")
        )
        offer_count_exprs = {
            "n_items": "count_if(reject_reason IS NULL)",
            "n_rejected": "count(reject_reason)",
        }
        count_dfs.append(aggregate(cleaned_offers, ["retailer"], **offer_count_exprs))

    pending_write, input_counts, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse["products"].prepare(
            write_metrics.watch(merged_products).drop("n_updates", "is_new", "was")
        ),
        lambda: materialize(union_all(count_dfs), "counts"),
        *quarantine_tasks,
    )
    previous_reports = read_nightly_reports(warehouse)
    sum_exprs = {
        name: f"CAST(coalesce(sum({name}), 0) AS {dtype})"
        for name, dtype in previous_reports.dtypes[2:]
    }
    report = aggregate(
        union_all([previous_reports.limit(0), write_metrics.result(), input_counts]),
        ["retailer"],
        **sum_exprs,
    )
    pending_write.attach(
        "nights", previous_reports.unionByName(with_sql(report, run_id=literal(run_id)))
    )
    pending_write.publish()
