"""Jobs over the feed of raw offers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from shelfsift.functions.sql import is_tuple_in
from shelfsift.operators import cleaning, products, specs
from shelfsift.operators.pages import belongs_to_shops
from shelfsift.operators.reports import with_item_change
from shelfsift.operators.rows import Partition, aggregate, collect_partitions, union_all
from shelfsift.plans.products import FEED_ORDER
from shelfsift.schemas import RUN
from shelfsift.session import materialize, run_concurrently
from shelfsift.shops import SHOPS, Shop
from shelfsift.sinks.counts import RunningCounts
from shelfsift.sinks.warehouse import Warehouse

# Per-row expressions for each table, summed to produce the counts of each run.
_COUNT_EXPRESSIONS = {
    "feed_offers": {
        "n_items": "1",
        "n_products": "int(is_first)",
        "n_no_name": "int(name = '')",
        "n_no_code": "int(ean = '')",
        "n_no_category": "int(category = '')",
        "n_no_image": "int(image_url = '')",
        "n_on_sale": "int(old_price > price)",
    },
    "feed_rejects": {"n_rejected": "1"},
}


def save_offers(
    raw_offers: DataFrame,
    warehouse: Warehouse,
    image_directory: str | None = cleaning.IMAGE_DIRECTORY,
    count: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Clean raw offers and append them to their retailers' tables, skipping those already stored.

    Returns the accepted and the quarantined offers now stored for the input runs; every offer is in
    exactly one of the two. With ``count``, row counts are collected during the write, for
    :func:`read_saved_counts`.
    """
    cleaned, runs = _materialize_cleaned_offers(raw_offers, image_directory)
    run_filter = is_tuple_in(RUN, runs)
    tables = {
        "feed_offers": cleaning.select_valid_offers(cleaned),
        "feed_rejects": cleaning.select_rejected_offers(cleaned),
    }
    new_rows = {
        name: warehouse[name].lacking(rows, ["offer_id"], run_filter)
        for name, rows in tables.items()
    }
    if count:
        first_offers = aggregate(
            new_rows["feed_offers"],
            [*RUN, "url"],
            offer_id="min(offer_id)",
            is_first="true",
        )
        first_offers = (
            warehouse["feed_offers"]
            .lacking(first_offers, [*RUN, "url"], run_filter)
            .select("offer_id", "is_first")
        )
        new_rows["feed_offers"] = new_rows["feed_offers"].join(
            first_offers, "offer_id", "left"
        )
        run_concurrently(
            warehouse.spark,
            *(
                partial(_append_with_counts, warehouse, name, new_rows[name], runs)
                for name in new_rows
            ),
        )
    else:
        warehouse.write(new_rows)
    offers, rejects = (
        warehouse[name].read(like=rows).filter(run_filter)
        for name, rows in tables.items()
    )
    return offers, rejects


def _append_with_counts(
    warehouse: Warehouse, name: str, rows: DataFrame, runs: Sequence[Partition]
) -> None:
    counts = RunningCounts(RUN, runs, **_COUNT_EXPRESSIONS[name])
    write = warehouse[name].prepare(
        rows, finish=lambda df: counts.watch(df).drop("is_first")
    )
    write.attach("counts", counts.result())
    write.publish()


def read_saved_counts(warehouse: Warehouse) -> DataFrame:
    """Return the per-run counts for all offers saved with ``count``, without scanning the offers.

    The result matches :func:`~shelfsift.operators.reports.count_offers_per_run`. Each load's counts are
    published with its rows, so every offer is counted once even if a load is interrupted, rerun or
    split into overlapping batches.
    """
    reports = [
        warehouse.spark.read.parquet(*warehouse[name].reports("counts"))
        for name in _COUNT_EXPRESSIONS
    ]
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for expressions in _COUNT_EXPRESSIONS.values()
        for name in expressions
    }
    return with_item_change(aggregate(union_all(reports), RUN, **sums))


def prepare_valid_offers(raw_offers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the valid offers, cleaned and ready to load, and quarantine the rest."""
    return cleaning.select_valid_offers(
        clean_and_quarantine_offers(raw_offers, warehouse)
    )


def clean_and_quarantine_offers(
    raw_offers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Clean the offers, quarantine those with a ``reject_reason``, and return all offers, including rejects."""
    cleaned, runs = _materialize_cleaned_offers(raw_offers, cleaning.IMAGE_DIRECTORY)
    quarantine = warehouse["feed_rejects"]
    quarantine.append(
        quarantine.lacking(
            cleaning.select_rejected_offers(cleaned),
            ["offer_id"],
            is_tuple_in(RUN, runs),
        )
    )
    return cleaned


def _materialize_cleaned_offers(
    raw_offers: DataFrame, image_directory: str | None
) -> tuple[DataFrame, list[Partition]]:
    """Return the cleaned offers and their runs. Materializing avoids recomputing the offers when they are split."""
    cleaned, runs = run_concurrently(
        raw_offers.sparkSession,
        lambda: materialize(
            cleaning.clean_offers(raw_offers, image_directory), "offers"
        ),
        lambda: collect_partitions(raw_offers, RUN),
    )
    return cleaned, runs


def conform_offers(
    raw_offers: DataFrame, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Validate cleaned offers against the product table's limits and unique key, and return the results.

    Offers that pass are written as products, and the rest are quarantined.
    """
    offers = materialize(
        cleaning.select_valid_offers(cleaning.clean_offers(raw_offers)), "offers"
    )
    validated = materialize(products.validate_offers(offers, FEED_ORDER), "verdicts")
    valid_products = products.as_products(
        validated.filter("verdict = 'ok'"), "scraped_at", load_time
    )
    invalid_offers = validated.filter("verdict != 'ok'")
    warehouse.write(
        {"conformed_products": valid_products, "nonconforming_offers": invalid_offers}
    )
    return validated


def enrich_offers(
    raw_offers: DataFrame,
    spec_pairs: DataFrame,
    warehouse: Warehouse,
    shops: Sequence[Shop] = SHOPS,
) -> DataFrame:
    """Enrich each product's first offer in a run with that run's specifications.

    Returns the enriched offers. For shops with product pages, offers that have no specifications yet
    are written to ``offers_without_specs``.
    """
    cleaned = cleaning.clean_offers(raw_offers).select(
        *RUN, "url", "offer_id", "name", "price"
    )
    first_offers = cleaning.first_sightings(cleaned).drop("n_sightings")
    joined = materialize(
        specs.with_specs(first_offers, specs.aggregate_specs(spec_pairs)), "enriched"
    )
    expects_specs = belongs_to_shops([shop for shop in shops if shop.details])
    tables = {
        "offers_with_specs": joined.filter("specs IS NOT NULL"),
        "offers_without_specs": joined.filter(
            f"specs IS NULL AND {expects_specs}"
        ).drop("specs"),
    }
    return warehouse.write(tables, collect_partitions(joined, RUN))[
        "offers_with_specs"
    ].read()
