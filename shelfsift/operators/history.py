"""Price history: periods of unchanged price, price drops, and changes between crawls.

A watched product can account for a large share of all updates, so to avoid skew no window here covers
all of a product's rows. Windows are first partitioned by time slice; a second pass then combines only
the first and last row of each slice with the product's other slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsift.functions.sql import case_when
from shelfsift.operators.rows import (
    aggregate,
    last_per_key,
    join_lookup,
    with_key_hash,
    with_sql,
)
from shelfsift.schemas import PRODUCT_KEY, RUN

SLICE_SECONDS = 600

_PRODUCT_HASH_KEY = ("key_hash", *PRODUCT_KEY)
_PARTITION_BY_PRODUCT = f"PARTITION BY {', '.join(_PRODUCT_HASH_KEY)}"
_SLICE_WINDOW = f"OVER ({_PARTITION_BY_PRODUCT}, slice ORDER BY fetched_at)"

# Slice boundary rows have a null inner_slice, which puts them in one window partition per product.
_SLICE_BOUNDARY_WINDOW = (
    f"OVER ({_PARTITION_BY_PRODUCT}, inner_slice ORDER BY fetched_at)"
)


def _with_time_slice(updates: DataFrame) -> DataFrame:
    hashed = with_key_hash(updates, PRODUCT_KEY)
    return with_sql(hashed, slice=f"unix_seconds(fetched_at) div {SLICE_SECONDS}")


def deduplicate_by_timestamp(updates: DataFrame) -> DataFrame:
    """Keep the update with the highest ID for each product and timestamp."""
    return last_per_key(updates, [*PRODUCT_KEY, "fetched_at"], ["update_id"])


def build_price_periods(updates: DataFrame) -> DataFrame:
    """Return one row per period in which a product's price and old price were unchanged.

    A period runs from ``valid_from`` to the next period's start, ``valid_to``, which is null for the last.
    """
    priced = updates.filter("url IS NOT NULL AND price IS NOT NULL").selectExpr(
        *PRODUCT_KEY, "fetched_at", "update_id", "struct(price, old_price) AS prices"
    )
    slice_periods = _build_slice_periods(
        _with_time_slice(deduplicate_by_timestamp(priced))
    )
    linked_periods = with_sql(
        with_sql(
            slice_periods, inner_slice="if(piece = 1 OR valid_to IS NULL, NULL, slice)"
        ),
        valid_to=f"coalesce(valid_to, lead(fetched_at) {_SLICE_BOUNDARY_WINDOW})",
        is_new=f"piece > 1 OR NOT prices <=> lag(prices) {_SLICE_BOUNDARY_WINDOW}",
    )
    periods = aggregate(
        with_sql(linked_periods, period=f"count_if(is_new) {_SLICE_BOUNDARY_WINDOW}"),
        [*_PRODUCT_HASH_KEY, "inner_slice", "period", "prices"],
        valid_from="min(fetched_at)",
        valid_to="max_by(valid_to, fetched_at)",
        n_updates="sum(n_updates)",
    )
    return periods.select(
        *PRODUCT_KEY, "valid_from", "valid_to", "prices.*", "n_updates"
    )


def _build_slice_periods(updates: DataFrame) -> DataFrame:
    flagged = with_sql(updates, is_new=f"NOT prices <=> lag(prices) {_SLICE_WINDOW}")
    slice_periods = aggregate(
        with_sql(flagged, piece=f"count_if(is_new) {_SLICE_WINDOW}"),
        [*_PRODUCT_HASH_KEY, "slice", "piece", "prices"],
        fetched_at="min(fetched_at)",
        n_updates="count(*)",
    )
    return with_sql(slice_periods, valid_to=f"lead(fetched_at) {_SLICE_WINDOW}")


def select_price_observations(updates: DataFrame) -> DataFrame:
    """Select the updates eligible for price drop detection: those with a URL and a positive price."""
    valid_updates = updates.filter("url IS NOT NULL AND price > 0")
    return valid_updates.select("update_id", *PRODUCT_KEY, "fetched_at", "price")


def with_previous_price(observations: DataFrame) -> DataFrame:
    """Add ``previous_price``, null for a product's first row. Expects one row per product and timestamp."""
    sliced = with_sql(
        _with_time_slice(observations),
        previous_price=f"lag(price) {_SLICE_WINDOW}",
        is_last=f"lead(price) {_SLICE_WINDOW} IS NULL",
    )
    with_boundaries = with_sql(
        sliced, inner_slice="if(previous_price IS NULL OR is_last, NULL, slice)"
    )
    filled = with_sql(
        with_boundaries,
        previous_price=f"coalesce(previous_price, lag(price) {_SLICE_BOUNDARY_WINDOW})",
    )
    return filled.drop("key_hash", "slice", "inner_slice", "is_last")


def price_drops(observations: DataFrame, percent: int = 10) -> DataFrame:
    """Return the observations whose price is at least ``percent`` percent below the previous price."""
    drops = observations.filter(f"100 * price <= {100 - percent} * previous_price")
    return drops.select(
        "update_id", *PRODUCT_KEY, "fetched_at", "previous_price", "price"
    )


def old_price_audit(updates: DataFrame) -> DataFrame:
    """Validate each strikethrough ``old_price`` against the product's price history.

    ``verdict`` is 'charged' if the product was observed at that price or higher before the old price
    was first advertised, 'inflated' if all earlier prices were lower, and 'unknown' if there is no
    earlier observation. ``highest_before`` is the maximum earlier price.
    """
    priced = updates.filter("url IS NOT NULL AND price > 0")
    old_price_expr = "if(old_price > price, old_price, NULL)"
    amounts = priced.selectExpr(
        *PRODUCT_KEY,
        "fetched_at",
        f"stack(2, price, NULL, NULL, {old_price_expr}) AS (price, old_price)",
    )
    # Only the first occurrence of each amount matters, which leaves few rows even for a watched product.
    earliest = _with_time_slice(
        aggregate(
            amounts, [*PRODUCT_KEY, "price", "old_price"], fetched_at="min(fetched_at)"
        )
    )
    frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slices = aggregate(
        earliest, [*_PRODUCT_HASH_KEY, "slice"], price="max(price)"
    ).selectExpr(
        *_PRODUCT_HASH_KEY,
        "slice",
        f"max(price) OVER ({_PARTITION_BY_PRODUCT} ORDER BY slice {frame}) AS before_slice",
    )
    in_slice_window = (
        f"{_PARTITION_BY_PRODUCT}, slice ORDER BY unix_micros(fetched_at) {frame}"
    )
    old_prices = with_sql(
        earliest, in_slice=f"max(price) OVER ({in_slice_window})"
    ).filter("old_price > 0")
    verdict = case_when(
        [
            ("highest_before IS NULL", "'unknown'"),
            ("highest_before < old_price", "'inflated'"),
        ],
        "'charged'",
    )
    joined = join_lookup(old_prices, slices, [*_PRODUCT_HASH_KEY, "slice"]).selectExpr(
        *PRODUCT_KEY,
        "old_price",
        "fetched_at AS first_claimed_at",
        "greatest(in_slice, before_slice) AS highest_before",
    )
    return with_sql(joined, verdict=verdict)


def diff_consecutive_runs(offers: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the products 'added', 'removed' or 'repriced' in each run relative to the previous run.

    ``runs`` lists all runs, including those with no valid offers. A product's price in a run is
    taken from its first offer in that run.
    """
    run_window = "OVER (PARTITION BY retailer, locale ORDER BY run_id)"
    adjacent_runs = with_sql(
        runs.select(*RUN).distinct(),
        earlier_run=f"lag(run_id) {run_window}",
        later_run=f"lead(run_id) {run_window}",
    )
    run_prices = aggregate(offers, [*RUN, "url"], price="min_by(price, offer_id)")
    # Emit each price twice: as price_after for its own run and as price_before for the next run.
    stacked = join_lookup(run_prices, adjacent_runs, RUN).selectExpr(
        "retailer",
        "locale",
        "url",
        """stack(2, run_id, earlier_run, NULL, price, later_run, run_id, price, NULL)
           AS (run_id, previous_run_id, price_before, price_after)""",
    )
    price_pairs = aggregate(
        stacked.filter("run_id IS NOT NULL AND previous_run_id IS NOT NULL"),
        [*RUN, "url", "previous_run_id"],
        price_before="max(price_before)",
        price_after="max(price_after)",
    )
    change_kind = case_when(
        [("price_before IS NULL", "'added'"), ("price_after IS NULL", "'removed'")],
        "'repriced'",
    )
    return price_pairs.filter("NOT price_before <=> price_after").selectExpr(
        *RUN,
        "url",
        "previous_run_id",
        f"{change_kind} AS change_kind",
        "price_before",
        "price_after",
    )
