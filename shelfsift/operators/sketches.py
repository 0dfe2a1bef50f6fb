"""Sketches and fingerprints that approximate large logs with bounded error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfsift.functions.money import MONEY_TYPE
from shelfsift.functions.sql import case_when
from shelfsift.operators.requests import ADDRESS_JSON, IS_CAPTURED, RUN_ADDRESS
from shelfsift.operators.rows import aggregate, with_sql
from shelfsift.schemas import RUN

# 2^14 HyperLogLog buckets: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_BUCKET_BITS = 14

# KLL sketch size: exact up to this many prices, with a rank error within 0.1% beyond that.
_QUANTILE_SKETCH_SIZE = 8192

# The false positive rate for a new address is (addresses successfully fetched in its run) / 2^40, which
# stays under 1% for up to ten billion addresses in a single run of a single shop.
_FINGERPRINT_BITS = 40
_FINGERPRINT = f"shiftrightunsigned(xxhash64({ADDRESS_JSON}), {64 - _FINGERPRINT_BITS})"


def product_sketches(updates: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the products with price updates, per retailer and nightly run."""
    product_key = "length(retailer) || ' ' || retailer || url"
    return aggregate(
        updates.filter("url IS NOT NULL"),
        ["retailer", "run_id"],
        sketch=f"hll_sketch_agg({product_key}, {_SKETCH_BUCKET_BITS})",
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per retailer and nightly run. Merging is idempotent."""
    return aggregate(sketches, ["retailer", "run_id"], sketch="hll_union_agg(sketch)")


def estimate_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct product counts from sketches at the 'night', 'shop' and 'all' grains."""
    estimates = sketches.rollup("retailer", "run_id").agg(
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_products")
    )
    grain = case_when(
        [("retailer IS NULL", "'all'"), ("run_id IS NULL", "'shop'")], "'night'"
    )
    return estimates.selectExpr(f"{grain} AS grain", "retailer", "run_id", "n_products")


def estimate_price_quantiles(
    updates: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return ``n_prices`` and approximate percentiles ``pN`` per run. Each estimate is an observed price."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    # Sketch integer cents to keep prices exact; percentile_approx would convert them to doubles.
    sketch = (
        f"kll_sketch_agg_bigint(CAST(100 * price AS bigint), {_QUANTILE_SKETCH_SIZE})"
    )
    run_stats = aggregate(
        updates.filter("price IS NOT NULL"),
        RUN,
        n_prices="count(*)",
        cents=f"kll_sketch_get_quantile_bigint({sketch}, array({quantiles}))",
    )
    columns = [
        f"CAST(0.01 * cents[{i}] AS {MONEY_TYPE}) AS p{percentile}"
        for i, percentile in enumerate(percentiles)
    ]
    return run_stats.selectExpr(*RUN, "n_prices", *columns)


def fingerprint_captures(fetches: DataFrame) -> DataFrame:
    """Compute a five-byte ``fingerprint`` of each successfully fetched address, per run.

    Unlike a Bloom filter, the result needs no upfront sizing, grows by appending, and never has to fit
    on a single machine.
    """
    return (
        fetches.filter(IS_CAPTURED)
        .selectExpr(*RUN, f"{_FINGERPRINT} AS fingerprint")
        .distinct()
    )


def filter_unseen_requests(requests: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return the first request per address with no matching fingerprint. Successful fetches are always excluded."""
    queued = aggregate(requests, RUN_ADDRESS, request_id="min(request_id)")
    unseen = with_sql(queued, fingerprint=_FINGERPRINT).join(
        fingerprints, [*RUN, "fingerprint"], "left_anti"
    )
    return unseen.select("request_id", *RUN_ADDRESS)
