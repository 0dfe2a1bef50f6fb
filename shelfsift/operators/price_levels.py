"""A chained price index over matched products, unaffected by products being added or removed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsift.operators.rows import aggregate, last_per_key, with_sql
from shelfsift.schemas import PRODUCT_KEY

# A price that changes by more than this factor between two runs is treated as a parsing error.
MISREAD_FACTOR = 10

_GROUP_KEY = ("retailer", "locale", "category")


def compute_price_index(updates: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the price change since the group's previous run for each shop, locale, category and run.

    ``price_ratio`` is the geometric mean over the ``n_matched`` products priced in both runs, and
    ``index_value`` is the cumulative product of the ratios (base 100). A null category is the rollup
    of all categories.
    """
    priced = updates.filter("price > 0").select(
        *PRODUCT_KEY, "run_id", "price", "fetched_at", "update_id"
    )
    latest_prices = last_per_key(
        priced, [*PRODUCT_KEY, "run_id"], ["fetched_at", "update_id"]
    )
    price_changes = with_sql(
        latest_prices.join(
            products.select(*PRODUCT_KEY, "locale", "category"), list(PRODUCT_KEY)
        ),
        before=f"lag(struct(run_id, price)) OVER (PARTITION BY {', '.join(PRODUCT_KEY)} ORDER BY run_id)",
    )
    is_plausible = f"price <= {MISREAD_FACTOR} * before.price AND before.price <= {MISREAD_FACTOR} * price"
    price_changes = with_sql(
        price_changes,
        category="explode(array(category, NULL))",
        since="before.run_id",
        log_ratio=f"if({is_plausible}, ln(price) - ln(before.price), NULL)",
    )
    stats = aggregate(
        price_changes,
        [*_GROUP_KEY, "run_id", "since"],
        n="count(*)",
        n_matched="count(log_ratio)",
        mean="avg(log_ratio)",
    )
    # Only products with the most recent ``since`` can have been priced in the group's previous run.
    runs = aggregate(
        stats,
        [*_GROUP_KEY, "run_id"],
        n_products="sum(n)",
        latest="max(struct(since, n_matched, mean))",
    )
    run_window = f"OVER (PARTITION BY {', '.join(_GROUP_KEY)} ORDER BY run_id)"
    runs = with_sql(
        runs, matched=f"if(latest.since = lag(run_id) {run_window}, latest, NULL)"
    )
    return runs.selectExpr(
        *_GROUP_KEY,
        "run_id",
        "n_products",
        "coalesce(matched.n_matched, 0) AS n_matched",
        "exp(coalesce(matched.mean, 0)) AS price_ratio",
        f"100 * exp(sum(coalesce(matched.mean, 0)) {run_window}) AS index_value",
    )
