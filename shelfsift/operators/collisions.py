"""Detect and resolve product URLs that collide under a case- and accent-insensitive collation.

All tables in this library compare keys exactly. Use :func:`find_collisions` when exporting them to a database
with such a collation, where a product could be rejected as a duplicate or receive another product's prices.

When colliding URLs do refer to the same product, :func:`build_canonical_url_map` maps incoming rows to one
canonical URL before they reach the product table. The table's keys stay exact, which preserves its bucketing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions.sql import literal, struct_of
from shelfsift.operators.products import unknown
from shelfsift.operators.rows import aggregate, join_lookup, union_all, with_sql
from shelfsift.schemas import PRODUCT_KEY
from shelfsift.session import materialize

# The Unicode Collation Algorithm at primary strength: only base letters, digits and punctuation are compared.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"

_COLLISION_KEY = ["retailer", "database_key"]


def get_url_variants(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each distinct retailer and exact URL in either table, with ``is_stored`` and ``n_updates``."""
    key_dfs = [
        products.selectExpr(*PRODUCT_KEY, "true AS is_stored"),
        updates.select(*PRODUCT_KEY, "update_id"),
    ]
    distinct_rows = union_all(key_dfs).filter("url IS NOT NULL").distinct()
    return aggregate(
        distinct_rows,
        PRODUCT_KEY,
        is_stored="count(is_stored) > 0",
        n_updates="count(update_id)",
    )


def find_collisions(
    url_variants: DataFrame, collation: str = CASE_ACCENT_INSENSITIVE
) -> DataFrame:
    """Find URL variants that collide within a retailer under the given Spark collation.

    Trailing spaces are ignored, as in SQL databases. Each group is identified by ``group_url``, its lowest URL
    in code point order, and has ``n_spellings`` variants, of which ``n_stored`` are stored products.
    """
    keyed = _with_database_key(url_variants, collation)
    groups = aggregate(
        keyed,
        _COLLISION_KEY,
        group_url="min(url)",
        n_spellings="count(*)",
        n_stored="count_if(is_stored)",
    )
    collisions = join_lookup(
        keyed, groups.filter("n_spellings > 1"), _COLLISION_KEY, "inner"
    )
    return collisions.select(
        *PRODUCT_KEY, "group_url", "n_spellings", "n_stored", "is_stored", "n_updates"
    )


def build_canonical_url_map(
    df: DataFrame, products: DataFrame, order_by: Sequence[str], collation: str
) -> DataFrame:
    """Map each ``retailer`` and non-canonical ``url`` to its canonical ``product_url`` under the collation.

    A URL with an exact stored match is never remapped. Any other maps to the lowest matching stored URL or,
    if there is none, to the URL of the first matching row by ``order_by``. Null URLs never match.
    """
    url_variants = aggregate(
        df.filter("url IS NOT NULL"),
        PRODUCT_KEY,
        first_seen=f"min({struct_of(order_by)})",
    )
    # Materialize so Spark knows the size. If there are few new URLs, stored keys are filtered without a shuffle.
    new_urls = _with_database_key(
        materialize(unknown(url_variants, products), "spellings"), collation
    )
    stored_urls = _with_database_key(products.select(*PRODUCT_KEY), collation).join(
        new_urls, _COLLISION_KEY, "left_semi"
    )
    # Stored URLs take precedence because their first_seen is null, which sorts first.
    canonical_urls = aggregate(
        union_all([stored_urls, new_urls]),
        _COLLISION_KEY,
        product_url="min(struct(first_seen, url)).url",
    )
    url_map = join_lookup(new_urls, canonical_urls, _COLLISION_KEY, "inner")
    return url_map.select(*PRODUCT_KEY, "product_url").filter("url != product_url")


def apply_canonical_urls(df: DataFrame, url_map: DataFrame) -> DataFrame:
    """Replace URLs using the mapping returned by :func:`build_canonical_url_map`."""
    return with_sql(
        join_lookup(df, url_map, PRODUCT_KEY), url="coalesce(product_url, url)"
    ).drop("product_url")


def _with_database_key(df: DataFrame, collation: str) -> DataFrame:
    return with_sql(df, database_key=f"collate(rtrim(url), {literal(collation)})")
