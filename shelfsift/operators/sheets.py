"""One specification sheet per article, merged from all products matched to that article.

A sheet is a single ``variant`` value, so keys never need to be collected and new keys do not change the
schema. Keys that Spark finds common in a file's first rows are still shredded into Parquet columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions.sql import literal
from shelfsift.functions.text import trim_to_null
from shelfsift.operators.rows import aggregate, with_sql
from shelfsift.operators.specs import COLUMN_PREFIX, spec_columns_to_map
from shelfsift.schemas import PRODUCT_KEY

PRODUCT_GROUP_COLUMNS = ("group_retailer", "group_url", "group_size")

_SHEET_AS_MAP = "CAST(sheet AS map<string,string>)"


def article_sheets(
    products: DataFrame, spec_maps: DataFrame, groups: DataFrame
) -> DataFrame:
    """Build a ``sheet`` for each article in ``groups`` from the most common value per key among its products.

    A product's specs are its ``specs_`` columns, overridden by its map in ``spec_maps``. Blank values are ignored
    and ties resolve to the lowest value. ``n_keys`` counts all keys and ``n_disputed`` those with conflicting values.
    """
    retained_specs = f"map_filter({spec_columns_to_map(products)}, (key, value) -> map_contains_key(cells, key) IS NOT TRUE)"
    product_specs = products.join(
        spec_maps, spec_maps.drop("cells").columns, "left"
    ).selectExpr(
        *PRODUCT_KEY, f"map_concat({retained_specs}, coalesce(cells, map())) AS cells"
    )
    trimmed = f"transform_values(cells, (key, value) -> {trim_to_null('value')})"
    non_blank = f"map_filter({trimmed}, (key, value) -> value IS NOT NULL)"
    # A product without specs yields a row with a null key, which keeps its article in the result.
    entries = groups.join(product_specs, list(PRODUCT_KEY)).selectExpr(
        *PRODUCT_GROUP_COLUMNS, f"explode_outer({non_blank})"
    )
    value_counts = aggregate(
        entries, [*PRODUCT_GROUP_COLUMNS, "key", "value"], n_votes="count(*)"
    )
    most_common = aggregate(
        value_counts,
        ["key", *PRODUCT_GROUP_COLUMNS],
        value="min_by(value, struct(-n_votes, value))",
        n_values="count(*)",
    )
    return aggregate(
        most_common,
        PRODUCT_GROUP_COLUMNS,
        sheet="to_variant_object(map_from_entries(collect_list(struct(key, value)) FILTER (WHERE key IS NOT NULL)))",
        n_keys="CAST(count(key) AS int)",
        n_disputed="CAST(count_if(n_values > 1) AS int)",
    )


def with_selected_spec_columns(sheets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``specs_`` column for each key, null where the sheet does not contain it."""
    return with_sql(
        sheets, **{COLUMN_PREFIX + key: _spec_value_expr(key) for key in keys}
    )


def _spec_value_expr(key: str) -> str:
    # Variant paths do not support escaping, so fall back to a map lookup for keys with both quote characters.
    safe_quotes = [quote for quote in "\"'" if quote not in key]
    if not safe_quotes:
        return f"{_SHEET_AS_MAP}[{literal(key)}]"
    return f"variant_get(sheet, {literal(f'$[{safe_quotes[0]}{key}{safe_quotes[0]}]')}, 'string')"


def with_specs_json(sheets: DataFrame) -> DataFrame:
    """Add ``specs``, the sheet as a compact JSON object with keys in code point order."""
    return with_sql(
        sheets,
        specs=f"to_json(map_from_entries(sort_array(map_entries({_SHEET_AS_MAP}))))",
    )
