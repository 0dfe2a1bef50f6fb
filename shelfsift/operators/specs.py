"""Convert product specifications between key-value pairs, JSON objects and ``specs_`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfsift.functions import documents
from shelfsift.functions.sql import identifier, let, literal, string_map
from shelfsift.functions.text import normalize_spec_name, trim_to_null
from shelfsift.operators.pages import Part, by_layout, explode_records, belongs_to_shops
from shelfsift.operators.rows import aggregate, last_per_key, join_lookup, with_sql
from shelfsift.schemas import PRODUCT_KEY, RUN
from shelfsift.shops.profile import Shop

COLUMN_PREFIX = "specs_"

RUN_PRODUCT_KEY = (*RUN, "url")

_SPECS_AS_MAP = "from_json(specs, 'map<string,string>')"

_PAIR = {"spec_key": "record.spec_key", "spec_value": "record.spec_value"}


def page_spec_pairs(pages: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Explode product pages into one row per ``spec_key`` and ``spec_value`` pair, in page order."""
    return explode_records(pages, Part.SPECS, shops, _PAIR, required_field="spec_key")


def with_page_specs(pages: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Add ``page_specs``, each page's pairs combined as in :func:`aggregate_specs` but without a shuffle."""
    field_exprs = by_layout(Part.SPECS, shops, _PAIR)
    pair = f"named_struct('key', {field_exprs['spec_key']}, 'pos', pos, 'value', {field_exprs['spec_value']})"
    pairs = let(
        "layout",
        f"{Part.SPECS}.layout",
        f"transform({Part.SPECS}.records, (record, pos) -> {pair})",
    )
    return with_sql(pages, page_specs=f"coalesce({pairs_to_json(pairs)}, '{{}}')")


def pairs_to_json(pairs: str) -> str:
    """Build SQL that converts a ``(key, pos, value)`` array to a JSON object with the last value per non-null key."""
    deduplicated = let(
        "sorted",
        f"sort_array(filter({pairs}, pair -> pair.key IS NOT NULL))",
        "filter(sorted, (pair, place) -> NOT pair.key <=> get(sorted, place + 1).key)",
    )
    entries = f"transform({deduplicated}, pair -> struct(pair.key, pair.value))"
    return f"to_json(map_from_entries({entries}))"


def deduplicate_spec_pairs(spec_pairs: DataFrame) -> DataFrame:
    """Trim the pairs and keep the last one per run, product and key. Blank keys collapse into one null key."""
    trimmed = with_sql(
        spec_pairs,
        spec_key=trim_to_null("spec_key"),
        spec_value=trim_to_null("spec_value"),
    )
    return last_per_key(trimmed, [*RUN_PRODUCT_KEY, "spec_key"], ["pos"])


def aggregate_specs(spec_pairs: DataFrame) -> DataFrame:
    """Aggregate pairs per run and URL into ``specs`` (compact JSON with sorted keys) and ``n_keys``.

    Keys are deduplicated first, so no task collects more data than the object it writes.
    """
    entry = "if(spec_key IS NULL, NULL, struct(spec_key, spec_value))"
    return aggregate(
        deduplicate_spec_pairs(spec_pairs),
        RUN_PRODUCT_KEY,
        specs=f"to_json(map_from_entries(sort_array(collect_list({entry}))))",
        n_keys="CAST(count(spec_key) AS int)",
    )


def pivot_specs(spec_pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot the given normalized keys into ``specs_`` columns, keeping the last value per run and URL."""
    normalized = with_sql(spec_pairs, spec_key=normalize_spec_name("spec_key"))
    columns = {
        identifier(COLUMN_PREFIX + key): trim_to_null(
            f"max_by(spec_value, pos) FILTER (WHERE spec_key = {literal(key)})"
        )
        for key in keys
    }
    return aggregate(normalized, RUN_PRODUCT_KEY, **columns)


def with_specs(offers: DataFrame, specs: DataFrame) -> DataFrame:
    """Left join the aggregated ``specs`` to offers (one per run and URL). Missing specs are null."""
    return offers.join(
        specs.select(*RUN_PRODUCT_KEY, "specs"), list(RUN_PRODUCT_KEY), "left"
    )


def get_latest_spec_maps(spec_pairs: DataFrame) -> DataFrame:
    """Return the latest run's specs per retailer, locale and URL as a ``cells`` map with normalized keys."""
    group_keys = ["retailer", "locale", "url"]
    normalized = with_sql(
        spec_pairs,
        spec_key=normalize_spec_name("spec_key"),
        spec_value=trim_to_null("spec_value"),
    )
    latest_pairs = last_per_key(
        normalized, [*group_keys, "spec_key"], ["run_id", "pos"]
    )
    aggregated = aggregate(
        latest_pairs,
        group_keys,
        last_run="max(run_id)",
        pairs="collect_list(struct(run_id, struct(spec_key, spec_value) AS cell))",
    )
    last_run_pairs = "filter(pairs, pair -> pair.run_id = last_run AND pair.cell.spec_key IS NOT NULL)"
    return aggregated.selectExpr(
        *group_keys, f"map_from_entries({last_run_pairs}.cell) AS cells"
    )


def get_crawled_spec_maps(offers: DataFrame, shops: Sequence[Shop]) -> DataFrame:
    """Return a ``cells`` map of each key's latest crawled value per product, for shops with ``spec_columns``."""
    eligible_offers = offers.filter(
        belongs_to_shops([shop for shop in shops if shop.spec_columns])
    )
    pairs = eligible_offers.selectExpr(
        *PRODUCT_KEY, "run_id", "response_id", f"explode({_SPECS_AS_MAP})"
    )
    latest_pairs = last_per_key(pairs, [*PRODUCT_KEY, "key"], ["run_id", "response_id"])
    return aggregate(
        latest_pairs,
        PRODUCT_KEY,
        cells="map_from_entries(collect_list(struct(key, value)))",
    )


def collect_spec_keys(df: DataFrame) -> list[str]:
    """Collect the sorted, distinct keys of the ``cells`` map, for use as table columns."""
    return sorted(
        key for (key,) in df.selectExpr("explode(map_keys(cells))").distinct().collect()
    )


def with_spec_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand the ``cells`` map into one ``specs_`` column per key.

    An existing column keeps its value in rows whose map does not contain the key.
    """
    existing_columns = set(df.columns)
    columns = {}
    for key in keys:
        name = COLUMN_PREFIX + key
        value_expr = f"cells[{literal(key)}]"
        has_key = f"map_contains_key(cells, {literal(key)})"
        columns[name] = (
            f"if({has_key}, {value_expr}, {identifier(name)})"
            if name in existing_columns
            else value_expr
        )
    return with_sql(df, **columns).drop("cells")


def with_columns_from_specs(offers: DataFrame) -> DataFrame:
    """Add a ``specs_`` column for each key in the offers' ``specs`` JSON."""
    with_spec_map = with_sql(offers, cells=_SPECS_AS_MAP)
    return with_spec_columns(with_spec_map, collect_spec_keys(with_spec_map))


def spec_columns_to_map(products: DataFrame) -> str:
    """Build SQL that packs the ``specs_`` columns into a map keyed by spec name."""
    spec_columns = (name for name in products.columns if name.startswith(COLUMN_PREFIX))
    return string_map(
        {name.removeprefix(COLUMN_PREFIX): identifier(name) for name in spec_columns}
    )


def unpivot_spec_columns(products: DataFrame) -> DataFrame:
    """Unpivot the ``specs_`` columns into ``column_name`` and ``cell_value`` rows, dropping null values."""
    entries = products.selectExpr(
        *PRODUCT_KEY, f"explode({spec_columns_to_map(products)})"
    ).filter("value IS NOT NULL")
    return entries.selectExpr(
        *PRODUCT_KEY, f"'{COLUMN_PREFIX}' || key AS column_name", "value AS cell_value"
    )


def compute_key_coverage(products: DataFrame) -> DataFrame:
    """Compute the count and share of products with a non-blank value per retailer, category and normalized key.

    Only products whose ``specs`` is a JSON object are counted.
    """
    populated_key = f"if({trim_to_null('entry.value')} IS NULL, NULL, {normalize_spec_name('entry.key')})"
    keys = f"transform({documents.extract_string_entries('specs')}, entry -> {populated_key})"
    # Give every product one null sentinel key, whose count is then the category total.
    keys_with_sentinel = f"array_distinct(concat({keys}, array(CAST(NULL AS string))))"
    group_keys = ["retailer", "category"]
    exploded = products.selectExpr(
        *group_keys, f"explode({keys_with_sentinel}) AS spec_key"
    )
    counts = aggregate(exploded, [*group_keys, "spec_key"], n_products="count(*)")
    totals = counts.filter("spec_key IS NULL").selectExpr(
        *group_keys, "n_products AS n_counting"
    )
    return join_lookup(
        counts.filter("spec_key IS NOT NULL"), totals, group_keys
    ).selectExpr(
        *group_keys, "spec_key", "n_products", "n_products / n_counting AS share"
    )
