"""Reference implementation of the product table, using a dict keyed by retailer and URL."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

from tests.plain.values import first_by, merge_pairs_to_json, last_by, get_values, trim

LOAD_TIME = datetime(2024, 3, 15, tzinfo=UTC)

KEY = ("retailer", "url")
PRICE_COLUMNS = ("price", "old_price", "discount")
TEXT_COLUMNS = "ean name brand_name category sub_category discount currency image_url found_on".split()

MAX_LENGTHS = dict(
    url=255, name=255, category=200, currency=25, discount=50, brand_name=150
)
MAX_LENGTHS |= dict(image_url=255, image_path=255, found_on=255)


def bad_column(offer):
    return next(
        (column for column, limit in MAX_LENGTHS.items() if len(offer[column]) > limit),
        None,
    )


def inserted(products, offers, order_by, timestamp_column):
    table = {
        get_values(product, *KEY): {**product, "is_new": False} for product in products
    }
    for key, offer in first_by(
        [o for o in offers if not bad_column(o)], KEY, order_by
    ).items():
        timestamps = {
            "insert_date": LOAD_TIME,
            "update_date": LOAD_TIME,
            "observed_at": offer[timestamp_column],
        }
        table.setdefault(key, {**offer, **timestamps, "is_new": True})
    return list(table.values())


def apply_price_updates(products, updates, order_by):
    latest_updates = last_by(updates, KEY, order_by)
    rows = []
    for product in products:
        row = {**product, "changed": False}
        update = latest_updates.get(get_values(product, *KEY))
        if update and update[order_by[0]] >= product["observed_at"]:
            row |= {"price": update["price"], "old_price": update["old_price"]}
            row |= {
                "discount": update["discount"] or "",
                "observed_at": update[order_by[0]],
            }
            if get_values(row, *PRICE_COLUMNS) != get_values(product, *PRICE_COLUMNS):
                row |= {"changed": True, "update_date": LOAD_TIME}
        rows.append(row)
    return rows


def article_sheets(members, cells):
    group_columns = ("group_retailer", "group_url", "group_size")
    group_by_product = {
        get_values(member, *KEY): get_values(member, *group_columns)
        for member in members
    }
    value_counts = {group: defaultdict(Counter) for group in group_by_product.values()}
    for cell in cells:
        if value := trim(cell["cell_value"]):
            value_counts[group_by_product[get_values(cell, *KEY)]][
                cell["column_name"].removeprefix("specs_")
            ][value] += 1
    rows = []
    for group, counts_by_key in value_counts.items():
        merged_specs = {
            key: max(sorted(counts), key=counts.get)
            for key, counts in counts_by_key.items()
        }
        stats = {
            "n_keys": len(counts_by_key),
            "n_disputed": sum(len(counts) > 1 for counts in counts_by_key.values()),
        }
        spec_fields = {
            f"specs_{key}": merged_specs.get(key)
            for key in ("colour", "material", "model")
        }
        rows.append(
            dict(
                zip(group_columns, group),
                specs=merge_pairs_to_json(merged_specs.items()),
            )
            | stats
            | spec_fields
        )
    return rows
