"""Plain-Python reference implementations of the raw offer jobs."""

import hashlib
from collections import Counter
from itertools import pairwise

from tests.plain import values
from tests.plain.products import (
    KEY,
    LOAD_TIME,
    TEXT_COLUMNS,
    bad_column,
    inserted,
    apply_price_updates,
)
from tests.plain.values import (
    RUN_KEY,
    amount,
    decode,
    first_by,
    get_values,
    resolve,
    trim,
)

ORDER = ("scraped_at", "offer_id")


def clean_offer(raw):
    row = {
        **raw,
        "raw": raw,
        "price": amount(raw["price"]),
        "old_price": amount(raw["old_price"]),
    }
    row |= {
        c: trim(decode(raw[c]))
        for c in ("name", "brand_name", "category", "sub_category")
    }
    row |= {c: trim(raw[c]) for c in ("ean", "discount", "currency", "found_on")}
    row |= {c: resolve(raw[c], raw["found_on"]) for c in ("url", "image_url")}
    if row["brand_name"] == "Non Branded":
        row["brand_name"] = None
    row["image_path"] = values.image_path(row["retailer"], row["ean"], row["image_url"])
    row["reject_reason"] = values.reject_reason(
        row["retailer"], row["url"], raw["price"], raw["old_price"]
    )
    return row


class FeedReference:
    def __init__(self, raw_offers, spec_pairs, products, image_files, images, updates):
        self.updates = list(
            {update["update_id"]: update for update in updates}.values()
        )
        self.cleaned = [
            clean_offer(raw) for raw in {r["offer_id"]: r for r in raw_offers}.values()
        ]
        self.accepted = [row for row in self.cleaned if row["reject_reason"] is None]
        self.runs = sorted({get_values(row, *RUN_KEY) for row in raw_offers})
        self.products = products
        self.image_files = image_files
        self.images = images
        pairs_by_product = {}
        for pair in sorted(spec_pairs, key=lambda pair: pair["pos"]):
            pairs_by_product.setdefault(get_values(pair, *RUN_KEY, "url"), []).append(
                get_values(pair, "spec_key", "spec_value")
            )
        self.specs = {
            key: values.merge_pairs_to_json(pairs)
            for key, pairs in pairs_by_product.items()
        }

    def clean_text(self):
        return self.cleaned

    normalize_prices = resolve_urls = assign_image_paths = split_rejects = clean_text

    def clean_offers_legacy(self):
        rows = []
        for row in self.cleaned:
            price = values.legacy_amount(row["raw"]["price"])
            name = row["name"] and row["name"].replace("'", "`")
            legacy_fields = {"legacy_price": price, "legacy_name": name}
            rows.append(row | legacy_fields | {"price_differs": price != row["price"]})
        return rows

    def clean_offer_feed(self):
        return [
            row | {column: row[column] or "" for column in TEXT_COLUMNS}
            for row in self.accepted
        ]

    def first_seen_offers(self):
        offers_with_url = [row for row in self.cleaned if row["url"] is not None]
        counts = Counter(get_values(row, *RUN_KEY, "url") for row in offers_with_url)
        return [
            row
            | {
                column: row["raw"][column]
                for column in ("found_on", "category", "sub_category")
            }
            | {"n_sightings": counts[key], "specs": self.specs.get(key)}
            for key, row in first_by(
                offers_with_url, (*RUN_KEY, "url"), ["offer_id"]
            ).items()
        ]

    def enrich_with_specs(self):
        return [row for row in self.first_seen_offers() if row["specs"]]

    def stream_offers_with_specs(self):
        return [
            row | {"is_complete": row["specs"] is not None}
            for row in self.first_seen_offers()
            if row["retailer"] in ("hitshop", "mixshop", "tagshop")
        ]

    def stream_new_products(self):
        existing_keys = {get_values(product, *KEY) for product in self.products}
        return [
            row | {"first_seen_at": row["scraped_at"]}
            for key, row in first_by(self.accepted, KEY, ORDER).items()
            if key not in existing_keys
        ]

    def of_run(self, rows, run):
        return [row for row in rows if get_values(row, *RUN_KEY) == run]

    def count_run_items(self):
        rows, previous_counts = [], {}
        for run in self.runs:
            items = self.of_run(self.accepted, run)
            metric_columns = dict(
                name="name", code="ean", category="category", image="image_url"
            )
            rows.append(
                dict(zip(RUN_KEY, run))
                | {
                    f"n_no_{metric}": sum(not i[column] for i in items)
                    for metric, column in metric_columns.items()
                }
                | {
                    "n_items": len(items),
                    "n_rejected": len(self.of_run(self.cleaned, run)) - len(items),
                    "n_products": len({item["url"] for item in items}),
                    "n_on_sale": sum(
                        (item["old_price"] or 0) > item["price"] for item in items
                    ),
                    "item_change": (
                        len(items) - previous_counts[run[:2]]
                        if run[:2] in previous_counts
                        else None
                    ),
                }
            )
            previous_counts[run[:2]] = len(items)
        return rows

    count_saved_offers = count_run_items

    def catalog_changes(self):
        def get_prices_by_url(run):
            first_offers = first_by(
                self.of_run(self.accepted, run), ["url"], ["offer_id"]
            )
            return {url: row["price"] for (url,), row in first_offers.items()}

        rows = []
        for previous_run, run in pairwise(self.runs):
            before = get_prices_by_url(previous_run)
            after = get_prices_by_url(run)
            for url in before | after:
                if previous_run[:2] == run[:2] and before.get(url) != after.get(url):
                    change_kind = (
                        "added"
                        if url not in before
                        else "repriced" if url in after else "removed"
                    )
                    rows.append(
                        dict(
                            zip(RUN_KEY, run),
                            url=url,
                            previous_run_id=previous_run[2],
                            change_kind=change_kind,
                        )
                        | {
                            "price_before": before.get(url),
                            "price_after": after.get(url),
                        }
                    )
        return rows

    def conform_products(self):
        rows, accepted_keys = [], set()
        for offer in sorted(
            self.clean_offer_feed(), key=lambda offer: get_values(offer, *ORDER)
        ):
            invalid_column = bad_column(offer)
            key = get_values(offer, *KEY)
            status = (
                "too_long"
                if invalid_column
                else "duplicate_key" if key in accepted_keys else "ok"
            )
            if status == "ok":
                accepted_keys.add(key)
            insert_date = LOAD_TIME if status == "ok" else None
            rows.append(
                offer
                | {
                    "verdict": status,
                    "bad_column": invalid_column,
                    "insert_date": insert_date,
                }
            )
        return rows

    def insert_new_products(self):
        return inserted(self.products, self.clean_offer_feed(), ORDER, "scraped_at")

    def upsert_products(self):
        valid_offers = [
            offer for offer in self.clean_offer_feed() if not bad_column(offer)
        ]
        rows = apply_price_updates(self.insert_new_products(), valid_offers, ORDER)
        for row in rows:
            matched_outcome = "updated" if row["changed"] else "unchanged"
            row["outcome"] = "inserted" if row["is_new"] else matched_outcome
        return rows

    def replay_nights(self):
        table, rows = self.products, []
        for run_id in sorted({row["run_id"] for row in self.cleaned + self.updates}):
            cleaned, offers, updates = (
                [row for row in source if row["run_id"] == run_id]
                for source in (self.cleaned, self.clean_offer_feed(), self.updates)
            )
            valid_updates = [
                update for update in updates if update["price"] is not None
            ]
            table = apply_price_updates(
                inserted(table, offers, ORDER, "scraped_at"),
                valid_updates,
                ("fetched_at", "update_id"),
            )
            for retailer in {row["retailer"] for row in cleaned + updates}:
                products_by_url = {
                    row["url"]: row for row in table if row["retailer"] == retailer
                }
                validity_counts = Counter(
                    row["reject_reason"] is None
                    for row in cleaned
                    if row["retailer"] == retailer
                )
                rows.append(
                    {
                        "run_id": run_id,
                        "retailer": retailer,
                        "n_items": validity_counts[True],
                        "n_rejected": validity_counts[False],
                        "n_inserted": sum(
                            row["is_new"] for row in products_by_url.values()
                        ),
                        "n_changed": sum(
                            row["changed"] for row in products_by_url.values()
                        ),
                        "n_unmatched": sum(
                            row["retailer"] == retailer
                            and row["url"] not in products_by_url
                            for row in updates
                        ),
                        "n_products": len(products_by_url),
                        "price_sum": sum(
                            row["price"] for row in products_by_url.values()
                        ),
                    }
                )
        return rows

    def stream_product_changes(self):
        events = [(row["scraped_at"], 0, row["offer_id"], row) for row in self.accepted]
        events += [
            (row["fetched_at"], 1, row["update_id"], row) for row in self.updates
        ]
        state_by_key = {}
        for event_time, _, _, row in sorted(events):
            if row["url"] is not None and row["price"] is not None:
                state = state_by_key.setdefault(
                    get_values(row, *KEY),
                    row | {"first_seen_at": event_time, "first_price": row["price"]},
                )
                state.update(last_seen_at=event_time, last_price=row["price"])
        return list(state_by_key.values())

    def missing_images(self):
        stored_paths = {file["image_path"] for file in self.image_files} | {""}
        offers_missing_images = [
            row for row in self.accepted if row["image_path"] not in stored_paths
        ]
        return list(
            first_by(offers_missing_images, ["image_path"], ["offer_id"]).values()
        )

    def store_product_images(self):
        images_by_url = first_by(
            [i for i in self.images if i["image_bytes"]], ["image_url"], ["image_id"]
        )
        rows = []
        for row in self.missing_images():
            row = row | {"outcome": "failed", "n_bytes": None, "sha256": None}
            if content := images_by_url.get((row["image_url"],), {}).get("image_bytes"):
                digest = hashlib.sha256(content).hexdigest()
                row |= {"outcome": "stored", "n_bytes": len(content), "sha256": digest}
            rows.append(row)
        return rows

    def export_image_files(self):
        return [
            row | {"outcome": "written"}
            for row in self.store_product_images()
            if row["sha256"]
        ]
