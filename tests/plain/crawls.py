"""Reference implementations of the end-to-end crawls, processing shops and pages sequentially."""

import hashlib
import json
from itertools import takewhile

from tests.plain.pages import REQUEST_KEY, PageReference, embedded_menu, load
from tests.plain.products import (
    KEY,
    TEXT_COLUMNS,
    bad_column,
    inserted,
    apply_price_updates,
)
from tests.plain.values import (
    RUN_KEY,
    fill_template,
    first_by,
    merge_pairs_to_json,
    image_path,
    is_on_site,
    last_by,
    get_values,
    trim,
)

POSITION_COLUMNS = ("response_id", "pos")

# Offset added to a cached page's response_id so that it sorts after the current run's pages.
LATE = 2**64


def filter_by_mode(mode, rows):
    return [row for row in rows if row["run_mode"] == mode]


def finalize_offers(rows):
    offers = []
    for row in filter_by_mode("full", rows):
        if row["reject_reason"] is None:
            path = image_path(row["retailer"], row.get("ean"), row["image_url"])
            row = {"currency": "SAR", **row, "image_path": path}
            text_columns = (*TEXT_COLUMNS, "specs", "title", "id_winner_unit")
            offers.append(row | {name: row.get(name) or "" for name in text_columns})
    return offers


class CrawlReference(PageReference):
    def __init__(
        self, responses, shops, products=(), url_lines=(), images=(), image_files=()
    ):
        super().__init__(responses, shops)
        self.products = products
        self.url_lines = url_lines
        self.images = images
        self.image_files = image_files

    def with_menu(self, rows):
        columns = ("category", "sub_category")
        return [
            row | {name: self.context[row["response_id"]][name] for name in columns}
            for row in rows
        ]

    def with_pages(
        self,
        links,
        key,
        get_detail_url=lambda link: link["url"],
        order=POSITION_COLUMNS,
    ):
        """Join each product's first link per full run to its detail page, skipping links with no captured page."""
        details = [
            page for page in self.by_address.values() if page["stage"] == "detail"
        ]
        pages = first_by(details, (*RUN_KEY, "url"), ["response_id"])
        keyed_links = [
            link for link in filter_by_mode("full", links) if link[key] is not None
        ]
        for link in first_by(keyed_links, (*RUN_KEY, key), order).values():
            if page := pages.get((*get_values(link, *RUN_KEY), get_detail_url(link))):
                yield link | {
                    "specs": merge_pairs_to_json(self.pairs_on(page)),
                    "detail": page["response_id"],
                }

    def from_details(self, links, details, keep):
        details_by_id = {row["response_id"]: row for row in details}
        link_columns = (
            *POSITION_COLUMNS,
            "run_mode",
            "fetched_at",
            "found_on",
            "specs",
            "detail",
        )
        return finalize_offers(
            details_by_id[link["detail"]]
            | {name: link[name] for name in link_columns}
            | {name: link[name] for name in keep if link.get(name)}
            for link in links
        )

    def hit_page(self, hit):
        return fill_template(self.setting(hit, "detail_template"), hit["ean"])

    def mixshop_cards(self):
        html_offers = self.offers_from_product_boxes() + self.offers_from_slides()
        return self.offers_from_products_json() + html_offers

    def crawl_hitshop(self):
        return finalize_offers(
            self.with_pages(self.offers_from_search_hits(), "ean", self.hit_page)
        )

    def crawl_feedshop(self):
        return finalize_offers(self.with_menu(self.offers_from_data_array()))

    def crawl_with_callbacks(self):
        pages = {
            get_values(page, *REQUEST_KEY): page
            for page in filter_by_mode("full", self.of("feedshop", "listing"))
        }
        next_urls = {
            row["response_id"]: row["next_url"] for row in self.next_pages_by_counter()
        }
        cards = self.offers_from_data_array()
        requests = filter_by_mode("full", self.flatten_embedded_menu())
        rows, hops = [], 0
        while requests:
            batch, requests, hops = (
                sorted(
                    requests, key=lambda request: get_values(request, *POSITION_COLUMNS)
                ),
                [],
                hops + 1,
            )
            for request in batch:
                if not (
                    page := pages.pop(
                        get_values(
                            request | {"http_method": "GET", "request_body": None},
                            *REQUEST_KEY,
                        ),
                        0,
                    )
                ):
                    continue
                page_cards = [
                    card for card in cards if card["response_id"] == page["response_id"]
                ]
                parsed_cards = list(takewhile(lambda card: card["name"], page_cards))
                context = {name: request[name] for name in ("category", "sub_category")}
                rows += finalize_offers(
                    card | context | {"hops": hops, "outcome": "offer"}
                    for card in parsed_cards
                )
                if load(page["body"]) is None or parsed_cards != page_cards:
                    null_fields = dict.fromkeys(
                        [
                            *TEXT_COLUMNS,
                            "pos",
                            "price",
                            "old_price",
                            "image_path",
                            "specs",
                        ]
                    )
                    rows.append(
                        page | null_fields | {"hops": hops, "outcome": "callback_error"}
                    )
                elif page["response_id"] in next_urls:
                    requests.append(
                        page
                        | context
                        | {"pos": 0, "url": next_urls[page["response_id"]]}
                    )
        return rows

    def crawl_cardshop(self):
        return finalize_offers(self.with_menu(self.offers_from_item_cards()))

    def crawl_gridshop(self):
        return finalize_offers(self.with_menu(self.drop_repeated_pages()))

    def crawl_gridshop_with_details(self):
        links = self.with_pages(self.with_menu(self.drop_repeated_pages()), "url")
        details = self.details_from_microdata_pages()
        return self.from_details(links, details, keep=["category", "sub_category"])

    def mixshop_links(self):
        detail_links = [
            link for link in self.route_category_links() if link["stage"] == "detail"
        ]
        links = [link | {"rank": 0, "found_on": link["link"]} for link in detail_links]
        return links + [card | {"rank": 1} for card in self.mixshop_cards()]

    def crawl_mixshop(self):
        first_links = self.with_pages(
            self.mixshop_links(), "url", order=("rank", *POSITION_COLUMNS)
        )
        return self.from_details(
            first_links, self.details_from_model_pages(), keep=["image_url"]
        )

    def crawl_tagshop(self):
        offers = finalize_offers(
            self.with_pages(self.offers_from_data_attributes(), "url")
        )
        return [
            offer
            for offer in offers
            if is_on_site(offer["url"], self.setting(offer, "allowed_domain"))
        ]

    def build_catalog(self):
        retailers = (
            "hitshop",
            "feedshop",
            "cardshop",
            "gridshop",
            "mixshop",
            "tagshop",
        )
        return [
            offer
            for retailer in retailers
            for offer in getattr(self, f"crawl_{retailer}")()
        ]

    def onward_requests(self):
        """Yield ``(source_row, request_key)`` for each follow-up request from one listing page to another."""
        next_pages = (
            self.next_pages_by_link()
            + self.next_pages_by_counter()
            + self.next_pages_by_fill()
        )
        for row in self.expand_sections():
            yield row, (*get_values(row, *RUN_KEY), "GET", row["url"], None)
        for row in next_pages:
            yield row, (*get_values(row, *RUN_KEY), "GET", row["next_url"], None)
        for row in self.next_pages_by_body():
            yield row, (
                *get_values(row, *RUN_KEY),
                "POST",
                row["next_url"],
                row["request_body"],
            )

    def crawl_from(self, get_seed_rank):
        """Return the offers reachable from seed listing pages, those for which ``get_seed_rank`` returns a number."""
        listings = {
            key: page
            for key, page in self.by_address.items()
            if page["stage"] == "listing"
        }
        adjacency = {}
        for row, request_key in self.onward_requests():
            if request_key in listings:
                adjacency.setdefault(row["response_id"], []).append(
                    listings[request_key]
                )
        seeds = [
            page
            for page in listings.values()
            if page["http_method"] == "GET" and get_seed_rank(page) is not None
        ]
        queue = [(page, page["url"], 0) for page in sorted(seeds, key=get_seed_rank)]
        visited = {}
        for page, start_url, hops in queue:
            if page["response_id"] not in visited:
                visited[page["response_id"]] = {"start_url": start_url, "hops": hops}
                queue += [
                    (target, start_url, hops + 1)
                    for target in adjacency.get(page["response_id"], [])
                ]
        pages = self.by_address.values()
        selected_pages = [
            p for p in pages if p["response_id"] in visited or p["stage"] == "detail"
        ]
        return [
            offer | visited[offer["response_id"]]
            for offer in CrawlReference(selected_pages, self.shops).build_catalog()
        ]

    def crawl_one_listing(self):
        return self.crawl_from(
            lambda page: (
                0 if page["url"] == self.setting(page, "listing_page") else None
            )
        )

    def crawl_url_list(self):
        lines_by_url = first_by(
            [line | {"url": trim(line["line_text"])} for line in self.url_lines],
            ["url"],
            ["line_no"],
        )
        return self.crawl_from(
            lambda page: lines_by_url.get((page["url"],), {}).get("line_no")
        )

    def crawl_with_cache(self):
        pages = [
            page | {"page_run_id": page["run_id"]} for page in self.by_address.values()
        ]
        full_runs = {
            get_values(page, *RUN_KEY) for page in filter_by_mode("full", pages)
        }
        return [
            offer for run_key in full_runs for offer in self.completed(run_key, pages)
        ]

    def completed(self, run_key, pages):
        prior_pages = [
            page
            for page in pages
            if get_values(page, *RUN_KEY[:2]) == run_key[:2]
            and page["run_id"] < run_key[2]
        ]
        cache = last_by(prior_pages, REQUEST_KEY[3:], ["run_id"])
        run_pages, new_pages = [], [
            page for page in pages if get_values(page, *RUN_KEY) == run_key
        ]
        while new_pages:
            run_pages += new_pages
            frontier_keys = {
                get_values(row, *REQUEST_KEY[3:])
                for row in CrawlReference(run_pages, self.shops).crawl_frontier()
            }
            new_pages = [
                page
                | {
                    "run_id": run_key[2],
                    "run_mode": "full",
                    "response_id": page["response_id"] + LATE,
                }
                for cache_key, page in cache.items()
                if cache_key in frontier_keys
            ]
        source_run_ids = {
            page["response_id"]: page["page_run_id"] for page in run_pages
        }
        for offer in CrawlReference(run_pages, self.shops).build_catalog():
            lineage = {
                "page_run_id": source_run_ids[offer["response_id"]],
                "detail_run_id": source_run_ids.get(offer.get("detail")),
            }
            yield offer | lineage | {"response_id": offer["response_id"] % LATE}

    def first_sightings(self):
        """Yield each product's first link per full run, with its ``detail`` response ID and reject ``reason``.

        Only shops with detail pages are included. Links without a product key are not deduplicated.
        """
        details = [
            page for page in self.by_address.values() if page["stage"] == "detail"
        ]
        pages = first_by(details, (*RUN_KEY, "url"), ["response_id"])
        detail_reject_reasons = {
            row["response_id"]: row["reject_reason"]
            for row in self.details_from_model_pages()
        }
        for links, key in [
            (self.offers_from_search_hits(), "ean"),
            (self.mixshop_links(), "url"),
            (self.offers_from_data_attributes(), "url"),
            (self.drop_repeated_pages(), "url"),
        ]:
            links = [{"rank": 1} | link for link in filter_by_mode("full", links)]
            first_links = first_by(
                [link for link in links if link[key]],
                (*RUN_KEY, key),
                ("rank", *POSITION_COLUMNS),
            )
            for link in [
                *first_links.values(),
                *(link for link in links if not link[key]),
            ]:
                detail_url = self.hit_page(link) if key == "ean" else link["url"]
                detail_id = pages.get(
                    (*get_values(link, *RUN_KEY), detail_url), {}
                ).get("response_id")
                reason = link.get("reject_reason")
                if link["retailer"] in ("mixshop", "gridshop") and link["url"]:
                    reason = detail_reject_reasons.get(detail_id)
                elif not reason and not is_on_site(
                    link["url"], self.setting(link, "allowed_domain")
                ):
                    reason = "offsite"
                yield link | {
                    "detail_url": detail_url,
                    "detail": detail_id,
                    "reason": reason,
                }

    def offers_waiting_for_details(self):
        pending_links = [
            link
            for link in self.first_sightings()
            if link["detail"] is None and not link["reason"]
        ]
        return [link | {"waiting_since": link["fetched_at"]} for link in pending_links]

    def crawl_rejects(self):
        cards = (
            self.offers_from_data_array()
            + self.offers_from_item_cards()
            + self.drop_repeated_pages()
        )
        rows = [card | {"reason": card["reject_reason"]} for card in cards]
        rows += [
            link for link in self.first_sightings() if link["retailer"] != "gridshop"
        ]
        json_pages = [
            page
            for page in self.of("gridshop", "listing")
            if page["body"].startswith("{")
        ]
        json_pages += (
            self.of("feedshop", "listing")
            + self.of("mixshop", "menu")
            + self.of("hitshop", "detail")
        )
        unreadable_pages = self.laid_out("unknown") + [
            page for page in json_pages if load(page["body"]) is None
        ]
        unreadable_pages += [
            page for page in self.of("feedshop", "menu") if embedded_menu(page) is None
        ]
        rows += [
            page | {"pos": None, "reason": "unreadable_page"}
            for page in unreadable_pages
        ]
        return [row for row in filter_by_mode("full", rows) if row["reason"]]

    def store_crawled_images(self):
        valid_images = first_by(
            [image for image in self.images if image["image_bytes"]],
            ["image_url"],
            ["image_id"],
        )
        excluded_paths = {file["image_path"] for file in self.image_files} | {""}
        candidates = []
        for offer in self.build_catalog():
            content = valid_images.get((offer["image_url"],), {}).get("image_bytes")
            if offer["image_path"] not in excluded_paths:
                outcome = {
                    "outcome": "stored" if content else "failed",
                    "has_failed": not content,
                }
                digest = content and hashlib.sha256(content).hexdigest()
                candidates.append(
                    offer
                    | outcome
                    | {"n_bytes": content and len(content), "sha256": digest}
                )
        return list(
            first_by(
                candidates, ["image_path"], ("has_failed", "run_id", *POSITION_COLUMNS)
            ).values()
        )

    def load_crawled_spec_columns(self):
        products_by_key = {
            get_values(product, *KEY): product for product in self.load_catalog()
        }
        for offer in sorted(
            self.crawl_tagshop(),
            key=lambda offer: get_values(offer, "run_id", "response_id"),
        ):
            if not bad_column(offer):
                products_by_key[get_values(offer, *KEY)] |= {
                    f"specs_{key}": value
                    for key, value in json.loads(offer["specs"]).items()
                }
        return [
            product | {"column_name": name, "cell_value": value}
            for product in products_by_key.values()
            for name, value in product.items()
            if name.startswith("specs_") and value is not None
        ]

    def crawl_to_database(self):
        return self.nightly_refresh_stream()

    def crawl_frontier(self):
        def build_get_requests(rows, stage, get_url=lambda row: row["url"]):
            return [
                (row, (*get_values(row, *RUN_KEY), "GET", get_url(row), None), stage)
                for row in rows
            ]

        routed_links = self.route_category_links()
        listing_links = self.links_in_container() + self.categorised_links()
        product_links = self.mixshop_cards() + self.offers_from_data_attributes()
        listing_links += [link for link in routed_links if link["stage"] == "listing"]
        product_links += [link for link in routed_links if link["stage"] == "detail"]
        requests = [
            (row, request_key, "listing") for row, request_key in self.onward_requests()
        ]
        requests += build_get_requests(listing_links, "listing") + build_get_requests(
            filter_by_mode("full", product_links), "detail"
        )
        requests += build_get_requests(
            filter_by_mode("full", self.offers_from_search_hits()),
            "detail",
            self.hit_page,
        )

        frontier = {}
        for row, request_key, stage in requests:
            url = request_key[-2]
            domain = self.setting(row, "allowed_domain")
            if url and is_on_site(url, domain) and request_key not in self.by_address:
                frontier.setdefault(request_key, []).append((stage, row["response_id"]))
        return [
            dict(zip(REQUEST_KEY, request_key))
            | {
                "stage": min(sources)[0],
                "parent_response_id": min(parent_id for _, parent_id in sources),
            }
            for request_key, sources in frontier.items()
        ]

    def extract_price_updates(self):
        cards = self.offers_from_search_hits() + self.offers_from_data_array()
        cards += self.offers_from_item_cards() + self.drop_repeated_pages()
        cards += self.mixshop_cards() + self.offers_from_data_attributes()
        return [
            card
            for card in filter_by_mode("prices", cards)
            if card["reject_reason"] is None
        ]

    def load_catalog(self):
        return inserted(
            self.products,
            self.build_catalog(),
            ("run_id", *POSITION_COLUMNS),
            "fetched_at",
        )

    def refresh_prices_from_pages(self):
        return apply_price_updates(
            self.products,
            self.extract_price_updates(),
            ("fetched_at", *POSITION_COLUMNS),
        )

    def nightly_refresh_stream(self):
        return apply_price_updates(
            self.load_catalog(),
            self.extract_price_updates(),
            ("fetched_at", *POSITION_COLUMNS),
        )
