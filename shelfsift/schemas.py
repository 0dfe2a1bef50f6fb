"""Input table schemas and column groups shared across jobs."""

# Identifies one crawl of a shop in one locale.
RUN = ("retailer", "locale", "run_id")

# Identifies a request. The URL alone is not enough: search APIs paginate by POST body.
ADDRESS = ("http_method", "url", "request_body")

# Identifies a product observation by its page and its position on that page.
OBSERVATION_KEY = ("response_id", "pos", *RUN)

# Identifies a stored product. Product codes (ean) are shop-specific and not comparable across shops.
PRODUCT_KEY = ("retailer", "url")

# Columns overwritten by a price-only run.
PRICE_COLUMNS = ("price", "old_price", "discount")

# Product attributes provided by an offer.
OFFER_COLUMNS = (
    "url",
    "ean",
    "name",
    "brand_name",
    "category",
    "sub_category",
    *PRICE_COLUMNS,
    "currency",
    "image_url",
    "image_path",
    "found_on",
)

SCHEMAS = {
    "shops": """
        retailer string, locale string, base_url string, start_url string, listing_page string,
        allowed_domain string, api_prefix string, image_template string, detail_template string,
        search_url string, post_category string, start_categories array<string>
    """,
    "responses": """
        response_id bigint, retailer string, locale string, run_id string, run_mode string,
        stage string, http_method string, url string, request_body string, status int,
        body string, fetched_at timestamp
    """,
    "raw_offers": """
        offer_id bigint, retailer string, locale string, run_id string, found_on string,
        url string, ean string, name string, brand_name string, category string,
        sub_category string, price string, old_price string, discount string, currency string,
        image_url string, scraped_at timestamp
    """,
    "spec_pairs": """
        retailer string, locale string, run_id string, url string, pos int, spec_key string,
        spec_value string
    """,
    "price_updates": """
        update_id bigint, retailer string, locale string, run_id string, url string,
        price decimal(18,2), old_price decimal(18,2), discount string, fetched_at timestamp
    """,
    "products": """
        retailer string, url string, locale string, ean string, name string, brand_name string,
        category string, sub_category string, price decimal(18,2), old_price decimal(18,2),
        discount string, currency string, image_url string, image_path string, found_on string,
        specs string, specs_colour string, specs_material string, insert_date timestamp,
        update_date timestamp, observed_at timestamp
    """,
    "requests": """
        request_id bigint, retailer string, locale string, run_id string, parent_fetch_id bigint,
        stage string, http_method string, url string, request_body string, category string,
        sub_category string, queued_at timestamp
    """,
    "fetches": """
        fetch_id bigint, retailer string, locale string, run_id string, http_method string,
        url string, request_body string, status int, redirect_to string, n_bytes bigint,
        latency_ms int, fetched_at timestamp
    """,
    "images": "image_id bigint, image_url string, image_bytes binary, fetched_at timestamp",
    "image_files": "image_path string, n_bytes bigint, modified_at timestamp",
    "url_lines": "line_no bigint, line_text string",
    "match_labels": """
        label_id bigint, retailer_a string, url_a string, retailer_b string, url_b string,
        is_same boolean, labelled_at timestamp
    """,
}
