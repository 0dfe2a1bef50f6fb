"""Helpers for building small input tables, with defaults for columns that a test does not specify."""

from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfsift.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def at(day, minutes=0.0):
    """Return a UTC timestamp in March 2024. Days less than 1 fall in February."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=day - 1, minutes=minutes)


_RUN_DEFAULTS = {"retailer": "tagshop", "locale": "en", "run_id": "2024-03-10"}
_FETCH_DEFAULTS = {
    **_RUN_DEFAULTS,
    "http_method": "GET",
    "stage": "listing",
    "status": 200,
    "fetched_at": at(10),
}
_BLANK_COLUMNS = (
    "ean name brand_name category sub_category discount image_url image_path found_on"
)

_DEFAULTS = {
    "shops": {"locale": "en"},
    "responses": {**_FETCH_DEFAULTS, "run_mode": "full"},
    "raw_offers": {
        **_RUN_DEFAULTS,
        "found_on": "https://t.example/a/b",
        "price": "10",
        "scraped_at": at(10),
    },
    "spec_pairs": _RUN_DEFAULTS,
    "price_updates": {**_RUN_DEFAULTS, "fetched_at": at(10)},
    "products": {
        **_RUN_DEFAULTS,
        **dict.fromkeys(_BLANK_COLUMNS.split(), ""),
        **dict.fromkeys(["insert_date", "update_date", "observed_at"], at(-25)),
        "price": 10,
        "currency": "SAR",
    },
    "requests": {**_FETCH_DEFAULTS, "queued_at": at(10)},
    "fetches": _FETCH_DEFAULTS,
    "images": {"fetched_at": at(10)},
    "image_files": {"modified_at": at(1)},
    "url_lines": {},
    "match_labels": {"labelled_at": at(1)},
}

# Tables whose first column is an ID, which defaults to the 1-based row number.
_TABLES_WITH_IDS = set(_DEFAULTS) - {"shops", "spec_pairs", "products", "image_files"}


def make_arrow_table(name, rows):
    columns = dict(
        field.split() for field in " ".join(SCHEMAS[name].split()).split(", ")
    )
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert set(row) <= set(
            columns
        ), f"{name} has no column {set(row) - set(columns)}"
        default_id = (
            {next(iter(columns)): row_number} if name in _TABLES_WITH_IDS else {}
        )
        row = {**_DEFAULTS[name], **default_id, **row}
        for column, dtype in columns.items():
            if dtype.startswith("decimal") and row.get(column) is not None:
                row[column] = Decimal(str(row[column]))
        records.append(row)
    return pa.Table.from_pylist(
        records, pa.schema({c: _ARROW_TYPES[dtype] for c, dtype in columns.items()})
    )


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder, **tables):
    """Write every input table to `folder` as Parquet. Omitted tables are written with no rows."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def evaluate(spark, expression, **columns):
    """Evaluate a SQL expression over the given string columns and return the results in input row order."""
    table = pa.table(
        {name: pa.array(list(values), pa.string()) for name, values in columns.items()}
    )
    indexed_df = spark.createDataFrame(
        table.append_column("place", pa.array(range(len(table))))
    )
    # Without the shuffle, Spark would evaluate the expression during planning and skip code generation.
    rows = (
        indexed_df.repartition(2)
        .selectExpr("place", f"{expression} AS value")
        .collect()
    )
    return [row.value for row in sorted(rows, key=lambda row: row.place)]


@contextmanager
def setting(spark, name, value):
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
