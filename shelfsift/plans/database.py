"""A product catalog backed by a SQL database instead of the warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsift.functions.sql import identifier, is_in, struct_of
from shelfsift.operators import products, specs
from shelfsift.operators.rows import collect_partitions, union_all
from shelfsift.schemas import PRICE_COLUMNS, PRODUCT_KEY, SCHEMAS
from shelfsift.session import materialize, run_concurrently
from shelfsift.sinks.database import (
    Database,
    insert_products,
    read_products,
    update_products,
)
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import create_empty_df

_COLUMN_REPORT_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("retailer", "column_name", "refusal")]
)


class SqlCatalog:
    """A catalog with one table per retailer. Writes the database rejects are skipped and logged in the warehouse.

    Attributes:
        retailers: The retailers this job has seen so far.
    """

    def __init__(self, database: Database, warehouse: Warehouse):
        self.database = database
        self.warehouse = warehouse
        self.retailers: set[str] = set()

    def read(self, retailers: Iterable[str] | None = None) -> DataFrame:
        """Read the products of the given retailers, defaulting to all retailers seen so far."""
        tables = sorted(
            filter(
                self.database.has_table,
                self.retailers if retailers is None else retailers,
            )
        )
        empty_df = create_empty_df(self.database.spark, SCHEMAS["products"])
        return read_products(self.database, tables) if tables else empty_df

    def insert(self, new_products: DataFrame) -> None:
        """Insert the products that are not in the tables yet. Existing products are unchanged."""
        self._meet(new_products)
        self._report([insert_products(self.database, new_products)])

    def refresh_prices(
        self, updates: DataFrame, order: Sequence[str], load_time: datetime
    ) -> None:
        """Overwrite each product's prices with its latest update. Only changed rows are written."""
        tracked_columns = [*PRICE_COLUMNS, "update_date", "observed_at"]
        before = self.read(self._meet(updates)).selectExpr(
            *PRODUCT_KEY, *tracked_columns, f"{struct_of(tracked_columns)} AS before"
        )
        after = products.apply_updates(
            before, products.last_updates(updates, order), "fetched_at", load_time
        )
        changes = materialize(
            after.filter(f"{struct_of(tracked_columns)} != before").drop("before"),
            "changes",
        )
        self._report([update_products(self.database, changes)])

    def add_spec_columns(self, spec_values: DataFrame) -> None:
        """Populate ``specs_`` columns from each product's ``cells`` map. Each table gains only its own keys."""
        join_keys = spec_values.drop("cells").columns
        spec_values = materialize(spec_values, "cells")
        spec_values = materialize(
            spec_values.join(
                self.read(self._meet(spec_values)), join_keys, "left_semi"
            ),
            "cells",
        )
        keys = (
            spec_values.selectExpr("retailer", "explode(map_keys(cells))")
            .distinct()
            .collect()
        )
        report_rows = []
        writable_keys = {retailer: [] for retailer, _ in keys}
        existing_columns = {
            retailer: self.database.read(retailer).columns for retailer in writable_keys
        }
        for retailer, key in sorted(keys):
            column_name = specs.COLUMN_PREFIX + key
            error = None
            if column_name not in existing_columns[retailer]:
                error = self.database.add_text_column(retailer, column_name)
                report_rows.append(
                    {"retailer": retailer, "column_name": column_name, "refusal": error}
                )
            if error is None:
                writable_keys[retailer].append(key)
        report = self.database.spark.createDataFrame(
            pa.Table.from_pylist(report_rows, _COLUMN_REPORT_SCHEMA)
        )
        self.warehouse["database_columns"].replace(report)
        update_tasks = [
            partial(self._fill, retailer, spec_values, keys)
            for retailer, keys in writable_keys.items()
            if keys
        ]
        self._report(run_concurrently(self.database.spark, *update_tasks))

    def _fill(
        self, retailer: str, spec_values: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        existing = self.read([retailer]).selectExpr(
            *PRODUCT_KEY, *(identifier(specs.COLUMN_PREFIX + key) for key in keys)
        )
        retailer_specs = spec_values.filter(is_in("retailer", [retailer])).select(
            *PRODUCT_KEY, "cells"
        )
        updated = specs.with_spec_columns(
            existing.join(retailer_specs, list(PRODUCT_KEY)), keys
        )
        return update_products(self.database, materialize(updated, "changes"))

    def _meet(self, df: DataFrame) -> list[str]:
        retailers = [retailer for (retailer,) in collect_partitions(df, ["retailer"])]
        self.retailers.update(retailers)
        return retailers

    def _report(self, reject_dfs: Sequence[DataFrame]) -> None:
        if reject_dfs:
            table = self.warehouse["database_refusals"]
            rejects = union_all(reject_dfs)
            table.append(
                table.lacking(
                    rejects, rejects.columns, is_in("retailer", self.retailers)
                )
            )
