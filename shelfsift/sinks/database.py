"""JDBC sink for products, with one table per retailer.

Spark's JDBC writer cannot upsert, and retried tasks append duplicates. Executors therefore write to
a staging table, and the database applies the staged rows to the targets with idempotent statements.
Product values are passed only as bound parameters.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from functools import partial
from itertools import pairwise
from typing import Any

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from shelfsift.functions.sql import literal
from shelfsift.operators.rows import union_all, with_sql
from shelfsift.schemas import PRODUCT_KEY
from shelfsift.session import materialize, run_concurrently

_HEX_DIGITS = "0123456789abcdef"

# Rows are keyed on a hash of retailer and URL: it stays within index size limits and compares exactly
# even if the database's collation ignores case or trailing spaces.
_ROW_KEY = "sha2(to_json(array(retailer, url)), 256)"
_KEY_COLUMN_DDL = "row_key VARCHAR(64)"
_KEY_SPACE_SIZE = 2**256

_ROWS_PER_TRANSACTION = 100_000
_MAX_RETRIES = 5

# SQLSTATE classes: data errors and constraint violations; invalid names and exceeded limits; deadlock rollbacks.
_ROW_ERROR_SQLSTATES = ("22", "23")
_COLUMN_ERROR_SQLSTATES = ("42", "54")
_CONFLICT_SQLSTATES = ("40",)

ExecuteFn = Callable[..., Any]


class Database:
    """A JDBC database client. ``properties`` holds connection properties such as user and password."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def quoted(self, name: str) -> str:
        """Quote a table or column name for this database's dialect."""
        quote = self._dialect.quoteIdentifier("x")[0]
        return quote + name.replace(quote, quote * 2) + quote

    @contextmanager
    def connected(self) -> Iterator[ExecuteFn]:
        """Yield a function like :meth:`execute` that reuses a single connection."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)

        def execute_once(sql: str, parameters: Sequence[str]) -> Any:
            with closing(connection.prepareStatement(sql)) as statement:
                for index, value in enumerate(parameters, start=1):
                    statement.setString(index, value)
                if not statement.execute():
                    return None
                result_set = statement.getResultSet()
                return result_set.getObject(1) if result_set.next() else None

        def execute_with_retry(sql: str, *parameters: str) -> Any:
            for _ in range(_MAX_RETRIES):
                try:
                    return execute_once(sql, parameters)
                except Py4JJavaError as error:
                    if self.complaint(error, _CONFLICT_SQLSTATES) is None:
                        raise
            return execute_once(sql, parameters)

        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield execute_with_retry

    def execute(self, sql: str, *parameters: str) -> Any:
        """Execute one statement in its own transaction. For a query, return the first value."""
        with self.connected() as execute:
            return execute(sql, *parameters)

    def read(self, table: str, predicates: Sequence[str] = ("1 = 1",)) -> DataFrame:
        """Read a table with one partition per predicate."""
        return self.spark.read.jdbc(
            self.url,
            self.quoted(table),
            predicates=list(predicates),
            properties=self.properties,
        )

    def write(self, df: DataFrame, table: str, column_types: str) -> None:
        """Append ``df`` to a table, creating the table if it does not exist."""
        options = {
            "createTableColumnTypes": column_types,
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(
            self.url, self.quoted(table), "append", {**self.properties, **options}
        )

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        try:
            self.execute(f"SELECT 1 FROM {self.quoted(table)} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def create_index(self, table: str, *columns: str, unique: bool = False) -> None:
        """Create an index on the given columns."""
        index_name = self.quoted(f"index_{uuid.uuid4().hex}")
        column_list = ", ".join(map(self.quoted, columns))
        index_type = "UNIQUE INDEX" if unique else "INDEX"
        self.execute(
            f"CREATE {index_type} {index_name} ON {self.quoted(table)} ({column_list})"
        )

    def add_text_column(self, table: str, name: str) -> str | None:
        """Add a text column. Return the error message if the name is invalid or a database limit is exceeded."""
        data_types = self.spark._jvm.org.apache.spark.sql.types.DataTypes
        dialect_type = self._dialect.getJDBCType(data_types.StringType)
        text_type = (
            dialect_type.get().databaseTypeDefinition()
            if dialect_type.isDefined()
            else "TEXT"
        )
        try:
            self.execute(
                f"ALTER TABLE {self.quoted(table)} ADD {self.quoted(name)} {text_type}"
            )
        except Py4JJavaError as error:
            if (
                error_message := self.complaint(error, _COLUMN_ERROR_SQLSTATES)
            ) is None:
                raise
            return error_message
        return None

    def complaint(self, error: Py4JJavaError, sqlstates: tuple[str, ...]) -> str | None:
        """Return the error's message if it belongs to one of the given SQLSTATE classes, otherwise None."""
        cause = error.java_exception
        is_sql_error = is_instance_of(
            self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
        )
        return (
            cause.getMessage()
            if is_sql_error and (cause.getSQLState() or "").startswith(sqlstates)
            else None
        )


def open_database(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager[Database]:
    """Return a context manager for ``database``, or for a temporary embedded database if it is None."""
    return nullcontext(database) if database else embedded_database(spark)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database and drop it on exit. Requires a local Spark session."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "Executors cannot reach an embedded database; pass a JDBC URL instead"
        )
    java = spark._jvm.java
    # Without this, Derby writes a log file into the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    java.lang.System.setProperty("derby.locks.deadlockTimeout", "1")
    url = f"jdbc:derby:memory:products_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def insert_products(database: Database, products: DataFrame) -> DataFrame:
    """Insert products missing from their retailer's table, creating tables and text columns as needed.

    Returns the ``retailer``, ``url`` and ``refusal`` (error message) of the rows the database rejected.
    """
    products = products.toDF(*(name.lower() for name in products.columns))
    target_df = with_sql(products, row_key=_ROW_KEY).drop("retailer")
    columns = ", ".join(map(database.quoted, target_df.columns))
    key = database.quoted("row_key")

    with _StagingTable(database, products) as staging:
        select_list = ", ".join(map(staging.column, target_df.columns))

        def build_insert_sql(table: str, predicate: str) -> str:
            is_new = f"NOT EXISTS (SELECT 1 FROM {table} WHERE {key} = staged.{key})"
            return f"INSERT INTO {table} ({columns}) {staging.select(select_list, f'{predicate} AND {is_new}')}"

        for retailer in staging.sizes:
            if not database.has_table(retailer):
                database.write(target_df.limit(0), retailer, _KEY_COLUMN_DDL)
                database.create_index(retailer, "row_key", unique=True)
            for name in sorted(
                set(target_df.columns) - set(database.read(retailer).columns)
            ):
                if error_message := database.add_text_column(retailer, name):
                    raise ValueError(
                        f"The table {retailer} cannot take the column {name}: {error_message}"
                    )
        return staging.move(build_insert_sql)


def update_products(database: Database, changes: DataFrame) -> DataFrame:
    """Update the rows matching ``changes`` on ``retailer`` and ``url`` with its remaining columns.

    Returns the rejected rows, like :func:`insert_products`.
    """
    changes = changes.toDF(*(name.lower() for name in changes.columns))
    key = database.quoted("row_key")

    with _StagingTable(database, changes) as staging:
        columns = {
            database.quoted(name): staging.column(name)
            for name in changes.columns
            if name not in PRODUCT_KEY
        }

        def build_update_sql(table: str, predicate: str) -> str:
            key_match = f"{key} = {table}.{key}"
            set_clause = ", ".join(
                f"{dst} = ({staging.select(src, key_match)})"
                for dst, src in columns.items()
            )
            return f"UPDATE {table} SET {set_clause} WHERE {key} IN ({staging.select(key, predicate)})"

        return staging.move(build_update_sql)


def read_products(database: Database, retailers: Sequence[str]) -> DataFrame:
    """Read and union the tables of one or more retailers, partitioning each read by key range."""
    predicates = _build_partition_predicates(database, len(retailers))
    retailer_dfs = (
        with_sql(database.read(name, predicates), retailer=literal(name))
        for name in retailers
    )
    return union_all(retailer_dfs).drop("row_key")


def _build_partition_predicates(database: Database, n_tables: int = 1) -> list[str]:
    """Build key-range predicates for a JDBC read, dividing the connections among ``n_tables`` tables."""
    key = database.quoted("row_key")
    step = math.ceil(len(_HEX_DIGITS) * n_tables / database.connections)
    return [
        f"{key} >= '{low}' AND {key} < '{high}'"
        for low, high in pairwise([*_HEX_DIGITS[::step], "g"])
    ]


class _StagingTable:
    """A per-run staging table for rows to be written to the retailer tables."""

    def __init__(self, database: Database, df: DataFrame):
        self.database = database
        self.sizes: dict[str, int] = dict(
            sorted(df.groupBy("retailer").count().collect())
        )
        # Use positional aliases, since specification column names can contain any character.
        self._names = {
            name: name if name in PRODUCT_KEY else f"value_{i}"
            for i, name in enumerate(df.columns)
        }
        self._rows = df.toDF(*self._names.values())
        self._name = f"staging_{uuid.uuid4().hex}"
        self._table = database.quoted(self._name)
        self._key = database.quoted("row_key")
        self._has_copies = False

    def __enter__(self) -> _StagingTable:
        retailers_expr = (
            f"CAST(array({', '.join(map(literal, self.sizes))}) AS array<string>)"
        )
        staged_df = with_sql(
            self._rows,
            table_no=f"array_position({retailers_expr}, retailer) - 1",
            row_key=_ROW_KEY,
            # Unlike uuid(), this differs between task attempts, so it distinguishes duplicates written by retries.
            copy_id="reflect('java.util.UUID', 'randomUUID')",
            refusal="CAST(NULL AS string)",
        )
        try:
            self.database.write(
                staged_df, self._name, f"{_KEY_COLUMN_DDL}, copy_id VARCHAR(36)"
            )
            duplicate_count_sql = (
                f"SELECT count(*) - count(DISTINCT {self._key}) FROM {self._table}"
            )
            self._has_copies = self.database.execute(duplicate_count_sql) > 0
            self.database.create_index(
                self._name, "row_key", unique=not self._has_copies
            )
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *error: object) -> None:
        if self.database.has_table(self._name):
            self.database.execute(f"DROP TABLE {self._table}")

    def column(self, name: str) -> str:
        """Return the quoted staging column name for an input column."""
        return self.database.quoted(self._names.get(name, name))

    def select(self, columns: str, predicate: str) -> str:
        """Build a query over the staged rows that excludes duplicates written by retried tasks."""
        if self._has_copies:
            key = self._key
            copy_id = self.database.quoted("copy_id")
            duplicate_match = f"{key} = staged.{key} AND {copy_id} < staged.{copy_id}"
            predicate += (
                f" AND NOT EXISTS (SELECT 1 FROM {self._table} WHERE {duplicate_match})"
            )
        return f"SELECT {columns} FROM {self._table} staged WHERE {predicate}"

    def move(self, build_sql: Callable[[str, str], str]) -> DataFrame:
        """Execute ``build_sql(table, predicate)`` over all staged rows and return the rejected rows.

        Keys are hashes, so equal-width key ranges produce transactions of roughly equal size. The
        ranges are distributed across the connections and processed concurrently.
        """
        tasks = []
        for table_no, (retailer, n_rows) in enumerate(self.sizes.items()):
            n_ranges = math.ceil(n_rows / _ROWS_PER_TRANSACTION)
            bounds = pairwise(
                _KEY_SPACE_SIZE * i // n_ranges for i in range(n_ranges + 1)
            )
            where = f"{self.database.quoted('table_no')} = {table_no}"
            tasks += [
                (
                    partial(build_sql, self.database.quoted(retailer)),
                    where,
                    low,
                    end - 1,
                )
                for low, end in bounds
            ]

        def run_worker(worker_id: int) -> None:
            with self.database.connected() as execute:
                for task in tasks[worker_id :: self.database.connections]:
                    self._move_range(execute, *task)

        worker_ids = range(min(self.database.connections, len(tasks)))
        run_concurrently(
            self.database.spark,
            *(partial(run_worker, worker_id) for worker_id in worker_ids),
        )
        df = self.database.read(
            self._name, _build_partition_predicates(self.database)
        ).filter("refusal IS NOT NULL")
        return materialize(df.select(*PRODUCT_KEY, "refusal").distinct(), "refusals")

    def _move_range(
        self,
        execute: ExecuteFn,
        build_sql: Callable[[str], str],
        where: str,
        low: int,
        high: int,
    ) -> None:
        """Apply one key range, bisecting it on row errors to isolate the failing rows and mark them as rejected."""
        predicate = f"{where} AND {self._key} BETWEEN '{low:064x}' AND '{high:064x}'"
        try:
            execute(build_sql(predicate))
            return
        except Py4JJavaError as error:
            if (
                error_message := self.database.complaint(error, _ROW_ERROR_SQLSTATES)
            ) is None:
                raise
        low, high = (
            int(
                execute(
                    f"SELECT {fn}({self._key}) FROM {self._table} WHERE {predicate}"
                ),
                16,
            )
            for fn in ("min", "max")
        )
        if low == high:
            execute(
                f"UPDATE {self._table} SET {self.database.quoted('refusal')} = ? WHERE {predicate}",
                error_message,
            )
        else:
            self._move_range(execute, build_sql, where, low, (low + high) // 2)
            self._move_range(execute, build_sql, where, (low + high) // 2 + 1, high)
