"""DataFrame steps that the corpus operators share."""

from collections.abc import Callable, Iterator
from contextvars import copy_context
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfsift.llm.batches import iter_chunk_slices
from shelfsift.session import materialize, session_settings, temporary_scratch

# Split hot join keys even at the cost of a shuffle, and free each step's shuffle files once its
# result lies in the shared folder.
_ITERATIVE_JOB_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stepwise[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Marks an operator that saves its steps in the shared folder that ``spark.checkpoint.dir`` names.

    It runs when called, and a lost executor costs at most a part of one step. Only its result stays
    in the folder. Its first argument must be a DataFrame.
    """

    @wraps(operator)
    def run(rows: DataFrame, /, *args, **options) -> DataFrame:
        spark, outside = rows.sparkSession, copy_context()
        with session_settings(spark, _ITERATIVE_JOB_CONF), temporary_scratch(spark):
            return outside.run(
                materialize,
                operator(rows, *args, **options),
                operator.__name__.strip("_"),
            )

    return run


def get_shuffle_partitions(rows: DataFrame) -> int:
    """How many partitions the session gives a shuffle."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def named(name: str) -> Column:
    """The column of exactly this name, which may hold dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """A text column as tasks expect it: null as empty, and broken UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Just ``doc_id`` and ``text``."""
    return documents.select(
        named(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )


def deduplicate_by_id(rows: DataFrame, id_column: str, order: Column) -> DataFrame:
    """Each id's first row in the given order. Rows without an id are left out.

    The rows stay partitioned by id, so a join on it that follows does not shuffle them again.
    """
    place = row_number().over(Window.partitionBy(named(id_column)).orderBy(order))
    unused_name = "place" + "_" * max(map(len, rows.columns))
    numbered = rows.filter(named(id_column).isNotNull()).withColumn(unused_name, place)
    return numbered.filter(col(unused_name) == 1).drop(unused_name)


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with their ``place`` from 0 in the given order, which no single task has to sort."""
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    marked = in_order.withColumns(
        {"part": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    marked = materialize(marked, "numbered")
    parts = marked.groupBy("part").agg(
        F.min("place").alias("first"), count("*").alias("n_rows")
    )
    shifts = parts.selectExpr(
        "part", "sum(n_rows) OVER (ORDER BY part) - n_rows - first AS shift"
    )
    return (
        marked.join(shifts, "part")
        .withColumn("place", expr("place + shift"))
        .drop("part", "shift")
    )


def repartition_and_sort(rows: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """The rows of each key together and in order, as :func:`~shelfsift.llm.batches.whole_groups` needs."""
    return rows.repartition(key).sortWithinPartitions(key, *order)


def apply_in_chunks(
    column: Column,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int,
    row_cost: int = 64,
) -> Column:
    """``compute`` applied to a text or array column in chunks of bounded size."""

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            compute(array[rows])
            for array in arrays
            for rows in iter_chunk_slices(array, limit, row_cost)
        )

    # The results are deterministic. Denying it keeps Spark from copying the call into filters.
    return arrow_udf(run, result_type).asNondeterministic()(column)
