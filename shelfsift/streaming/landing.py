"""Read landing directories as streams and process all available micro-batches."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfsift.schemas import SCHEMAS
from shelfsift.session import temporary_scratch
from shelfsift.sinks.folders import Folder
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import read_table


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in a landing directory using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    warehouse: Warehouse,
    folder: str,
    table: str,
    batches: int = 3,
    most_rows_per_file: float = math.inf,
) -> DataFrame:
    """Replay a stored log as a stream, to backfill streaming tables in several micro-batches.

    Rows are copied to a landing directory in the warehouse as is, including late and duplicate ones.
    The copy is made only once, so a restarted stream finds the files recorded in its checkpoint.
    If the processing cost per row is skewed, use small files so that work can be distributed evenly.
    """
    spark = warehouse.spark
    replay_dir = Folder(warehouse.spark, warehouse.path("replayed"))
    if not replay_dir.has(table):
        df = read_table(spark, folder, table)
        temp_name = f"{table}-{uuid.uuid4().hex}"
        n_files = max(len(df.inputFiles()), 1)
        # Each file is read by one task, so every micro-batch needs at least one file per core.
        rows_per_file = math.ceil(
            df.count() / (batches * max(n_files, spark.sparkContext.defaultParallelism))
        )
        rows_per_file = min(rows_per_file, most_rows_per_file)
        df.coalesce(n_files).write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{replay_dir.path}/{temp_name}"
        )
        replay_dir.rename(temp_name, table)
    landing_path = f"{replay_dir.path}/{table}"
    landing_files = spark.read.schema(SCHEMAS[table]).parquet(landing_path).inputFiles()
    return read_landing_stream(
        spark, landing_path, table, math.ceil(len(landing_files) / batches)
    )


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame, int], object],
) -> None:
    """Process the files that have arrived since the stream ``name`` last ran, then stop.

    ``batch_fn`` receives the DataFrame and ID of each micro-batch, and should evaluate the DataFrame only
    once. For a streaming aggregation, it contains only the keys updated in that micro-batch.
    """

    def process_batch_with_cleanup(df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(warehouse.spark):
            batch_fn(df, batch_id)

    (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", warehouse.path("checkpoints", name))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def update_change_feed(
    changes: DataFrame,
    warehouse: Warehouse,
    name: str,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write the available ``changes``, filtered by ``keep``, to the change feed ``name``, then compact and read it."""
    feed = warehouse[name]
    process_available_batches(
        changes, warehouse, name, lambda df, batch_id: feed.add(keep(df), batch_id)
    )
    feed.compact()
    return feed.read(changes)
