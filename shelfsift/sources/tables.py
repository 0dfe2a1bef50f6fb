"""Read the Parquet input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfsift.functions.sql import is_in
from shelfsift.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from the file or directory ``<folder>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captured responses."""
    return read_table(spark, folder, "responses")


def read_raw_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed of scraped product cards, before any cleaning."""
    return read_table(spark, folder, "raw_offers")


def filter_runs(
    df: DataFrame,
    *,
    retailers: Iterable[str] | None = None,
    locale: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Filter ``df`` to the selected runs. The filters are pushed down to the scan for partition pruning."""
    if retailers is not None:
        df = df.filter(is_in("retailer", retailers))
    if locale is not None:
        df = df.filter(col("locale") == locale)
    if run_id is not None:
        df = df.filter(col("run_id") == run_id)
    return df


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
    )
