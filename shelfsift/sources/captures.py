"""Ingest a fetcher's JSON Lines capture files into a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfsift.operators.rows import aggregate
from shelfsift.schemas import SCHEMAS

# A record missing any of these columns cannot be assigned to a run and is treated as corrupt.
_REQUIRED_COLUMNS = (
    "response_id",
    "locale",
    "run_mode",
    "stage",
    "http_method",
    "url",
    "fetched_at",
)

_STORED_SCHEMA = (
    f"{SCHEMAS['responses']}, file_name string, damaged_line string, kind string"
)


class CaptureStore:
    """Storage for ingested responses and quarantined corrupt records.

    Both are stored in one table, in the ``kind=response`` and ``kind=damaged`` partitions, further
    partitioned by retailer, run and stage. This way each file is read once, and its valid and corrupt
    records become visible in the same commit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._lines = f"{folder}/lines"
        self._checkpoint = f"{folder}/checkpoint"

    def ingest(self, landing_path: str) -> None:
        """Incrementally ingest new files under ``landing_path/retailer=*/run_id=*/``."""
        raw_df = (
            self.spark.readStream.schema(f"{SCHEMAS['responses']}, damaged_line string")
            .option("columnNameOfCorruptRecord", "damaged_line")
            .json(landing_path)
        )
        columns = _get_response_columns()
        is_incomplete = " OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS)
        record_json = f"to_json(struct({', '.join(columns)}))"
        validated_df = raw_df.selectExpr(
            *columns,
            "_metadata.file_path AS file_name",
            f"coalesce(damaged_line, if({is_incomplete}, {record_json}, NULL)) AS damaged_line",
        )
        (
            validated_df.selectExpr(
                "*", "if(damaged_line IS NULL, 'response', 'damaged') AS kind"
            )
            .writeStream.partitionBy("kind", "retailer", "run_id", "stage")
            .option("checkpointLocation", self._checkpoint)
            .trigger(availableNow=True)
            .start(self._lines, format="parquet")
            .awaitTermination()
        )

    def responses(self) -> DataFrame:
        """Read the responses table."""
        return self._of_kind("response").select(*_get_response_columns())

    def new_responses(self) -> DataFrame:
        """Read the responses table as a stream, for the nightly job."""
        stream = self.spark.readStream.schema(_STORED_SCHEMA).parquet(self._lines)
        return stream.filter("kind = 'response'").select(*_get_response_columns())

    def damaged_lines(self) -> DataFrame:
        """Return each quarantined ``damaged_line`` with its run and source ``file_name``."""
        return self._of_kind("damaged").select(
            "retailer", "run_id", "file_name", "damaged_line"
        )

    def summary(self) -> DataFrame:
        """Return loaded and corrupt record counts, body count and size, and last fetch time per retailer and run."""
        is_loaded = "kind = 'response'"
        return aggregate(
            self._all(),
            ["retailer", "run_id"],
            n_loaded=f"count_if({is_loaded})",
            n_corrupt=f"count_if(NOT {is_loaded})",
            n_bodies=f"count(body) FILTER (WHERE {is_loaded})",
            body_bytes=f"coalesce(sum(octet_length(body)) FILTER (WHERE {is_loaded}), 0)",
            last_fetched_at=f"max(fetched_at) FILTER (WHERE {is_loaded})",
        )

    def _of_kind(self, kind: str) -> DataFrame:
        return self._all().filter(f"kind = '{kind}'")

    def _all(self) -> DataFrame:
        return self.spark.read.schema(_STORED_SCHEMA).parquet(self._lines)


def _get_response_columns() -> list[str]:
    return StructType.fromDDL(SCHEMAS["responses"]).names
