"""Read a manually maintained list of listing URLs to use as start requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsift.functions.text import trim_to_null
from shelfsift.operators.rows import aggregate, join_lookup, with_sql
from shelfsift.session import materialize


def deduplicate_urls(lines: DataFrame) -> DataFrame:
    """Trim and deduplicate non-blank lines, returning each URL with its ``first_line`` and occurrence count.

    URLs are not normalised, because shops distinguish URLs that differ in case or repeated slashes.
    """
    urls = lines.selectExpr("line_no", f"{trim_to_null('line_text')} AS url").filter(
        "url IS NOT NULL"
    )
    return aggregate(urls, ["url"], first_line="min(line_no)", n_lines="count(*)")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as ``line_text`` rows with a 1-based ``line_no``.

    Blocks are read in parallel; only the per-block line counts are shuffled to a single task.
    """
    text_df = spark.read.text(path).selectExpr(
        "struct(_metadata.file_path, _metadata.file_block_start) AS block",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    lines = materialize(text_df, "lines")
    block_offsets = with_sql(
        aggregate(lines, ["block"], first_place="min(place)", n_lines="count(*)"),
        lines_before="sum(n_lines) OVER (PARTITION BY block.file_path ORDER BY block) - n_lines",
    )
    return join_lookup(lines, block_offsets, ["block"]).selectExpr(
        "lines_before + place - first_place + 1 AS line_no", "line_text"
    )
