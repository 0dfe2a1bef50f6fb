"""Queries over a crawl's request and fetch logs: start requests, pending requests and the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsift.operators import requests, sketches
from shelfsift.plans.summaries import record_captures
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import read_table
from shelfsift.sources.url_list import deduplicate_urls, read_numbered_lines


def _read_crawl_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "requests"), read_table(
        spark, data_dir, "fetches"
    )


def start_requests(spark: SparkSession, data_dir: str, locale: str = "ar") -> DataFrame:
    """Build each shop's start requests for full-site and single-listing crawls."""
    return requests.build_start_requests(read_table(spark, data_dir, "shops"), locale)


def read_url_list(
    spark: SparkSession, data_dir: str, text_file: str | None = None
) -> DataFrame:
    """Read and deduplicate the manually maintained URL list from the ``url_lines`` table or ``text_file``."""
    if text_file is not None:
        return deduplicate_urls(read_numbered_lines(spark, text_file))
    return deduplicate_urls(read_table(spark, data_dir, "url_lines"))


def filter_offsite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request is within its shop's allowed domain."""
    queued = read_table(spark, data_dir, "requests")
    settings = read_table(spark, data_dir, "shops")
    flagged = requests.flag_offsite(queued, settings)
    return flagged.select("request_id", "retailer", "url", "host", "allowed")


def unseen_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the requests each run has queued but not captured, so it can be resumed."""
    pending = requests.unseen_requests(*_read_crawl_logs(spark, data_dir))
    return Warehouse.at(spark, output)["unseen_requests"].replace(pending)


def approx_unseen_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find pending requests using compact capture fingerprints. False positives may skip a few new requests."""
    queued, fetches = _read_crawl_logs(spark, data_dir)
    return sketches.filter_unseen_requests(
        queued, record_captures(fetches, Warehouse.at(spark, output))
    )


def reachable_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches reachable from a run's start requests, with their link depth."""
    return requests.find_reachable_fetches(*_read_crawl_logs(spark, data_dir))


def inherit_menu_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate categories from menu links to each fetch through pagination and redirects."""
    return requests.propagate_categories(*_read_crawl_logs(spark, data_dir))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirecting URL to its final destination."""
    return requests.followed_redirects(read_table(spark, data_dir, "fetches"))
