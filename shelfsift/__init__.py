"""Shelfsift turns captured pages of online shops into a clean, current product catalog."""

from shelfsift.operators.callbacks import Page, Request
from shelfsift.plans.callbacks import run_callbacks
from shelfsift.plans.crawl import CrawlResult, run_crawl, run_frontier
from shelfsift.plans.listings import run_one_listing, run_url_list
from shelfsift.session import local_session_builder, session_builder
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.sources.tables import read_responses, read_table

__all__ = [
    "CrawlResult",
    "Page",
    "Request",
    "Warehouse",
    "local_session_builder",
    "read_responses",
    "read_table",
    "run_callbacks",
    "run_crawl",
    "run_frontier",
    "run_one_listing",
    "run_url_list",
    "session_builder",
]
