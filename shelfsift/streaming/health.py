"""Monitor a running crawl from its stream of fetch events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsift.operators.reports import fetch_health
from shelfsift.sinks.warehouse import Warehouse
from shelfsift.streaming.landing import update_change_feed


def monitor_fetch_health(fetches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the fetch metrics per shop and ten-minute window, and return all windows.

    The state holds the per-window aggregates and every fetch already counted, since a duplicate can
    arrive at any time. Each micro-batch writes only the windows that received a new fetch.
    """
    return update_change_feed(fetch_health(fetches), warehouse, "fetch_health")
