"""Scalability tests for large and skewed data, covering query plans and results under hot keys."""

import random
import re
from dataclasses import replace
from unittest.mock import patch

import pytest

from shelfsift import read_responses, read_table
from shelfsift.operators.cache import completed_findings
from shelfsift.operators.catalog import (
    FULL_MODE,
    PARTS_BY_MODE,
    PRICES_MODE,
    full_findings,
)
from shelfsift.operators.pages import (
    may_contain_parts,
    parse_pages,
    prune_responses,
    with_settings,
)
from shelfsift.operators.rows import aggregate, join_lookup
from shelfsift.plans import crawl
from shelfsift.queries import all_queries
from shelfsift.session import balanced_scans, materialize
from shelfsift.shops import SHOPS, TAGSHOP
from shelfsift.streaming.landing import process_available_batches, replay_as_stream
from tests.rows import at, setting, write_tables

QUERIES = all_queries()

UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|InPandas|InArrow"
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pruned_scan_deduplicates_against_earlier_capture_from_another_stage(
    spark, tmp_path
):
    card = "<div class=category-products><ul><li><a class=itemLink href=/p></a><b class=itemPrice>5</b>"
    captures = [
        ("a", "menu", ""),
        ("a", "listing", card),
        ("b", "menu", None),
        ("b", "listing", card),
    ]
    responses = [
        {
            "url": f"https://t.example/{path}",
            "stage": stage,
            "body": body,
            "run_mode": PRICES_MODE,
        }
        for path, stage, body in captures
    ]
    updates = QUERIES["extract_price_updates"](
        spark, write_tables(tmp_path, responses=responses)
    )
    assert [row.response_id for row in updates.collect()] == [4]


def test_aggregate_lookup_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(id || '', 256)"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"),
    ):
        joined = join_lookup(df, aggregate(df, ["key"], n="count(*)"), ["key"])
        assert len(joined.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined)


def get_operators_above_bucketed_scans(plan, ancestors=()):
    """Yield the ancestor operator names for each bucketed table scan in the plan."""
    if plan.nodeName().startswith("Scan") and "shelfsift_" in plan.nodeName():
        yield ancestors
    for index in range(plan.children().size()):
        yield from get_operators_above_bucketed_scans(
            plan.children().apply(index), (*ancestors, plan.nodeName())
        )


def test_crawl_parses_responses_with_multiple_tasks_per_core(
    spark, tmp_path, warehouse
):
    def materialize_spy(df, label):
        task_counts[label] = read_responses(spark, folder).rdd.getNumPartitions()
        return materialize(df, label)

    pages = [
        {"url": f"https://t.example/{number}", "body": "<p>"} for number in range(9)
    ]
    task_counts = {}
    folder = write_tables(tmp_path, responses=pages)
    with setting(spark, "spark.sql.files.openCostInBytes", "1"), patch.object(
        crawl, "materialize", materialize_spy
    ):
        crawl.run_crawl(
            read_responses(spark, folder),
            None,
            warehouse,
            retailers=["tagshop"],
            mode=PRICES_MODE,
        )
    assert (
        task_counts["pages"]
        > 4 * spark.sparkContext.defaultParallelism
        > task_counts["findings"]
    )


def test_cached_page_lineage_adds_no_joins_to_findings(spark, tmp_path):
    responses = read_responses(
        spark,
        write_tables(
            tmp_path, responses=[{"url": "https://t.example/", "body": "<p>"}]
        ),
    )
    parsed = with_settings(
        parse_pages(responses, [TAGSHOP], PARTS_BY_MODE[FULL_MODE]), None
    )
    pages = materialize(parsed.selectExpr("*", "run_id AS page_run_id"), "pages")
    lineage_plan, baseline_plan = (
        get_executed_plan(build(pages, [TAGSHOP], None))
        for build in (completed_findings, full_findings)
    )
    assert lineage_plan.count("Join") == baseline_plan.count("Join")


def test_small_landing_files_are_spread_across_multiple_tasks_per_core(
    spark, tmp_path, warehouse
):
    n_files = 4 * spark.sparkContext.defaultParallelism
    task_counts = []
    folder = write_tables(tmp_path, responses=[{"url": "https://t.example/"}] * n_files)
    stream = replay_as_stream(
        warehouse, folder, "responses", batches=1, most_rows_per_file=1
    )
    with balanced_scans(spark):
        process_available_batches(
            stream,
            warehouse,
            "dealt",
            lambda df, _: task_counts.append(df.rdd.getNumPartitions()),
        )
    assert task_counts == [n_files]


@pytest.mark.parametrize("name", ["load_catalog", "load_crawled_spec_columns"])
def test_diff_against_previous_table_version_does_not_shuffle_bucketed_scans(
    spark, tmp_path, name
):
    folder = write_tables(tmp_path, products=[{"url": "https://t.example/p"}])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = (
            QUERIES[name](spark, folder)
            ._jdf.queryExecution()
            .executedPlan()
            .initialPlan()
        )
    scans = list(get_operators_above_bucketed_scans(plan))
    assert scans and not [operators for operators in scans if "Exchange" in operators]
