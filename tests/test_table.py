"""Tests for atomic table writes and the scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from shelfsift.session import (
    materialize,
    run_concurrently,
    scratch_folder,
    temporary_scratch,
)
from shelfsift.sinks.buckets import BucketedSnapshotTable
from shelfsift.sinks.changes import ChangeFeed
from shelfsift.sinks.counts import RunningCounts
from shelfsift.sinks.versions import AppendOnlyTable, RunSnapshotTable, SnapshotTable

PARTITION_COLUMNS = ["shop", "run"]

TABLE_FACTORIES = {
    "whole": SnapshotTable,
    "per run": RunSnapshotTable,
    "appended": AppendOnlyTable,
    "bucketed": lambda spark, folder, partition_by: BucketedSnapshotTable(
        spark, folder, "n", partition_by, buckets=2
    ),
}


@pytest.fixture(params=TABLE_FACTORIES)
def table(spark, tmp_path, request):
    return TABLE_FACTORIES[request.param](
        spark, str(tmp_path / "a table"), PARTITION_COLUMNS
    )


def rows(spark, *values):
    values_sql = ", ".join(map(repr, values))
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows (shop, n, run)")


def content(df):
    return sorted(map(tuple, df.select("shop", "n", "run").collect()))


def test_round_trip_preserves_partition_values_and_column_order(spark, table):
    values = [
        ("", 1, "007"),
        ("a/b=c %20*[x]{y}:+", 2, "2024-03-01"),
        ("متجر", 3, "1e3"),
    ]
    written_df = table.prepare(rows(spark, *values)).publish().read()
    assert written_df.columns == ["shop", "n", "run"]
    assert content(written_df) == content(table.read()) == values


def test_readers_have_snapshot_isolation(spark, table):
    table.prepare(rows(spark, ("a", 1, "x"))).publish()
    snapshot_df = table.read()
    staged_write = table.prepare(snapshot_df.selectExpr("shop", "n + 1 AS n", "run"))
    assert content(table.read()) == [("a", 1, "x")]
    staged_write.publish()
    assert (content(snapshot_df), content(table.read())[-1]) == (
        [("a", 1, "x")],
        ("a", 2, "x"),
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.prepare(rows(spark, ("a", 1, "x"))).publish()
    failing_df = spark.range(9).selectExpr(
        "'a' AS shop", "CAST(1 / (id - 8) AS int) AS n", "'x' AS run"
    )
    with pytest.raises(PySparkException):
        table.prepare(failing_df)
    assert content(table.read()) == [("a", 1, "x")]


def test_reading_missing_and_empty_tables(spark, table):
    assert not table.exists()
    assert content(table.read_or(rows(spark, ("a", 1, "x")))) == [("a", 1, "x")]
    with pytest.raises(FileNotFoundError):
        table.read()
    table.prepare(rows(spark, ("a", 1, "x")).limit(0)).publish()
    assert isinstance(table, RunSnapshotTable) or content(table.read()) == []


def test_table_version_is_readable_as_plain_parquet(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), PARTITION_COLUMNS)
    for n in (1, 2):
        table.replace(rows(spark, ("a", n, "x"), ("b", n, "x")))
    assert (table.current_folders(), table.unused_folders()) == (
        ["version=2"],
        ["version=1"],
    )
    assert content(spark.read.parquet(str(tmp_path / "version=2"))) == [
        ("a", 2, "x"),
        ("b", 2, "x"),
    ]


def test_run_overwrite_replaces_or_clears_only_targeted_runs(spark, tmp_path):
    table = RunSnapshotTable(spark, str(tmp_path), PARTITION_COLUMNS)
    table.prepare(rows(spark, ("a", 1, "x"), ("a", 2, "y"), ("b", 3, "x"))).publish()
    table.prepare(rows(spark, ("a", 4, "x")))
    published_write = table.prepare_runs(
        rows(spark, ("a", 5, "x")), [("a", "x"), ("b", "x")]
    ).publish()
    assert content(published_write.read()) == [("a", 5, "x")]
    assert content(table.read()) == [("a", 2, "y"), ("a", 5, "x")]
    assert table.unused_folders() == [
        "shop=a/run=x/version=1",
        "shop=a/run=x/version=2",
        "shop=b/run=x/version=1",
    ]
    table.prepare_runs(
        published_write.read().limit(0), [("a", "x"), ("a", "y")]
    ).publish()
    assert content(table.read()) == []


def test_failed_multi_table_write_publishes_nothing(spark, warehouse):
    failing_df = spark.range(9).selectExpr("raise_error('on purpose') IS NULL AS n")
    with pytest.raises(PySparkException):
        warehouse.write({"load_report": spark.range(1), "added_columns": failing_df})
    assert not warehouse["load_report"].exists()


def test_append_supports_schema_evolution(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), PARTITION_COLUMNS)
    table.append(rows(spark, ("a", 1, "x")))
    table.append(rows(spark, ("a", 0, "x")).limit(0))
    table.append(rows(spark, ("a", 2, "x")).selectExpr("*", "'red' AS `specs_a.b`"))
    assert sorted(table.read().collect()) == [("a", "x", 1, None), ("a", "x", 2, "red")]


def test_change_feed_returns_latest_records_before_and_after_compaction(
    spark, tmp_path
):
    feed = ChangeFeed(spark, str(tmp_path), PARTITION_COLUMNS)
    feed.add(rows(spark, ("a", 1, "x"), ("b", 1, "x"), ("c", 1, "x")), batch=0)
    for value in (9, 2):
        feed.add(
            rows(spark, ("a", value, "x"), ("b", 1, "x")).selectExpr(
                "*", "n = 1 AS is_withdrawn"
            ),
            batch=1,
        )
    for _ in range(2):
        assert content(feed.read()) == [("a", 2, "x"), ("c", 1, "x")]
        feed.compact(least_batches=2)
    feed.add(rows(spark, ("c", 3, "x")), batch=10)
    assert content(feed.read()) == [("a", 2, "x"), ("c", 3, "x")]
    assert {path.split("/")[-3] for path in feed.read().inputFiles()} == {
        "batch=1",
        "batch=10",
    }
    assert len(content(feed.read(before=1))) == 3
    assert sorted(row.batch for row in feed.changes(after=0).collect()) == [1, 1, 10]


def test_running_counts_are_zero_for_empty_groups_and_empty_input(spark):
    for predicate, expected in (
        ("true", [("a", 2, 3), ("it's", 0, 0)]),
        ("false", [("a", 0, 0), ("it's", 0, 0)]),
    ):
        counts = RunningCounts(["shop"], [("a",), ("it's",)], n_rows="1", total="n")
        counts.watch(
            rows(spark, ("a", 1, "x"), ("a", 2, "x"), ("b", 4, "x")).filter(predicate)
        ).collect()
        assert counts.result().collect() == expected


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_temporary_scratch_removes_only_files_created_in_its_scope(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    existing_df = materialize(spark.range(1), "before")
    with temporary_scratch(spark):
        (temporary_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(1), "within")
        )
        assert exists_on_disk(temporary_df)
    assert exists_on_disk(existing_df) and not exists_on_disk(temporary_df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "x")


def test_single_batch_change_feed_is_read_without_shuffle(spark, tmp_path):
    feed = ChangeFeed(spark, str(tmp_path), PARTITION_COLUMNS)
    feed.add(
        rows(spark, ("a", 1, "x"), ("b", 2, "x")).selectExpr(
            "*", "n = 2 AS is_withdrawn"
        ),
        batch=3,
    )
    assert content(feed.read()) == [("a", 1, "x")] and feed.unapplied().count() == 2
    for df in (feed.read(), feed.unapplied()):
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
