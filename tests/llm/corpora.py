"""Helpers for building small corpora and inspecting results. All texts are synthetic test data."""

import random
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row place key node label shard slot score ids start length kept n_removed text_hash `a.b`".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1234 !?",
    "one",
    "one two",
    "é 語 \U0001f600\x00",
    "x" * 50_000,
]


def documents(spark, texts, ids=None):
    """Build a documents DataFrame from ``texts``, with an extra column for each conflicting name."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            lit("x").alias(name.strip("`"))
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def random_words(seed, count, vocabulary=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(words, seed, n_edits):
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    rng, edited = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited[index] = f"edit{seed}-{index}"
    return edited


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_duckdb_query(folder, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return sorted(connection.execute(statement).fetchall())


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def tile_rows(operator):
    """Yield a list that records the input row count of each ``compare_in_tiles`` call in the operator's module."""
    original_compare = operator.compare_in_tiles
    counts = []

    def count_and_compare(members, *args):
        counts.append(members.count())
        return original_compare(members, *args)

    with patch.object(operator, "compare_in_tiles", count_and_compare):
        yield counts


def lowest_reachable(ids, edges):
    """Map each id to its connected component by propagating the minimum id along the edges until convergence."""
    components = {node: node for node in ids}
    while pending_edges := [(a, b) for a, b in edges if components[a] != components[b]]:
        for a, b in pending_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
