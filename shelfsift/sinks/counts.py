"""Count metrics observed during a write, avoiding a separate scan."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfsift.functions.sql import literal
from shelfsift.operators.rows import Partition, aggregate, with_sql
from shelfsift.sources.tables import create_empty_df


class RunningCounts:
    """Named sums of SQL expressions for a small set of groups known in advance, such as the runs in a load.

    Spark counts a task's observed metrics exactly once only in a job's final stage. Call
    :meth:`watch` after the last shuffle so that executor loss cannot affect the counts.
    """

    def __init__(
        self, keys: Sequence[str], groups: Collection[Partition], /, **metric_exprs: str
    ):
        self._keys = keys
        self._groups = list(groups)
        self._terms = metric_exprs
        self._observation = Observation()
        self._no_counts: DataFrame | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df`` without changing its rows. Use the result in only one action."""
        sums_df = aggregate(
            df,
            self._keys,
            **{name: f"sum({expr})" for name, expr in self._terms.items()},
        )
        self._no_counts = create_empty_df(df.sparkSession, sums_df.schema)
        if not self._groups:
            return df
        group_literals = ", ".join(
            f"array({', '.join(map(literal, group))})" for group in self._groups
        )
        metric_columns = {f"term_{name}": expr for name, expr in self._terms.items()}
        group_number_expr = (
            f"array_position(array({group_literals}), array({', '.join(self._keys)}))"
        )
        tagged_df = with_sql(df, group_number=group_number_expr, **metric_columns)
        metrics = (
            F.expr(
                f"sum(if(group_number = {index}, term_{name}, NULL)) AS {name}_{index}"
            )
            for index in range(1, len(self._groups) + 1)
            for name in self._terms
        )
        return tagged_df.observe(self._observation, *metrics).drop(
            "group_number", *metric_columns
        )

    def result(self) -> DataFrame:
        """Return each group's keys and sums, with 0 for empty groups. Call after the write completes."""
        if not self._groups:
            return self._no_counts
        metrics, rows = self._observation.get, []
        for index, group in enumerate(self._groups, 1):
            values = [
                *map(literal, group),
                *(str(metrics.get(f"{name}_{index}") or 0) for name in self._terms),
            ]
            rows.append(f"({', '.join(values)})")
        return self._no_counts.union(
            self._no_counts.sparkSession.sql(f"VALUES {', '.join(rows)}")
        )
