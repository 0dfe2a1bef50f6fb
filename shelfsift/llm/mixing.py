"""Mix corpus sources to target weights by upsampling and downsampling their documents.

Sampling rates are stored in a DataFrame with one row per source, which scales to one source per web host.
Each document is joined to its rate, and its copy count is then determined independently from a hash.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfsift.llm.frames import named, numbered, stepwise, sanitize_text
from shelfsift.operators.rows import aggregate
from shelfsift.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text_column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return regexp_count(sanitize_text(text_column), lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


@stepwise
def repetition_rates(
    documents: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    most_repeats: float = 4.0,
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``target`` size and sampling ``rate`` (target / source size).

    A budget of ``total_share`` times the corpus size is allocated to the sources by weight. Each target is
    capped at ``most_repeats`` times its source size, and the excess is redistributed by weight among the
    other sources. The mix falls short of the budget only if all of them are capped.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence is instead assigned
    round-robin to the sources in code point order. Null is a separate source and sorts last. Sizes may be
    in tokens or words; null and negative sizes count as 0, and a source of size 0 has rate 0. Duplicate
    rows are all counted, other columns are not read, and empty input produces empty output.

    Raises:
        ValueError: If ``weights`` is empty, or a weight or bound is negative or not finite.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= value < float("inf") for value in (*values, total_share, most_repeats)
    ):
        raise ValueError("Weights and bounds must be given, finite and not negative")
    size = greatest(named(size_column).cast("long"), lit(0))
    doc_sizes = documents.select(
        named(source_column).cast("string").alias("source"), size.alias("size")
    )
    sources = materialize(
        aggregate(doc_sizes, ["source"], source_size="sum(size)"), "sources"
    )
    sources = materialize(_assign_weights(sources, weights), "weights")
    scale = _size_per_weight(sources, total_share, most_repeats)
    target = least(col("weight") * scale, col("source_size") * float(most_repeats))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            lit(part)
            for name in weights
            if name is not None
            for part in (name, float(weights[name]))
        ]
        mapped_weight = create_map(*entries).cast("map<string,double>")[col("source")]
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    cyclic_weight = lit([float(weight) for weight in weights])[
        col("place") % len(weights)
    ]
    return (
        numbered(sources, col("source").asc_nulls_last())
        .withColumn("weight", cyclic_weight)
        .drop("place")
    )


def _size_per_weight(
    sources: DataFrame, total_share: float, most_repeats: float
) -> float:
    """Compute the target size per unit of weight for uncapped sources.

    Each iteration redistributes the budget left by capped sources. This raises the scale, which may cap more.
    """
    scale = 0.0
    while True:
        is_capped = (col("weight") > 0) & (
            col("weight") * scale >= col("source_size") * float(most_repeats)
        )
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            # Sum decimals rather than doubles so the result does not depend on task completion order.
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))),
        ).first()
        if not uncapped_weight:
            return scale
        next_scale = (total_share * total_size - most_repeats * capped_size) / float(
            uncapped_weight
        )
        if next_scale <= scale:
            return scale
        scale = next_scale


def mix_sources(
    documents: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    keep_unused: bool = False,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Emit each document ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``.

    ``rates`` comes from :func:`repetition_rates`; sources missing from it are not sampled. Input columns are
    preserved, and a zero-based ``copy`` column is added or replaced. With ``keep_unused``, each unsampled
    document is emitted once with a null ``copy``.

    Sampling hashes ``seed`` and the id, so it is deterministic across reruns and task retries, duplicate rows
    get the same copy count, and a higher rate only adds copies. Rows with a null id are hashed by content.
    Text is not inspected, so it may be null or of any length. Empty input produces empty output.
    """
    rows = documents.select(
        struct("*").alias("row"),
        named(source_column).cast("string").alias("own_source"),
    )
    with_rates = rows.join(
        rates.select("source", "rate"),
        col("own_source").eqNullSafe(col("source")),
        "left",
    )
    doc_id = col("row")[id_column]
    rate = coalesce("rate", lit(0.0))
    sample_hash = xxhash64(
        lit(seed), doc_id, when(doc_id.isNull(), col("row").cast("string"))
    )
    has_extra_copy = shiftrightunsigned(sample_hash, 11) / float(
        1 << 53
    ) < rate - floor(rate)
    num_copies = floor(rate) + has_extra_copy.cast("long")
    copy_indices = when(num_copies > 0, sequence(lit(0).cast("long"), num_copies - 1))
    explode = explode_outer if keep_unused else F.explode
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() != "copy"
    )
    return with_rates.select(*passthrough_columns, explode(copy_indices).alias("copy"))
