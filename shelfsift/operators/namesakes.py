"""Find each product's best name match at another shop, using the Jaccard similarity of their words.

This is a similarity join with prefix filtering. Words are sorted by ascending frequency, and two names
become candidates in the bucket of their first shared word; only a few words can be skipped before it
without falling below the threshold. Oversized buckets are repeatedly split by the next shared word,
so names of all lengths are handled the same way and none is dropped.

A name is a *probe* in a bucket (the ``asks`` column) until no name there could significantly improve on
its best match so far. Once a bucket has few enough probes, they are compared with all of its members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfsift.functions import text
from shelfsift.functions.sql import let
from shelfsift.operators.rows import (
    aggregate,
    block_filter_pushdown,
    join_lookup,
    union_all,
    with_sql,
)
from shelfsift.schemas import PRODUCT_KEY
from shelfsift.session import materialize


def find_best_name_matches(
    products: DataFrame,
    threshold: float = 0.7,
    tolerance: float = 0.09,
    max_probes_per_bucket: int = 256,
) -> DataFrame:
    """Find each product's approximate best name match among other shops in the same locale.

    Returns ``match_retailer``, ``match_url`` and the pair's exact ``similarity``. Every product with a
    candidate at or above ``threshold`` gets a match within ``tolerance`` of its best; other products are
    omitted. ``max_probes_per_bucket`` only controls when a bucket is split.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    tokenized = with_sql(
        products.selectExpr(
            *PRODUCT_KEY, "locale", f"sort_array({text.words('name')}) AS words"
        ),
        name_id="unhex(md5(to_json(struct(retailer, locale, words))))",
    )
    tokenized = block_filter_pushdown(tokenized, "words", "name_id")
    members = _rank_words_by_rarity(tokenized)
    matches = []
    while True:
        pruned = materialize(
            _prune_candidates(
                _split_buckets_by_next_word(members, threshold), threshold, tolerance
            ),
            "buckets",
        )
        probe_counts = aggregate(pruned, ["bucket"], n_askers="count_if(asks)")
        candidates = join_lookup(
            pruned, probe_counts.filter("n_askers > 0"), ["bucket"], "inner"
        )
        matches.append(pruned.selectExpr("name.name_id", "best"))
        matches.append(
            _match_within_buckets(
                candidates.filter(f"n_askers <= {max_probes_per_bucket}"), threshold
            )
        )
        members = candidates.filter(f"n_askers > {max_probes_per_bucket}")
        if probe_counts.filter(f"n_askers > {max_probes_per_bucket}").isEmpty():
            break

    best = aggregate(
        union_all(matches).filter(f"best.similarity >= {threshold}D"),
        ["name_id"],
        best="max(best)",
    )
    return join_lookup(
        tokenized.select(*PRODUCT_KEY, "name_id"), best, ["name_id"], "inner"
    ).selectExpr(
        *PRODUCT_KEY,
        "best.retailer AS match_retailer",
        "best.url AS match_url",
        "best.similarity",
    )


def _rank_words_by_rarity(tokenized: DataFrame) -> DataFrame:
    """Build the initial row for each distinct ``name``, keeping words shared with other shops, rarest first."""
    names = aggregate(
        tokenized, ["name_id", "retailer", "locale", "words"], url="min(url)"
    )
    occurrences = names.selectExpr(
        "name_id",
        "retailer",
        "url",
        "size(words) AS size",
        "explode(transform(words, word -> xxhash64(locale, word))) AS word",
    )
    is_shared = "min(xxhash64(retailer)) < max(xxhash64(retailer))"
    word_counts = aggregate(occurrences, ["word"], uses="count(*)", is_shared=is_shared)
    ranked = aggregate(
        join_lookup(occurrences, word_counts.filter("is_shared"), ["word"], "inner"),
        ["name_id", "retailer", "url", "size"],
        words="sort_array(collect_list(struct(uses, word))).word",
    )
    return ranked.selectExpr(
        "struct(name_id, retailer, url, size, words) AS name",
        "0L AS bucket",
        "0 AS next_place",
        "size - size(words) AS skipped",
        "named_struct('similarity', 0D, 'retailer', '', 'url', '') AS best",
    )


def _split_buckets_by_next_word(members: DataFrame, threshold: float) -> DataFrame:
    """Explode each member into one sub-bucket for every word that could be its next shared word."""
    prefix_words = f"""filter(slice(name.words, next_place + 1, name.size),
                         (word, passed) -> (name.size - skipped - passed) / name.size >= {threshold}D)"""
    return members.selectExpr(
        "*", f"posexplode({prefix_words}) AS (passed, word)"
    ).selectExpr(
        "name",
        "xxhash64(bucket, word) AS bucket",
        "next_place + passed + 1 AS next_place",
        "skipped + passed AS skipped",
        "best",
    )


def _prune_candidates(
    members: DataFrame, threshold: float, tolerance: float
) -> DataFrame:
    """Keep the members that could have a match in their bucket, and flag the remaining probes in ``asks``.

    Each member is first compared with every other shop's shortest name in the bucket. No name that shares
    only the bucket's own words can score higher than that, so splitting the bucket loses no better match.
    """
    per_shop = aggregate(
        members,
        ["bucket", "name.retailer"],
        fewest_skipped="min(skipped)",
        shortest="min(struct(name.size, name)).name",
    )
    bucket_shops = aggregate(
        per_shop, ["bucket"], shops="collect_list(struct(fewest_skipped, shortest))"
    )
    candidates = join_lookup(
        members, bucket_shops.filter("size(shops) > 1"), ["bucket"], "inner"
    )
    candidates = with_sql(
        candidates,
        shops="filter(shops, shop -> shop.shortest.retailer != name.retailer)",
    )
    candidates = with_sql(
        candidates,
        at_most="(name.size - skipped) / (name.size + array_min(shops.fewest_skipped))",
        best=f"greatest(best, array_max(transform(shops.shortest, other -> {_match_struct('name', 'other')})))",
    )
    is_probe = (
        f"best.similarity < {threshold}D OR best.similarity + {tolerance}D < at_most"
    )
    return with_sql(candidates.filter(f"at_most >= {threshold}D"), asks=is_probe).drop(
        "shops", "at_most"
    )


def _match_within_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Compare each bucket's few probes with all of its members and return the matches."""
    probes = aggregate(members.filter("asks"), ["bucket"], askers="collect_list(name)")
    is_candidate = f"""asker.retailer != name.retailer
                      AND least(asker.size, name.size) / greatest(asker.size, name.size) >= {threshold}D"""
    scored = f"""transform(filter(askers, asker -> {is_candidate}),
                             asker -> named_struct('name_id', asker.name_id, 'best', {_match_struct("asker", "name")}))"""
    matches = f"filter({scored}, one -> one.best.similarity >= {threshold}D)"
    return join_lookup(members, probes, ["bucket"], "inner").selectExpr(
        f"inline({matches})"
    )


def _match_struct(name: str, candidate: str) -> str:
    intersection_size = f"size(array_intersect({name}.words, {candidate}.words))"
    similarity = let(
        "shared",
        intersection_size,
        f"shared / ({name}.size + {candidate}.size - shared)",
    )
    return f"named_struct('similarity', {similarity}, 'retailer', {candidate}.retailer, 'url', {candidate}.url)"
