import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsift.llm.letter_trie import LETTER_GROUPS, FrequencyTrie
from shelfsift.llm.spellings import _shard_vocabulary, extract_words, spelling_variants
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)


def is_near(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def group_variants_brute_force(counts, find_neighbours=None):
    neighbours = {
        word: (
            find_neighbours(word)
            if find_neighbours
            else [w for w in counts if is_near(word, w)]
        )
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w), default=word)
        for word in counts
    }
    preferred_forms = {
        word: top_neighbour[word]
        for word in counts
        if counts[top_neighbour[word]] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return {
        w: (
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    }


def collect_by_word(df):
    rows = df.collect()
    assert len(rows) == len({row.word for row in rows})
    return {row.word: tuple(row)[1:] for row in rows}


def collect_spelling_variants(spark, counts, **options):
    occurrences_df = spark.createDataFrame(
        pa.table({"word": list(Counter(counts).elements())})
    )
    return collect_by_word(
        spelling_variants(
            with_conflicting_columns(occurrences_df),
            least_length=1,
            least_count=1,
            **options,
        )
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("anbé\x00\U0001f600", min_size=1, max_size=5),
        min_size=1,
        max_size=60,
        unique=True,
    )
)
def test_trie_finds_each_single_edit_pair_once(words):
    trie = FrequencyTrie(
        pa.array(words), np.array([0, len(words)]), np.full(len(words), LETTER_GROUPS)
    )
    actual_pairs = sorted(
        tuple(sorted(pair)) for pairs in trie.near_words() for pair in zip(*pairs)
    )
    assert actual_pairs == [
        (a, b)
        for a, b in combinations(range(len(words)), 2)
        if is_near(words[a], words[b])
    ]


def test_trie_search_allows_at_most_one_extra_and_one_missing_letter():
    words = ["ab", "ba", "abc", "ac", "abcd", "cd"]
    trie = FrequencyTrie(pa.array(words), np.array([0, 6]), np.full(6, LETTER_GROUPS))
    pairs = [pair for leaves in trie.near_leaves() for pair in zip(*leaves)]
    assert Counter(a == b for a, b in pairs) == {True: 5, False: 5}


@pytest.mark.parametrize("letters_per_shard", [500_000, 1500, 10])
def test_variants_are_independent_of_shard_size(spark, letters_per_shard):
    rng = random.Random(1)
    words = {"".join(rng.choices("anehké", k=rng.randint(1, 6))) for _ in range(900)}
    counts = {
        word: rng.choice([1, 1, 1, 2, 10, 10, 19, 20, 100]) for word in sorted(words)
    }
    assert collect_spelling_variants(
        spark, counts, letters_per_shard=letters_per_shard
    ) == group_variants_brute_force(counts)


def test_splits_large_anagram_group_without_losing_pairs(spark):
    counts = dict.fromkeys(map("".join, permutations("abcdef")), 1) | {
        "abcde": 10,
        "abcdeg": 10,
        "abcdefg": 30,
    }
    assert collect_spelling_variants(
        spark, counts, letters_per_shard=600
    ) == group_variants_brute_force(counts)
    shards_df = _shard_vocabulary(
        spark.createDataFrame(list(counts.items()), "word string, n long"), 600
    )
    assert max(Counter(row.shard for row in shards_df.collect()).values()) <= 100


def test_breaks_ties_lexicographically_and_resolves_chains_to_root(spark):
    counts = {
        "mill": 1,
        "milk": 10,
        "mild": 10,
        "wild": 100,
        "wind": 1000,
        "wine": 10_000,
        "fine": 100_000,
    }
    variants = collect_spelling_variants(spark, counts)
    assert variants["mill"] == ("mild", "fine", 1, 2, 10) and variants["milk"] == (
        None,
        "milk",
        10,
        2,
        None,
    )
    assert variants == group_variants_brute_force(counts)


def test_corpus_variants_match_exhaustive_edit_lookup(spark, corpus):
    tokens = (
        token
        for row in table(corpus, "documents")
        for token in re.findall("[A-Za-zÀ-ÿ]+", row["text"])
    )
    counts = {
        w: n
        for w, n in Counter(token.encode().lower().decode() for token in tokens).items()
        if len(w) > 6 and n > 1
    }
    letters = ["", *set("".join(counts))]

    def find_neighbours(word):
        edits = {
            word[:i] + letter + word[j:]
            for i in range(len(word) + 1)
            for j in (i, i + 1)
            for letter in letters
        }
        return [edit for edit in edits if edit in counts and edit != word]

    variants_df = spelling_variants(
        extract_words(spark.read.parquet(f"{corpus}/documents.parquet"))
    )
    assert collect_by_word(variants_df) == group_variants_brute_force(
        counts, find_neighbours
    )


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 49_999, "ÉCLAIRER, Éclairer;éclairer×"]
    docs_df = documents(spark, texts * 2, ids=[None, 1] * len(texts))
    assert collect_by_word(
        spelling_variants(extract_words(docs_df), letters_per_shard=1000)
    ) == {
        "x" * 50_000: (None, "x" * 50_000, 2, 1, None),
        "x" * 49_999: (None, "x" * 49_999, 2, 1, None),
        "Éclairer": (None, "Éclairer", 4, 0, None),
        "éclairer×": (None, "éclairer×", 2, 0, None),
    }
    assert spelling_variants(extract_words(docs_df.limit(0))).collect() == []
    blank_df = docs_df.filter("text IS NULL OR text = ''")
    assert (
        spelling_variants(blank_df, word_column="text", least_length=0).collect() == []
    )


def test_dominance_ratio_must_exceed_one(spark):
    with pytest.raises(ValueError):
        spelling_variants(documents(spark, ["a"]), word_column="text", dominance=1)
