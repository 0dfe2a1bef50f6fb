import os
import re
from collections import Counter

import pytest

from shelfsift.llm import passages
from shelfsift.llm.passages import (
    WORD_PATTERN,
    remove_repeated_passages,
    repeated_passages,
)
from shelfsift.llm.queries import passage_removals, get_query_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    documents,
    replace_random_words,
    random_words,
    collect_sorted_tuples,
)


def compute_retained_words(texts, window):
    words_by_doc = [re.findall(WORD_PATTERN, text or "") for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    retained_words = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        repeated_positions = {
            pos
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for pos in range(start, start + window)
        }
        retained_words.append(
            [word for pos, word in enumerate(words) if pos not in repeated_positions]
        )
    return retained_words


def test_corpus_removals_match_reference_sql(spark, corpus):
    assert collect_sorted_tuples(passage_removals(spark, corpus)) == run_duckdb_query(
        corpus, get_query_sql("passage_removals")
    )


@pytest.mark.parametrize("window", [1, 9, 35])
def test_edge_cases_match_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(passages, "_AUTOMATON_BYTES", 5000)
    frequent_passage, original, full_window, partial_window = (
        random_words(-n, size)
        for n, size in enumerate((80, 300, window, window - 1), 5000)
    )
    word_lists = [
        *(
            random_words(seed, 10)
            + frequent_passage[seed % 30 : 80 - seed % 7]
            + random_words(seed, 9, 3)
            for seed in range(100)
        ),
        *(replace_random_words(original, seed, 4) for seed in range(20)),
        *(random_words(seed, 150, vocabulary=3) for seed in range(20)),
        *(
            [f"before{n}", *phrase, f"after{n}"]
            for n in range(2)
            for phrase in (full_window, partial_window)
        ),
        random_words(200, 40_000, 10**9) + frequent_passage + random_words(201, 60) * 2,
        ["same"] * (window + 1),
        ["once"] * window,
        ["tick", "tock"] * window,
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS
        + ["\n".join(frequent_passage), " ".join(frequent_passage).upper()]
    )
    cleaned_df = remove_repeated_passages(
        documents(spark, texts), window=window, shard_words=3000
    )
    result_rows = cleaned_df.orderBy("doc_id").collect()
    assert [
        re.findall(WORD_PATTERN, row.text or "") for row in result_rows
    ] == compute_retained_words(texts, window)
    for row, text in zip(result_rows, texts):
        assert row.n_removed == len(re.findall(WORD_PATTERN, text or "")) - len(
            re.findall(WORD_PATTERN, row.text or "")
        )
        assert row.n_removed or row.text == text


def test_reports_spans_preserves_whitespace_and_handles_null_or_duplicate_ids(spark):
    texts = [
        "x\n\na b\tc  y\nz",
        "q a b c",
        "k l m",
        "k l m",
        "r s t u",
        "1 2 3",
        "k l m",
    ]
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    result_df = repeated_passages(
        documents(spark, texts, [1, 2, 3, 3, 4, 4, None]), window=3
    )
    assert collect_sorted_tuples(result_df) == [
        (1, [(1, 4)], 3, "x\n\ny\nz"),
        (2, [(1, 4)], 3, "q"),
    ]
    assert len(set(os.listdir(checkpoint_dir)) - entries_before) == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
