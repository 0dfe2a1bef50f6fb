import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, keep_known_languages, run
from shelfsift.session import materialize
from tests.llm.corpora import (
    replace_random_words,
    random_words,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, corpus):
    vocabularies = {}
    for row in table(corpus, "documents"):
        vocabularies.setdefault(row["lang"], []).extend(row["text"].split())

    def sample_words(seed, lang="en", count=300):
        return random.Random(seed).choices(vocabularies[lang], k=count)

    # Synthetic documents, with one case injected for each stage.
    clean_docs = {
        n: (sample_words(n, lang), lang)
        for n, lang in enumerate(sorted(vocabularies) * 15)
    }
    passage = sample_words(200, count=60)
    dirty_docs = {
        100: (["12", "34"], "en"),
        101: (replace_random_words(clean_docs[0][0], 1, 2), None),
        102: clean_docs[1],
        103: (sample_words(103) + passage, "en"),
        104: (passage + sample_words(104), None),
        105: (passage, "en"),
    }
    rows = [
        (n, " ".join(words), lang, None, len(" ".join(words)))
        for n, (words, lang) in (clean_docs | dirty_docs).items()
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[2], (106, None, None, None, None)], SCHEMA)
    )
    input_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in STAGES[:-1]:
        stage_input, docs = docs, materialize(stage(spark, docs, corpus), name)
        assert docs.dtypes == input_dtypes
        dropped_ids.append(
            {row.doc_id for row in stage_input.collect()}
            - {row.doc_id for row in docs.collect()}
        )
    assert dropped_ids == [{100, 106}, {101, 102}, {105}]

    expected = {n: " ".join(words) for n, (words, _) in clean_docs.items()} | {
        n: " ".join(sample_words(n)) for n in (103, 104)
    }
    actual = sorted((row.doc_id, row.text, row.n_chars) for row in docs.collect())
    assert actual == [(n, text, len(text)) for n, text in expected.items()]
    assert {row.doc_id for row in STAGES[-1][1](spark, docs, corpus).collect()} == set(
        expected
    )


def test_unlabelled_corpus_keeps_all_texts_containing_a_letter(spark, corpus):
    docs = spark.createDataFrame(
        [(n, text, None, None, None) for n, text in enumerate(["word", "12", None])],
        SCHEMA,
    )
    assert [
        row.text for row in keep_known_languages(spark, docs, corpus).collect()
    ] == ["word"]


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("language_id", [None, 3, 3, 4]),
        ("minhash_near_dedup", [1, 2, 3, 4]),
        ("substring_dedup", [1, 2, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_as_documented(spark, corpus, stage, kept):
    long_text = " ".join(random_words(1, 100_000))
    texts = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([(*row, "en", None, None) for row in texts], SCHEMA)
    )
    rows = dict(STAGES)[stage](spark, docs, corpus).collect()
    if stage == "packing":
        assert Counter(row.doc_id for row in rows if row.start == 0) == Counter(kept)
    else:
        assert Counter((row.doc_id, row.text) for row in rows) == Counter(
            (doc_id, dict(texts)[doc_id]) for doc_id in kept
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
