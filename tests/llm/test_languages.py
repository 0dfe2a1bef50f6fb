import random
import zlib
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from shelfsift.llm.languages import (
    OneVsOneClassifier,
    fit_language_model,
    identify_languages,
)
from shelfsift.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
)

# Synthetic syllables for three closely related languages and two unrelated ones.
SYLLABLES = {
    "da": "en er og det af øj",
    "nb": "en er og det av øy",
    "sv": "en er och det av öj",
    "ru": "на не то ст ов ен",
    "xx": "zu qa xi ka wo ty",
}


def generate_text(language, seed, n_words=30):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(n_words)
    )


def labelled(spark, languages):
    rows = [
        (doc_id, generate_text(lang, doc_id), lang)
        for lang in languages
        for doc_id in range(40)
    ]
    edge_cases = [
        (None, None, "zz"),
        (1, "123", "zz"),
        (2, "unlabelled", None),
        *rows[:1],
    ]
    return with_conflicting_columns(
        spark.createDataFrame(
            rows + edge_cases, "doc_id long, text string, lang string"
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(labelled(spark, SYLLABLES), examples_per_language=30)


def test_held_out_accuracy(spark, corpus):
    true_labels = {row["doc_id"]: row["lang"] for row in table(corpus, "documents")}
    predictions = document_languages(spark, corpus).collect()
    held_out_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        0.2 < len(held_out_correct) / len(true_labels) < 0.3
        and sum(held_out_correct) / len(held_out_correct) >= 0.98
    )


def test_distinguishes_related_languages_within_a_family(model):
    assert model.families.classes == ["Germanic", "Slavic", "xx"]
    classes_and_pair_counts = [
        (classifier.classes, classifier.weights.shape[1])
        for classifier in model.languages
    ]
    assert classes_and_pair_counts == [
        (["da", "nb", "sv"], 3),
        (["ru"], 0),
        (["xx"], 0),
    ]
    languages = list(SYLLABLES) * 20
    texts = pa.array(
        [generate_text(lang, 1000 + seed) for seed, lang in enumerate(languages)]
    )
    assert model.predict(texts).field("lang_pred").to_pylist() == languages


def test_prediction_uses_full_text_and_is_independent_of_other_rows(model):
    text = generate_text("ru", 1, 500) + " " + generate_text("xx", 1, 100_000)
    single_prediction = model.predict(pa.array([text]))[0].as_py()
    batched_prediction = model.predict(pa.array(["a", text, "b"]))[1].as_py()
    assert single_prediction[
        "lang_pred"
    ] == "xx" and batched_prediction == pytest.approx(single_prediction)


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(
        documents(spark, EDGE_CASE_TEXTS * 2, ids=[None] * 16), model
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [("und", 0)] * 4
    assert all(
        row.lang_pred in SYLLABLES and 0 <= row.score <= 1 for row in predictions[4:8]
    )
    assert [row.lang_pred for row in predictions[:8]] == [
        row.lang_pred for row in predictions[8:]
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_trains_on_rows_with_null_ids(spark):
    null_id_docs = labelled(spark, ["ru", "xx"]).selectExpr(
        "CAST(NULL AS long) AS doc_id", "text", "lang"
    )
    model = fit_language_model(null_id_docs, examples_per_language=5)
    texts = pa.array([generate_text("ru", 1000), generate_text("xx", 1000)])
    assert model.predict(texts).field("lang_pred").to_pylist() == ["ru", "xx"]


def test_trains_with_one_or_zero_languages(spark):
    text = pa.array(["any text"])
    assert fit_language_model(labelled(spark, ["da"])).predict(text).to_pylist() == [
        {"lang_pred": "da", "score": 1}
    ]
    for unusable_docs in (labelled(spark, []), labelled(spark, []).limit(0)):
        assert fit_language_model(unusable_docs).predict(text).to_pylist() == [
            {"lang_pred": "und", "score": 0}
        ]


def test_many_unlisted_labels_are_clustered_into_families(spark):
    def generate_family_text(label, seed):
        """Generate text in a synthetic language. Each family of five languages shares most of its syllables."""
        family_rng = random.Random(f"family {label // 5}")
        language_rng = random.Random(f"language {label}")
        syllables = [
            "".join(rng.choices(ascii_lowercase, k=3))
            for rng in [family_rng] * 6 + [language_rng] * 3
        ]
        return " ".join(random.Random(seed).choices(syllables, k=40))

    rows = [
        (seed, generate_family_text(label, seed), f"x{label:03}")
        for label in range(150)
        for seed in range(4)
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    assert (
        sum(
            classifier.weights.shape[1]
            for classifier in [model.families, *model.languages]
        )
        < 800
    )
    assert all(len(family.classes) % 5 == 0 for family in model.languages)
    predictions = (
        model.predict(
            pa.array([generate_family_text(label, 99) for label in range(150)])
        )
        .field("lang_pred")
        .to_pylist()
    )
    assert sum(name == f"x{label:03}" for label, name in enumerate(predictions)) >= 147


def test_one_vs_one_matches_vote_count_and_breaks_ties_by_class_order():
    weights = np.random.default_rng(0).standard_normal((200, 10))
    for margins, predicted in zip(
        weights, OneVsOneClassifier(list("abcde"), weights).winners(np.eye(200))[0]
    ):
        class_margins = [[] for _ in range(5)]
        for (first, second), margin in zip(combinations(range(5), 2), margins):
            class_margins[first].append(margin)
            class_margins[second].append(-margin)
        assert predicted == max(
            range(5),
            key=lambda i: (
                sum(margin > 0 for margin in class_margins[i]),
                min(class_margins[i]),
            ),
        )
    assert OneVsOneClassifier(list("abcde"), weights).winners(np.zeros((1, 200)))[
        0
    ] == [0]
