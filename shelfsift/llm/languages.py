"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams.
A binary classifier for two similar languages can focus entirely on the features that distinguish
them, and the second stage only evaluates the classifiers for a text's predicted family.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, lit, when, xxhash64

from shelfsift.llm.batches import (
    Batches,
    flatten_binary_column,
    iter_chunk_slices,
    build_list_column,
    flatten_list_column,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from shelfsift.llm.frames import apply_in_chunks, named, sanitize_text
from shelfsift.session import materialize, temporary_scratch

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted labels are clustered into families by n-gram similarity.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_CHUNK_BYTES, _ROW_BYTES = 1 << 19, 1 << 12

# Augment each training example with snippets of these word counts to improve accuracy on short texts.
_SNIPPET_WORDS = (2, 5, 12)

_ERROR_COST = 1.0
_EPOCHS = 12

# Sigmoid slope for converting a margin to a confidence: 0.5 at the decision boundary, 0.95 at a margin of 1.
_CONFIDENCE_SLOPE = 3.0

_SPACE_BYTE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A linear classifier with one weight column per class pair. A positive margin votes for the first class."""

    classes: list[str]
    weights: np.ndarray

    def winners(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class index and a confidence based on that class's minimum margin.

        Ties are broken by the highest minimum margin, then by class order.
        """
        n_classes = len(self.classes)
        first, second = np.triu_indices(n_classes, 1)
        margins = np.full((len(features), n_classes, n_classes), np.inf)
        margins[:, first, second] = features @ self.weights
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(margins.min(axis=2) * _CONFIDENCE_SLOPE / 2)) / 2
        predictions = np.argmax((margins > 0).sum(axis=2) + confidence / 2, axis=1)
        return predictions, confidence[np.arange(len(predictions)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family, ordered as in ``families.classes``."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and confidence (``score``) for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(_has_letter(texts))
        if self.languages and len(valid_indices):
            features = _extract_features(texts.take(valid_indices))
            families, family_confidence = self.families.winners(features)
            for family in np.unique(families):
                in_family = families == family
                classifier = self.languages[family]
                predictions, confidence = classifier.winners(features[in_family])
                languages[valid_indices[in_family]] = np.array(
                    classifier.classes, object
                )[predictions]
                scores[valid_indices[in_family]] = (
                    family_confidence[in_family] * confidence
                )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the whole text, and a confidence ``score`` from 0 to 1.

    Null texts and texts without letters get 'und' with score 0, as do all texts if the model had no
    training data. A score below 0.5 indicates low confidence in both stages. Predictions are
    deterministic, with ties broken by class order. Existing columns with either name are overwritten,
    and empty input returns an empty DataFrame.
    """
    result_type = "struct<lang_pred: string, score: double>"
    prediction = apply_in_chunks(
        sanitize_text(text_column), model.predict, result_type, _CHUNK_BYTES, _ROW_BYTES
    )
    return documents.withColumn("lang_pred", prediction).withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    examples_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on at most ``examples_per_language`` texts per language, sampled by id hash.

    Rows with no label or no letters are skipped, and rows with a null id are sampled by text hash.
    Rows are not deduplicated, other columns are not read, and empty input produces a model with no
    languages. Labels missing from ``families`` are clustered into families to scale to any number of labels:
    150 need about 700 binary classifiers. Each is trained in its own task and has 32 KB of weights.
    """
    sample_hash = when(
        named(id_column).isNotNull(), xxhash64(named(id_column))
    ).otherwise(xxhash64(named(text_column)))
    texts_df = labelled_df.select(
        named(language_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
        (sample_hash / float(2**64) + 0.5).alias("lot"),
    ).filter("lang IS NOT NULL")
    language_counts = texts_df.groupBy("lang").count().collect()
    # Downsample each language to about twice its target sample size during the scan to limit the shuffle.
    fraction_entries = (
        lit(value)
        for lang, count in language_counts
        for value in (lang, 2 * examples_per_language / count)
    )
    sample_fraction = create_map(*fraction_entries).cast("map<string,double>")[
        col("lang")
    ]
    candidates_df = texts_df.filter(
        (col("lot") <= sample_fraction) & col("text").rlike(r"\p{L}")
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    sample_df = candidates_df.withColumn("place", row_number).filter(
        col("place") <= examples_per_language
    )
    with temporary_scratch(labelled_df.sparkSession):
        schema = "lang string, draw long, slots array<int>, amounts array<float>"
        examples = materialize(
            sample_df.mapInArrow(_build_training_examples, schema), "examples"
        )
        languages = sorted(
            row.lang for row in examples.select("lang").distinct().collect()
        )
        family_by_language = {
            language: family
            for family, members in families.items()
            for language in members
        }
        if unmapped_languages := [
            language for language in languages if language not in family_by_language
        ]:
            family_by_language |= _cluster_language_families(
                examples.filter(col("lang").isin(unmapped_languages))
            )
        languages_by_family: dict[str, list[str]] = {}
        for language in languages:
            languages_by_family.setdefault(family_by_language[language], []).append(
                language
            )

        # Classes for each one-vs-one classifier: whole families first, then the individual languages in each.
        class_sets = [
            list(languages_by_family.values()),
            *([[lang] for lang in members] for members in languages_by_family.values()),
        ]
        weights = iter(
            _train_classifiers(
                examples,
                [pair for classes in class_sets for pair in combinations(classes, 2)],
            )
        )

    def build_classifier(classes: list[str]) -> OneVsOneClassifier:
        columns = [next(weights) for _ in combinations(classes, 2)]
        return OneVsOneClassifier(
            classes, np.array(columns, np.float32).reshape(-1, _NUM_FEATURES).T
        )

    return LanguageModel(
        build_classifier(list(languages_by_family)),
        [build_classifier(members) for members in languages_by_family.values()],
    )


def _cluster_language_families(examples: DataFrame) -> dict[str, str]:
    """Map languages to families by agglomerative clustering on n-grams, naming each family after its first member.

    The family count minimizes the total number of binary classifiers. Family size is capped at twice the average.
    """
    centroids = sorted(
        examples.groupBy("lang")
        .applyInArrow(_compute_centroid, "lang string, profile binary")
        .collect()
    )
    vectors = np.array([np.frombuffer(row.profile, np.float32) for row in centroids])
    n_families = math.ceil((len(centroids) ** 2 / 2) ** (1 / 3))
    similarity = vectors @ vectors.T
    sizes = np.ones(len(centroids))
    cluster_ids = np.arange(len(centroids))
    for _ in range(len(centroids) - n_families):
        can_merge = np.triu(
            sizes[:, None] + sizes <= 2 * len(centroids) / n_families, 1
        )
        pair = first, second = list(
            np.unravel_index(
                np.where(can_merge, similarity, -1).argmax(), similarity.shape
            )
        )
        similarity[first] = similarity[:, first] = np.average(
            similarity[pair], axis=0, weights=sizes[pair]
        )
        sizes[pair], cluster_ids[cluster_ids == second] = (
            sizes[pair].sum(),
            np.inf,
        ), first
    return {
        row.lang: centroids[cluster_id].lang
        for row, cluster_id in zip(centroids, cluster_ids)
    }


def _compute_centroid(examples: pa.Table) -> pa.Table:
    """Compute the L2-normalized centroid of one language's feature vectors."""
    indices, values = (
        examples[name].combine_chunks().flatten().to_numpy()
        for name in ("slots", "amounts")
    )
    total = np.bincount(indices, values, _NUM_FEATURES).astype(np.float32)
    return pa.table(
        {
            "lang": examples["lang"][:1],
            "profile": [(total / np.linalg.norm(total)).tobytes()],
        }
    )


def _train_classifiers(
    examples: DataFrame, class_pairs: list[tuple[list[str], list[str]]]
) -> list[np.ndarray]:
    """Train a binary SVM for each pair of language lists and return the weight vectors."""
    if not class_pairs:
        return []
    label_rows = [
        {"contest": pair_id, "lang": language, "sign": sign}
        for pair_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    training_df = examples.join(
        broadcast(
            examples.sparkSession.createDataFrame(pa.Table.from_pylist(label_rows))
        ),
        "lang",
    )
    weights_df = training_df.groupBy("contest").applyInArrow(
        _fit_svm, "contest long, weights binary"
    )
    return [
        np.frombuffer(row.weights, np.float32) for row in sorted(weights_df.collect())
    ]


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent."""
    examples = examples.sort_by([("draw", "ascending"), ("sign", "ascending")])
    feature_indices, offsets = flatten_list_column(examples["slots"].combine_chunks())
    feature_values, _ = flatten_list_column(examples["amounts"].combine_chunks())
    signed_values = feature_values.to_numpy() * np.repeat(
        examples["sign"].to_numpy().astype(np.float32), np.diff(offsets)
    )
    rows = list(
        zip(
            np.split(feature_indices.to_numpy(), offsets[1:-1]),
            np.split(signed_values, offsets[1:-1]),
        )
    )
    weights = np.zeros(_NUM_FEATURES, np.float32)
    multipliers = [0.0] * len(rows)
    ridge = 0.5 / _ERROR_COST
    for _ in range(_EPOCHS):
        for i, (indices, values) in enumerate(rows):
            gradient = (
                float(weights.take(indices) @ values) - 1 + ridge * multipliers[i]
            )
            if step := max(-multipliers[i], -gradient / (1 + ridge)):
                multipliers[i] += step
                weights[indices] += step * values
    return pa.table(
        {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
    )


def _build_training_examples(batches: Batches) -> Batches:
    """Yield sparse feature vectors for each text and its snippets, with a pseudorandom sort key in ``draw``."""
    for batch in batches:
        texts = [
            snippet
            for text in batch["text"].to_pylist()
            for snippet in _with_snippets(text)
        ]
        languages = batch["lang"].take(
            np.arange(len(texts)) // (1 + len(_SNIPPET_WORDS))
        )
        sort_keys = np.array(
            [xxhash.xxh32_intdigest(text.encode()) for text in texts], np.int64
        )
        texts = pa.array(texts, pa.string())
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES, _ROW_BYTES):
            features = _extract_features(texts[chunk])
            nonzero_indices = np.nonzero(features)
            offsets = lengths_to_offsets(np.count_nonzero(features, axis=1))
            yield pa.record_batch(
                {
                    "lang": languages[chunk],
                    "draw": sort_keys[chunk],
                    "slots": build_list_column(
                        offsets, nonzero_indices[1].astype(np.int32)
                    ),
                    "amounts": build_list_column(offsets, features[nonzero_indices]),
                }
            )


def _with_snippets(text: str) -> list[str]:
    words = text.split()
    rng = np.random.default_rng(xxhash.xxh32_intdigest(text.encode()))
    starts = (rng.integers(max(1, len(words) - size + 1)) for size in _SNIPPET_WORDS)
    return [
        text,
        *(
            " ".join(words[start : start + size])
            for start, size in zip(starts, _SNIPPET_WORDS)
        ),
    ]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of hashed 1- to 4-byte n-grams.

    Case, digits and punctuation carry little signal about the language and are ignored.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), "   ", ""
    )
    data, offsets = flatten_binary_column(padded)
    letters = np.append(_LETTERS_ONLY[data], np.full(3, _SPACE_BYTE, np.uint8))
    # No n-gram starts with two spaces, so the padding prevents n-grams from crossing text boundaries.
    starts = np.flatnonzero(
        (letters[:-3] != _SPACE_BYTE) | (letters[1:-2] != _SPACE_BYTE)
    )
    row_offsets = (
        offsets_to_parent_indices(np.searchsorted(starts, offsets)) * _NUM_FEATURES
    )
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.int64)
    ngrams = np.zeros(len(starts), np.uint32)
    for byte_offset in range(4):
        ngrams = ngrams << 8 | letters[byte_offset:][starts]
        feature_indices = ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
        counts += np.bincount(row_offsets + feature_indices, minlength=len(counts))
    counts = counts.reshape(len(texts), _NUM_FEATURES).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
