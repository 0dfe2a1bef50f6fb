"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the previous stage's full output.
All stages except the last preserve the input columns, including any extra ones. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from shelfsift.llm.languages import UNDETERMINED, fit_language_model, identify_languages
from shelfsift.llm.minhash import drop_near_duplicates
from shelfsift.llm.packing import pack_documents
from shelfsift.llm.passages import remove_repeated_passages
from shelfsift.llm.queries import (
    END_OF_DOCUMENT,
    read_corpus_table,
    load_word_tokenizer,
)
from shelfsift.session import materialize

# Below this score, both the language family and the language within it are ambiguous.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no identifiable language.

    The model is trained on rows with a ``lang`` label and applied to all rows. If no rows are labeled,
    every document containing a letter is kept. Duplicate rows and rows with a null id are classified
    like any other row.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_pack_row_struct(docs), model)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return _restore_columns(predictions.filter(is_known), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Documents with no words are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 50-word span and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified documents. Others pass through unchanged, including those with
    null or empty text. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    cleaned = remove_repeated_passages(_pack_row_struct(docs), window=50).filter(
        "n_removed = 0 OR text != ''"
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("row.n_chars"))
        cleaned = cleaned.withColumn("row", col("row").withField("n_chars", n_chars))
    return _restore_columns(cleaned, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks into 2,048-token sequences. Null text is treated as empty.

    Duplicate rows and rows with a null id are packed like any other row.
    """
    chunks = pack_documents(
        docs, load_word_tokenizer(), end_id=END_OF_DOCUMENT, capacity=2048
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting non-text columns in ``row`` to avoid operator column collisions."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))


def _restore_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select(
        *(
            name if name == "text" else col("row")[name].alias(name)
            for name in docs.columns
        )
    )
