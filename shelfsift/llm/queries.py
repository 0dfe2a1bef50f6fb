"""Queries that run the corpus operators on a directory of tables, each a function of ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding, label) and
``pages`` (page_id, url, html). If an operator's output is large, the query returns a digest instead.
A ``.sql`` file named after a query contains the equivalent DuckDB SQL.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfsift.llm.binary_codes import near_duplicate_vectors
from shelfsift.llm.bpe import BpeTokenizer, decode, encode
from shelfsift.llm.collocations import top_collocations
from shelfsift.llm.languages import fit_language_model, identify_languages
from shelfsift.llm.main_text import extract_main_text
from shelfsift.llm.minhash import near_duplicate_groups
from shelfsift.llm.mixing import mix_sources, repetition_rates, word_count
from shelfsift.llm.neighbours import nearest_neighbours
from shelfsift.llm.packing import pack_documents
from shelfsift.llm.passages import remove_repeated_passages
from shelfsift.llm.phrases import frequent_phrases
from shelfsift.llm.sharding import ShardTree, assign_shards
from shelfsift.operators.rows import aggregate, join_lookup, with_sql
from shelfsift.session import materialize

END_OF_DOCUMENT = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the lowercase BPE tokenizer with end-of-word markers from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return BpeTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def get_query_sql(query_name: str) -> str:
    """Return the DuckDB SQL for the named query."""
    return resources.files(__package__).joinpath(f"{query_name}.sql").read_text("utf-8")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    tokenizer = load_word_tokenizer(tokenizer_dir)
    encoded = encode(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), tokenizer
    ).drop("text")
    return decode(encoded, tokenizer).selectExpr(
        "doc_id",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    documents = read_corpus_table(spark, data_dir)
    return pack_documents(
        documents, load_word_tokenizer(tokenizer_dir), end_id=END_OF_DOCUMENT
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents with an id are ``held_out`` from training."""
    documents = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", "crc32(CAST(doc_id AS string)) % 4 <=> 2 AS held_out"
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, linking pairs with cosine similarity of at least 0.98."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return near_duplicate_vectors(embeddings, threshold=0.98, label_column="label")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs that share at least 85% of their three-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, percent=85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars"
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), window=35
    )
    retained = with_sql(
        cleaned,
        kept=r"trim(regexp_replace(coalesce(text, ''), r'[ \x09-\x0D]{2,}|[\x09-\x0D]', ' '))",
    )
    retained_count_sql = (
        "if(kept = '', 0, octet_length(kept) - octet_length(replace(kept, ' ')) + 1)"
    )
    return retained.selectExpr(
        "doc_id",
        f"n_removed + {retained_count_sql} AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards (two regions of three racks) and report their shard after adding a 25th."""
    tree = ShardTree.regular(regions=2, racks_per_region=3, shards_per_rack=4)
    expanded_tree = tree.grown(tree.shards[-1].region, tree.shards[-1].rack)
    documents = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(documents, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        expanded_tree.place(col("doc_id"))["shard"].alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``taken`` from each document for a mixture 1.5 times the corpus size.

    Source weights cycle through 5, 2 and 1, and no source is included more than twice.
    """
    documents = read_corpus_table(spark, data_dir)
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    rates = repetition_rates(doc_sizes, [5, 2, 1], total_share=1.5, most_repeats=2)
    mixed = mix_sources(doc_sizes, rates, keep_unused=True)
    sampled = aggregate(mixed, ["doc_id", "source", "size"], taken="size * count(copy)")
    return join_lookup(sampled, rates, ["source"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    phrases = frequent_phrases(
        read_corpus_table(spark, data_dir), least_count=30, most_words=4
    )
    return top_collocations(phrases, places=2000, nested_percent=80)
