"""The operators applied to the tables of a folder.

Each function takes a Spark session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (decontamination, language, lexical_search, licenses, near_duplicates, packing,
                           pseudonyms, quality, secret_scan, token_files, top_k, url_filter, vector_codes)
from salesmart.llm.shared import read_table, remainder, shared_path


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    held_out = remainder("doc_id", 4) == 2
    scored = quality.score_quality(read_table(spark, folder, "documents"),
                                   read_table(spark, folder, "labels"), usable=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the named ones."""
    held_out = remainder("doc_id", 3) == 1
    docs = read_table(spark, folder, "documents")
    model = language.learn_languages(docs, usable=~held_out)
    return language.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat passages of benchmark items."""
    return decontamination.contamination(read_table(spark, folder, "documents"),
                                         read_table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=4)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and reads them back."""
    path = shared_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal values replaced by pseudonyms.

    The key is the setting ``salesmart.pseudonym.key`` (hexadecimal); where it is
    unset, a new one is drawn, so pseudonyms link documents of one run only."""
    key = spark.conf.get("salesmart.pseudonym.key", None)
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"),
                                   bytes.fromhex(key) if key else secrets.token_bytes(32))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector."""
    return top_k.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes for all vectors, with their errors."""
    return vector_codes.vector_codes(read_table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return licenses.license_report(read_table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.ranked_documents(read_table(spark, folder, "documents"),
                                           read_table(spark, folder, "benchmark"))
