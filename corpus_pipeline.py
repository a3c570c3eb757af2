"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result to the shared folder before the next one starts, so a lost
executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, language, near_duplicates, packing, secret_scan
from salesmart.llm.shared import read_table, small_batches, stored, unused


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that ``lang`` names somewhere; a null ``lang`` is filled in.

    Texts without letters and texts unlike every known language go."""
    small_batches(spark)
    return language.keep_known(docs, language.learn_languages(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates: one with the group's least ``doc_id``.

    Rows may repeat an id or have none, so each gets a number of its own, which is
    stored with it: numbers given anew on each reading could differ."""
    small_batches(spark)
    row = unused("row", docs.columns)
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = near_duplicates.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    own = stored(groups.select(F.col("doc_id").alias("row"), "component_id")
                 .join(rows.select(F.col(row).alias("row"), "doc_id"), "row"), "groups")
    first = own.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    copies = stored(own.join(first, "row", "left_anti").select(F.col("row").alias(row)), "copies")
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    small_batches(spark)
    clean = decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))
    return _counted(clean)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with secrets masked."""
    small_batches(spark)
    return _counted(secret_scan.redact(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    small_batches(spark)
    # The same workers have run the stages before, so they keep fewer words.
    return packing.pack_documents(docs, most_bytes=50_000_000)


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` as the text now is."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
