"""Prepare a corpus for training: from raw documents to packed token sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept, and the folder of tables, and returns
documents again; the last returns the packed pieces.  ``run`` writes what
each step returns to the shared checkpoint folder, so a lost executor repeats
one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.llm import decontaminate, jaccard_join, jobs, language, line_dedup
from lapselens.llm.common import written
from lapselens.runtime import small_side
from lapselens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without any identifiable language and fill in missing language labels.

    Where no document has a label, only texts without a letter are dropped.
    """
    network = language.fit_language_model(docs)
    if not network.languages:
        return docs.where(language.has_letter(F.col("text")))
    found = language.predict_language(docs, network, keep=tuple(docs.columns))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each line that many documents share in one of them only; documents left without text go."""
    kept = line_dedup.keep_lines(docs, line_dedup.repeated_lines(docs))
    kept = kept.where((F.col("n_dropped") == 0) | F.trim("text").isNotNull() & (F.trim("text") != ""))
    length = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length.cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and no row twice."""
    groups = jaccard_join.near_duplicates(docs, words=5, percent=80)
    repeats = small_side(groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id"))
    kept = docs.join(repeats, "doc_id", "left_anti").select(docs.columns)
    # Only rows that share an id are moved to compare their texts.
    shared = small_side(groups.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id"))
    return kept.join(shared, "doc_id", "left_anti").select(docs.columns).union(
        kept.join(shared, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(small_side(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of the remaining documents' tokens in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
