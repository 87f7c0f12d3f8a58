"""Corpus jobs: each applies one operator to a folder of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.llm import (
    byte_tokens, decontaminate, jaccard_join, language, line_dedup, packing, phrases, secrets, sharding, surrogates, tokens,
    topk_search, warc,
)
from lapselens.llm.common import written
from lapselens.runtime import new_work_dir
from lapselens.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's token pieces in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Token pieces of ``docs`` and their places in sequences."""
    pieces = written(tokens.token_pieces(docs, tokens.tokenizer_file(), SEQUENCE_TOKENS), "pieces")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def dedupe_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of 40 or more characters that five or more documents share stay in one of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.keep_lines(docs, line_dedup.repeated_lines(docs))
    text = F.coalesce(F.col("text"), F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in eight shards by id, and where they would go with a ninth."""
    docs = read_table(spark, data_dir, "documents")
    tree = sharding.even_tree(8)
    placed = sharding.assign_shards(docs, tree, grown=sharding.with_region(tree, "region2", 8))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a network that never saw the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = language.fit_language_model(docs.where(~held_out))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.predict_language(docs, network, keep=("doc_id", "held_out"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, by inner product in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").where(topk_search.usable_vector(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = vectors.select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return topk_search.search_top_k(vectors.where(F.col("id") % 50 == 0), vectors, 5)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC records and read back."""
    path = new_work_dir(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)

    def page(record: str) -> Column:
        return F.regexp_extract(record, "^<urn:page:(-?[0-9]+):", 1).cast("long")

    return warc.read_archive(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat at least half of a benchmark item, with the item and the score."""
    docs = read_table(spark, data_dir, "documents")
    return decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of 90 percent common three-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=90)


def replace_personal_data(spark: SparkSession, data_dir: str, key: str = "change-me") -> DataFrame:
    """Documents with every piece of personal data replaced; pass your own secret ``key``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, key)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents; the source of a document is its path."""
    return secrets.scan_secrets(read_table(spark, data_dir, "documents"), path_col="source")


def find_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 word pairs and triples of each language that hold together best."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level tokens, and a digest of their decoded bytes."""
    ranks = byte_tokens.rank_file()
    encoded = byte_tokens.encode_texts(read_table(spark, data_dir, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return byte_tokens.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
