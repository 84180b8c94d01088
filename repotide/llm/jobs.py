"""Corpus jobs over landed tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm import (byte_bpe, decontaminate, exact_dedup, filter_audit, near_dedup, packing, quality, repeats,
                          secret_scan, sharding, topk_search)

SHARDS = 40
QUERY_EVERY = 50


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every 50th embedding with all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", topk_search.quantized(F.col("embedding")).alias("vec"))
    return topk_search.top_k(vectors, F.col("vec_id") % QUERY_EVERY == 0, k=5)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 40 equal shards, with its slot there and its place among 41."""
    text = F.col("text")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.number_slots(sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS), "doc_id")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few 2048-token sequences as best-fit decreasing gives."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return packing.pack(pieces)


def held_out() -> Column:
    """The third of the documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel | None:
    """A quality model fitted on documents, and labels of good ones, outside the held-out third."""
    return quality.fit(docs.where(~held_out()), labels.where(~held_out() & (F.col("quality") == 1)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that learned from the labelled ones outside the held-out third."""
    docs = _table(spark, folder, "documents")
    model = quality_model(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary, decode it again, and report digests of both."""
    return byte_bpe.round_trip_digests(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ratios = secret_scan.train_ratios(secret_scan.labelled_strings(docs))
    found = secret_scan.scan(docs, ratios).select("doc_id", "base_spans", "spans")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}")
              for kind, *_ in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text but for blanks."""
    return exact_dedup.copy_groups(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, directly or over others."""
    return near_dedup.near_groups(_table(spark, folder, "documents"), words=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 20 words or more that occur earlier are removed."""
    return repeats.remove_repeats(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of ten words or more of benchmark items, and of which items."""
    found = decontaminate.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order, and what they lose of good and toxic texts."""
    return filter_audit.audit(filter_audit.find_failures(_table(spark, folder, "documents"), _table(spark, folder, "labels")))
