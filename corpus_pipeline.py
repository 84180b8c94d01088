"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with all their columns; the last one returns the packed pieces. Stages accept
any extra columns. Rows without a doc_id can't be named as copies and stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm import exact_dedup, near_dedup, packing, quality, secret_scan
from repotide.llm.jobs import quality_model
from repotide.llm.rows import one_row_per_id
from repotide.session import materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.score(F.col("text"), model) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with the same text but for blanks."""
    docs = one_row_per_id(docs)
    named = docs.where("doc_id is not null")
    return _without(docs, exact_dedup.copy_groups(named).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (five-word shingles, similarity of 0.8 or more)."""
    docs = one_row_per_id(docs)
    return _without(docs, near_dedup.near_groups(docs).where("not kept"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret; n_chars follows the text."""
    ratios = secret_scan.train_ratios(secret_scan.labelled_strings(docs))
    found = secret_scan.scan(docs.select("text", F.struct("*").alias("row")), ratios)
    text = secret_scan.redact(F.col("text"), F.col("spans"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.size("spans") > 0, F.char_length(text).cast(kind)).otherwise(F.col("row.n_chars"))
    return found.select([changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, vocabulary))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
