"""Trends over the feed: rising description words and repositories gaining stars.

Both are grouped aggregates with map-side combining (conditional sums per
word; first and latest sighting per repository), followed by a top-k whose
partial group limit trims before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.operators.ranking import top_k

# Batches that make up the recent span of a word trend.
RECENT_BATCHES = 15
# Occurrences a word needs in the recent span to be reported.
MIN_RECENT = 3


def word_trends(batch_words: DataFrame, recent_batches: int = RECENT_BATCHES,
                min_recent: int = MIN_RECENT, k: int = 10) -> DataFrame:
    """Words whose share of a language's words rose most in the latest batches.

    `batch_words` is (batch_end, language, word, word_count). The recent span
    is the `recent_batches` latest batch ends holding a word; the earlier span
    is everything before. share_change is the recent share minus the earlier
    share (0 when there is no earlier span).
    """
    ends = batch_words.select("batch_end").distinct().orderBy(F.col("batch_end").desc()).limit(recent_batches)
    cutoff = ends.agg(F.min("batch_end")).first()[0]
    recent = F.col("batch_end") >= F.lit(cutoff)
    per_word = batch_words.groupBy("language", "word").agg(
        F.sum(F.when(recent, F.col("word_count")).otherwise(0)).alias("recent_count"),
        F.sum(F.when(~recent, F.col("word_count")).otherwise(0)).alias("earlier_count"))
    totals = per_word.groupBy("language").agg(
        F.sum("recent_count").alias("recent_total"), F.sum("earlier_count").alias("earlier_total"))
    shares = (per_word.join(totals, "language")
              .withColumn("recent_share", F.col("recent_count") / F.col("recent_total"))
              .withColumn("earlier_share", F.when(F.col("earlier_total") > 0,
                                                   F.col("earlier_count") / F.col("earlier_total"))
                          .otherwise(F.lit(0.0)))
              .withColumn("share_change", F.col("recent_share") - F.col("earlier_share"))
              .where((F.col("recent_count") >= min_recent) & (F.col("share_change") > 0)))
    ranked = top_k(shares, ["language"], [F.col("share_change").desc(), F.col("word").asc()], k)
    return ranked.select("language", F.col("rank").cast("int"), "word",
                         F.col("recent_count").cast("bigint"), F.col("earlier_count").cast("bigint"),
                         "recent_share", "earlier_share", "share_change")


def star_movers(sightings: DataFrame, languages: list[str], k: int = 10) -> DataFrame:
    """Repositories whose star count grew most from their first to their latest sighting.

    First and latest are by observation time, then seq. A repository belongs to
    the language of its latest sighting; only repositories of `languages` with
    a gain above zero are ranked.
    """
    s = sightings.where(F.col("language").isNotNull())
    order = F.struct("observed_at", "seq")
    per_repo = s.groupBy("full_name").agg(
        F.min(F.struct(order.alias("o"), F.col("stars").alias("stars"))).alias("first"),
        F.max(F.struct(order.alias("o"), F.col("stars").alias("stars"), F.col("language").alias("language")))
        .alias("last"))
    moved = per_repo.select(
        F.col("last.language").alias("language"), "full_name",
        F.col("first.stars").alias("first_stars"), F.col("last.stars").alias("last_stars"),
        (F.col("last.stars") - F.col("first.stars")).alias("gain"),
        F.col("first.o.observed_at").alias("first_seen"), F.col("last.o.observed_at").alias("last_seen"))
    moved = moved.where(F.col("language").isin(languages) & (F.col("gain") > 0))
    ranked = top_k(moved, ["language"], [F.col("gain").desc(), F.col("full_name").asc()], k)
    return ranked.select("language", F.col("rank").cast("int"), "full_name", "first_stars", "last_stars",
                         "gain", "first_seen", "last_seen")
