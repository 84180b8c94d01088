"""Approximate figures for feeds too large to count exactly.

Distinct repositories come from one theta sketch per group, which is exact for
small groups. Star quantiles use `percentile_approx`. Heavy-hitter words come from
one sketch of frequent items per language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches keep 2 to this power hashes: exact up to about that many values, then within about 1 %.
SKETCH_LOG_SIZE = 14
# Rank accuracy of the quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Estimated number of distinct values of `col` per group, as `approx`."""
    summaries = batch_summaries(df, keys, col)
    return summaries.select(*keys, F.theta_sketch_estimate("summary").cast("double").alias("approx"))


def approx_quantiles(df: DataFrame, keys: list[str], col: str, probs: dict[str, float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantiles of `col` per group from `percentile_approx` sketches."""
    pct = F.percentile_approx(col, list(probs.values()), accuracy)
    out = df.groupBy(*keys).agg(pct.alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(probs)])


def heavy_hitters(words: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """The words that make up at least a `phi` share of their language's words, from one sketch per language.

    `words` has a row (language, word) for each occurrence. The sketch tracks a fixed number of words however large
    the vocabulary is. Counts are off by less than `eps` times the language's words, and no word with a share below
    `phi - eps` is listed.
    """
    # A sketch that tracks this many words is off by at most a quarter of eps.
    tracked = int(3.5 / (eps / 4))
    most = int(1 / (phi - eps)) + 1
    found = words.groupBy("language").agg(F.count(F.lit(1)).alias("n"),
                                          F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"))
    return (found.select("language", "n", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.lit(phi - eps / 2) * F.col("n"))
            .select("language", F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est_count")))


def batch_summaries(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """One small summary of the distinct values of `col` per group, as `summary`, for `distinct_over_span`.

    Sketches pass over empty strings, so each value gets a character in front.
    """
    return df.groupBy(*keys).agg(F.theta_sketch_agg(F.concat(F.lit("="), F.col(col)), SKETCH_LOG_SIZE).alias("summary"))


def distinct_over_span(summaries: DataFrame, last: int, span: int = 60) -> DataFrame:
    """After every batch up to number `last`: the distinct values of the `span` batches that end with it, as `approx`.

    `summaries` has batch (its number), language and summary. First whole blocks of batches are merged, then each span
    is put together from few blocks and single batches, so a summary is not sent out once for every batch of the span.
    """
    size = max(1, int(span ** 0.5))
    block = F.floor(F.col("batch") / size)
    blocks = summaries.groupBy(block.alias("block"), "language").agg(F.theta_union_agg("summary", SKETCH_LOG_SIZE).alias("summary"))
    # A block counts whole for the batches whose span covers it; for the others its batches count one by one.
    whole = (F.col("block") * size + size - 1, F.col("block") * size + span - 1)
    parts = blocks.select("language", "summary", F.explode(F.sequence(*whole)).alias("end"))
    start = block * size
    before = F.when(F.col("batch") <= start + size - 2, F.sequence(F.col("batch"), start + size - 2))
    after = F.when(F.col("batch") > start, F.sequence(start + span, F.col("batch") + span - 1))
    none = F.array().cast("array<bigint>")
    ends = F.concat(F.coalesce(before, none), F.coalesce(after, none))
    single = summaries.select("language", "summary", F.explode(ends).alias("end"))
    return (parts.unionByName(single).where(F.col("end") <= last).groupBy("end", "language")
            .agg(F.theta_sketch_estimate(F.theta_union_agg("summary", SKETCH_LOG_SIZE)).cast("double").alias("approx")))
