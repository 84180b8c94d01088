"""Per-batch and running per-language figures over records.

All of these are grouped aggregates with map-side partial aggregation, so the
shuffle carries one partial row per key and map task. Their outputs are keyed
by language (a small domain) or by (batch, language), which grows only with
the length of the run, never with the number of sightings in a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.batches import BATCH_SECONDS, batch_end, batch_start

# Q2 as the dashboard computes it: one poll's maximum of three pages of 50.
CAPACITY = 150


# Type of summed stars: holds the sum of any number of 64-bit values.
STAR_SUM = "decimal(38,0)"


def star_sum(stars: Column | str = "stars") -> Column:
    """Sum of star counts that can't overflow."""
    return F.sum((F.col(stars) if isinstance(stars, str) else stars).cast(STAR_SUM)).cast(STAR_SUM)


def mean_stars(total: str = "star_sum", n: str = "repo_count") -> Column:
    """Stars in total over records."""
    return F.col(total).cast("double") / F.col(n)


def with_batches(df: DataFrame, seconds: int = BATCH_SECONDS, ts: str = "observed_at") -> DataFrame:
    """Add batch_start and batch_end of the tumbling batch holding `ts`."""
    return df.withColumn("batch_start", batch_start(ts, seconds)).withColumn(
        "batch_end", batch_end(ts, seconds))


def batch_stats(records: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """(batch_end, language) with record count and star sum, the base of every batch figure."""
    return (with_batches(records.select("observed_at", "language", "stars"), seconds)
            .groupBy("batch_end", "language")
            .agg(F.count(F.lit(1)).alias("repo_count"), star_sum().alias("star_sum")))


def batch_counts(records: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Records per (batch_end, language)."""
    return (with_batches(records.select("observed_at", "language"), seconds)
            .groupBy("batch_end", "language").agg(F.count(F.lit(1)).alias("repo_count")))


def batch_complement(records: DataFrame, capacity: int = CAPACITY,
                     seconds: int = BATCH_SECONDS) -> DataFrame:
    """Capacity minus the records per (batch_end, language); may be negative."""
    return batch_counts(records, seconds).select(
        "batch_end", "language", (F.lit(capacity) - F.col("repo_count")).cast("bigint").alias("complement"))


def batch_avg_stars(records: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Star sum over record count per (batch_end, language)."""
    return batch_stats(records, seconds).select(
        "batch_end", "language", mean_stars().alias("avg_stars"))


def running_counts(records: DataFrame) -> DataFrame:
    """Q1: records per language since the start."""
    return records.groupBy("language").agg(F.count(F.lit(1)).alias("repo_count"))


def running_avg_stars(records: DataFrame) -> DataFrame:
    """Q3 as described: total stars over total records, never a mean of batch means."""
    sums = records.groupBy("language").agg(star_sum().alias("star_sum"), F.count(F.lit(1)).alias("repo_count"))
    return sums.select("language", mean_stars().alias("avg_stars"))


def recently_pushed_counts(sightings: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Q2 as described: distinct names per (batch, language) pushed inside their own batch.

    Runs on sightings with null languages dropped and before epoch dedup; a
    repeated delivery names the same repository, so distinct counting absorbs it.
    """
    s = with_batches(sightings.select("observed_at", "language", "full_name", "pushed_at"), seconds)
    qualifying = s.where((F.col("pushed_at") >= F.col("batch_start")) &
                         (F.col("pushed_at") < F.col("batch_end")) &
                         F.col("language").isNotNull())
    return (qualifying.select("batch_end", "language", "full_name").distinct()
            .groupBy("batch_end", "language")
            .agg(F.count(F.lit(1)).alias("pushed_count")))


def running_state_history(records: DataFrame, seconds: int = BATCH_SECONDS,
                          block_batches: int = 1440) -> DataFrame:
    """Every language's running total after each batch, idle batches included.

    The input is first reduced to one row per (language, batch). Each
    language's batch grid, from its first batch to the last batch of the run,
    is generated block by block, and the running sum is a blocked prefix sum,
    so neither step puts a language's whole run in one task.
    """
    from repotide.operators.scan import minute_grid, running_sum
    from repotide.session import materialize

    # The per-batch counts feed both the spans and the grid join: store them once.
    counts = materialize(batch_counts(records, seconds), "batch-counts")
    # One row per language (a small domain), so the run-wide maximum can be
    # taken with an unpartitioned window over it.
    spans = (counts.groupBy("language")
             .agg(F.min("batch_end").alias("first_end"), F.max("batch_end").alias("lang_last"))
             .withColumn("last_end", F.max("lang_last").over(Window.partitionBy())))
    grid = minute_grid(spans, ["language"], "first_end", "last_end", seconds, block_batches)
    width = seconds * block_batches
    filled = grid.join(counts, ["language", "batch_end"], "left")
    summed = running_sum(filled, ["language"], "batch_end", F.coalesce("repo_count", F.lit(0)),
                         F.floor(F.unix_seconds("batch_end") / width), "running")
    return summed.select("batch_end", "language", F.col("running").cast("bigint").alias("repo_count"))
