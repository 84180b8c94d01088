"""Jobs over the wire-line feed, as the analysis stream reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.batches import batch_end, minute_index
from repotide.operators import batch_panels as bp
from repotide.operators import metrics
from repotide.operators import words as wd
from repotide.session import materialize, new_work_dir, path_exists
from repotide.sources import lines as ln
from repotide.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wire_lines")


def parse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each wire line split into language, stars and description, with a validity flag."""
    return ln.parse_lines(_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Route invalid lines to a quarantine table and valid ones to a records table.

    One pass: the parsed lines are written once, partitioned by outcome, so
    `outcome=quarantine` is the quarantine table and `outcome=valid` the
    records passed on.
    """
    parsed = ln.with_parsed_fields(_lines(spark, folder))
    out = new_work_dir(spark, "quarantine")
    (parsed.withColumn("outcome", F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine")))
     .select("outcome", "line_id", "received_at", "value", "reason", "language", "stars", "description")
     .write.partitionBy("outcome").parquet(out))
    schema = "line_id bigint, value string, reason string"
    if not path_exists(spark, f"{out}/outcome=quarantine"):
        # A feed without a single bad line writes no quarantine folder.
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(out)
            .where(F.col("outcome") == "quarantine").select("line_id", "value", "reason"))


def line_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Q1 as the analysis job counts it: valid lines per exact language field."""
    return metrics.running_counts(ln.valid_records(_lines(spark, folder)))


def line_top_words(spark: SparkSession, folder: str, k: int = wd.TOP_WORDS) -> DataFrame:
    """Q4 as the analysis job computes it, from valid lines of the tracked languages."""
    records = ln.valid_records(_lines(spark, folder))
    return wd.top_words(wd.running_word_counts(records), k)


def dashboard_batch_panels(spark: SparkSession, folder: str, capacity: int = metrics.CAPACITY,
                           k: int = wd.TOP_WORDS) -> DataFrame:
    """Publish and print the six panels of every batch of the line feed; return the published table.

    Totals and word lists are running figures published after every batch,
    idle ones included; the Q2 and star panels exist only for batches with
    valid lines.
    """
    valid = ln.valid_records(_lines(spark, folder), keep=("received_at",)) \
        .withColumn("batch_end", batch_end("received_at"))
    # Per-batch figures feed four panels: store them once.
    figures = materialize(valid.groupBy("batch_end", "language").agg(
        F.count(F.lit(1)).alias("n"), metrics.star_sum().alias("star_sum")), "line-batch-stats")
    first, last = figures.agg(F.min(minute_index("batch_end")), F.max(minute_index("batch_end"))).first()
    if first is None:
        return spark.createDataFrame([], bp.PANEL_SCHEMA)
    words = wd.words(valid, keep=("batch_end",)).withColumn("n", F.lit(1).cast("bigint"))
    out = new_work_dir(spark, "batch-panels")
    bp.publish_panels(bp.batch_panels(figures, figures.drop("star_sum"), words, first, last, capacity, k), out)
    published = spark.read.schema(bp.PANEL_SCHEMA).parquet(out)
    published = published.select("batch_end", "panel", "position", "name", "count", "star_average", "time_label")
    bp.print_panels(published)
    return published
