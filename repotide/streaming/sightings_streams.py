"""Streams over sightings that need no first-sighting state: recent pushes and the repository catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.batches import batch_end, batch_start
from repotide.operators.catalog import repository_catalog
from repotide.sources.tables import read_stream_table
from repotide.streaming.common import for_each_nonempty, run_available
from repotide.streaming.layers import LayeredTable

CATALOG_SCHEMA = ("full_name string, language string, stars bigint, description string, pushed_at timestamp, "
                  "first_seen timestamp, last_seen timestamp")


def run_recently_pushed(spark: SparkSession, source_folder: str, root: str,
                        max_files_per_trigger: int | None = None, retention: str | None = None) -> DataFrame:
    """Distinct (batch, language, name) of sightings pushed inside their batch, kept in state.

    `dropDuplicates` holds each seen key in the state store, so a name counts
    once per batch and language however its sightings are split over
    micro-batches and restarts. Counting is a read of the landed keys. With
    `retention` a key is remembered only that long past the watermark
    (`dropDuplicatesWithinWatermark`), which bounds the state; rows later than
    the retention are dropped as late.
    """
    s = read_stream_table(spark, source_folder, "repo_sightings", max_files_per_trigger)
    keyed = (s.where(F.col("language").isNotNull())
             .select("language", "full_name", "pushed_at", "observed_at",
                     batch_start("observed_at").alias("batch_start"), batch_end("observed_at").alias("batch_end"))
             .where((F.col("pushed_at") >= F.col("batch_start")) & (F.col("pushed_at") < F.col("batch_end"))))
    keys = ["batch_end", "language", "full_name"]
    if retention is None:
        q = keyed.select(*keys).dropDuplicates(keys)
    else:
        q = (keyed.withWatermark("observed_at", retention)
             .dropDuplicatesWithinWatermark(keys).select(*keys))
    run_available(q.writeStream.format("parquet").option("path", f"{root}/pushed"), f"{root}/checkpoint")
    keys = spark.read.schema("batch_end timestamp, language string, full_name string").parquet(f"{root}/pushed")
    return keys.groupBy("batch_end", "language").agg(F.count(F.lit(1)).alias("pushed_count"))


def newest_entries(rows: DataFrame) -> DataFrame:
    """Of each repository's catalog rows, the one that the latest micro-batch gave."""
    values = [c for c in rows.columns if c != "full_name"]
    return (rows.groupBy("full_name").agg(F.max_by(F.struct(*values), "changed_in").alias("s"))
            .select("full_name", *[F.col(f"s.{c}").alias(c) for c in values]))


def run_catalog(spark: SparkSession, source_folder: str, root: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The repository catalog as stream state; every micro-batch stores just the entries it changed."""
    table = LayeredTable(root, "catalog", f"{CATALOG_SCHEMA}, changed_in bigint", newest_entries)

    def store(changed: DataFrame, batch_id: int) -> None:
        table.add(changed.withColumn("changed_in", F.lit(batch_id).cast("bigint")), batch_id)

    stream = repository_catalog(read_stream_table(spark, source_folder, "repo_sightings", max_files_per_trigger))
    run_available(stream.writeStream.outputMode("update").foreachBatch(for_each_nonempty(store)), f"{root}/checkpoint")
    return table.rows(spark).drop("changed_in")
