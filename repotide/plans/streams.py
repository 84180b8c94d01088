"""Streaming jobs run to completion over the landed tables.

Each job streams the table file (or a folder of landed part files) with an
available-now trigger, keeping its checkpoint and outputs in a fresh folder
below the cluster's checkpoint root, and returns its final result. Running a
job again on the same folder and checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.operators import panels
from repotide.operators.metrics import mean_stars
from repotide.session import new_work_dir
from repotide.streaming import lines_stream, live, records_stream, sightings_streams
from repotide.streaming.common import last_written, read_batches, read_latest


def records_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current records of a record stream, read from its signed changes."""
    cols = [F.col("seq"), F.col("poll_id"), F.timestamp_micros("observed_us").alias("observed_at"),
            F.col("full_name"), F.col("language"), F.col("stars"), F.col("description"),
            F.timestamp_micros("pushed_us").alias("pushed_at")]
    return records_stream.records_of(spark, root, ["seq"], records_stream.RECORD_VALUES).select(*cols)


def stream_sightings_to_records(spark: SparkSession, folder: str, root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Records kept continuously from the sightings feed, with first-sighting state."""
    root = root or new_work_dir(spark, "stream_records")
    records_stream.run_records_stream(spark, folder, root, outputs=(), max_files_per_trigger=max_files_per_trigger)
    return records_from_changes(spark, root)


def stream_search_responses(spark: SparkSession, folder: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Records kept continuously from landed response files, with first-sighting state."""
    root = root or new_work_dir(spark, "stream_responses")
    records_stream.run_records_stream(spark, folder, root, table="search_responses", outputs=(),
                                      max_files_per_trigger=max_files_per_trigger)
    key = ["response_id", "item_index"]
    recs = records_stream.records_of(spark, root, key, records_stream.ITEM_VALUES)
    return recs.select("response_id", "item_index", "poll_id",
                       F.timestamp_micros("observed_us").alias("observed_at"), "full_name", "language",
                       "stars", "description", F.timestamp_micros("pushed_us").alias("pushed_at"))


def stream_running_counts(spark: SparkSession, folder: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Q1 kept as stream state: records per language after the last micro-batch."""
    root = root or new_work_dir(spark, "stream_totals")
    records_stream.run_records_stream(spark, folder, root, outputs=("totals",),
                                      max_files_per_trigger=max_files_per_trigger)
    return records_stream.running_totals(spark, root)


def checkpointed_totals(spark: SparkSession, folder: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals kept across stops: rerun with the same `root` to resume."""
    return stream_running_counts(spark, folder, root or new_work_dir(spark, "checkpointed_totals"),
                                 max_files_per_trigger)


def stream_top_words(spark: SparkSession, folder: str, root: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The top ten words per tracked language published after the last micro-batch."""
    root = root or new_work_dir(spark, "stream_top_words")
    records_stream.run_records_stream(spark, folder, root, outputs=("words",),
                                      max_files_per_trigger=max_files_per_trigger)
    return read_latest(spark, root, "top", "language string, rank int, word string, word_count bigint")


def stream_batch_metrics(spark: SparkSession, folder: str, root: str | None = None,
                         max_files_per_trigger: int | None = None, capacity: int = 150) -> DataFrame:
    """Per-batch records, Q2 complements and mean stars kept over the record stream."""
    root = root or new_work_dir(spark, "stream_batch_metrics")
    records_stream.run_records_stream(spark, folder, root, outputs=("batches",),
                                      max_files_per_trigger=max_files_per_trigger)
    b = records_stream.batch_figures(spark, root)
    return b.select("batch_end", "language", "repo_count",
                    (F.lit(capacity) - F.col("repo_count")).cast("bigint").alias("complement"),
                    mean_stars().alias("avg_stars"))


def publish_batches(spark: SparkSession, folder: str, root: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The newest published snapshot of each of the six dashboard payloads."""
    root = root or new_work_dir(spark, "publish")
    records_stream.run_records_stream(spark, folder, root, max_files_per_trigger=max_files_per_trigger)
    snapshot = read_latest(spark, root, "snapshots", "panel string, payload string")
    newest = last_written(spark, root, "snapshots")
    return snapshot.select("panel", F.lit(newest).cast("bigint").alias("batch_id"), "payload")


def console_sink(spark: SparkSession, folder: str, root: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Print the six panels under their batch time after every micro-batch; return the final totals panel."""
    root = root or new_work_dir(spark, "console")
    records_stream.run_records_stream(spark, folder, root, outputs=("totals", "words"),
                                      max_files_per_trigger=max_files_per_trigger, print_results=True)
    return panels.order_by_count(records_stream.running_totals(spark, root))


def stream_recently_pushed(spark: SparkSession, folder: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Recently pushed repositories per batch and language, counted over the sightings stream."""
    return sightings_streams.run_recently_pushed(spark, folder, root or new_work_dir(spark, "stream_pushed"),
                                                 max_files_per_trigger)


def repository_catalog(spark: SparkSession, folder: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each repository's latest state and when it was first and last seen, kept current while polls arrive."""
    return sightings_streams.run_catalog(spark, folder, root or new_work_dir(spark, "catalog"), max_files_per_trigger)


def stream_watermarked_batch_counts(spark: SparkSession, folder: str, root: str | None = None,
                                    max_files_per_trigger: int | None = None, delay: str = "10 minutes") -> DataFrame:
    """Records per language and batch on a watermarked stream that drops rows later than `delay`.

    The record stream runs with a retention equal to the delay: the input is
    watermarked on observation time and rows older than the watermark are
    dropped. The stream's state is the watermark alone. Counts are the record deltas per batch.
    """
    root = root or new_work_dir(spark, "stream_watermarked")
    records_stream.run_records_stream(spark, folder, root, outputs=("batches",),
                                      max_files_per_trigger=max_files_per_trigger, retention=delay)
    return records_stream.batch_figures(spark, root).select("batch_end", "language", "repo_count")


def read_line_stream(spark: SparkSession, folder: str, root: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Every wire line landed once in a table by a replayable stream."""
    return lines_stream.run_line_copy(spark, folder, root or new_work_dir(spark, "line_stream"),
                                      max_files_per_trigger)


def stream_parse_lines(spark: SparkSession, folder: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid parsed lines from the parse stream (malformed ones go to its quarantine)."""
    root = root or new_work_dir(spark, "stream_parse")
    lines_stream.run_parse(spark, folder, root, max_files_per_trigger)
    valid = read_batches(spark, root, "valid",
                         "line_id bigint, received_at timestamp, language string, stars bigint, description string")
    return valid.select("line_id", "language", "stars", "description")


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The malformed lines the parse stream in `root` set aside, with reasons."""
    return read_batches(spark, root, "quarantine", "line_id bigint, value string, reason string").drop("batch_id")


def dashboard_stream_job(spark: SparkSession, folder: str, root: str | None = None,
                         max_files_per_trigger: int | None = None, interval: str | None = None) -> DataFrame:
    """Publish and print every batch's panels from the line stream; return those of the newest batch.

    With `interval` (such as "60 seconds") the job goes on until its stream is stopped.
    """
    root = root or new_work_dir(spark, "dashboard")
    lines_stream.run_dashboard(spark, folder, root, max_files_per_trigger, interval=interval).awaitTermination()
    return lines_stream.latest_panels(spark, root)


def live_application(spark: SparkSession, folder: str, root: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """From landed responses over text lines to every batch's six panels, in two streams."""
    return live.run_live(spark, folder, root or new_work_dir(spark, "live"), max_files_per_trigger)
