"""Laws the figures obey, checked on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from repotide.operators import records as rec
from repotide.plans import sightings as job
from tests.conftest import scale_folder, spark_rows

FOLDER = "odd"


def test_records_are_idempotent_and_unique(spark):
    records = job.sightings_to_records(spark, scale_folder(FOLDER))
    again = rec.sightings_to_records(records)
    assert spark_rows(again)[1] == spark_rows(records)[1]
    dupes = (records.groupBy(F.floor(F.col("poll_id") / 4), "full_name").count().where("count > 1").count())
    assert dupes == 0


def test_batch_counts_sum_to_running_counts(spark):
    folder = scale_folder(FOLDER)
    summed = job.batch_counts(spark, folder).groupBy("language").agg(F.sum("repo_count").alias("repo_count"))
    assert spark_rows(summed)[1] == spark_rows(job.running_counts(spark, folder))[1]


def test_complement_plus_count_is_capacity(spark):
    folder = scale_folder(FOLDER)
    joined = job.batch_complement(spark, folder).join(job.batch_counts(spark, folder), ["batch_end", "language"])
    assert joined.where(F.col("complement") + F.col("repo_count") != 150).count() == 0


def test_batch_word_counts_sum_to_running(spark):
    folder = scale_folder(FOLDER)
    summed = job.batch_word_counts(spark, folder).groupBy("language", "word").agg(
        F.sum("word_count").alias("word_count"))
    assert spark_rows(summed)[1] == spark_rows(job.running_word_counts(spark, folder))[1]


def test_history_ends_at_running_figures(spark):
    folder = scale_folder(FOLDER)
    hist = job.running_state_history(spark, folder)
    last = hist.agg(F.max("batch_end")).first()[0]
    at_last = hist.where(F.col("batch_end") == last).select("language", "repo_count")
    assert spark_rows(at_last)[1] == spark_rows(job.running_counts(spark, folder))[1]
    words = job.top_words_history(spark, folder)
    last_words = words.where(F.col("batch_end") == last).select("language", "rank", "word", "word_count")
    assert spark_rows(last_words)[1] == spark_rows(job.top_words(spark, folder))[1]


def test_lines_split_back_into_records(spark):
    folder = scale_folder(FOLDER)
    lines = job.line_sink(spark, folder)
    parts = lines.select("seq", F.split("value", ",", -1).alias("p"))
    records = job.sightings_to_records(spark, folder)
    joined = parts.join(records, "seq")
    mismatched = joined.where(
        (F.size("p") != 3) | (F.col("p")[0] != F.col("language")) |
        (F.col("p")[1] != F.col("stars").cast("string")) | (F.col("p")[2] != F.col("description")))
    # Languages are the only field that may hold a comma; the law covers the rest.
    assert mismatched.where(~F.col("language").contains(",")).count() == 0


@pytest.mark.parametrize("partitions", ["1", "3"])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    folder = scale_folder(FOLDER)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    want = [spark_rows(f(spark, folder))[1] for f in (job.top_words, job.batch_language_metrics, job.rank_words)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = [spark_rows(f(spark, folder))[1] for f in (job.top_words, job.batch_language_metrics, job.rank_words)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == want


def test_results_do_not_depend_on_session_time_zone(spark):
    from repotide.plans import lines as line_jobs
    from repotide.plans import responses as response_jobs

    folder = scale_folder("sf0.001")
    jobs = (job.batch_time_label, job.run_summary, job.panel_payload, response_jobs.search_response_scan,
            line_jobs.dashboard_batch_panels)

    def as_text(df):
        cols = [F.unix_micros(c).cast("string") if t == "timestamp" else F.col(c).cast("string")
                for c, t in df.dtypes]
        return sorted(tuple(r) for r in df.select(*cols).collect())

    before = spark.conf.get("spark.sql.session.timeZone")
    want = [as_text(f(spark, folder)) for f in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [as_text(f(spark, folder)) for f in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want
