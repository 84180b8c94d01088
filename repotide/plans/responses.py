"""Jobs over landed search responses: flattening, carry-forward, ingest, wire lines and the whole dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.batches import batch_end, minute_end, minute_index
from repotide.functions.text import wire_description
from repotide.operators import metrics
from repotide.operators import words as wd
from repotide.operators.panels import HISTORY_POINTS
from repotide.operators.ranking import rank_within
from repotide.session import materialize, new_work_dir
from repotide.sources import responses as rs
from repotide.sources.lines import encode_line, write_lines
from repotide.sources.tables import read_table

INGEST_COLUMNS = ["response_id", "item_index", "poll_id", "observed_at", "full_name",
                  "language", "stars", "description", "pushed_at"]


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_responses")


def search_response_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per item of every landed response that has items."""
    return rs.scan_items(_responses(spark, folder))


def union_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each poll's items numbered in merge order: Java, Python, CSharp pages, then item position."""
    return rs.union_pages(rs.scan_items(_responses(spark, folder)))


def carry_forward_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Items of every response's shown page: its own, or for a failed request the last good page."""
    items = rs.carry_forward_items(_responses(spark, folder))
    return items.select("response_id", "item_index", "poll_id", "query_language",
                        "source_response_id", "full_name")


def ingest_records(items: DataFrame, polls_per_epoch: int = 4) -> DataFrame:
    """Items to records: drop null language, epoch dedup in merge order, clean descriptions."""
    kept = rs.first_items(items, polls_per_epoch)
    return kept.withColumn("description", wire_description("description"))


def carry_forward_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records from responses with failed pages replaced by the last good page."""
    items = rs.carry_forward_items(_responses(spark, folder))
    return ingest_records(items).select(
        "response_id", "item_index", "poll_id", "full_name", "language", "stars", "description", "pushed_at")


def ingest_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten, dedup and clean responses; write the records table and a skip count."""
    responses = _responses(spark, folder)
    records = ingest_records(rs.scan_items(responses)).select(*INGEST_COLUMNS)
    out = new_work_dir(spark, "ingest")
    records.write.parquet(f"{out}/records")
    (responses.agg(F.count(F.when(F.col("items").isNull(), 1)).alias("responses_without_items"))
     .write.json(f"{out}/skipped"))
    return spark.read.schema(records.schema).parquet(f"{out}/records")


def response_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per query language: responses, failed requests, empty pages, items delivered, rate limits."""
    return rs.response_health(_responses(spark, folder))


def wire_lines_of(records: DataFrame) -> DataFrame:
    """Records as numbered wire lines: by poll, newest push (null last), merge order."""
    lines = records.select("poll_id", "pushed_at", "query_language", "response_id", "item_index",
                           encode_line().alias("value"))
    order = [F.col("poll_id").asc(), F.col("pushed_at").desc_nulls_last(), *rs.merge_order()]
    ranked = rank_within(lines, [], order, rank_col="line_no")
    return ranked.select(F.col("line_no").cast("bigint"), "value")


def responses_to_wire_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested records as numbered wire lines in send order, also written as a text folder."""
    items = rs.scan_items(_responses(spark, folder))
    lines = materialize(wire_lines_of(ingest_records(items)), "wire-lines-table")
    write_lines(lines, new_work_dir(spark, "wire_lines"), order=("line_no",))
    return lines


def missed_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Between which polls repositories may have been missed, as a whole page was replaced."""
    return rs.missed_updates(_responses(spark, folder))


ANSWERS_SCHEMA = "section string, language string, batch_end timestamp, rank int, word string, value double"


def responses_to_dashboard(spark: SparkSession, folder: str, points: int = HISTORY_POINTS) -> DataFrame:
    """From landed responses to the dashboard's four answers, published as one table.

    Failed pages show the last good one. The cleaned records are written, and
    totals, mean stars and top words are read from them. Distinct repositories
    pushed within their own batch are counted on the pages of the latest batches alone.
    """
    items = rs.carry_forward_items(_responses(spark, folder))
    out = new_work_dir(spark, "responses-dashboard")
    cleaned = ingest_records(items).select(*INGEST_COLUMNS)
    cleaned.write.parquet(f"{out}/records")
    records = spark.read.schema(cleaned.schema).parquet(f"{out}/records")

    tracked = spark.createDataFrame([(name,) for name in wd.TRACKED_LANGUAGES], "language string")
    ends = [row[0] for row in records.select(minute_index(batch_end("observed_at")).alias("batch")).distinct()
            .orderBy(F.col("batch").desc()).limit(points).collect()]
    latest = F.array(*map(F.lit, ends)).cast("array<bigint>")
    recent = items.where(F.array_contains(latest, minute_index(batch_end("observed_at"))))
    pushed = (tracked.withColumn("batch_end", F.explode(F.transform(latest, minute_end)))
              .join(metrics.recently_pushed_counts(recent.where("full_name is not null")), ["language", "batch_end"], "left"))

    def answer(section: str, rows: DataFrame, value: Column) -> DataFrame:
        given = {"language": F.col("language"), "section": F.lit(section), "value": value}
        given |= {c: F.col(c) for c in ("batch_end", "rank", "word") if c in rows.columns}
        names = [column.split() for column in ANSWERS_SCHEMA.split(", ")]
        return rows.select(*[given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in names])

    stars = (records.where(F.col("language").isin(wd.TRACKED_LANGUAGES) & F.col("stars").isNotNull())
             .groupBy("language").agg(F.avg("stars").alias("mean")))
    answers = [
        answer("totals", tracked.join(metrics.running_counts(records), "language", "left"),
               F.coalesce("repo_count", F.lit(0))),
        answer("stars", stars, F.col("mean")),
        answer("words", wd.top_words(wd.running_word_counts(records)), F.col("word_count")),
        answer("pushed", pushed, F.coalesce("pushed_count", F.lit(0))),
    ]
    reduce(DataFrame.unionByName, answers).write.parquet(f"{out}/answers")
    return spark.read.schema(ANSWERS_SCHEMA).parquet(f"{out}/answers")
