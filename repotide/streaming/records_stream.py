"""The records stream: sightings (or response items) to signed record changes,
and the running dashboard figures kept beside them.

Each micro-batch writes, keyed by its batch id:
  changes/   signed record changes from the first-sighting state
  totals/    records per language so far
  words/     word counts per tracked language so far, in layers (see `layers`)
  batches/   signed changes of records and stars per (batch_end, language)
  newest/    records and stars per language of the newest 60-second batch
  top/       the top words after this micro-batch
  snapshots/ the six dashboard payloads after this micro-batch
Running figures build on those of the micro-batch before, so a retried
micro-batch replaces its own folder and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.batches import batch_end, minute_index
from repotide.functions.text import wire_description
from repotide.operators import metrics, panels
from repotide.operators import words as wd
from repotide.sources import responses as rs
from repotide.sources.tables import read_stream_table
from repotide.streaming.common import (RunningTable, add_up, for_each_nonempty, read_batches, read_latest,
                                       run_available, write_batch)
from repotide.streaming.dedup import best_sightings, changed_records, timely_sightings
from repotide.streaming.layers import WordCounts

RECORD_VALUES = ["seq", "poll_id", "observed_us", "full_name", "language", "stars", "description", "pushed_us"]
ITEM_VALUES = ["response_id", "item_index", "poll_id", "observed_us", "full_name", "language", "stars",
               "description", "pushed_us", "query_language"]

# What makes a sighting the best of its epoch and name, least first.
SIGHTING_ORDER = ["poll_id", "p_null", "p_push", "seq"]
ITEM_ORDER = ["poll_id", "p_null", "p_push", "p_page", "query_language", "response_id", "item_index"]

OUTPUTS_ALL = ("totals", "words", "batches", "snapshots")
# Schemas of the signed change tables, for reading them before any batch wrote one.
CHANGE_SCHEMAS = {
    "seq": "sign int, seq bigint, poll_id bigint, observed_us bigint, full_name string, language string, "
           "stars bigint, description string, pushed_us bigint",
    "response_id": "sign int, response_id bigint, item_index int, poll_id bigint, observed_us bigint, "
                   "full_name string, language string, stars bigint, description string, pushed_us bigint, "
                   "query_language string",
}


def _sighting_candidates(stream: DataFrame, polls_per_epoch: int) -> DataFrame:
    s = stream.where(F.col("language").isNotNull())
    return s.select(
        F.floor(F.col("poll_id") / F.lit(polls_per_epoch)).cast("bigint").alias("epoch"),
        "seq", "poll_id", F.unix_micros("observed_at").alias("observed_us"), "full_name", "language",
        "stars", wire_description("description").alias("description"),
        F.unix_micros("pushed_at").alias("pushed_us"),
        F.col("pushed_at").isNull().cast("int").alias("p_null"),
        F.coalesce(-F.unix_micros("pushed_at"), F.lit(0)).alias("p_push"), "observed_at")


def _preference(order: list[str]):
    """The values of `order` for a stored record, given the name of a struct that holds it."""
    def of(record: str) -> Column:
        pushed = F.col(f"{record}.pushed_us")
        derived = {"p_null": lambda: pushed.isNull().cast("int"), "p_push": lambda: F.coalesce(-pushed, F.lit(0)),
                   "p_page": lambda: rs.page_rank(f"{record}.query_language")}
        return F.struct(*[(derived[c]() if c in derived else F.col(f"{record}.{c}")).alias(c) for c in order])
    return of


def _item_candidates(stream: DataFrame, polls_per_epoch: int) -> DataFrame:
    items = rs.scan_items(stream).where(F.col("language").isNotNull())
    return items.select(
        F.floor(F.col("poll_id") / F.lit(polls_per_epoch)).cast("bigint").alias("epoch"),
        "response_id", "item_index", "poll_id", F.unix_micros("observed_at").alias("observed_us"),
        "full_name", "language", "stars", wire_description("description").alias("description"),
        F.unix_micros("pushed_at").alias("pushed_us"), "query_language",
        F.col("pushed_at").isNull().cast("int").alias("p_null"),
        F.coalesce(-F.unix_micros("pushed_at"), F.lit(0)).alias("p_push"),
        rs.page_rank().alias("p_page"), "observed_at")


BATCHES_SCHEMA = f"batch_end timestamp, language string, n bigint, star_sum {metrics.STAR_SUM}"
BATCH_KEYS = ["batch_end", "language"]


def totals_table(root: str) -> RunningTable:
    """Records per language after every micro-batch."""
    return RunningTable(root, "totals", ["language"], ["n"], "language string, n bigint")


def _word_changes(changes: DataFrame) -> DataFrame:
    return wd.words(changes, keep=("sign",)).select("language", "word", F.col("sign").cast("bigint").alias("n"))


def _batch_changes(changes: DataFrame) -> DataFrame:
    return (changes.withColumn("batch_end", batch_end(F.timestamp_micros("observed_us"))).groupBy(*BATCH_KEYS)
            .agg(F.sum("sign").cast("bigint").alias("n"),
                 metrics.star_sum(F.col("sign") * F.col("stars").cast("decimal(19,0)")).alias("star_sum")))


def _write_newest(changes: DataFrame, root: str, batch_id: int) -> None:
    """Keep the figures of the newest 60-second batch that holds records."""
    spark = changes.sparkSession
    before = read_latest(spark, root, "newest", BATCHES_SCHEMA, batch_id)
    known = before.agg(F.max(minute_index("batch_end"))).first()[0]
    figures = add_up(before.unionByName(changes), BATCH_KEYS, ["n", "star_sum"])
    newest = figures.agg(F.max(minute_index("batch_end"))).first()[0]
    if known is not None and (newest is None or newest < known):
        # Late rows took back every record of the newest batch: an older one is the newest again.
        figures = add_up(read_batches(spark, root, "batches", BATCHES_SCHEMA), BATCH_KEYS, ["n", "star_sum"])
        newest = figures.agg(F.max(minute_index("batch_end"))).first()[0]
    write_batch(figures.where(minute_index("batch_end") == F.lit(newest)), root, "newest", batch_id)


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Records per language after the latest micro-batch."""
    return totals_table(root).current(spark).withColumnRenamed("n", "repo_count")


def running_words(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences per tracked language after the latest micro-batch."""
    return WordCounts(root).current(spark).withColumnRenamed("n", "word_count")


def batch_figures(spark: SparkSession, root: str) -> DataFrame:
    """Records and star sums per (batch_end, language), summed over all micro-batches."""
    return (add_up(read_batches(spark, root, "batches", BATCHES_SCHEMA), BATCH_KEYS, ["n", "star_sum"])
            .withColumnRenamed("n", "repo_count"))


def records_of(spark: SparkSession, root: str, key: list[str], columns: list[str]) -> DataFrame:
    """Current records: changes whose additions were never retracted."""
    ch = read_batches(spark, root, "changes", CHANGE_SCHEMAS[key[0]])
    net = ch.groupBy(*key).agg(F.sum("sign").alias("_net")).where(F.col("_net") > 0)
    adds = ch.where(F.col("sign") > 0).dropDuplicates(key)
    return adds.join(net, key, "left_semi").select(*columns)


def run_records_stream(spark: SparkSession, source_folder: str, root: str, table: str = "repo_sightings",
                       outputs: tuple[str, ...] = OUTPUTS_ALL, max_files_per_trigger: int | None = None,
                       print_results: bool = False, polls_per_epoch: int = 4,
                       interval: str | None = None, retention: str | None = None):
    """Process the input of `table` in `source_folder`, resuming from `root`'s checkpoint.

    By default everything available is processed and the call returns; with
    `interval` (such as "60 seconds", the dashboard's batch length) the stream
    keeps running and the started query is returned. With `retention`
    rows that come later than that are dropped, and no first-sighting state is kept (see `timely_sightings`).
    """
    stream = read_stream_table(spark, source_folder, table, max_files_per_trigger)
    if table == "repo_sightings":
        records, schema = _sighting_candidates(stream, polls_per_epoch), CHANGE_SCHEMAS["seq"]
        order, values = SIGHTING_ORDER, RECORD_VALUES
    else:
        records, schema = _item_candidates(stream, polls_per_epoch), CHANGE_SCHEMAS["response_id"]
        order, values = ITEM_ORDER, ITEM_VALUES
    if retention is None:
        records = best_sightings(records, "epoch", "full_name", order, values)

    totals, words = totals_table(root), WordCounts(root)
    with_newest = print_results or "snapshots" in outputs

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if retention is None:
            batch = changed_records(batch, root, schema, batch_id)
        else:
            best = timely_sightings(batch, root, batch_id, retention, "epoch", "full_name", order, values)
            batch = changed_records(best, root, schema, batch_id, order=_preference(order))
        if "totals" in outputs:
            totals.add(batch.groupBy("language").agg(F.sum("sign").cast("bigint").alias("n")), batch_id)
        if with_newest or "batches" in outputs:
            write_batch(_batch_changes(batch), root, "batches", batch_id)
        if "words" in outputs:
            words.add(_word_changes(batch), batch_id)
        if with_newest:
            _write_newest(_batch_changes(batch), root, batch_id)
        if "snapshots" in outputs:
            write_batch(panels.panel_payloads(*_panel_inputs(session, root, batch_id)), root, "snapshots", batch_id)
        if print_results:
            print_batch(session, root, batch_id)

    writer = records.writeStream.outputMode("update" if retention is None else "append")
    return run_available(writer.foreachBatch(for_each_nonempty(handle, persist=retention is None)), f"{root}/checkpoint", interval)


def _panel_inputs(spark: SparkSession, root: str, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Totals, newest batch figures and top words as of micro-batch `batch_id`."""
    return (spark.read.parquet(f"{root}/totals/batch_id={batch_id}").withColumnRenamed("n", "repo_count"),
            spark.read.parquet(f"{root}/newest/batch_id={batch_id}").withColumnRenamed("n", "repo_count"),
            spark.read.parquet(f"{root}/top/batch_id={batch_id}"))


def print_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Print the six panels as of the newest 60-second batch, each under its time: ten rows of words, else twenty."""
    totals, last, tops = _panel_inputs(spark, root, batch_id)
    time = last.agg(F.date_format(F.max("batch_end"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    shown = {
        "totals": (panels.order_by_count(totals), 20),
        "Q2": (last.select("language", (metrics.CAPACITY - F.col("repo_count")).alias("count"))
               .orderBy("count", "language"), 20),
        "average stars": (last.select("language", metrics.mean_stars().alias("star_average"))
                          .orderBy("language"), 20),
        **{f"{lang} words": (tops.where(F.col("language") == lang).orderBy("rank"), 10)
           for lang in wd.TRACKED_LANGUAGES},
    }
    for name, (panel, rows) in shown.items():
        print(f"----------- {time}: {name} -----------")
        panel.show(rows, truncate=False)
