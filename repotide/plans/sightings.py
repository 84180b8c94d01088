"""Jobs over repository sightings: records, batch and running figures, words, panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.batches import batch_end, minute_end, minute_index, time_of_day_label
from repotide.functions.labels import language_label as attach_label
from repotide.functions.text import clean_description as clean_col
from repotide.functions.text import default_description as default_col
from repotide.operators import catalog, metrics, panels, records as rec, words as wd
from repotide.session import materialize, new_work_dir
from repotide.sources.tables import read_table


def _sightings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "repo_sightings")


def _records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Records of the sightings in `folder`, carrying only `columns` (all when none are named)."""
    return rec.sightings_to_records(_sightings(spark, folder), columns=list(columns) or None)


def _tracked(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_languages").where(F.col("tracked")).select("language")


def write_records(records: DataFrame, path: str) -> DataFrame:
    """Write the records table partitioned by UTC observation day, and read it back.

    Day partitions let later jobs over a time range prune whole folders; the
    day is computed from Unix seconds, so it does not depend on the session
    time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("observed_at") / 86400).cast("int"))
    (records.withColumn("observed_day", day)
     # Hash by (day, block of 64 polls): a busy day spreads over many tasks,
     # each task writes few files, and no sampling pass is needed.
     .repartition("observed_day", F.floor(F.col("poll_id") / 64))
     .write.mode("errorifexists").partitionBy("observed_day").parquet(path))
    # Read with the known schema, so an empty result reads back as empty.
    return records.sparkSession.read.schema(records.schema).parquet(path).select(*records.columns)


# ---- records and their steps -------------------------------------------------

def sightings_to_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, epoch-deduplicated records, written as a table and read back."""
    return write_records(_records(spark, folder), new_work_dir(spark, "records"))


def epoch_dedup(spark: SparkSession, folder: str, polls_per_epoch: int = rec.POLLS_PER_EPOCH) -> DataFrame:
    """The kept sighting of each (epoch, name): lowest poll, then latest push, then lowest seq; descriptions untouched."""
    return rec.epoch_dedup(_sightings(spark, folder), polls_per_epoch).select(
        "seq", "epoch", "full_name", "poll_id")


def drop_null_language(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings that carry a language, one row per delivered seq."""
    kept = rec.drop_null_language(_sightings(spark, folder).select("seq", "poll_id", "full_name", "language"))
    return rec.distinct_deliveries(kept)


def order_by_push_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each sighting's position within its poll, newest push first, ties in merge order."""
    return rec.order_by_push_time(_sightings(spark, folder))


def project_record(spark: SparkSession, folder: str) -> DataFrame:
    """The three wire fields of every sighting (language, stars, description), unchanged."""
    return rec.project_record(_sightings(spark, folder))


def clean_description(spark: SparkSession, folder: str) -> DataFrame:
    """Each sighting's description reduced to ASCII letters and spaces (null stays null)."""
    s = _sightings(spark, folder).select("seq", "description")
    return rec.distinct_deliveries(s).select("seq", clean_col("description").alias("cleaned"))


def default_description(spark: SparkSession, folder: str) -> DataFrame:
    """Each sighting's description with a missing one replaced by a single space."""
    s = _sightings(spark, folder).select("seq", "description")
    return rec.distinct_deliveries(s).select("seq", default_col("description").alias("description_or_blank"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every space-separated piece of each record's description, empty pieces included, with its position."""
    return wd.tokenize(_records(spark, folder, "description")).select(
        "seq", F.col("token_pos").cast("int"), "token")


def drop_empty_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The non-empty words of each record's description, with their original positions."""
    return wd.drop_empty_tokens(wd.tokenize(_records(spark, folder, "description"))).select(
        "seq", F.col("token_pos").cast("int"), "word")


def filter_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose language is a tracked language of the lookup table, matched exactly."""
    return wd.filter_languages(_records(spark, folder, "language"), _tracked(spark, folder)).select("seq", "language")


def drop_blank_description(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked-language records whose description is not the one-space placeholder."""
    kept = wd.drop_blank_description(wd.filter_languages(_records(spark, folder, "description"), _tracked(spark, folder)))
    return kept.select("seq", "language", "description")


def language_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each record language with its display label (C# shows as CSharp); unknown ones keep their value."""
    langs = _records(spark, folder, "language").select("language").distinct()
    return attach_label(langs, read_table(spark, folder, "query_languages")).select("language", "label")


def tumbling_batches(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """The 60-second batch (start and end) holding each record's observation time."""
    return metrics.with_batches(_records(spark, folder, "observed_at"), seconds).select("seq", "batch_start", "batch_end")


def batch_time_label(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """Each batch holding a record, labelled with its end as a UTC HH:MM:SS time of day."""
    ends = metrics.with_batches(_records(spark, folder, "observed_at").select("observed_at"), seconds).select("batch_end").distinct()
    return ends.select("batch_end", time_of_day_label("batch_end").alias("label"))


# ---- batch and running figures ---------------------------------------------

def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per language in each 60-second batch."""
    return metrics.batch_counts(_records(spark, folder, "observed_at"))


def batch_complement(spark: SparkSession, folder: str, capacity: int = metrics.CAPACITY) -> DataFrame:
    """The dashboard's Q2 value per batch and language: capacity minus the batch's record count."""
    return metrics.batch_complement(_records(spark, folder, "observed_at", "stars"), capacity)


def batch_avg_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stars per language within each 60-second batch."""
    return metrics.batch_avg_stars(_records(spark, folder, "observed_at", "stars"))


def running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Q1: records per language since the start."""
    return metrics.running_counts(_records(spark, folder, "language"))


def running_avg_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Q3: total stars over total records per language since the start."""
    return metrics.running_avg_stars(_records(spark, folder, "stars"))


def recently_pushed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct repositories per batch and language pushed inside the batch that saw them."""
    return metrics.recently_pushed_counts(_sightings(spark, folder))


def running_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every language's running record total after each batch, idle batches included."""
    return metrics.running_state_history(_records(spark, folder, "observed_at"))


def all_time_dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per language when a name is kept once for the whole feed (no epoch reset)."""
    kept = rec.epoch_dedup(_sightings(spark, folder), polls_per_epoch=None)
    return metrics.running_counts(kept)


def batch_language_metrics(spark: SparkSession, folder: str, capacity: int = metrics.CAPACITY) -> DataFrame:
    """Every per-batch figure per language: records, Q2 complement, mean stars, recent pushes."""
    stats = metrics.batch_stats(_records(spark, folder, "observed_at", "stars"))
    pushed = metrics.recently_pushed_counts(_sightings(spark, folder))
    return panels.batch_language_metrics(stats, pushed, capacity)


# ---- words --------------------------------------------------------------------

def running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each description word per tracked language since the start."""
    return wd.running_word_counts(_records(spark, folder, "description"))


def batch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each description word per tracked language in each batch."""
    return wd.batch_word_counts(_records(spark, folder, "observed_at", "description"))


def top_words(spark: SparkSession, folder: str, k: int = wd.TOP_WORDS) -> DataFrame:
    """Q4: the k most frequent description words per tracked language, ties by word."""
    return wd.top_words(wd.running_word_counts(_records(spark, folder, "description")), k)


def rank_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of each tracked language ranked by frequency, with no limit."""
    return wd.rank_words(wd.running_word_counts(_records(spark, folder, "description")))


def top_words_per_batch(spark: SparkSession, folder: str, k: int = wd.TOP_WORDS) -> DataFrame:
    """The k most frequent words per tracked language within each batch."""
    counts = wd.batch_word_counts(_records(spark, folder, "observed_at", "description"))
    return wd.top_words(counts, k, by=("batch_end", "language"))


def word_count_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each tracked language's top words as one word-to-count map, keyed by display label."""
    return wd.word_count_map(wd.top_words(wd.running_word_counts(_records(spark, folder, "description"))))


# ---- panels -------------------------------------------------------------------

def totals_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row with the running totals of Python, Java and C# (as CSharp), 0 when absent."""
    return panels.counts_wide(_records(spark, folder, "language"), [])


def fill_missing_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each tracked language's running total, 0 for a language never seen."""
    return panels.fill_missing_languages(metrics.running_counts(_records(spark, folder, "language")),
                                         read_table(spark, folder, "query_languages"))


def star_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Average-star bars of tracked languages with records, in display order."""
    return panels.star_panel(metrics.running_avg_stars(_records(spark, folder, "stars")),
                             read_table(spark, folder, "query_languages"))


def trailing_history(spark: SparkSession, folder: str, n: int = panels.HISTORY_POINTS) -> DataFrame:
    """The Q2 series rows at the n latest batch ends."""
    series = materialize(metrics.batch_complement(_records(spark, folder, "observed_at")), "q2-series")
    return panels.trailing_history(series, n)


def history_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The Q2 series of Python, Java and CSharp aligned on one time axis, 0 where absent."""
    batched = metrics.with_batches(_records(spark, folder, "observed_at"))
    return panels.complement_wide(batched, metrics.CAPACITY)


def q2_history_panel(spark: SparkSession, folder: str, n: int = panels.HISTORY_POINTS) -> DataFrame:
    """The line chart as the dashboard draws it: Q2 values of the n latest batches, one column per language."""
    series = materialize(metrics.batch_complement(_records(spark, folder, "observed_at")), "q2-series")
    return panels.history_wide(panels.trailing_history(series, n))


def pushed_history_panel(spark: SparkSession, folder: str, n: int = panels.HISTORY_POINTS) -> DataFrame:
    """The line chart by recent pushes: distinct pushed repositories of the n latest batches per language."""
    series = materialize(metrics.recently_pushed_counts(_sightings(spark, folder)), "pushed-series")
    return panels.history_wide(panels.trailing_history(series, n), "pushed_count")


def order_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The totals panel: languages numbered by running total ascending, ties by language."""
    return panels.order_by_count(metrics.running_counts(_records(spark, folder, "language")))


def recent_per_language(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The n most recently pushed repositories per tracked language.

    One grouped max per (language, full_name) picks each repository's latest
    sighting (partial aggregation absorbs a hot repository), then a top-n
    window with a partial group limit keeps n rows per language.
    """
    from repotide.operators.ranking import top_k

    s = _sightings(spark, folder).where(F.col("language").isin(wd.TRACKED_LANGUAGES))
    latest = (s.groupBy("language", "full_name")
              .agg(F.min(F.struct((-F.unix_micros("pushed_at")).alias("k"), F.col("seq").alias("seq"),
                                  F.col("pushed_at").alias("pushed_at"), F.col("stars").alias("stars"))).alias("b"))
              .select("language", "full_name", "b.pushed_at", "b.stars", "b.seq"))
    ranked = top_k(latest, ["language"], [F.col("pushed_at").desc(), F.col("seq").asc()], n)
    return ranked.select("language", F.col("rank").cast("int"), "full_name", "pushed_at", "stars", "seq")


def panel_payload(spark: SparkSession, folder: str) -> DataFrame:
    """The six dashboard payloads, from one stored table of each batch's record and word counts."""
    counts = materialize(wd.record_and_word_counts(_records(spark, folder, "observed_at", "stars", "description")),
                         "payload-counts")
    stats = counts.where("word is null").select("batch_end", "language", F.col("n").alias("repo_count"), "star_sum")
    totals = stats.groupBy("language").agg(F.sum("repo_count").alias("repo_count"))
    words = counts.where("word is not null").groupBy("language", "word").agg(F.sum("n").alias("word_count"))
    return panels.panel_payloads(totals, stats, wd.top_words(words))


def line_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Records as comma-joined wire lines, written to a text folder and returned."""
    from repotide.sources.lines import encode_line, write_lines

    lines = materialize(_records(spark, folder, "stars", "description").select("seq", encode_line().alias("value")),
                        "line-sink-table")
    write_lines(lines, new_work_dir(spark, "line_sink"))
    return lines


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-line run summary, also written as one small text file."""
    records = materialize(_records(spark, folder, "observed_at", "stars", "description"), "summary-records")
    summary = panels.run_summary(records, wd.top_words(wd.running_word_counts(records)))
    path = new_work_dir(spark, "run_summary")
    summary.write.parquet(f"{path}/table")
    written = spark.read.schema("line_no int, line string").parquet(f"{path}/table")
    # Seven rows: a single ordered text file is the point of this output.
    written.orderBy("line_no").coalesce(1).select("line").write.text(f"{path}/text")
    return written


# ---- approximate figures ------------------------------------------------------

def approx_distinct_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct repositories per language, estimated from one sketch per language."""
    from repotide.operators.approx import approx_distinct

    s = rec.drop_null_language(_sightings(spark, folder).select("language", "full_name"))
    return approx_distinct(s, ["language"], "full_name").withColumnRenamed("approx", "approx_repos")


def approx_distinct_repos_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct repositories per (batch, language), estimated from one sketch per group."""
    from repotide.operators.approx import approx_distinct

    s = metrics.with_batches(rec.drop_null_language(
        _sightings(spark, folder).select("observed_at", "language", "full_name")))
    return approx_distinct(s, ["batch_end", "language"], "full_name") \
        .withColumnRenamed("approx", "approx_repos")


def active_repositories(spark: SparkSession, folder: str, span: int = 60) -> DataFrame:
    """After every batch, about how many distinct repositories the last `span` batches brought per language.

    One summary per batch and language is stored; every figure comes from merging these.
    """
    from repotide.operators.approx import batch_summaries, distinct_over_span

    seen = rec.drop_null_language(_sightings(spark, folder).select("observed_at", "language", "full_name"))
    seen = seen.withColumn("batch", minute_index(batch_end("observed_at")))
    summaries = materialize(batch_summaries(seen, ["batch", "language"], "full_name"), "batch-summaries")
    last = summaries.agg(F.max("batch")).first()[0]
    return distinct_over_span(summaries, last or 0, span).select(
        minute_end(F.col("end")).alias("batch_end"), "language", F.col("approx").alias("approx_repos"))


def repository_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's past as dated versions of its language and description."""
    return catalog.repository_versions(_sightings(spark, folder))


def approx_star_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th-percentile stars per language, from rank-accurate sketches."""
    from repotide.operators.approx import approx_quantiles

    return approx_quantiles(_records(spark, folder, "stars"), ["language"], "stars", {"p50": 0.5, "p90": 0.9})


def approx_top_words(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    """Heavy-hitter words (at least a phi share of a language's words) with about their counts."""
    from repotide.operators.approx import heavy_hitters

    return heavy_hitters(wd.words(_records(spark, folder, "description")), phi)


def top_words_history(spark: SparkSession, folder: str, k: int = wd.TOP_WORDS,
                      block: int | None = None) -> DataFrame:
    """Each tracked language's running top k words after every batch, idle batches included."""
    from repotide.operators.history import running_top_k

    records = metrics.with_batches(materialize(_records(spark, folder, "observed_at", "description"),
                                               "history-records"))
    bi = (F.unix_seconds("batch_end") / 60).cast("bigint")
    span = records.agg(F.min(bi), F.max(bi)).first()
    if span[0] is None:
        return spark.createDataFrame([], "batch_end timestamp, language string, rank int, word string, word_count bigint")
    inc = (wd.words(records, keep=("batch_end",))
           .select(F.col("language").alias("g"), bi.alias("bi"), "word", F.lit(1).cast("bigint").alias("n")))
    top = running_top_k(inc, int(span[0]), int(span[1]), k, **({"block": block} if block else {}))
    return top.select(F.timestamp_seconds(F.col("bi") * 60).alias("batch_end"), F.col("g").alias("language"),
                      "rank", "word", "word_count")


# ---- trends ---------------------------------------------------------------------

def word_trends(spark: SparkSession, folder: str, recent_batches: int = 15, k: int = 10) -> DataFrame:
    """Per tracked language, the words whose share rose most in the latest batches."""
    from repotide.operators.trends import word_trends as trends

    counts = materialize(wd.batch_word_counts(_records(spark, folder, "observed_at", "description")),
                         "trend-word-counts")
    if counts.isEmpty():
        return spark.createDataFrame([], "language string, rank int, word string, recent_count bigint, "
                                         "earlier_count bigint, recent_share double, earlier_share double, "
                                         "share_change double")
    return trends(counts, recent_batches, k=k)


def star_movers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per tracked language, the repositories that gained the most stars across their sightings."""
    from repotide.operators.trends import star_movers as movers

    s = _sightings(spark, folder).select("seq", "observed_at", "full_name", "language", "stars")
    return movers(s, wd.TRACKED_LANGUAGES, k)


def language_share_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's share of the records of every batch, for a stacked activity chart.

    The share window is partitioned by batch, so it spans only that batch's
    languages.
    """
    from pyspark.sql import Window

    counts = metrics.batch_counts(_records(spark, folder, "observed_at"))
    per_batch = Window.partitionBy("batch_end")
    return counts.select("batch_end", "language", "repo_count",
                         (F.col("repo_count") / F.sum("repo_count").over(per_batch)).alias("share"))


# ---- repositories ---------------------------------------------------------------

def push_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, how many repositories had one push, two pushes and so on."""
    return catalog.push_frequency(
        _sightings(spark, folder).select("seq", "observed_at", "full_name", "language", "pushed_at"))


def distinctive_words(spark: SparkSession, folder: str, k: int = wd.TOP_WORDS) -> DataFrame:
    """The description words that set each tracked language's repositories apart from the others'."""
    known = catalog.repository_catalog(_sightings(spark, folder)).select("language", "description")
    # Both the shares' totals and the word counts read them.
    return catalog.distinctive_words(materialize(known, "catalog-descriptions"), k)
