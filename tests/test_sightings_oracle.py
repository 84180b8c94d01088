"""Each sightings job equals its DuckDB statement, on clean and on odd data."""

from __future__ import annotations

import pytest

from repotide.plans import sightings as job
from repotide.plans import sightings_sql as sql
from repotide.plans import streams
from tests.conftest import duck, duck_rows, scale_folder, spark_rows

CASES = {
    "sightings_to_records": (job.sightings_to_records, sql.SIGHTINGS_TO_RECORDS_SQL),
    "epoch_dedup": (job.epoch_dedup, sql.EPOCH_DEDUP_SQL),
    "order_by_push_time": (job.order_by_push_time, sql.ORDER_BY_PUSH_TIME_SQL),
    "drop_null_language": (job.drop_null_language, sql.DROP_NULL_LANGUAGE_SQL),
    "project_record": (job.project_record, sql.PROJECT_RECORD_SQL),
    "clean_description": (job.clean_description, sql.CLEAN_DESCRIPTION_SQL),
    "default_description": (job.default_description, sql.DEFAULT_DESCRIPTION_SQL),
    "tokenize": (job.tokenize, sql.TOKENIZE_SQL),
    "drop_empty_tokens": (job.drop_empty_tokens, sql.DROP_EMPTY_TOKENS_SQL),
    "filter_languages": (job.filter_languages, sql.FILTER_LANGUAGES_SQL),
    "drop_blank_description": (job.drop_blank_description, sql.DROP_BLANK_DESCRIPTION_SQL),
    "language_label": (job.language_label, sql.LANGUAGE_LABEL_SQL),
    "tumbling_batches": (job.tumbling_batches, sql.TUMBLING_BATCHES_SQL),
    "batch_time_label": (job.batch_time_label, sql.BATCH_TIME_LABEL_SQL),
    "batch_counts": (job.batch_counts, sql.BATCH_COUNTS_SQL),
    "batch_complement": (job.batch_complement, sql.BATCH_COMPLEMENT_SQL),
    "batch_avg_stars": (job.batch_avg_stars, sql.BATCH_AVG_STARS_SQL),
    "running_counts": (job.running_counts, sql.RUNNING_COUNTS_SQL),
    "running_avg_stars": (job.running_avg_stars, sql.RUNNING_AVG_STARS_SQL),
    "recently_pushed_counts": (job.recently_pushed_counts, sql.RECENTLY_PUSHED_COUNTS_SQL),
    "running_state_history": (job.running_state_history, sql.RUNNING_STATE_HISTORY_SQL),
    "all_time_dedup_counts": (job.all_time_dedup_counts, sql.ALL_TIME_DEDUP_COUNTS_SQL),
    "batch_language_metrics": (job.batch_language_metrics, sql.BATCH_LANGUAGE_METRICS_SQL),
    "running_word_counts": (job.running_word_counts, sql.RUNNING_WORD_COUNTS_SQL),
    "batch_word_counts": (job.batch_word_counts, sql.BATCH_WORD_COUNTS_SQL),
    "top_words": (job.top_words, sql.TOP_WORDS_SQL),
    "rank_words": (job.rank_words, sql.RANK_WORDS_SQL),
    "top_words_per_batch": (job.top_words_per_batch, sql.TOP_WORDS_PER_BATCH_SQL),
    "totals_wide": (job.totals_wide, sql.TOTALS_WIDE_SQL),
    "fill_missing_languages": (job.fill_missing_languages, sql.FILL_MISSING_LANGUAGES_SQL),
    "star_panel": (job.star_panel, sql.STAR_PANEL_SQL),
    "trailing_history": (job.trailing_history, sql.TRAILING_HISTORY_SQL),
    "history_wide": (job.history_wide, sql.HISTORY_WIDE_SQL),
    "q2_history_panel": (job.q2_history_panel, sql.Q2_HISTORY_PANEL_SQL),
    "pushed_history_panel": (job.pushed_history_panel, sql.PUSHED_HISTORY_PANEL_SQL),
    "order_by_count": (job.order_by_count, sql.ORDER_BY_COUNT_SQL),
    "recent_per_language": (job.recent_per_language, sql.RECENT_PER_LANGUAGE_SQL),
    "line_sink": (job.line_sink, sql.LINE_SINK_SQL),
    "run_summary": (job.run_summary, sql.RUN_SUMMARY_SQL),
    "top_words_history": (job.top_words_history, sql.TOP_WORDS_HISTORY_SQL),
    "word_trends": (job.word_trends, sql.WORD_TRENDS_SQL),
    "star_movers": (job.star_movers, sql.STAR_MOVERS_SQL),
    "push_frequency": (job.push_frequency, sql.PUSH_FREQUENCY_SQL),
    "distinctive_words": (job.distinctive_words, sql.DISTINCTIVE_WORDS_SQL),
    "repository_catalog": (streams.repository_catalog, sql.REPOSITORY_CATALOG_SQL),
    "language_share_history": (job.language_share_history, sql.LANGUAGE_SHARE_HISTORY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    fn, statement = CASES[name]
    folder = scale_folder(scale)
    cols, got = spark_rows(fn(spark, folder))
    want = duck_rows(duck(folder), statement, cols)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("block", [1, 4])
def test_top_words_history_across_blocks(spark, block):
    folder = scale_folder("sf0.01")
    cols, got = spark_rows(job.top_words_history(spark, folder, block=block))
    assert got == duck_rows(duck(folder), sql.TOP_WORDS_HISTORY_SQL, cols)


@pytest.mark.parametrize("partitions", [1, 5, 32])
def test_rank_words_any_partitioning(spark, partitions):
    from pyspark.sql import functions as F

    from repotide.operators.ranking import rank_within
    from repotide.operators.words import running_word_counts, word_order

    folder = scale_folder("odd")
    counts = running_word_counts(job._records(spark, folder, "description"))
    ranked = rank_within(counts, ["language"], word_order(), partitions=partitions)
    cols, got = spark_rows(ranked.select("language", F.col("rank").cast("int"), "word", "word_count"))
    assert got == duck_rows(duck(folder), sql.RANK_WORDS_SQL, cols)


@pytest.mark.parametrize("block_batches", [1, 7])
def test_state_history_across_blocks(spark, block_batches):
    from repotide.operators.metrics import running_state_history

    folder = scale_folder("odd")
    records = job._records(spark, folder, "observed_at", "stars")
    cols, got = spark_rows(running_state_history(records, block_batches=block_batches))
    assert got == duck_rows(duck(folder), sql.RUNNING_STATE_HISTORY_SQL, cols)
