"""Streaming jobs equal their batch counterparts across micro-batches and restarts.

The landed table is split, in file order, into part files. A first run sees
only some parts (one file per micro-batch), a second run on the same
checkpoint sees the rest, and a third run with nothing new must change nothing.
"""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from repotide.plans import lines as line_jobs
from repotide.plans import responses as response_jobs
from repotide.plans import sightings as batch
from repotide.plans import streams
from tests.conftest import scale_folder, spark_rows

PARTS = 3


def land_parts(table: str, scale: str = "sf0.001") -> tuple[str, list[str]]:
    """Split a table into part files under a fresh landing folder; return it and the part paths."""
    src = pq.read_table(os.path.join(scale_folder(scale), f"{table}.parquet"))
    staging = tempfile.mkdtemp(prefix="repotide-parts-")
    landing = tempfile.mkdtemp(prefix="repotide-landing-")
    os.makedirs(os.path.join(landing, f"{table}.parquet"))
    step = -(-src.num_rows // PARTS)
    parts = []
    for i in range(PARTS):
        path = os.path.join(staging, f"part-{i:05d}.parquet")
        pq.write_table(src.slice(i * step, step), path)
        parts.append(path)
    return landing, parts


def release(landing: str, table: str, part: str) -> None:
    """Make a staged part visible to the stream, as a landing process would."""
    os.link(part, os.path.join(landing, f"{table}.parquet", os.path.basename(part)))


def run_in_two_stops(spark, job, table: str, scale: str = "sf0.001", **options):
    landing, parts = land_parts(table, scale)
    root = tempfile.mkdtemp(prefix="repotide-stream-")
    release(landing, table, parts[0])
    release(landing, table, parts[1])
    job(spark, landing, root=root, max_files_per_trigger=1, **options)
    release(landing, table, parts[2])
    job(spark, landing, root=root, max_files_per_trigger=1, **options)
    return job(spark, landing, root=root, max_files_per_trigger=1, **options)


def same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b.select(*ca))
    assert ra == rb


def test_records_stream_equals_batch(spark):
    got = run_in_two_stops(spark, streams.stream_sightings_to_records, "repo_sightings")
    same(got, batch.sightings_to_records(spark, scale_folder("sf0.001")))


def test_running_counts_stream_equals_batch(spark):
    got = run_in_two_stops(spark, streams.stream_running_counts, "repo_sightings")
    same(got, batch.running_counts(spark, scale_folder("sf0.001")))


def test_top_words_stream_equals_batch(spark):
    got = run_in_two_stops(spark, streams.stream_top_words, "repo_sightings")
    same(got, batch.top_words(spark, scale_folder("sf0.001")))


def test_batch_metrics_stream_equals_batch(spark):
    got = run_in_two_stops(spark, streams.stream_batch_metrics, "repo_sightings")
    want = batch.batch_language_metrics(spark, scale_folder("sf0.001")).where("repo_count is not null")
    same(got, want.drop("pushed_count"))


def test_publish_batches_equals_payloads(spark):
    got = {r["panel"]: json.loads(r["payload"])
           for r in run_in_two_stops(spark, streams.publish_batches, "repo_sightings").collect()}
    want = {r["panel"]: json.loads(r["payload"])
            for r in batch.panel_payload(spark, scale_folder("sf0.001")).collect()}
    assert got == want


def test_recently_pushed_stream_equals_batch(spark):
    got = run_in_two_stops(spark, streams.stream_recently_pushed, "repo_sightings")
    same(got, batch.recently_pushed_counts(spark, scale_folder("sf0.001")))


def test_catalog_stream_equals_one_pass(spark):
    from repotide.operators.catalog import repository_catalog
    from repotide.sources.tables import read_table

    whole = repository_catalog(read_table(spark, scale_folder("sf0.001"), "repo_sightings"))
    same(run_in_two_stops(spark, streams.repository_catalog, "repo_sightings"), whole)


def test_response_stream_equals_ingest(spark):
    got = run_in_two_stops(spark, streams.stream_search_responses, "search_responses", "sf0.01")
    same(got, response_jobs.ingest_search_responses(spark, scale_folder("sf0.01")))


def test_parse_stream_equals_batch(spark):
    got = run_in_two_stops(spark, streams.stream_parse_lines, "wire_lines")
    want = line_jobs.parse_lines(spark, scale_folder("sf0.001")).where("valid").drop("valid")
    same(got, want)


def test_line_stream_keeps_every_line_once(spark):
    got = run_in_two_stops(spark, streams.read_line_stream, "wire_lines")
    want = spark.read.parquet(os.path.join(scale_folder("sf0.001"), "wire_lines.parquet"))
    same(got, want)


def test_dashboard_stream_final_panels(spark):
    got = run_in_two_stops(spark, streams.dashboard_stream_job, "wire_lines")
    folder = scale_folder("sf0.001")
    totals = {r["name"]: r["count"] for r in got.where("panel = 'data'").collect()}
    want = {r["language"]: r["repo_count"] for r in line_jobs.line_running_counts(spark, folder).collect()}
    assert totals == want
    words = {(r["panel"], r["position"], r["name"], r["count"])
             for r in got.where("panel in ('data1', 'data2', 'data3')").collect()}
    panel_of = {"Python": "data1", "C#": "data2", "Java": "data3"}
    want_words = {(panel_of[r["language"]], r["rank"], r["word"], r["word_count"])
                  for r in line_jobs.line_top_words(spark, folder).collect()}
    assert words == want_words
    replay = line_jobs.dashboard_batch_panels(spark, folder)
    last = replay.agg({"batch_end": "max"}).first()[0]
    for panel in ["datacha", "datastar"]:
        cols = ["batch_end", "panel", "position", "name", "count", "star_average", "time_label"]
        same(got.where(f"panel = '{panel}'").select(*cols),
             replay.where(f"panel = '{panel}'").where(replay.batch_end == last).select(*cols))


@pytest.mark.parametrize("table", ["repo_sightings"])
def test_single_file_table_streams(spark, table):
    got = streams.stream_running_counts(spark, scale_folder("sf0.001"))
    same(got, batch.running_counts(spark, scale_folder("sf0.001")))


def test_updated_totals_after_every_micro_batch(spark):
    """Each micro-batch leaves a table of the totals up to it, equal to a batch run over the files so far."""
    landing, parts = land_parts("repo_sightings")
    root = tempfile.mkdtemp(prefix="repotide-stream-")
    for i, part in enumerate(parts):
        release(landing, "repo_sightings", part)
        streams.checkpointed_totals(spark, landing, root=root)
        emitted = spark.read.parquet(f"{root}/totals/batch_id={i}").withColumnRenamed("n", "repo_count")
        same(emitted, batch.running_counts(spark, landing))


def test_latest_word_counts_equal_batch(spark):
    from repotide.streaming.records_stream import running_words

    landing, parts = land_parts("repo_sightings")
    root = tempfile.mkdtemp(prefix="repotide-stream-")
    for part in parts:
        release(landing, "repo_sightings", part)
        streams.stream_top_words(spark, landing, root=root)
    same(running_words(spark, root), batch.running_word_counts(spark, landing))


def test_every_line_batch_is_published_once(spark, capsys):
    """One file holds many 60-second batches; each is published and printed, and a rerun adds nothing."""
    folder = scale_folder("sf0.01")
    root = tempfile.mkdtemp(prefix="repotide-stream-")
    streams.dashboard_stream_job(spark, folder, root=root)
    streams.dashboard_stream_job(spark, folder, root=root)
    printed = capsys.readouterr().out
    want = line_jobs.dashboard_batch_panels(spark, folder)
    busy = want.where("panel = 'datacha'").select("batch_end").distinct()
    want = want.join(busy, "batch_end", "left_semi")
    same(spark.read.parquet(f"{root}/panels").drop("batch_id"), want)
    for row in want.select("batch_end", "panel").distinct().collect():
        assert printed.count(f"{row['batch_end']:%Y-%m-%d %H:%M:%S}: {row['panel']} ---") == 1


def test_retried_micro_batch_replaces_its_panels(spark):
    """Losing the commit of the last micro-batch makes the next run repeat it; panels and totals stay the same."""
    landing, parts = land_parts("wire_lines")
    root = tempfile.mkdtemp(prefix="repotide-stream-")
    for part in parts:
        release(landing, "wire_lines", part)
    first = spark_rows(streams.dashboard_stream_job(spark, landing, root=root, max_files_per_trigger=1))
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(root, "checkpoint", "commits", name))
    assert spark_rows(streams.dashboard_stream_job(spark, landing, root=root, max_files_per_trigger=1)) == first


def _totals_with_retention(retention):
    from repotide.streaming import records_stream

    def job(spark, folder, root, max_files_per_trigger=None):
        records_stream.run_records_stream(spark, folder, root, outputs=("totals",),
                                          max_files_per_trigger=max_files_per_trigger, retention=retention)
        return records_stream.running_totals(spark, root)
    return job


def test_generous_retention_keeps_totals_exact(spark):
    got = run_in_two_stops(spark, _totals_with_retention("30 days"), "repo_sightings")
    same(got, batch.running_counts(spark, scale_folder("sf0.001")))


def test_short_retention_forgets_old_epochs(spark):
    got = run_in_two_stops(spark, _totals_with_retention("1 second"), "repo_sightings")
    exact = {r["language"]: r["repo_count"] for r in batch.running_counts(spark, scale_folder("sf0.001")).collect()}
    approx = {r["language"]: r["repo_count"] for r in got.collect()}
    # Forgetting epochs can only drop late rows or count a name again in a later
    # part, never invent a language.
    assert set(approx) <= set(exact)


def test_recently_pushed_with_retention(spark):
    from repotide.streaming import sightings_streams

    def job(spark, folder, root, max_files_per_trigger=None):
        return sightings_streams.run_recently_pushed(spark, folder, root, max_files_per_trigger, retention="30 days")

    got = run_in_two_stops(spark, job, "repo_sightings")
    same(got, batch.recently_pushed_counts(spark, scale_folder("sf0.001")))


def test_parse_stream_quarantine_equals_batch(spark):
    landing, parts = land_parts("wire_lines")
    root = tempfile.mkdtemp(prefix="repotide-stream-")
    for i, part in enumerate(parts):
        release(landing, "wire_lines", part)
        if i != 1:
            streams.stream_parse_lines(spark, landing, root=root, max_files_per_trigger=1)
    same(streams.stream_quarantine(spark, root), line_jobs.quarantine_bad_lines(spark, scale_folder("sf0.001")))


def test_records_stream_on_odd_rows(spark):
    got = run_in_two_stops(spark, streams.stream_sightings_to_records, "repo_sightings", "odd")
    same(got, batch.sightings_to_records(spark, scale_folder("odd")))


def test_response_stream_with_generous_retention(spark):
    from repotide.streaming import records_stream

    def job(spark, folder, root, max_files_per_trigger=None):
        records_stream.run_records_stream(spark, folder, root, table="search_responses", outputs=("totals",),
                                          max_files_per_trigger=max_files_per_trigger, retention="30 days")
        return records_stream.running_totals(spark, root)

    got = run_in_two_stops(spark, job, "search_responses", "sf0.01")
    want = response_jobs.ingest_search_responses(spark, scale_folder("sf0.01")).groupBy("language").count() \
        .withColumnRenamed("count", "repo_count")
    same(got, want)
