"""Edge cases on hand-built rows, all made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from repotide.plans import responses as rjob
from repotide.plans import sightings as job
from repotide.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def _item(name: str) -> tuple:
    return (name, "Java", 1, "made up", "2024-01-01T00:00:00Z")


def _responses(spark, rows) -> str:
    path = tempfile.mkdtemp(prefix="repotide-edge-")
    full = [(rid, poll, lang, T0 + dt.timedelta(seconds=15 * poll), 200 if items is not None else 502,
             None, None, None, items) for rid, poll, lang, items in rows]
    spark.createDataFrame(full, SCHEMAS["search_responses"]).write.parquet(
        os.path.join(path, "search_responses.parquet"))
    return path


def _pages(spark, rows):
    got = rjob.carry_forward_pages(spark, _responses(spark, rows)).collect()
    return sorted((r["response_id"], r["item_index"], r["source_response_id"], r["full_name"]) for r in got)


def test_failed_page_repeats_last_good_page(spark):
    rows = [(1, 0, "Java", [_item("a/x"), _item("a/y")]), (2, 1, "Java", None)]
    assert _pages(spark, rows) == [(1, 0, 1, "a/x"), (1, 1, 1, "a/y"), (2, 0, 1, "a/x"), (2, 1, 1, "a/y")]


def test_empty_page_counts_as_good(spark):
    rows = [(1, 0, "Java", [_item("a/x")]), (2, 1, "Java", []), (3, 2, "Java", None)]
    assert _pages(spark, rows) == [(1, 0, 1, "a/x")]


def test_failure_without_earlier_page_yields_nothing(spark):
    rows = [(1, 0, "Java", None), (2, 0, "Python", [_item("p/x")])]
    assert _pages(spark, rows) == [(2, 0, 2, "p/x")]


def _sightings(spark, rows) -> str:
    path = tempfile.mkdtemp(prefix="repotide-edge-")
    full = [(seq, poll, T0 + dt.timedelta(seconds=at), name, lang, stars, desc, T0 + dt.timedelta(seconds=pushed))
            for seq, poll, at, name, lang, stars, desc, pushed in rows]
    spark.createDataFrame(full, SCHEMAS["repo_sightings"]).write.parquet(os.path.join(path, "repo_sightings.parquet"))
    return path


def test_name_twice_in_a_poll(spark):
    rows = [(1, 0, 0, "a/x", "Java", 1, "older push", -50), (2, 0, 0, "a/x", "Java", 2, "newer push", -10),
            (3, 0, 0, "a/y", "Java", 1, "tie", -10), (4, 0, 0, "a/y", "Java", 2, "tie", -10)]
    kept = sorted(r["seq"] for r in job.epoch_dedup(spark, _sightings(spark, rows)).collect())
    assert kept == [2, 3]


def test_complement_can_be_negative(spark):
    rows = [(i, i // 150, 1, f"o/r{i}", "Python", 0, "x", 0) for i in range(200)]
    got = [r["complement"] for r in job.batch_complement(spark, _sightings(spark, rows)).collect()]
    assert got == [-50]


def test_eleven_tied_words_keep_first_ten_in_binary_order(spark):
    words = ["b", "B", "a", "A", "c", "C", "d", "D", "e", "E", "f"]
    rows = [(1, 0, 0, "o/r", "Python", 0, " ".join(words), 0)]
    got = [r["word"] for r in job.top_words(spark, _sightings(spark, rows)).orderBy("rank").collect()]
    assert got == sorted(words)[:10]


def test_history_keeps_last_six_of_eight_batches(spark):
    rows = [(i, i * 4, i * 60, f"o/r{i}", "Java", 0, "x", i * 60) for i in range(8)]
    got = sorted({r["batch_end"] for r in job.trailing_history(spark, _sightings(spark, rows)).collect()})
    assert got == [T0 + dt.timedelta(minutes=m) for m in range(3, 9)]


def test_republishing_a_batch_changes_nothing(spark):
    from repotide.streaming.common import RunningTable

    root = tempfile.mkdtemp(prefix="repotide-retry-")
    schema = "language string, n bigint"
    table = RunningTable(root, "totals", ["language"], ["n"], schema, keep=2)
    # Micro-batch 2 publishes nothing; 3 takes back what 1 added.
    batches = {0: [("Python", 2), ("Java", 1)], 1: [("Go", 1)], 3: [("Go", -1), ("C#", 4)]}
    after = {0: {"Python": 2, "Java": 1}, 1: {"Python": 2, "Java": 1, "Go": 1}, 3: {"Python": 2, "Java": 1, "C#": 4}}
    for batch_id, rows in batches.items():
        for _ in range(2):  # a retried micro-batch writes its folder again
            table.add(spark.createDataFrame(rows, schema), batch_id)
            assert {r["language"]: r["n"] for r in table.current(spark).collect()} == after[batch_id]
    assert sorted(os.listdir(os.path.join(root, "totals"))) == ["batch_id=1", "batch_id=3"]
