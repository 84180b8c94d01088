"""Edge behaviour of streams: late rows under a watermark, and console banners.

The sightings built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from repotide.plans import streams
from repotide.sources.tables import SCHEMAS
from tests.test_streams import land_parts, release

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _file(path: str, rows: list[tuple]) -> None:
    cols = list(zip(*rows))
    names = [f.name for f in SCHEMAS["repo_sightings"].fields]
    ts = pa.timestamp("us", tz="UTC")
    types = [pa.int64(), pa.int64(), ts, pa.string(), pa.string(), pa.int64(), pa.string(), ts]
    pq.write_table(pa.table([pa.array(c, type=t) for c, t in zip(cols, types)], names=names), path)


def m(minutes: int, seconds: int = 0) -> dt.timedelta:
    return dt.timedelta(minutes=minutes, seconds=seconds)


def _row(seq: int, poll: int, at: dt.timedelta, lang: str) -> tuple:
    when = T0 + at
    return (seq, poll, when, f"o/r{seq}", lang, 1, "made up for the test", when)


def test_watermark_drops_late_rows(spark):
    landing = tempfile.mkdtemp(prefix="repotide-wm-")
    table = os.path.join(landing, "repo_sightings.parquet")
    os.makedirs(table)
    early = [_row(1, 0, m(0, 10), "Python"), _row(2, 0, m(0, 20), "Java"), _row(3, 16, m(4), "Python")]
    later = [_row(4, 120, m(30), "Python"), early[2]]  # a repeated delivery of seq 3
    late = [_row(5, 2, m(0, 30), "Python"), _row(6, 116, m(29), "Java")]
    sentinel = [_row(7, 480, m(120), "Go")]
    root = tempfile.mkdtemp(prefix="repotide-wm-run-")
    for i, rows in enumerate([early, later, late, sentinel]):
        _file(os.path.join(table, f"part-{i:05d}.parquet"), rows)
        got = streams.stream_watermarked_batch_counts(spark, landing, root=root, max_files_per_trigger=1)
    counts = {(r["batch_end"].replace(tzinfo=None), r["language"]): r["repo_count"] for r in got.collect()}
    start = T0.replace(tzinfo=None)
    assert counts == {
        (start + m(1), "Python"): 1,
        (start + m(1), "Java"): 1,
        (start + m(5), "Python"): 1,
        (start + m(30), "Java"): 1,
        (start + m(31), "Python"): 1,
        (start + m(121), "Go"): 1,
    }


def test_late_sighting_within_the_delay_replaces_its_record(spark):
    landing, root = (tempfile.mkdtemp(prefix=f"repotide-wm-{kind}-") for kind in ("late", "late-run"))
    table = os.path.join(landing, "repo_sightings.parquet")
    os.makedirs(table)
    named = lambda row: (*row[:3], "o/same", *row[4:])
    first, better, worse = (named(_row(*r)) for r in [(1, 2, m(3), "Java"), (2, 1, m(2), "Python"), (3, 3, m(4), "Go")])
    for i, (row, kept) in enumerate([(first, (4, "Java")), (better, (3, "Python")), (worse, (3, "Python")), (better, (3, "Python"))]):
        _file(os.path.join(table, f"part-{i:05d}.parquet"), [row])
        got = streams.stream_watermarked_batch_counts(spark, landing, root=root, max_files_per_trigger=1)
        assert [tuple(r) for r in got.collect()] == [(T0.replace(tzinfo=None) + m(kept[0]), kept[1], 1)]
    # Nothing else is remembered: no state store grows with the names seen.
    assert not os.path.exists(os.path.join(root, "checkpoint", "state", "0"))


def test_console_prints_banners(spark, capsys):
    landing, parts = land_parts("repo_sightings")
    for part in parts:
        release(landing, "repo_sightings", part)
    streams.console_sink(spark, landing, root=tempfile.mkdtemp(prefix="repotide-console-"),
                         max_files_per_trigger=2)
    out = capsys.readouterr().out
    sections = re.findall(r"-{11} (\d{4}-\d\d-\d\d \d\d:\d\d:00): ([^\n]+) -{11}\n(.*?)(?=\n-{11} |\Z)", out, re.S)
    names = ["totals", "Q2", "average stars"]
    assert [name for _, name, _ in sections[:3]] == names and len(sections) % 6 == 0
    for _, name, table in sections:
        rows = len([line for line in table.splitlines() if line.startswith("|")]) - 1
        assert 0 < rows <= (20 if name in names else 10)


def test_late_row_replaces_emitted_record(spark):
    from repotide.streaming import records_stream

    landing = tempfile.mkdtemp(prefix="repotide-late-")
    table = os.path.join(landing, "repo_sightings.parquet")
    os.makedirs(table)
    root = tempfile.mkdtemp(prefix="repotide-late-run-")
    first = [(10, 5, T0 + m(1), "o/same", "Python", 3, "first seen", T0 + m(1)),
             (11, 5, T0 + m(1), "o/other", "Go", 1, "other", T0 + m(1))]
    # Poll 4 belongs to the same epoch (4-7) and lands late: it wins the name.
    late = [(9, 4, T0 + m(0, 50), "o/same", "Java", 7, "earlier poll", T0 + m(0, 50))]
    for i, rows in enumerate([first, late]):
        _file(os.path.join(table, f"part-{i:05d}.parquet"), rows)
        records_stream.run_records_stream(spark, landing, root, outputs=("totals", "words", "batches"),
                                          max_files_per_trigger=1)
    totals = {r["language"]: r["repo_count"] for r in records_stream.running_totals(spark, root).collect()}
    assert totals == {"Java": 1, "Go": 1}
    recs = records_stream.records_of(spark, root, ["seq"], records_stream.RECORD_VALUES)
    assert sorted(r["seq"] for r in recs.collect()) == [9, 11]
    words = {(r["language"], r["word"]): r["word_count"] for r in records_stream.running_words(spark, root).collect()}
    assert words == {("Java", "earlier"): 1, ("Java", "poll"): 1}
    batches = {(r["batch_end"].replace(tzinfo=None), r["language"]): r["repo_count"]
               for r in records_stream.batch_figures(spark, root).collect()}
    start = T0.replace(tzinfo=None)
    assert batches == {(start + m(1), "Java"): 1, (start + m(2), "Go"): 1}
