"""A hand-built feed of ten sightings with odd rows, checked against hand-derived results.

All rows are made up for the test. Poll p is observed at 2024-01-01 00:00:00
plus 15 s times p; `pushed` is the push time in seconds from that same instant.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from repotide.plans import sightings as job
from repotide.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)

# seq, poll_id, full_name, language, stars, description, pushed seconds
ROWS = [
    (1, 0, "a/j1", "Java", 10, "A fast, tiny parser", -10),
    (2, 0, "a/p1", "Python", 4, "the the Tool v2.0", -5),
    (3, 0, "a/p2", None, 99, "ignored", -20),
    (4, 0, "a/c1", "C#", 0, None, -600),
    (5, 1, "a/p1", "Python", 5, "changed", 10),
    (6, 1, "a/p2", "Python", 7, "real-time  café", 5),
    (7, 3, "a/c2", "C#", 3, "游戏 123", 40),
    (8, 4, "a/p1", "Python", 6, "The tool", 10),
    (9, 4, "a/g1", "Go", 1, "the", 59),
    (10, 12, "a/j1", "Java", 20, "a parser\tlib", 180),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="repotide-small-")
    rows = [(s, p, T0 + dt.timedelta(seconds=15 * p), n, lang, st, d, T0 + dt.timedelta(seconds=pu))
            for s, p, n, lang, st, d, pu in ROWS]
    # A repeated delivery of poll 4 must change nothing.
    rows += [r for r in rows if r[1] == 4]
    spark.createDataFrame(rows, SCHEMAS["repo_sightings"]).write.parquet(os.path.join(path, "repo_sightings.parquet"))
    langs = [("Python", "Python", 1, True, 50), ("Java", "Java", 2, True, 50), ("C#", "CSharp", 3, True, 50),
             ("Go", "Go", None, False, None)]
    spark.createDataFrame(langs, SCHEMAS["query_languages"]).write.parquet(
        os.path.join(path, "query_languages.parquet"))
    return path


def minute(m: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


def test_lines_in_push_order(spark, folder):
    got = {r["seq"]: r["value"] for r in job.line_sink(spark, folder).collect()}
    assert got == {2: "Python,4,the the Tool v", 1: "Java,10,A fast tiny parser", 4: "C#,0, ",
                   6: "Python,7,realtime  caf", 7: "C#,3, ", 9: "Go,1,the", 8: "Python,6,The tool",
                   10: "Java,20,a parserlib"}


def test_batch_figures(spark, folder):
    got = {(r["batch_end"], r["language"]): (r["repo_count"], r["complement"], r["avg_stars"], r["pushed_count"])
           for r in job.batch_language_metrics(spark, folder).collect()}
    assert got == {
        (minute(1), "C#"): (2, 148, 1.5, 1),
        (minute(1), "Java"): (1, 149, 10.0, 0),
        (minute(1), "Python"): (2, 148, 5.5, 2),
        (minute(2), "Go"): (1, 149, 1.0, 0),
        (minute(2), "Python"): (1, 149, 6.0, 0),
        (minute(4), "Java"): (1, 149, 20.0, 1),
    }


def test_running_figures(spark, folder):
    counts = {r["language"]: r["repo_count"] for r in job.running_counts(spark, folder).collect()}
    assert counts == {"Python": 3, "Java": 2, "C#": 2, "Go": 1}
    avg = {r["language"]: r["avg_stars"] for r in job.running_avg_stars(spark, folder).collect()}
    assert avg == pytest.approx({"Python": 17 / 3, "Java": 15.0, "C#": 1.5, "Go": 1.0})


def test_top_words(spark, folder):
    got = [(r["language"], r["rank"], r["word"], r["word_count"])
           for r in job.top_words(spark, folder).orderBy("language", "rank").collect()]
    assert got == [
        ("Java", 1, "A", 1), ("Java", 2, "a", 1), ("Java", 3, "fast", 1), ("Java", 4, "parser", 1),
        ("Java", 5, "parserlib", 1), ("Java", 6, "tiny", 1),
        ("Python", 1, "the", 2), ("Python", 2, "The", 1), ("Python", 3, "Tool", 1), ("Python", 4, "caf", 1),
        ("Python", 5, "realtime", 1), ("Python", 6, "tool", 1), ("Python", 7, "v", 1),
    ]


def test_idle_batch_keeps_totals(spark, folder):
    got = {(r["batch_end"], r["language"]): r["repo_count"]
           for r in job.running_state_history(spark, folder).collect()}
    assert {lang: got[(minute(3), lang)] for lang in ["Python", "C#", "Java", "Go"]} == \
        {"Python": 3, "C#": 2, "Java": 1, "Go": 1}


def test_missing_language_panels(spark, folder):
    filled = {r["label"]: r["repo_count"] for r in job.fill_missing_languages(spark, folder).collect()}
    assert filled == {"Python": 3, "Java": 2, "CSharp": 2}
    summary = [r["line"] for r in job.run_summary(spark, folder).orderBy("line_no").collect()]
    assert summary[1:4] == ["Python:3:5.7", "Java:2:15.0", "CSharp:2:1.5"]
    assert summary[6] == "CSharp:"


def test_language_without_records(spark):
    path = tempfile.mkdtemp(prefix="repotide-small-noc-")
    rows = [(s, p, T0 + dt.timedelta(seconds=15 * p), n, lang, st, d, T0 + dt.timedelta(seconds=pu))
            for s, p, n, lang, st, d, pu in ROWS if lang != "C#"]
    spark.createDataFrame(rows, SCHEMAS["repo_sightings"]).write.parquet(os.path.join(path, "repo_sightings.parquet"))
    langs = [("Python", "Python", 1, True, 50), ("Java", "Java", 2, True, 50), ("C#", "CSharp", 3, True, 50)]
    spark.createDataFrame(langs, SCHEMAS["query_languages"]).write.parquet(os.path.join(path, "query_languages.parquet"))
    summary = [r["line"] for r in job.run_summary(spark, path).orderBy("line_no").collect()]
    assert summary[3] == "CSharp:0:0.0" and summary[6] == "CSharp:"
    assert {r["label"] for r in job.star_panel(spark, path).collect()} == {"Python", "Java"}
    filled = {r["label"]: r["repo_count"] for r in job.fill_missing_languages(spark, path).collect()}
    assert filled["CSharp"] == 0
    wide = job.totals_wide(spark, path).first()
    assert (wide["Python"], wide["Java"], wide["CSharp"]) == (3, 2, 0)


def test_panel_payloads(spark, folder):
    got = {r["panel"]: json.loads(r["payload"]) for r in job.panel_payload(spark, folder).collect()}
    assert got == {
        "data": {"language": ["Go", "C#", "Java", "Python"], "count": [1, 2, 2, 3]},
        "datacha": {"language": ["Java"], "count": [149], "C_time": ["00:04:00"]},
        "datastar": {"language": ["Java"], "star_average": [20.0]},
        "data1": {"Pythonwords": ["the", "The", "Tool", "caf", "realtime", "tool", "v"], "count": [2, 1, 1, 1, 1, 1, 1]},
        "data2": {"CSharpwords": [], "count": []},
        "data3": {"Javawords": ["A", "a", "fast", "parser", "parserlib", "tiny"], "count": [1] * 6},
    }


def test_word_count_map(spark, folder):
    got = {r["label"]: r["words"] for r in job.word_count_map(spark, folder).collect()}
    assert got == {
        "Java": dict.fromkeys(["A", "a", "fast", "parser", "parserlib", "tiny"], 1),
        "Python": {"the": 2, "The": 1, "Tool": 1, "caf": 1, "realtime": 1, "tool": 1, "v": 1},
    }


def test_push_order_within_polls(spark, folder):
    got = {(r["seq"], r["position"]) for r in job.order_by_push_time(spark, folder).collect()}
    assert got == {(2, 1), (1, 2), (3, 3), (4, 4), (5, 1), (6, 2), (7, 1), (9, 1), (8, 2), (10, 1)}


def test_recent_repositories(spark, folder):
    got = {(r["language"], r["rank"], r["full_name"], r["seq"]) for r in job.recent_per_language(spark, folder).collect()}
    assert got == {("Python", 1, "a/p1", 5), ("Python", 2, "a/p2", 6), ("Java", 1, "a/j1", 10),
                   ("C#", 1, "a/c2", 7), ("C#", 2, "a/c1", 4)}


def test_language_shares(spark, folder):
    got = {(r["batch_end"], r["language"]): r["share"] for r in job.language_share_history(spark, folder).collect()}
    assert got == {(minute(1), "C#"): 0.4, (minute(1), "Java"): 0.2, (minute(1), "Python"): 0.4,
                   (minute(2), "Go"): 0.5, (minute(2), "Python"): 0.5, (minute(4), "Java"): 1.0}


def test_pushes_per_repository(spark, folder):
    got = {tuple(r) for r in job.push_frequency(spark, folder).collect()}
    assert got == {("Java", 2, 1), ("Python", 2, 1), ("Python", 1, 1), ("C#", 1, 2), ("Go", 1, 1)}


def test_catalog_entry(spark, folder):
    from repotide.plans.streams import repository_catalog

    got = {r["full_name"]: tuple(r)[1:] for r in repository_catalog(spark, folder).collect()}
    assert sorted(got) == ["a/c1", "a/c2", "a/g1", "a/j1", "a/p1", "a/p2"]
    assert got["a/j1"] == ("Java", 20, "a parser\tlib", minute(3), minute(0), minute(3))
    # Seen without a language first: that sighting doesn't count.
    assert got["a/p2"][4] == T0 + dt.timedelta(seconds=15)


def test_distinctive_words(spark, folder):
    got = {tuple(r) for r in job.distinctive_words(spark, folder).collect()}
    assert got == {("Java", 1, "a", 1, 1.0, 0.0), ("Java", 2, "parserlib", 1, 1.0, 0.0),
                   ("Python", 1, "The", 1, 0.5, 0.0), ("Python", 2, "caf", 1, 0.5, 0.0),
                   ("Python", 3, "realtime", 1, 0.5, 0.0), ("Python", 4, "tool", 1, 0.5, 0.0)}


def test_three_times_as_common_is_enough(spark):
    from repotide.operators.catalog import distinctive_words

    # "x" is in 3 of 4 Java and 1 of 4 Python descriptions, "y" in 2 of 4 and 1 of 4.
    rows = [("Java", "x y"), ("Java", "x y"), ("Java", "x x"), ("Java", "z"),
            ("Python", "x"), ("Python", "y"), ("Python", "q"), ("Python", "q"), ("Python", "12 3"), ("Go", "x")]
    got = {tuple(r)[:4] for r in distinctive_words(spark.createDataFrame(rows, "language string, description string")).collect()}
    assert got == {("Java", 1, "x", 3), ("Java", 2, "z", 1), ("Python", 1, "q", 2)}


def test_star_movers(spark, folder):
    got = {tuple(r)[:6] for r in job.star_movers(spark, folder).collect()}
    assert got == {("Java", 1, "a/j1", 10, 20, 10), ("Python", 1, "a/p1", 4, 6, 2)}


def test_only_rising_words_trend(spark):
    from repotide.operators.trends import word_trends

    rows = [(minute(1), "Java", "a", 1), (minute(1), "Java", "b", 3), (minute(2), "Java", "a", 2), (minute(2), "Java", "b", 2)]
    counts = spark.createDataFrame(rows, "batch_end timestamp, language string, word string, word_count bigint")
    got = [tuple(r) for r in word_trends(counts, recent_batches=1, min_recent=1).collect()]
    assert got == [("Java", 1, "a", 2, 1, 0.5, 0.25, 0.25)]
