"""Summaries over spans, repository versions and posted totals, by hand and against exact counts. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from repotide.operators.approx import batch_summaries, distinct_over_span
from repotide.plans import posts, sightings, sightings_sql
from repotide.sources.tables import SCHEMAS
from tests.conftest import duck, duck_rows, scale_folder, spark_rows

T0 = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("span", [1, 2, 7, 60])
def test_spans_count_distinct_values(spark, span):
    rng = random.Random(span)
    rows = [(rng.choice([*range(30), 95, 96]) + 1000, rng.choice("xy"), str(rng.randrange(40))) for _ in range(300)]
    found = distinct_over_span(batch_summaries(spark.createDataFrame(rows, "batch long, language string, v string"),
                                               ["batch", "language"], "v"), 1096, span)
    exact = {}
    for batch, language, value in rows:
        for end in range(batch, min(batch + span, 1097)):
            exact.setdefault((end, language), set()).add(value)
    assert {(r["end"], r["language"]): r["approx"] for r in found.collect()} == {k: len(v) for k, v in exact.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_equal_sql(spark, scale):
    columns, rows = spark_rows(sightings.repository_versions(spark, scale_folder(scale)))
    assert rows == duck_rows(duck(scale_folder(scale)), sightings_sql.REPOSITORY_VERSIONS_SQL, columns)


def test_versions_send_each_sighting_once(spark):
    plan = sightings.repository_versions(spark, scale_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2 and "Join" not in plan


def test_active_repositories_runs_to_the_last_batch(spark):
    folder = tempfile.mkdtemp(prefix="repotide-active-")
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    rows = [(1, 0, at(0), "a/1", "Python", 1, None, T0), (2, 0, at(1), "a/2", "Python", 1, None, T0),
            (3, 1, at(3), "a/1", "Go", 1, None, T0), (4, 1, at(3), "a/3", None, 1, None, T0)]
    spark.createDataFrame(rows, SCHEMAS["repo_sightings"]).write.parquet(os.path.join(folder, "repo_sightings.parquet"))
    got = {((r["batch_end"] - T0).seconds // 60, r["language"]): r["approx_repos"]
           for r in sightings.active_repositories(spark, folder, span=3).collect()}
    assert got == {(1, "Python"): 1, (2, "Python"): 2, (3, "Python"): 2, (4, "Python"): 1, (4, "Go"): 1}


def test_gaps_in_posted_totals(spark):
    folder = tempfile.mkdtemp(prefix="repotide-totals-")
    total = lambda **counts: f'{{"language": {list(counts)}, "count": {list(counts.values())}}}'.replace("'", '"')
    change = lambda **counts: total(**counts)[:-1] + f', "C_time": {["00:00:00"] * len(counts)}}}'.replace("'", '"')
    rows = [(1, "data", 1, total(Python=5)), (2, "data", 2, total(Python=8, Java=2)), (3, "datacha", 2, change(Python=147, Java=149)),
            (4, "data", 3, total(Python=1)), (5, "datacha", 3, change(Python=149)), (6, "data", 5, total(Go=1)),
            (7, "data", 2, "broken")]
    rows = [(i, panel, b, T0 + dt.timedelta(minutes=b), T0 + dt.timedelta(minutes=i), payload) for i, panel, b, payload in rows]
    spark.createDataFrame(rows, SCHEMAS["panel_posts"]).write.parquet(os.path.join(folder, "panel_posts.parquet"))
    got = {(r["batch_id"], r["language"]): tuple(r)[3:] for r in posts.check_posted_totals(spark, folder).collect()}
    assert got == {(1, "Python"): (5, None, None, None), (2, "Python"): (8, 5, 3, 0), (2, "Java"): (2, 0, 1, 1),
                   (3, "Python"): (1, 8, 1, -8), (3, "Java"): (0, 2, 0, -2), (5, "Go"): (1, None, None, None)}
