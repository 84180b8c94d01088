"""Values at the edge of what the tables allow. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from repotide.plans import lines, posts, responses, sightings, streams
from repotide.sources.posts import is_json_object
from repotide.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)
MOST = 2**63 - 1


def _folder(spark, **tables) -> str:
    path = tempfile.mkdtemp(prefix="repotide-odd-values-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def _star_average(panels) -> list[float]:
    return [r["star_average"] for r in panels.where("panel = 'datastar'").collect()]


@pytest.mark.parametrize("job", [lines.dashboard_batch_panels, streams.dashboard_stream_job])
def test_star_sums_beyond_64_bits(spark, job):
    values = [(1, T0, f"Python,{MOST},a"), (2, T0, f"Python,{MOST},b")]
    assert _star_average(job(spark, _folder(spark, wire_lines=values))) == [float(MOST)]


def test_mean_stars_beyond_64_bits(spark):
    rows = [(i, 0, T0, f"a/{i}", "Python", MOST, None, T0) for i in range(3)]
    folder = _folder(spark, repo_sightings=rows)
    for job in (sightings.running_avg_stars, sightings.batch_avg_stars):
        assert [r["avg_stars"] for r in job(spark, folder).collect()] == [float(MOST)]


def test_pushes_of_nameless_items_do_not_count(spark):
    pushed = "2024-01-01T00:00:05Z"
    items = [("a/1", "Python", 1, None, pushed), ("a/2", "Python", 1, None, pushed), (None, "Python", 1, None, pushed)]
    folder = _folder(spark, search_responses=[(1, 0, "Python", T0, 200, None, 3, False, items)])
    found = responses.responses_to_dashboard(spark, folder).where("section = 'pushed' and language = 'Python'").collect()
    assert [r["value"] for r in found] == [2.0]


def test_line_without_star_count_keeps_three_fields(spark):
    items = [("a/1", "Python", None, "x", None)]
    folder = _folder(spark, search_responses=[(1, 0, "Python", T0, 200, None, 1, False, items)])
    assert [r["value"] for r in responses.responses_to_wire_lines(spark, folder).collect()] == ["Python,,x"]


def test_empty_name_is_a_name(spark):
    rows = [(1, 0, T0, "", "Python", 1, None, T0), (2, 0, T0, "a/b", "Python", 1, None, T0)]
    found = sightings.approx_distinct_repos(spark, _folder(spark, repo_sightings=rows)).collect()
    assert [r["approx_repos"] for r in found] == [2.0]


def test_only_whole_objects_are_payloads(spark):
    good = ['{"a": [1]}', ' {"a": [1]}\n', "{}"]
    bad = ['{"a": [1]} x', '{"a": [1]}{}', '{"a": [1]},{}', '{"a": [1]}]', '{"a": [1]},0]', "{'a': [1]}", '{"a": [1]',
           "[1]", "3", "null", "", None]
    df = spark.createDataFrame([(p,) for p in good + bad], "payload string")
    assert [r["payload"] for r in df.where(is_json_object("payload")).collect()] == good


def test_payload_with_text_behind_it_is_never_shown(spark):
    rows = [(1, "data", 1, T0, T0, '{"language": ["Python"], "count": [3]}'),
            (2, "data", 2, T0 + dt.timedelta(minutes=1), T0, '{"language": ["Python"], "count": [9]} and more')]
    folder = _folder(spark, panel_posts=rows, query_languages=[("Python", "Python", 1, True, 50)])
    assert [r["post_id"] for r in posts.latest_snapshot(spark, folder).collect()] == [1]
    page = posts.serve_dashboard_page(spark, folder).where("section = 'totals'").collect()
    assert [r["value"] for r in page] == [3.0]
