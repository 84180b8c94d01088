"""Hand-built search responses and dashboard posts, checked against hand-derived results.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from repotide.plans import posts, responses
from repotide.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def minute(m: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=m)


P1 = ("a/p1", "Python", 4, "a b", "2024-01-01T00:00:05Z")
J1 = ("a/j1", "Java", 10, "x!", "2024-01-01T00:00:10Z")
C1 = ("a/c1", "C#", 0, None, "no time")
# response_id, poll_id, query_language, items
RESPONSES = [
    (1, 0, "Python", [P1]),
    (2, 0, "Java", [J1, P1]),
    (3, 0, "CSharp", None),
    (4, 1, "CSharp", [C1]),
    (5, 2, "CSharp", None),
    (6, 2, "Java", []),
    (7, 3, "Java", None),
]

# post_id, panel, batch (its end in minutes), posted at (minutes), payload
POSTS = [
    (1, "data", 1, 1, '{"language": ["Python", "Go"], "count": [3, 1]}'),
    (2, "data", 2, 2, '{"language": ["Python", "Java"], "count": [5, 2]}'),
    (3, "data", 1, 9, '{"language": ["Python"], "count": [99]}'),
    (4, "data", 3, 3, "not json"),
    (5, "datastar", 1, 1, '{"language": ["C#", "Go"], "star_average": [1.5, 2.0]}'),
    (6, "data2", 2, 2, '{"CSharpwords": ["x", "y"], "count": [4, 1]}'),
    (7, "datacha", 1, 1, '{"language": ["Java"], "count": [149], "C_time": ["00:01:00"]}'),
    (8, "datacha", 2, 2, '{"language": ["Python"], "count": [-3], "C_time": ["00:02:00"]}'),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="repotide-small-")
    rows = [(r, p, lang, minute(p), 403 if items is None else 200, None, None, False, items)
            for r, p, lang, items in RESPONSES]
    posted = [(i, panel, batch, minute(batch), minute(at), payload) for i, panel, batch, at, payload in POSTS]
    languages = [("Python", "Python", 1, True, 50), ("Java", "Java", 2, True, 50), ("C#", "CSharp", 3, True, 50)]
    for name, data in [("search_responses", rows), ("panel_posts", posted), ("query_languages", languages)]:
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def rows_of(df, *columns) -> set:
    return {tuple(r) for r in df.select(*columns).collect()}


def test_pages_merge_in_order(spark, folder):
    got = rows_of(responses.union_pages(spark, folder), "poll_id", "merge_pos", "response_id", "item_index")
    assert got == {(0, 1, 2, 0), (0, 2, 2, 1), (0, 3, 1, 0), (1, 1, 4, 0)}


def test_failed_page_shows_last_good_one(spark, folder):
    """Response 3 has no earlier page; response 7 repeats an empty one."""
    got = rows_of(responses.carry_forward_pages(spark, folder),
                  "response_id", "item_index", "source_response_id", "full_name")
    assert got == {(1, 0, 1, "a/p1"), (2, 0, 2, "a/j1"), (2, 1, 2, "a/p1"), (4, 0, 4, "a/c1"), (5, 0, 4, "a/c1")}


def test_ingested_records_and_lines(spark, folder):
    got = rows_of(responses.ingest_search_responses(spark, folder), "response_id", "item_index", "description")
    assert got == {(2, 0, "x"), (2, 1, "a b"), (4, 0, " ")}
    lines = rows_of(responses.responses_to_wire_lines(spark, folder), "line_no", "value")
    assert lines == {(1, "Java,10,x"), (2, "Python,4,a b"), (3, "C#,0, ")}


def test_current_posts(spark, folder):
    """A late retry of an older batch and an unreadable payload don't replace the current post."""
    got = rows_of(posts.latest_snapshot(spark, folder), "panel", "post_id")
    assert got == {("data", 2), ("datastar", 5), ("data2", 6), ("datacha", 8)}
    behind = rows_of(posts.panel_staleness(spark, folder), "panel", "batches_behind")
    assert behind == {("data", 0), ("datastar", 1), ("data2", 0), ("datacha", 0)}


def test_page_data(spark, folder):
    got = rows_of(posts.serve_dashboard_page(spark, folder), "section", "series", "position", "batch_end", "value")
    assert got == {
        ("totals", "Python", 1, None, 5.0), ("totals", "Java", 2, None, 2.0), ("totals", "CSharp", 3, None, 0.0),
        ("stars", "CSharp", 3, None, 1.5),
        ("words", "CSharp", 1, None, 4.0), ("words", "CSharp", 2, None, 1.0),
        ("history", "Python", 1, minute(1), 0.0), ("history", "Java", 2, minute(1), 149.0),
        ("history", "CSharp", 3, minute(1), 0.0),
        ("history", "Python", 1, minute(2), -3.0), ("history", "Java", 2, minute(2), 0.0),
        ("history", "CSharp", 3, minute(2), 0.0),
    }


@pytest.mark.parametrize("block_polls", [1, 100])
def test_pages_that_do_not_join_up(spark, block_polls):
    from repotide.sources import responses as rs

    moved = J1[:4] + ("2024-01-01T00:02:00Z",)
    pages = [(1, 0, [J1, P1]), (2, 1, [moved]), (3, 2, None), (4, 3, [moved, moved]), (5, 4, [(None, *J1[1:])])]
    rows = spark.createDataFrame([(r, p, "Java", minute(p), 200, None, None, False, items) for r, p, items in pages],
                                 SCHEMAS["search_responses"])
    got = {(r["response_id"], r["previous_response_id"], r["new_updates"], r["shared_updates"], r["missed"])
           for r in rs.missed_updates(rows, block_polls).collect()}
    assert got == {(1, None, 2, 0, None), (2, 1, 1, 0, True), (4, 2, 0, 1, False)}


def test_answers_from_responses(spark, folder):
    got = {tuple(r) for r in responses.responses_to_dashboard(spark, folder).collect()}
    none = (None, None, None)
    pushed = {("Python", 1): 1.0, ("Java", 1): 1.0, ("C#", 1): 0.0, ("Python", 2): 0.0, ("Java", 2): 0.0, ("C#", 2): 0.0}
    assert got == {
        ("totals", "Python", *none, 1.0), ("totals", "Java", *none, 1.0), ("totals", "C#", *none, 1.0),
        ("stars", "Python", *none, 4.0), ("stars", "Java", *none, 10.0), ("stars", "C#", *none, 0.0),
        ("words", "Python", None, 1, "a", 1.0), ("words", "Python", None, 2, "b", 1.0), ("words", "Java", None, 1, "x", 1.0),
        *{("pushed", language, minute(m), None, None, value) for (language, m), value in pushed.items()}}
