"""Response, wire-line and panel-post jobs equal their DuckDB statements."""

from __future__ import annotations

import pytest

from repotide.plans import lines, lines_sql, posts, posts_sql, responses, responses_sql
from tests.conftest import duck, duck_rows, scale_folder, spark_rows

CASES = {
    "search_response_scan": (responses.search_response_scan, responses_sql.SEARCH_RESPONSE_SCAN_SQL),
    "union_pages": (responses.union_pages, responses_sql.UNION_PAGES_SQL),
    "carry_forward_pages": (responses.carry_forward_pages, responses_sql.CARRY_FORWARD_PAGES_SQL),
    "carry_forward_records": (responses.carry_forward_records, responses_sql.CARRY_FORWARD_RECORDS_SQL),
    "ingest_search_responses": (responses.ingest_search_responses, responses_sql.INGEST_SEARCH_RESPONSES_SQL),
    "response_health": (responses.response_health, responses_sql.RESPONSE_HEALTH_SQL),
    "responses_to_wire_lines": (responses.responses_to_wire_lines, responses_sql.RESPONSES_TO_WIRE_LINES_SQL),
    "missed_updates": (responses.missed_updates, responses_sql.MISSED_UPDATES_SQL),
    "responses_to_dashboard": (responses.responses_to_dashboard, responses_sql.RESPONSES_TO_DASHBOARD_SQL),
    "parse_lines": (lines.parse_lines, lines_sql.PARSE_LINES_SQL),
    "quarantine_bad_lines": (lines.quarantine_bad_lines, lines_sql.QUARANTINE_BAD_LINES_SQL),
    "line_running_counts": (lines.line_running_counts, lines_sql.LINE_RUNNING_COUNTS_SQL),
    "line_top_words": (lines.line_top_words, lines_sql.LINE_TOP_WORDS_SQL),
    "dashboard_batch_panels": (lines.dashboard_batch_panels, lines_sql.DASHBOARD_BATCH_PANELS_SQL),
    "latest_snapshot": (posts.latest_snapshot, posts_sql.LATEST_SNAPSHOT_SQL),
    "panel_staleness": (posts.panel_staleness, posts_sql.PANEL_STALENESS_SQL),
    "serve_dashboard_page": (posts.serve_dashboard_page, posts_sql.SERVE_DASHBOARD_PAGE_SQL),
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


@pytest.mark.parametrize("block_polls", [1, 2, 3])
def test_carry_forward_across_scan_blocks(spark, block_polls):
    from repotide.sources import responses as rs
    from repotide.sources.tables import read_table

    folder = scale_folder("odd")
    items = rs.carry_forward_items(read_table(spark, folder, "search_responses"), block_polls)
    df = items.select("response_id", "item_index", "poll_id", "query_language", "source_response_id", "full_name")
    cols, got = spark_rows(df)
    assert got == duck_rows(duck(folder), responses_sql.CARRY_FORWARD_PAGES_SQL, cols)
