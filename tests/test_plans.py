"""Physical plans keep the core work in the JVM and trim early."""

from __future__ import annotations

import pytest

from repotide.plans import lines, responses, sightings
from tests.conftest import scale_folder

CORE = {
    "sightings_to_records": sightings._records,
    "running_counts": sightings.running_counts,
    "batch_language_metrics": sightings.batch_language_metrics,
    "top_words": sightings.top_words,
    "recently_pushed_counts": sightings.recently_pushed_counts,
    "panel_payload": sightings.panel_payload,
    "search_response_scan": responses.search_response_scan,
    "union_pages": responses.union_pages,
    "parse_lines": lines.parse_lines,
    "line_top_words": lines.line_top_words,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CORE))
def test_no_python_evaluation(spark, name):
    text = plan_text(CORE[name](spark, scale_folder("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("fn", [sightings.top_words, lines.line_top_words, sightings.recent_per_language])
def test_top_k_limits_before_the_shuffle(spark, fn):
    text = fn(spark, scale_folder("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") >= 2, text


def test_language_filter_reaches_the_scan(spark):
    text = plan_text(sightings.running_counts(spark, scale_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(language)]" in text


def test_only_needed_columns_are_read(spark):
    text = plan_text(sightings.running_counts(spark, scale_folder("sf0.001")))
    scan = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "description" not in scan and "stars" not in scan
