"""SQL over the registered views returns what the jobs return."""

from __future__ import annotations

from repotide.plans import sightings as job
from repotide.plans.views import register_views
from tests.conftest import scale_folder, spark_rows


def test_panel_selects_in_sql(spark):
    folder = scale_folder("sf0.01")
    names = register_views(spark, folder)
    assert {"repo_sightings", "records", "totals", "word_counts"} <= set(names)
    totals = spark.sql("SELECT language, count AS repo_count FROM totals")
    assert spark_rows(totals)[1] == spark_rows(job.running_counts(spark, folder))[1]
    top = spark.sql("""
        SELECT language, CAST(rank AS INT) AS rank, word, word_count FROM (
          SELECT language, word, count AS word_count,
                 row_number() OVER (PARTITION BY language ORDER BY count DESC, word) AS rank
          FROM word_counts) WHERE rank <= 10""")
    assert spark_rows(top)[1] == spark_rows(job.top_words(spark, folder))[1]
    wide = spark.sql("SELECT Python, Java, CSharp FROM wide_totals")
    assert spark_rows(wide)[1] == spark_rows(job.totals_wide(spark, folder))[1]


def test_panel_select_by_hand(spark, tmp_path):
    """Two Java records and one C# record in two batches, worked out by hand."""
    from datetime import datetime

    from repotide.plans.views import panel_select

    at = lambda minute: datetime(2024, 5, 6, 12, minute, 10)
    rows = [(1, 1, at(0), "a/x", "Java", 10, "fast fast db", at(0)), (2, 1, at(0), "a/y", "C#", 4, None, at(0)),
            (3, 5, at(1), "a/x", "Java", 21, "db", at(1))]
    columns = ["seq", "poll_id", "observed_at", "full_name", "language", "stars", "description", "pushed_at"]
    frame = spark.createDataFrame(rows, "seq long, poll_id long, observed_at timestamp, full_name string, "
                                        "language string, stars long, description string, pushed_at timestamp")
    frame.select(columns).write.parquet(str(tmp_path / "repo_sightings.parquet"))
    found = sorted(tuple(r) for r in panel_select(spark, str(tmp_path)).collect())
    assert found == [
        ("data", 1, "C#", 1, None, None), ("data", 2, "Java", 2, None, None),
        ("data3", 1, "db", 2, None, None), ("data3", 2, "fast", 2, None, None),
        ("datacha", 1, "Java", 149, None, "12:02:00"), ("datastar", 1, "Java", None, 21.0, None)]
