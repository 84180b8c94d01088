"""Every job runs on empty tables and returns no rows, except fixed-shape reports."""

from __future__ import annotations

import os
import tempfile

from repotide.__main__ import job_names
from repotide.sources.tables import SCHEMAS

# Reports with a fixed number of rows: one row of zeros, six panels, seven lines, three totals.
FIXED_ROWS = {"totals_wide": 1, "panel_payload": 6, "run_summary": 7, "responses_to_dashboard": 3}


def test_every_job_handles_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="repotide-empty-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for name, fn in sorted(job_names().items()):
        assert fn(spark, folder).count() == FIXED_ROWS.get(name, 0), name
