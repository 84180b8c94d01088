"""The live application against the batch jobs it is made of, across micro-batches and restarts."""

from __future__ import annotations

import os
import tempfile

from repotide.plans import streams
from repotide.sources.tables import SCHEMAS, read_table


def test_no_responses(spark):
    folder = tempfile.mkdtemp(prefix="repotide-live-none-")
    spark.createDataFrame([], SCHEMAS["search_responses"]).write.parquet(os.path.join(folder, "search_responses.parquet"))
    assert streams.live_application(spark, folder).count() == 0
