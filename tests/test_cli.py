"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from repotide.__main__ import job_names, main
from tests.conftest import scale_folder


def test_cli_lists_jobs_and_writes_output(spark):
    names = job_names()
    assert {"top_words", "running_counts", "dashboard_stream_job"} <= set(names)
    out = os.path.join(tempfile.mkdtemp(prefix="repotide-cli-"), "counts")
    assert main(["running_counts", scale_folder("sf0.001"), "--output", out]) == 0
    written = {r["language"]: r["repo_count"] for r in spark.read.parquet(out).collect()}
    assert written["Python"] > 0


def test_cli_deletes_intermediate_copies(spark):
    from repotide.session import checkpoint_root

    copies = os.path.join(checkpoint_root(spark), "repotide", "payload-counts")
    stored = lambda: set(os.listdir(copies)) if os.path.exists(copies) else set()
    before = stored()
    out = os.path.join(tempfile.mkdtemp(prefix="repotide-cli-"), "payloads")
    assert main(["panel_payload", scale_folder("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 6
    assert os.path.exists(copies)
    assert stored() == before


def test_cli_rejects_an_interval_for_batch_jobs(spark):
    with pytest.raises(SystemExit):
        main(["running_counts", scale_folder("sf0.001"), "--interval", "60 seconds"])
