"""Run one job from the command line.

    python -m repotide top_words /data/landed
    python -m repotide running_counts /data/landed --output /data/out/running_counts
    python -m repotide dashboard_stream_job /data/landed --root /shared/dashboard --interval "60 seconds"

Without --output the result is shown; with it, the result is written as
Parquet to that folder. Stream jobs resume from --root; with --interval the
dashboard stream keeps running until it is stopped. Intermediate copies are
deleted at the end.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from repotide.plans import lines, posts, responses, sightings, streams, views
from repotide.session import temporary_copies

MODULES = [sightings, responses, lines, posts, streams, views]


def job_names() -> dict:
    """Public jobs: functions of (spark, folder) defined in the plans modules."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "folder"] and signature.return_annotation == "DataFrame":
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and show or write its result."""
    jobs = job_names()
    parser = argparse.ArgumentParser(prog="repotide", description="Run a repotide job over landed tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--root", help="folder of a stream job's checkpoint and tables, to resume from")
    parser.add_argument("--interval", help='keep a stream running, with a micro-batch every e.g. "60 seconds"')
    args = parser.parse_args(argv)
    options = {name: value for name, value in (("root", args.root), ("interval", args.interval)) if value}
    for name in options:
        if name not in inspect.signature(jobs[args.job]).parameters:
            parser.error(f"{args.job} takes no --{name}")

    from pyspark.sql import SparkSession

    if args.master:
        from repotide.session import build_session

        spark = build_session(args.master)
    else:
        spark = SparkSession.builder.getOrCreate()
    with temporary_copies(spark):
        result = jobs[args.job](spark, args.folder, **options)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
