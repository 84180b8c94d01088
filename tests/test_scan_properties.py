"""Blocked scans and range ranks equal brute-force versions on random small inputs.

The rows are generated for the test.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repotide.operators.ranking import rank_within

rows = st.lists(
    st.tuples(st.sampled_from(["p", "q", "r"]), st.integers(min_value=0, max_value=30),
              st.one_of(st.none(), st.integers(min_value=-5, max_value=9))),
    min_size=1, max_size=50, unique_by=lambda r: (r[0], r[1]))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows, partitions=st.integers(min_value=1, max_value=9))
def test_rank_within(spark, data, partitions):
    df = spark.createDataFrame(data, "g string, t bigint, v bigint")
    out = rank_within(df, ["g"], [F.col("t").desc()], partitions=partitions)
    got = {(r["g"], r["t"]): r["rank"] for r in out.collect()}
    want = {}
    for g in {r[0] for r in data}:
        for i, t in enumerate(sorted((t for gg, t, _ in data if gg == g), reverse=True), start=1):
            want[(g, t)] = i
    assert got == want


def test_ranks_are_wide_enough_for_long_tables(spark):
    assert dict(rank_within(spark.range(3), [], [F.col("id")]).dtypes)["rank"] == "bigint"
