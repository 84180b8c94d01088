"""Top-k inner products against the full product."""

import numpy as np
from pyspark.sql import functions as F

from repotide.llm.topk_search import quantized, top_k


def expected(vectors, k):
    out = []
    for q in sorted(vectors):
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


def run(spark, rows, k=5):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vec string")
    found = top_k(df.select("vec_id", quantized(F.col("embedding")).alias("vec")), F.col("vec_id") % 5 == 0, k)
    return sorted(tuple(r) for r in found.collect())


def test_matches_full_product(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(1500, 12)) * rng.lognormal(size=(1500, 1))).astype("float32")
    x[100:400] = x[100]  # one very common vector, so most of its partners tie
    rows = [(i, v.tolist(), "") for i, v in enumerate(x)]
    rows += [(2000, None, ""), (2005, [1.0, None], ""), (2010, [float("nan")] * 12, ""), (2015, [float("inf")] * 12, ""),
             (2020, [0.0] * 12, ""), (2025, [2.0] * 5, ""), (2030, [], "")]
    exact = {i: [int(np.floor(256 * float(c))) for c in v] for i, v, _ in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    assert run(spark, rows) == expected(exact, 5)


def test_few_rows(spark):
    assert run(spark, [(5, [1.0], ""), (6, [-1.0], "")]) == [(5, 1, 6, -65536)]
    assert run(spark, [(5, [1.0], "")]) == [] and run(spark, []) == []
