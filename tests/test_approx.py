"""Approximate queries stay within their stated error against brute-force exact values."""

from __future__ import annotations

import math

import pytest

from repotide.plans import sightings as job
from tests.conftest import duck, scale_folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_repos_within_bound(spark, scale):
    folder = scale_folder(scale)
    got = {r["language"]: r["approx_repos"] for r in job.approx_distinct_repos(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT language, count(DISTINCT full_name) FROM repo_sightings "
        "WHERE language IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for lang, n in exact.items():
        if n < 100:
            assert got[lang] == n
        else:
            assert abs(got[lang] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_repos_per_batch_within_bound(spark, scale):
    folder = scale_folder(scale)
    got = {(r["batch_end"], r["language"]): r["approx_repos"]
           for r in job.approx_distinct_repos_per_batch(spark, folder).collect()}
    rows = duck(folder).execute(
        "SELECT epoch_us(observed_at) // 60000000 AS b, language, count(DISTINCT full_name) "
        "FROM repo_sightings WHERE language IS NOT NULL GROUP BY ALL").fetchall()
    assert len(got) == len(rows)
    by_minute = {(int(k[0].timestamp()) // 60 - 1, k[1]): v for k, v in got.items()}
    for b, lang, n in rows:
        est = by_minute[(b, lang)]
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_star_quantiles_within_rank_bound(spark, scale):
    folder = scale_folder(scale)
    stars = {}
    for r in job.sightings_to_records(spark, folder).select("language", "stars").collect():
        stars.setdefault(r["language"], []).append(r["stars"])
    got = {r["language"]: (r["p50"], r["p90"]) for r in job.approx_star_quantiles(spark, folder).collect()}
    assert set(got) == set(stars)
    for lang, values in stars.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, est in zip((0.5, 0.9), got[lang]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_exact_set(spark, scale):
    folder = scale_folder(scale)
    counts = {(r["language"], r["word"]): r["word_count"] for r in job.running_word_counts(spark, folder).collect()}
    totals = {}
    for (lang, _), c in counts.items():
        totals[lang] = totals.get(lang, 0) + c
    got = {(r["language"], r["word"]): r["est_count"] for r in job.approx_top_words(spark, folder).collect()}
    must = {k for k, c in counts.items() if c >= 0.01 * totals[k[0]]}
    assert must <= set(got)
    for k, est in got.items():
        assert counts[k] >= 0.009 * totals[k[0]]
        assert abs(est - counts[k]) <= 0.001 * totals[k[0]]


def test_heavy_hitters_among_more_words_than_tracked(spark):
    """Made-up words: three common ones among 60,000 that occur once."""
    rows = spark.range(80_000).selectExpr(
        "'Python' AS language", "CASE WHEN id % 4 > 0 THEN concat('w', id) ELSE element_at(array('a', 'b', 'c'), 1 + int(id / 4) % 3) END AS word")
    from repotide.operators.approx import heavy_hitters

    got = {r["word"]: r["est_count"] for r in heavy_hitters(rows).collect()}
    assert set(got) == set("abc")
    assert all(abs(n - 20_000 / 3) <= 80 for n in got.values())
