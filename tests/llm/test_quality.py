"""The quality classifier on made-up good and bad texts, held out from the fit."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from repotide.llm.quality import estimate_prior, features, fit, score


def texts(rng, good, n):
    words = ["the", "rain", "falls", "over", "green", "hills", "and", "a", "river", "turns", "slowly"]
    shout = lambda: " ".join(rng.choice(words).upper() + "!!$$" for _ in range(60))
    prose = lambda: ". ".join(" ".join(rng.sample(words, 8)).capitalize() for _ in range(8)) + "."
    return [prose() if good else shout() for _ in range(n)]


def test_learns_from_good_and_unlabelled_texts(spark):
    rng = random.Random(4)
    rows = [(i, t) for i, t in enumerate(texts(rng, True, 300) + texts(rng, False, 100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit(docs, docs.where("doc_id < 150").select("doc_id"))
    assert 0.6 < model.prior < 0.9
    new = spark.createDataFrame([(t, True) for t in texts(rng, True, 50)] + [(t, False) for t in texts(rng, False, 50)]
                                , "text string, good boolean")
    found = new.select("good", score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.good for r in found]) > 0.97


def test_odd_texts_have_scores(documents, odd_texts):
    docs = documents(odd_texts)
    model = fit(docs, docs.select("doc_id").where("doc_id > 5"))
    scores = [r[0] for r in docs.select(score(F.col("text"), model)).collect()]
    assert len(scores) == len(odd_texts) and all(0 <= s <= 1 for s in scores)
    assert fit(docs, docs.select("doc_id").where("false")) is None
    assert fit(docs.where("false"), docs.select("doc_id")) is None
    assert {r[0] for r in docs.select(score(F.col("text"), None)).collect()} == {0.5}


def test_prior_estimate():
    rng = np.random.default_rng(2)
    good, bad = rng.normal(3, 1, 4000), rng.normal(-3, 1, 4000)
    mixed = np.concatenate([good[:2800] + 0.01, bad[:1200]])
    assert abs(estimate_prior(good, mixed) - 0.7) < 0.04


def test_features_ignore_neighbouring_texts():
    both = features(pa.array(["one two", None, "THREE!! 4"]))
    assert np.allclose(both[2], features(pa.array(["THREE!! 4"]))[0]) and not both[1].any()
