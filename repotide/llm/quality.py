"""A text-quality classifier learned from positive and unlabelled texts.

Only trusted good texts carry a label. The rest of the sample is a mix of good and
bad, and the share of good ones in it (the class prior) is estimated from the
scores of a first fit. The final linear model minimises the non-negative
unbiased risk: the loss of good texts taken as good, plus what remains of the
loss of the mix taken as bad once the good texts' share in it is subtracted,
never let below zero. Texts are described by the make-up of their bytes and
words, over their whole length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.words import split_words, text_slices

# Texts that the fit sees at most, of each kind; the sample is spread evenly by hashed identifier.
SAMPLE_TEXTS = 6000

_MARKS = [i for i in range(33, 127) if not chr(i).isalnum()]
N_FEATURES = len(_MARKS) + 14


class QualityModel(NamedTuple):
    """Weights over standardised features; `prior` is the estimated share of good texts."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float


def features(column: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of byte classes and of repeated and odd words."""
    out = np.zeros((len(column), N_FEATURES))
    for first, end, data, bounds in text_slices(column):
        words = split_words(data, bounds)
        lengths = words.ends - words.starts
        head, tail = data[words.starts], data[words.ends - 1]
        marked = (tail >= 33) & (tail < 65) & ~((tail >= 48) & (tail < 58))
        capital = (head >= 65) & (head < 91) & (data[np.minimum(words.starts + 1, words.ends - 1)] < 91)
        for row in range(first, end):
            a, b = bounds[row - first], bounds[row - first + 1]
            i, j = words.bounds[row - first], words.bounds[row - first + 1]
            if i == j:
                continue
            share = np.bincount(data[a:b], minlength=256) / (b - a)
            n, own = j - i, words.hashes[i:j]
            x = out[row]
            x[:len(_MARKS)] = share[_MARKS]
            x[len(_MARKS):] = (
                share[65:91].sum(), share[97:123].sum(), share[48:58].sum(), share[128:].sum(), share[10], share[32],
                len(np.unique(own)) / n, np.mean(own[1:] == own[:-1]) if n > 1 else 0, marked[i:j].mean(),
                capital[i:j].mean(), (lengths[i:j] == 1).mean(), (lengths[i:j] > 12).mean(),
                min(lengths[i:j].mean() / 40, 1), 1 / (1 + n))
    return np.sqrt(out)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _minimise_risk(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 600,
                   rate: float = 0.05, decay: float = 1e-3) -> np.ndarray:
    """Weights (bias last) that minimise the non-negative risk under logistic loss, by Adam steps."""
    w, m, v = (np.zeros(good.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        on_good, on_mixed = good @ w, mixed @ w
        rest = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_good).mean()
        as_good = -prior * good.T @ _sigmoid(-on_good) / len(good)
        as_bad = mixed.T @ _sigmoid(on_mixed) / len(mixed) - prior * good.T @ _sigmoid(on_good) / len(good)
        # Below zero the remainder only shows that the model fits the sample's noise: step back from it.
        slope = as_good + as_bad if rest >= 0 else -as_bad
        slope = slope + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, mixed: np.ndarray, least: float = 0.05) -> float:
    """The share of good texts in the mix, from scores: the smallest ratio of both tails, with an allowance for chance.

    Above any threshold, the mix holds at least its good texts; where hardly a
    bad text scores, the ratio of the two tails comes down to their share.
    """
    cuts = np.quantile(good, np.linspace(0, 1 - least, 60))
    tail = lambda x: 1 - np.searchsorted(np.sort(x), cuts) / len(x)
    slack = np.sqrt(np.log(20) / 2) * (len(good)**-0.5 + len(mixed)**-0.5)
    best = int(np.argmin((tail(mixed) + slack) / tail(good)))
    return float(np.clip(tail(mixed)[best] / tail(good)[best], 0.01, 0.99))


def fit_features(good: np.ndarray, mixed: np.ndarray) -> QualityModel | None:
    """Fit on feature rows of trusted good texts and of unlabelled ones; None if either is missing."""
    if not len(good) or not len(mixed):
        return None
    mean, scale = mixed.mean(axis=0), mixed.std(axis=0) + 1e-3
    rows = [np.hstack([np.clip((x - mean) / scale, -8, 8), np.ones((len(x), 1))]) for x in (good, mixed)]
    rough = _minimise_risk(*rows, prior=0.5)
    prior = estimate_prior(rows[0] @ rough, rows[1] @ rough)
    w = _minimise_risk(*rows, prior=prior)
    return QualityModel(mean, scale, w[:-1], float(w[-1]), prior)


def fit(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        sample_texts: int = SAMPLE_TEXTS) -> QualityModel | None:
    """Fit on `trusted_ids` (identifiers of good texts) and on unlabelled `docs`.

    At most `sample_texts` texts of each kind are used: those whose hashed
    identifiers are smallest. None is returned if there are no trusted texts.
    """
    key = F.col(id_col)
    pick = lambda df: df.select(key).where(key.isNotNull()).orderBy(F.xxhash64(key), key).limit(sample_texts)
    good = pick(trusted_ids.join(docs.select(key), id_col, "left_semi")).withColumn("_good", F.lit(1))
    chosen = good.union(pick(docs).withColumn("_good", F.lit(0)))
    # `chosen` has at most twice `sample_texts` rows of one number each.
    texts = docs.select(key, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("_good", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch.column("text")).astype("float32")
            yield pa.RecordBatch.from_arrays([batch.column("_good"), pa.array(list(rows), pa.list_(pa.float32()))],
                                             names=["good", "x"])

    table = texts.mapInArrow(describe, "good int, x array<float>").toArrow()
    x = np.array(table["x"].to_pylist(), dtype=float).reshape(-1, N_FEATURES)
    good_rows = table["good"].to_numpy() == 1
    return fit_features(x[good_rows], x[~good_rows])


def score(text: Column, model: QualityModel | None) -> Column:
    """Score of each text, 0 (bad) to 1 (good).

    Null counts as empty, and an empty text gets a score like any other.
    Without a model every text scores 0.5.
    """
    if model is None:
        return F.lit(0.5)

    def task(column: pa.Array) -> pa.Array:
        x = np.clip((features(column) - model.mean) / model.scale, -8, 8)
        return pa.array(_sigmoid(x @ model.weights + model.bias))

    task.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(task, "double")(text)
