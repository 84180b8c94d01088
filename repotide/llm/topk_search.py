"""Exact top-k search by inner product over many queries and candidates.

Candidates are processed from the longest down. Vectors are rotated so that
their first components carry most of the length (the eigenvectors of their
second moments, as a singular value decomposition gives them); after a few
components, the product can't exceed its partial sum plus the product of what is left
of both lengths. Candidates that can't reach a query's k-th score so far are
skipped, and a whole tail is, once its vectors are too short.

Queries and candidates meet in blocks, so that no task sees more than one
block of each, and every query starts with a bound from the longest vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 4096
CANDIDATES_PER_BLOCK = 50_000
LEAST_CANDIDATE_BLOCKS = 48
# The longest vectors, which give every query its first bound.
HEAD_VECTORS = 1024
STEP = 1024


def quantized(vector: Column, factor: int = 256) -> Column:
    """Whole-number components floor(factor * x); null where the vector or a component is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * factor).cast("double")))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Rows of `width` numbers; shorter vectors end in zeros."""
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal matrix whose first columns point where the vectors are longest, from all of them."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch["vec"], width)
            total += x.T @ x
        yield pd.DataFrame({"i": np.arange(width * width), "v": total.ravel()})

    sums = vectors.select("vec").mapInPandas(moments, "i int, v double").groupBy("i").agg(F.sum("v").alias("v"))
    table = sums.toPandas()  # the square of the vectors' width, however many there are
    total = np.zeros(width * width)
    total[table["i"]] = table["v"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1].copy()


class _Best:
    """The k best (score, smaller id first) of each query so far."""

    def __init__(self, queries: int, k: int, floor: np.ndarray) -> None:
        self.k, self.floor = k, floor
        self.query = np.empty(0, dtype=np.int64)
        self.id = np.empty(0, dtype=np.int64)
        self.score = np.empty(0)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in
                             ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        last = place == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])
        self.query, self.id, self.score = query[keep], ids[keep], score[keep]


def search_block(query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact best candidates of one block for each query: (query row, candidate id, score).

    `floor` holds scores known to be reached by k candidates of each query;
    worse candidates are left out. A vector isn't a candidate for itself.
    """
    norms = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((ids, -norms))
    ids, vectors, norms = ids[order], vectors[order], norms[order]
    query_norms = np.linalg.norm(queries, axis=1)
    lead = max(1, queries.shape[1] // 4)
    head, head_vectors = (queries @ turn)[:, :lead], (vectors @ turn)[:, :lead]
    left = np.sqrt(np.maximum(query_norms**2 - (head**2).sum(axis=1), 0))
    left_vectors = np.sqrt(np.maximum(norms**2 - (head_vectors**2).sum(axis=1), 0))
    best = _Best(len(queries), k, floor.copy())
    for at in range(0, len(ids), STEP):
        some = slice(at, at + STEP)
        # Scores are whole numbers, so half a point of slack covers rounding in the bounds.
        live = np.flatnonzero(query_norms * norms[at] >= best.floor - 0.5)
        if not len(live):
            break
        bound = head[live] @ head_vectors[some].T + np.outer(left[live], left_vectors[some])
        hopeful = bound >= best.floor[live, None] - 0.5
        rows = hopeful.any(axis=1)
        live, hopeful = live[rows], hopeful[rows]
        if not len(live):
            continue
        score = queries[live] @ vectors[some].T
        hit = hopeful & (score >= best.floor[live, None]) & (query_ids[live, None] != ids[None, some])
        row, column = np.nonzero(hit)
        best.add(live[row], ids[some][column], score[row, column])
    return best.query, best.id, best.score


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The `k` highest inner products of each query with every other vector, ties to the smaller id.

    `vectors` has `vec_id` (long, unique) and `vec` (array<double> of whole
    numbers, see `quantized`); rows with a null id or vector take no part.
    Vectors may differ in width: the shorter one ends in zeros. Sums must stay
    below 2**53 to be exact. Returns query_id, rank (from 1), vec_id, score;
    a query with fewer than `k` partners has fewer rows.
    """
    vectors = vectors.select("vec_id", "vec").where(F.col("vec").isNotNull() & F.col("vec_id").isNotNull())
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vec")).alias("width"),
                       F.count(F.when(is_query, 1)).alias("queries")).first()
    width = max(size["width"] or 1, 1)
    turn = rotation(vectors, width)
    norm = F.aggregate("vec", F.lit(0.0), lambda a, v: a + v * v)
    head = vectors.orderBy(norm.desc(), "vec_id").limit(HEAD_VECTORS).toPandas()
    head_ids, head_vectors = head["vec_id"].to_numpy(dtype=np.int64), _matrix(head["vec"], width)

    def first_bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, queries = batch["vec_id"].to_numpy(), _matrix(batch["vec"], width)
            floor = np.full(len(ids), -np.inf)
            if len(head_ids) > k:
                score = queries @ head_vectors.T
                score[ids[:, None] == head_ids[None, :]] = -np.inf
                floor = np.partition(score, -k, axis=1)[:, -k]
            yield batch.assign(floor=floor)

    query_blocks = max(1, -(-size["queries"] // QUERIES_PER_BLOCK))
    blocks = max(LEAST_CANDIDATE_BLOCKS, -(-size["n"] // CANDIDATES_PER_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    queries = (vectors.where(is_query).mapInPandas(first_bounds, "vec_id long, vec array<double>, floor double")
               .withColumn("qb", spread(query_blocks, 1)).withColumn("cb", every(blocks)))
    candidates = vectors.withColumn("cb", spread(blocks, 2)).withColumn("qb", every(query_blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        query_ids = left["vec_id"].to_numpy(dtype=np.int64)
        row, ids, score = search_block(query_ids, _matrix(left["vec"], width), left["floor"].to_numpy(dtype=float),
                                       right["vec_id"].to_numpy(dtype=np.int64), _matrix(right["vec"], width), turn, k)
        return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids, "score": score.astype(np.int64)})

    found = (queries.groupBy("qb", "cb").cogroup(candidates.groupBy("qb", "cb"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    ranks = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
