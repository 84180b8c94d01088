"""How filters interact: what each one removes, alone and after others, in every order.

Every filter keeps a posting list of the documents that fail it: sorted identifiers, per
part of the corpus and range of identifiers. What a filter removes once others have run
is its list without the union of theirs. Lists of one range are small, so unions and
differences are merges in memory, and their sizes are added up over all ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#$%&*|]"
# Marks beside the filters' own: good and toxic documents.
GOOD, TOXIC = "good", "toxic"


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions judged on a text alone: short, repetitive, shouting, or with symbols.

    A: under 200 words; B: under half of its words are distinct; C: more than 2 % of its
    characters are capitals A-Z; D: holds one of # $ % & * |.
    """
    words = F.array_remove(F.split(text, BLANKS), "")
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.octet_length(F.regexp_replace(text, r"[^A-Z]+", ""))
    return {"A": count < 200, "B": 100 * distinct.cast("long") < 50 * count, "C": 100 * capitals.cast("long") > 2 * F.char_length(text),
            "D": F.regexp_like(text, F.lit(SYMBOLS))}


def find_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """Per document: `id`, `part`, and a flag for each filter A to E it fails and for good and toxic ones.

    E is failed by a text that is identical to that of a smaller identifier anywhere in
    the table. Copies are never joined to each other: the first of each text is found by a
    grouped minimum, and every other document fails.

    A null text counts as empty, a null part as an empty string. Rows without an identifier
    are left out. Rows that share one are one document: it fails what any of them fails (E
    only if none is the first of its text), and lies in the greatest of their parts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        *[F.coalesce(fails, F.lit(False)).alias(name) for name, fails in text_failures(text).items()]).checkpoint()
    no = F.lit(None).cast("boolean")
    marks = ["A", "B", "C", "D", "first", GOOD, TOXIC]

    def marked(df: DataFrame, part: Column, **found: Column) -> DataFrame:
        return df.select("id", part.cast("string").alias("part"), *[found.get(m, no).alias(m) for m in marks])

    firsts = rows.groupBy("digest").agg(F.min("id").alias("id"))
    labelled = labels.select(F.col(id_col).cast("long").alias("id"), "quality", "toxic")
    every = (marked(rows, F.col("part"), **{m: F.col(m) for m in "ABCD"})
             .union(marked(firsts, F.lit(None), first=F.lit(True)))
             .union(marked(labelled, F.lit(None), good=F.col("quality") == 1, toxic=F.col("toxic") == 1)))
    seen = every.groupBy("id").agg(F.max("part").alias("part"), *[F.coalesce(F.bool_or(m), F.lit(False)).alias(m) for m in marks])
    return seen.where("part is not null").withColumn("E", ~F.col("first")).drop("first")


def union(lists: list[np.ndarray]) -> np.ndarray:
    """The union of sorted lists, merged two at a time, the shorter one into the longer."""
    merged = np.empty(0, dtype=np.int64)
    for ids in sorted(lists, key=len, reverse=True):
        fresh = minus(ids, merged)
        merged = np.insert(merged, np.searchsorted(merged, fresh), fresh)
    return merged


def minus(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """A sorted list without what another one holds. Binary search leaps over stretches without a match."""
    if not len(ids) or not len(other):
        return ids
    at = np.searchsorted(other, ids)
    return ids[other[np.minimum(at, len(other) - 1)] != ids]


def _merge_lists(filters: str):
    """Task over documents sorted by part and identifier: sizes per part, filter and set of earlier filters.

    Each batch of a part is one range of identifiers.
    """
    names = ["part", "earlier", "filter", "total", "gone", "failing", "removed", "alone", "good_lost", "toxic_lost"]
    kinds = [pa.string()] * 3 + [pa.int64()] * 7

    def sizes(part: str, ids: np.ndarray, lists: dict[str, np.ndarray]) -> Iterator[tuple]:
        unions = {before: union([lists[f] for f in before])
                  for n in range(len(filters) + 1) for before in combinations(filters, n)}
        kept_out = {mark: minus(ids, lists[mark]) for mark in (GOOD, TOXIC)}
        for before, gone in unions.items():
            for name in filters:
                if name not in before:
                    removed = minus(lists[name], gone)
                    others = unions[tuple(f for f in filters if f != name)]
                    yield (part, "".join(before), name, len(ids), len(gone), len(lists[name]), len(removed),
                           len(minus(lists[name], others)),
                           *[len(minus(removed, kept_out[mark])) for mark in (GOOD, TOXIC)])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch.column("part").to_numpy(zero_copy_only=False)
            ids = batch.column("id").to_numpy()
            flags = {m: batch.column(m).to_numpy(zero_copy_only=False).astype(bool) for m in [*filters, GOOD, TOXIC]}
            borders = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1).tolist(), len(parts)]
            rows = [row for i, j in zip(borders, borders[1:])
                    for row in sizes(parts[i], ids[i:j], {m: ids[i:j][f[i:j]] for m, f in flags.items()})]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return task


def audit(failures: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What every filter does at every step of every order of the filters, in each part.

    `failures` has one row per document: `id`, `part`, and flags for the filters (named by
    one letter each), `good` and `toxic`. Returns `part`, `filter_order`, `step` (from 1) and counts of
    documents: `kept` after the step, `removed` by it, `redundant` (failing the filter, but gone before),
    `unique_fails` (failing this filter only), `good_lost` and `toxic_lost` (of those removed), and
    `shapley`, what the step's filter removes, summed over all orders. Without documents it is empty.
    """
    spark = failures.sparkSession
    ranged = failures.repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    counts = ["total", "gone", "failing", "removed", "alone", "good_lost", "toxic_lost"]
    schema = "part string, earlier string, filter string, " + ", ".join(f"{c} long" for c in counts)
    merged = (ranged.mapInArrow(_merge_lists(filters), schema).groupBy("part", "earlier", "filter")
              .agg(*[F.sum(c).alias(c) for c in counts]))
    steps = [("".join(order), step + 1, "".join(sorted(order[:step])), order[step])
             for order in permutations(filters) for step in range(len(filters))]
    orders = spark.createDataFrame(steps, "filter_order string, step int, earlier string, filter string")
    # A filter comes after a given set of others in a fixed number of orders.
    weights = orders.groupBy("earlier", "filter").agg(F.count(F.lit(1)).alias("orders"))
    merged = merged.checkpoint()
    shapley = (merged.join(F.broadcast(weights), ["earlier", "filter"]).groupBy("part", "filter")
               .agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley")))
    return merged.join(F.broadcast(orders), ["earlier", "filter"]).join(shapley, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("total") - F.col("gone") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), F.col("alone").alias("unique_fails"),
        "good_lost", "toxic_lost", "shapley")
