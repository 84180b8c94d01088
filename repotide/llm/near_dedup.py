"""Near-duplicate groups of texts: SuperMinHash signatures, banding, verification, union.

Texts are compared as sets of word shingles. A signature slot holds the least
draw of any shingle for that slot; as each shingle deals its draws to the slots
through one random permutation, draw by draw, the signature has less variance
than with independent hashes, and long texts need only a few draws per shingle
before no later one can win. Texts that agree in a whole band of slots are
candidates, and every link is confirmed on the full sets.

Links inside a cluster of candidates are found without comparing all pairs:

* texts with equal sets are one text from the start;
* every text is compared with its cluster's centre, the text with the fewest
  shingles of its own;
* a text not linked to the centre is compared with others only if enough of its
  shingles occur elsewhere in the cluster, and in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.components import components
from repotide.llm.words import scramble, split_words, text_slices, window_hashes

BANDS, BAND_SLOTS = 32, 6
TEXTS_PER_BLOCK = 300


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted hashes of each text's distinct shingles, slice by slice: (first row, sets).

    A-Z count as a-z. A text with fewer than `words` words has one shingle, its
    whole sequence; one without words has none.
    """
    for first, end, data, bounds in text_slices(column):
        found = split_words(data, bounds, lower=True)
        windows = window_hashes(found.hashes, words)
        sets = []
        for i, j in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
            if j - i >= words:
                sets.append(np.unique(windows[i:j - words + 1]))
            elif j > i:
                sets.append(window_hashes(found.hashes[i:j], j - i) + np.uint64(j - i))
            else:
                sets.append(found.hashes[:0])
        yield first, sets


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signature of each set: one row of `slots` values; rows of empty sets mean nothing."""
    best = np.full((len(sets), slots), np.iinfo(np.uint64).max)
    flat = best.ravel()
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    state = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
    swaps: list[np.ndarray] = []
    for draw in range(slots):
        if not len(state):
            break
        state = scramble(state + np.uint64(0x9E3779B97F4A7C15))
        # The draw's slot is the next entry of the shingle's own shuffle of all slots, which swaps entry
        # `draw` with a random later one. The entry there now is found by going back through the earlier swaps.
        slot = draw + ((state >> np.uint64(32)) * np.uint64(slots - draw) >> np.uint64(32)).astype(np.int64)
        swaps.append(slot.copy())
        for before in range(draw - 1, -1, -1):
            slot[swaps[before] == slot] = before
        value = (np.uint64(draw) << np.uint64(56)) | (scramble(state) >> np.uint64(8))
        np.minimum.at(flat, owner * slots + slot, value)
        # Later draws are greater than all earlier ones, so a full signature is final.
        open_sets = (best == np.iinfo(np.uint64).max).any(axis=1)
        if not open_sets.all():
            live = open_sets[owner]
            owner, state, swaps = owner[live], state[live], [s[live] for s in swaps]
    return best


def _describe(words: int):
    """Task: size, 128-bit digest and band hashes of each text's shingle set."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), words):
                slots = signatures(sets, BANDS * BAND_SLOTS).reshape(len(sets), BANDS, BAND_SLOTS)
                bands = np.full((len(sets), BANDS), np.uint64(0))
                for i in range(BAND_SLOTS):
                    bands = scramble(bands + slots[:, :, i])
                bands = scramble(bands + np.arange(BANDS, dtype=np.uint64))
                digests = np.array([(s.sum(dtype=np.uint64), scramble(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                                    for s in sets], dtype=np.uint64).reshape(-1, 2).view(np.int64)
                offsets = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[first:first + len(sets)], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy()),
                     pa.ListArray.from_arrays(offsets, bands.view(np.int64).ravel())],
                    names=["id", "n", "d1", "d2", "bands"])

    return task


def _sets(words: int):
    """Task: the shingle set of each text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), words):
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                values = np.concatenate(sets).view(np.int64)
                rows = slice(first, first + len(sets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[rows], batch.column("cluster")[rows], pa.ListArray.from_arrays(offsets, values)],
                    names=["id", "cluster", "shingles"])

    return task


def _alike(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n + m - shared)


def _link_block(percent: int):
    """Group task: links between a block of leftover texts and a block of their cluster, as a forest."""

    def task(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        if len(left) and len(right):
            root = {int(i): int(r) for i, r in zip([*left["id"], *right["id"]], [*left["joined"], *right["joined"]])}
            root |= {r: r for r in root.values()}

            def find(x: int) -> int:
                while root[x] != x:
                    root[x] = x = root[root[x]]
                return x

            ids, n, own = (right[c].to_numpy() for c in ("id", "n", "own"))
            shingles = np.concatenate(right["shingles"].to_numpy())
            owner = np.repeat(np.arange(len(right)), n)
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            for x, nx, ox, sx in zip(left["id"], left["n"], left["own"], left["shingles"]):
                most = np.minimum(nx - ox, n - own)  # shingles of their own can't be shared
                hopeful = 100 * most >= percent * (nx + n - most)
                mine = find(int(x))
                hopeful &= np.array([h and find(int(y)) != mine for h, y in zip(hopeful, ids)], dtype=bool)
                if not hopeful.any():
                    continue
                starts, stops = np.searchsorted(shingles, sx), np.searchsorted(shingles, sx, side="right")
                counts = stops - starts
                at = np.repeat(stops - np.cumsum(counts), counts) + np.arange(counts.sum())
                shared = np.bincount(owner[at], minlength=len(right))
                for y in ids[hopeful & (100 * shared >= percent * (nx + n - shared))]:
                    a, b = find(int(x)), find(int(y))
                    if a != b:
                        root[a] = b
                        links.append((int(x), int(y)))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return task


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Enough confirmed links to connect what belongs together. `members`: (id, cluster, shingles)."""
    members = members.withColumn("n", F.size("shingles").cast("long"))
    single = (members.select("cluster", "id", F.explode("shingles").alias("s"))
              .groupBy("cluster", "s").agg(F.count(F.lit(1)).alias("c"), F.min("id").alias("id")).where("c = 1")
              .groupBy("id").agg(F.count(F.lit(1)).alias("own")))
    members = (members.join(single, "id", "left").withColumn("own", F.coalesce("own", F.lit(0))).checkpoint())
    centre = members.groupBy("cluster").agg(F.min(F.struct((F.col("own") / F.col("n")).alias("o"), "id")).alias("c"))
    centres = (members.join(centre.select(F.col("c.id").alias("id")), "id", "left_semi")
               .select("cluster", F.col("id").alias("centre"), F.col("n").alias("m"), F.col("shingles").alias("core"))
               .checkpoint())
    shared = F.size(F.array_intersect("shingles", "core"))
    tried = (members.select("cluster", "id", "n", "own", "shingles").join(centres, "cluster")
             .select("cluster", "id", "n", "own", "centre",
                     _alike(shared, F.col("n"), F.col("m"), percent).alias("linked")).checkpoint())
    to_centre = tried.where("linked and id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    # A text can only be linked to anything if the shingles it shares with the cluster are enough of its set.
    able = tried.where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n"))
    able = able.withColumn("joined", F.when(F.col("linked"), F.col("centre")).otherwise(F.col("id")))
    sizes = (able.groupBy("cluster").agg(F.count(F.when(~F.col("linked"), 1)).alias("l"), F.count(F.lit(1)).alias("r"))
             .where("l > 0 and r > 1")
             .select("cluster", *[F.ceil(F.col(c) / TEXTS_PER_BLOCK).cast("int").alias(f"{c}s") for c in "lr"]))
    able = able.join(sizes, "cluster").join(members.select("id", "shingles"), "id")
    spread = lambda blocks, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    left = able.where(~F.col("linked")).withColumn("lb", spread("ls", 1)).withColumn("rb", every("rs"))
    right = able.withColumn("rb", spread("rs", 2)).withColumn("lb", every("ls"))
    used = ["cluster", "lb", "rb", "id", "n", "own", "joined", "shingles"]
    key = ["cluster", "lb", "rb"]
    rest = (left.select(used).groupBy(key).cogroup(right.select(used).toDF(*used).groupBy(key))
            .applyInPandas(_link_block(percent), "a long, b long"))
    return to_centre.union(rest)


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                percent: int = 80) -> DataFrame:
    """Group texts whose sets of `words`-word shingles have a Jaccard similarity of `percent` % or more.

    One row per identifier: `n_shingles`, `component_id` (the smallest
    identifier reachable over links) and `kept` (it is that one). Texts
    without words (null, empty, blank) are linked with nothing. Rows without an
    identifier are left out; rows that repeat one give one row, whose links are
    those of all their texts. Two sets with a similarity of 0.85 escape the bands with a
    chance below one in a million; with one of 0.8, it is below one in ten thousand.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    texts = source.mapInArrow(_describe(words), "id long, n long, d1 long, d2 long, bands array<long>").checkpoint()
    # Equal sets are one text, named by its smallest identifier.
    same = ["n", "d1", "d2"]
    first = (texts.where("n > 0").groupBy(same)
             .agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands")).checkpoint())
    slots = first.select("first", F.explode("bands").alias("band"))
    shared = slots.groupBy("band").agg(F.min("first").alias("hub"), F.count(F.lit(1)).alias("c")).where("c > 1")
    near = slots.join(shared.select("band", "hub").checkpoint(), "band").select(F.col("first").alias("a"), F.col("hub").alias("b"))
    clusters = components(near).select(F.col("vertex").alias("id"), F.col("component").alias("cluster"))
    members = source.join(clusters, "id").mapInArrow(_sets(words), "id long, cluster long, shingles array<long>")
    groups = components(_links(members, percent)).select(F.col("vertex").alias("first"), "component")
    named = first.select(*same, "first").join(groups, "first", "left").select(
        *same, F.coalesce("component", "first").alias("component"))
    found = texts.select("id", *same).join(named, same, "left")
    component = F.coalesce("component", "id")
    return found.groupBy("id").agg(F.max("n").alias("n_shingles"), F.min(component).alias("component_id")).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
