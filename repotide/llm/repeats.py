"""Remove passages that occur earlier in the corpus.

A window of words is a repeat if the same words also start at an earlier
place. Repeats are found level by level: only windows that repeat at one length
are looked at again at twice that length.

At the half length it is enough to follow anchors: in each full window, the
half window with the least hash. Equal full windows have equal anchors, so a
full window can only repeat if its anchor does, and about one position in six
is an anchor. Texts that repeat an earlier one word for word are settled before either level.

Most of what is stored on the way is hashes, which don't compress, so rows carry
as few of them as they can, and texts are compressed before they are sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.llm.rows import one_row_per_id
from repotide.llm.words import SLICE_BYTES, Words, scramble, split_words, text_slices, window_hashes


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) over every run of `width` values."""
    size = 1
    out = values
    while size * 2 <= width:
        out, size = pick(out[:-size], out[size:]), size * 2
    return pick(out[:len(out) - (width - size)], out[width - size:]) if width > size else out


def _anchors(halves: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each full window of one text: the least of its half windows' hashes."""
    return _slide(halves, window - window // 2 + 1, np.minimum)


def _each_text(column: pa.Array) -> Iterator[tuple[int, Words, int, int]]:
    for first, end, data, bounds in text_slices(column):
        words = split_words(data, bounds)
        for row in range(first, end):
            yield row, words, *words.bounds[row - first:row - first + 2].tolist()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: compress each text."""
    codec = pa.Codec("zstd")
    for batch in batches:
        texts = batch.column("text").fill_null("")
        packed = [codec.compress(text.as_buffer(), asbytes=True) for text in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pc.binary_length(texts).cast(pa.int64()), pa.array(packed, pa.binary())],
            names=["id", "size", "packed"])


def _each_packed(batch: pa.RecordBatch) -> Iterator[tuple[int, Words, int, int]]:
    """As `_each_text`, for compressed texts; only a slice of them is unpacked at once."""
    codec = pa.Codec("zstd")
    sizes, packed = batch.column("size").to_numpy(), batch.column("packed")
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    for first, end in pairwise([0, *cuts.tolist(), len(sizes)]):
        texts = [codec.decompress(packed[row].as_buffer(), int(sizes[row]), asbytes=True) for row in range(first, end)]
        for row, *found in _each_text(pa.array(texts, pa.large_binary())):
            yield first + row, *found


def _survey(window: int):
    """Task: size and digest of each text's word sequence, its anchors, and the digest of its words if all stay."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, whole, anchors = [], [], [], []
            for _, words, i, j in _each_text(batch.column("text")):
                own = words.hashes[i:j]
                at = scramble(own + scramble(np.arange(len(own), dtype=np.uint64)))
                digests.append((at.sum(dtype=np.uint64), scramble(at ^ np.uint64(0x2545F4914F6CDD1D)).sum(dtype=np.uint64)))
                sizes.append(j - i)
                whole.append(_digest(words, i, j, None))
                if j - i < window:
                    anchors.append(np.empty(0, dtype=np.int64))
                    continue
                # Anchors that the text itself has at more than one place are listed twice.
                halves = window_hashes(own, window // 2)
                distinct = np.unique(_anchors(halves, window))
                halves.sort()
                twice = distinct[np.searchsorted(halves, distinct, "right") - np.searchsorted(halves, distinct) > 1]
                anchors.append(np.concatenate([distinct, twice]).view(np.int64))
            offsets = pa.array(np.cumsum([0, *map(len, anchors)]), pa.int32())
            pairs = np.array(digests, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            joined = pa.array(np.concatenate([np.empty(0, dtype=np.int64), *anchors]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()),
                 pa.array(whole, pa.string()), pa.ListArray.from_arrays(offsets, joined)],
                names=["id", "n_words", "d1", "d2", "whole", "anchors"])

    return task


def _digest(words: Words, i: int, j: int, removed: np.ndarray | None) -> str:
    """SHA-256 of the words that stay, joined by one space."""
    return hashlib.sha256(_kept_text(words, i, j, removed)).hexdigest()


def _kept_text(words: Words, i: int, j: int, removed: np.ndarray | None) -> bytes:
    """The words from i to j that stay, joined by one space, cut out run by run."""
    if i == j:
        return b""
    raw = words.data[words.starts[i]:words.ends[j - 1]]
    base = words.starts[i]
    stay = np.ones(j - i, dtype=bool) if removed is None else ~removed
    # Mark each word's bytes and one blank after it.
    edges = np.zeros(len(raw) + 2, dtype=np.int8)
    edges[words.starts[i:j][stay] - base] += 1
    edges[words.ends[i:j][stay] - base + 1] -= 1
    mask = np.cumsum(edges[:-1], dtype=np.int8) > 0
    padded = np.append(raw, np.uint8(0x20))
    padded[(words.ends[i:j] - base)] = 0x20
    out = padded[mask].tobytes()
    return out[:-1]


def _candidates(own: np.ndarray, window: int, repeated: np.ndarray) -> np.ndarray:
    """Starts of the full windows whose anchor repeats."""
    if len(own) < window:
        return np.empty(0, dtype=np.int64)
    return np.flatnonzero(np.isin(_anchors(window_hashes(own, window // 2), window), repeated))


def _windows(window: int):
    """Task: every full window whose anchor repeats, as two hashes that make chance matches impossible in practice."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, repeated = batch.column("id"), batch.column("repeated")
            for row, words, i, j in _each_packed(batch):
                own = words.hashes[i:j]
                at = _candidates(own, window, repeated[row].values.to_numpy().view(np.uint64))
                if len(at):
                    hashes = [pa.array(window_hashes(hashed, window)[at].view(np.int64)) for hashed in (own, scramble(own))]
                    same = pa.array(np.full(len(at), ids[row].as_py()), pa.int64())
                    yield pa.RecordBatch.from_arrays([*hashes, same], names=["window", "check", "id"])

    return task


def _remove(window: int, with_text: bool):
    """Task: take out the words of candidate windows that aren't the first of their kind."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed_words, digests, texts = [], [], []
            repeated, firsts = batch.column("repeated"), batch.column("firsts")
            for row, words, i, j in _each_packed(batch):
                own = words.hashes[i:j]
                at = _candidates(own, window, repeated[row].values.to_numpy().view(np.uint64))
                if firsts[row].is_valid:
                    # Of windows that no earlier text has, the first place in this text stays.
                    own_windows, places = np.unique(window_hashes(own, window)[at], return_index=True)
                    at = np.delete(at, places[np.isin(own_windows, firsts[row].values.to_numpy().view(np.uint64))])
                edges = np.zeros(len(own) + 1, dtype=np.int64)
                edges[at] += 1
                edges[at + window] -= 1
                removed = np.cumsum(edges[:-1]) > 0
                kept = _kept_text(words, i, j, removed)
                removed_words.append(int(removed.sum()))
                digests.append(hashlib.sha256(kept).hexdigest())
                if with_text:
                    texts.append(kept.decode())
            columns = [batch.column("id"), pa.array(removed_words, pa.int64()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(texts, pa.string())] * with_text,
                                             names=["id", "removed", "digest", "kept_text"][:3 + with_text])

    return task


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                   with_text: bool = False) -> DataFrame:
    """Remove each word covered by a window of `window` words that also starts earlier.

    Earlier means in a text with a smaller identifier, or before it in the same text.
    Windows are judged on the input, not on what is left. Returns per row: the
    identifier, `n_words`, `n_removed` and `kept_sha256` (the words that stay,
    joined by one space). `with_text` adds `kept_text` for texts that lost some but
    not all words; it is null where the text stays whole or is empty now.

    Null texts have no words. Identifiers must be whole numbers; of rows that share
    one, only that with the longest text counts, and rows without one are left out.
    Other columns are not looked at.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    source = one_row_per_id(source, "id")
    survey = source.mapInArrow(_survey(window), "id long, n_words long, d1 long, d2 long, whole string, "
                                                "anchors array<long>").checkpoint()
    # Texts that repeat an earlier one as a whole are settled by that.
    same, long = ["n_words", "d1", "d2"], survey.where(F.col("n_words") >= window)
    groups = (long.groupBy(same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("texts"))
              .where("texts > 1").checkpoint())
    copies = long.select("id", *same).join(groups, same).where("id != first").select("id").checkpoint()
    anchors = long.select("id", F.explode("anchors").alias("anchor"))
    # An anchor repeats if a text has it twice or if two different texts have it. All copies of a text
    # have its anchors, so one that is listed no more often than there are copies is in no other text.
    often = (anchors.groupBy("anchor").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("listed")).where("listed > 1")
             .join(groups.select("first", "texts"), "first", "left")
             .where("listed > coalesce(texts, 1)").select("anchor").checkpoint())
    repeated = (anchors.join(often, "anchor").groupBy("id")
                .agg(F.collect_list("anchor").alias("repeated")).join(copies, "id", "left_anti").checkpoint())
    texts = source.mapInArrow(_pack, "id long, size long, packed binary").join(repeated, "id")
    windows = texts.mapInArrow(_windows(window), "window long, check long, id long")
    firsts = (windows.groupBy("window", "check").agg(F.min("id").alias("id"))
              .groupBy("id").agg(F.collect_list("window").alias("firsts")))
    schema = "id long, removed long, digest string" + ", kept_text string" * with_text
    changed = texts.join(firsts, "id", "left").mapInArrow(_remove(window, with_text), schema)
    found = survey.select("id", "n_words", "whole").join(copies.withColumn("copy", F.lit(True)), "id", "left")
    copy = F.col("copy").isNotNull()
    return found.join(changed, "id", "left").select(
        F.col("id").alias(id_col), "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("digest", "whole")).alias("kept_sha256"),
        *["kept_text"] * with_text)
