"""Byte-level BPE encoding and decoding of whole texts.

A text is split by the vocabulary's pattern and each match is merged on its
own. The merge loop keeps a segment tree over byte positions: a leaf holds the
rank of the pair that starts there, the root the leftmost pair of least rank.
A merge changes at most three leaves, each updated in logarithmic time, so a
single match of any length stays cheap.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How texts are split before merging, as the published vocabulary defines it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Each task remembers the ids of this many distinct words before it starts afresh.
CACHED_WORDS = 500_000
_NONE = 1 << 62


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one match: merge the leftmost pair of least rank until no pair has a rank."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    get = ranks.get
    # A live token starts at i and ends at end[i], where the next one starts; last[i] is where the one before starts.
    end, last = list(range(1, n + 1)), list(range(-1, n))
    tree = [_NONE] * (2 * n)
    for i in range(n - 1):
        rank = get(piece[i:i + 2])
        if rank is not None:
            tree[n + i] = rank * n + i  # ordered by rank, then position
    for i in range(n - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    while tree[1] < _NONE:
        i = tree[1] % n
        j = end[i]
        end[i] = k = end[j]
        last[k] = i
        changed = [(j, _NONE)]
        rank = get(piece[i:end[k]]) if k < n else None
        changed.append((i, _NONE if rank is None else rank * n + i))
        h = last[i]
        if h >= 0:
            rank = get(piece[h:k])
            changed.append((h, _NONE if rank is None else rank * n + h))
        for at, value in changed:
            at += n
            tree[at] = value
            while at > 1:
                other = tree[at ^ 1]
                if other < value:
                    value = other
                at >>= 1
                if tree[at] == value:
                    break
                tree[at] = value
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks by token, from the lines of a .tiktoken file: the token in base64, a space, its rank."""
    pairs = map(bytes.split, lines.splitlines())
    return {base64.b64decode(p[0]): int(p[1]) for p in pairs if p}


class _Spaced(Exception):
    """A text has a space beside other white space, so its words can't be split off one by one."""


class ByteBpe(dict):
    """Encoder and decoder.

    As a dict it remembers the ids, as 32-bit numbers, of words
    together with the one space before them. The split pattern never matches
    across the border in front of a single space between other characters.
    """

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> None:
        import regex

        super().__init__()
        self.ranks = read_ranks(rank_lines)
        self.split = regex.compile(pattern).findall
        self.matches: dict[str, bytes] = {}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Spaced
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self._merge(" " + word)
        return ids

    def _merge(self, text: str) -> bytes:
        found, known = [], self.matches
        for match in self.split(text):
            ids = known.get(match)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = known[match] = array("I", merge_bytes(match.encode(), self.ranks)).tobytes()
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        first, *words = text.split(" ")
        try:
            if words and first[-1:].isspace():
                raise _Spaced
            ids = self._merge(first) + b"".join(map(self.__getitem__, words))
        except _Spaced:
            ids = self._merge(text)
        return np.frombuffer(ids, dtype="u4")

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: the identifier, `ids` (array of token ids). Null counts as empty and has no ids."""

    def encode(coder: ByteBpe, text: str) -> tuple:
        return (coder.encode(text).astype("int32"),)

    return _each_text(docs, rank_file, id_col, text_col, encode, {"ids": "array<int>"}, [pa.list_(pa.int32())])


def round_trip_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode each text and decode the ids again, reporting sizes and digests instead of the ids.

    Columns: the identifier, `n_tokens`, `ids_sha256` (decimal ids joined by
    one space) and `decoded_sha256` (the decoded bytes). Null counts as empty.
    """

    def digest(coder: ByteBpe, text: str) -> tuple:
        ids = coder.encode(text).tolist()
        return (len(ids), hashlib.sha256(" ".join(map(coder.decimals.__getitem__, ids)).encode()).hexdigest(),
                hashlib.sha256(coder.decode(ids)).hexdigest())

    return _each_text(docs, rank_file, id_col, text_col, digest,
                      {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"},
                      [pa.int64(), pa.string(), pa.string()])


def _each_text(docs: DataFrame, rank_file: str, id_col: str, text_col: str, work, columns: dict[str, str],
               types: list[pa.DataType]) -> DataFrame:
    with open(rank_file, "rb") as file:  # under 1 MB, sent to every executor once
        lines = docs.sparkSession.sparkContext.broadcast(file.read())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(lines.value)
        coder.decimals = [str(i) for i in range(len(coder.tokens))]
        for batch in batches:
            rows = [work(coder, text.as_py() or "") for text in batch.column("text")]
            found = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *found], names=["id", *columns])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = ", ".join([f"id {source.schema['id'].dataType.simpleString()}", *(f"{c} {t}" for c, t in columns.items())])
    return source.mapInArrow(task, schema).withColumnRenamed("id", id_col)
