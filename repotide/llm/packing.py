"""Pack tokenised documents into fixed-length training sequences.

Best-fit decreasing over all documents: the longest pieces are placed first,
each into the open sequence with the least room that still takes it. Pieces of
one length are interchangeable, and so are sequences with equal room, so the
packing is decided on the histogram of lengths, which has one entry per token
count however many documents there are. Tasks then look up where the n-th
piece of each length goes.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
PIECES_PER_BLOCK = 200_000
LEAST_BLOCKS = 32
# About so many bytes of text are encoded at a time, to bound a task's memory.
TEXT_BYTES = 1 << 25
MATCHES_AT_ONCE = 10_000
# Empty words, and those with characters beyond Latin, blanks beyond ASCII or a dotted capital I, are left to the
# tokenizer whole: it may lower-case, compose or class them in its own way.
LEFT_WHOLE = "^$|[^\x00-\x84\x86-\x9f\xa1-\u012f\u0131-\u024f]"


class RoomTree:
    """Segment tree over the room left in open sequences: finds the tightest that fits in logarithmic time."""

    def __init__(self, most: int) -> None:
        self.size = 1 << most.bit_length()
        self.open = [0] * (2 * self.size)

    def add(self, room: int, sequences: int) -> None:
        at = room + self.size
        while at:
            self.open[at] += sequences
            at >>= 1

    def tightest(self, need: int) -> int | None:
        """The least room of at least `need` that an open sequence has."""
        at = need + self.size
        if self.open[at]:
            return need
        while at > 1:
            if not at & 1 and self.open[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.open[2 * at] else 2 * at + 1
                return at - self.size
            at >>= 1
        return None


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where best-fit decreasing puts pieces, given how many there are of each length (1 to `capacity`).

    Each row places the pieces of `length` numbered from `first`: `each` of
    them per sequence, from sequence `sequence` on, starting at `offset`.
    """
    tree, rooms, plan, opened = RoomTree(capacity), {}, [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = tree.tightest(length)
            if room is None:
                per = capacity // length
                start, n, room = opened, -(-left // per), capacity
                opened += n
            else:
                start, n = rooms[room].pop()
                tree.add(room, -n)
            each = min(room // length, left)
            used = min(n, left // each)
            plan.append((length, rank, start, each, capacity - room))
            for first, some, rest in ((start, used, room - each * length), (start + used, n - used, room)):
                if some and rest:
                    rooms.setdefault(rest, []).append((first, some))
                    tree.add(rest, some)
            left -= used * each
            rank += used * each
    return pd.DataFrame(plan, columns=["length", "first", "sequence", "each", "offset"], dtype="int64")


class TextIds:
    """Token ids of many texts at a time.

    For vocabularies that drop blanks, lower-case, split by a pattern and mark
    the end of each match in its last token. Texts are taken apart in Arrow,
    into words and then into matches, so that what occurs many times is
    encoded once.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # strings that look like special tokens are ordinary text
        parts = json.loads(tokenizer_json)
        self.pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # The same vocabulary for matches that are lower-cased and split already.
        self.matches = Tokenizer(self.tokenizer.model)
        self.matches.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), self.tokenizer.pre_tokenizer[1]])
        vocabulary = parts["model"]["vocab"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(parts["model"]["end_of_word_suffix"])]] = True

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as little-endian 32-bit integers; null counts as empty."""
        texts = texts.fill_null("")
        part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype="int64") // TEXT_BYTES
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for start, stop in zip(starts, starts[1:]):
            ids = _join(self._encode_words, pc.ascii_split_whitespace(texts[start:stop]))
            tokens, at = ids.values.to_numpy(), ids.offsets.to_pylist()
            yield from (tokens[first:last].tobytes() for first, last in zip(at, at[1:]))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        split = pc.replace_substring_regex(pc.utf8_lower(words), self.pattern, r"\0 ")
        whole = pc.match_substring_regex(words, LEFT_WHOLE)
        return _join(self._encode_matches, pc.split_pattern(pc.if_else(whole, words, split), " "))

    def _encode_matches(self, matches: pa.Array) -> pa.ListArray:
        whole = pc.match_substring_regex(matches, LEFT_WHOLE).to_numpy(zero_copy_only=False)
        order = np.argsort(whole, kind="stable")
        texts, plain = matches.take(pa.array(order)).to_pylist(), len(whole) - int(whole.sum())
        found = [self._encode_joined(texts[at:min(at + MATCHES_AT_ONCE, plain)])
                 for at in range(0, plain, MATCHES_AT_ONCE)]
        tokens, lengths = map(np.concatenate, zip(*found, self._encode_each(texts[plain:])))
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(tokens))
        return ids.take(pa.array(np.argsort(order)))

    def _encode_joined(self, matches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all matches in a row, and how many each has."""
        (encoded,) = self.matches.encode_batch_fast([" ".join(matches)], add_special_tokens=False)
        tokens = np.array(encoded.ids, dtype="<u4")
        lengths = np.diff(np.flatnonzero(self.ends[tokens]), prepend=-1)
        return (tokens, lengths) if len(lengths) == len(matches) else self._encode_each(matches)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        return np.array([i for some in ids for i in some], dtype="<u4"), np.array([*map(len, ids)], dtype="int64")


def _join(encode: Callable[[pa.Array], pa.ListArray], lists: pa.ListArray) -> pa.ListArray:
    """The ids of each list of strings in a row; `encode` gets every distinct string once."""
    bounds, strings = lists.offsets, lists.values.dictionary_encode()
    del lists  # the strings take far more memory than their numbers in the dictionary
    ids = encode(strings.dictionary).take(strings.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(bounds), ids.values)


@lru_cache(maxsize=1)
def _text_ids(tokenizer_json: bytes) -> TextIds:
    """Read the vocabulary once per Python worker, not in every task."""
    return TextIds(tokenizer_json)


def _cut(tokenizer_json, capacity: int, end_id: int, with_ids: bool):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _text_ids(tokenizer_json.value), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows, pieces = [], []
            for row, ids in enumerate(encoder.encode(batch.column("text"))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        pieces.append(np.frombuffer(part, dtype="<u4").astype("int32"))
            table = np.array(rows, dtype="int64").reshape(-1, 5)
            columns = [batch.column("id").take(pa.array(table[:, 0])), *(pa.array(table[:, i]) for i in range(1, 5))]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(pieces, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(
                [c.cast(pa.int32()) if n == "piece" else c for c, n in zip(columns, names)], names=names)
            # Arrow would keep what encoding took, and the worker goes on to other tasks.
            pa.default_memory_pool().release_unused()

    return task


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenise each text, add `end_id`, and cut what is longer than `capacity` tokens.

    `tokenizer_file` is a JSON file for the tokenizers library, of a kind that
    drops blanks and never joins text across them. Null texts count as empty
    and give one piece that holds `end_id` alone. `with_ids` adds the ids.
    """
    with open(tokenizer_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return (source.mapInArrow(_cut(vocabulary, capacity, end_id, with_ids), schema + ", ids array<int>" * with_ids)
            .withColumnRenamed("id", id_col))


def _place(plan: pd.DataFrame):
    """Task that looks up the sequence and offset of each numbered piece."""
    width = np.int64(1) << np.int64(48)
    plan = plan.sort_values(["length", "first"])
    keys = plan["length"].to_numpy() * width + plan["first"].to_numpy()
    first, sequence, each, offset = (plan[c].to_numpy() for c in ("first", "sequence", "each", "offset"))

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("_rank").to_numpy()
            at = np.searchsorted(keys, length * width + rank, side="right") - 1
            n = rank - first[at]
            yield batch.assign(sequence_id=sequence[at] + n // each[at], offset=offset[at] + n % each[at] * length)

    return task


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id") -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of 1 to `capacity` tokens (column `length`).

    No sequence holds more than `capacity` tokens and none has gaps. Ties
    between pieces of one length go by hashed identifier; equal rows take different
    places. The result of an empty table is empty.
    """
    pieces = pieces.checkpoint()
    blocks = max(LEAST_BLOCKS, pieces.count() // PIECES_PER_BLOCK)
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64(id_col, "piece"), F.lit(blocks)))
    sizes = blocked.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_size"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_size").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy("_block", "length").orderBy(id_col, "piece")
    ranked = (blocked.withColumn("_at", F.row_number().over(inside)).join(firsts, ["length", "_block"])
              .select(*pieces.columns, (F.col("_first") + F.col("_at") - 1).alias("_rank")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(_place(plan_packing(counts, capacity)), schema + ", sequence_id long, offset long")
