"""Exact duplicates by sorting whole contents.

Texts are equal when they are the same after all blanks (0x20, 0x09-0x0D) are
deleted. Sampled splitters deal the normalised texts out by range, a sort inside each
range places equal texts next to each other, and neighbours are compared in
full. A group of copies of any size may span several ranges, because the row's
own length and identifier take part in the splitters; groups cut by a border
are put together again from one summary per border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
# Splitters hold this much of a text, then its hash: samples on Spark's driver stay small for texts of any length.
SPLITTER_CHARS = 24


def normalized(text: Column) -> Column:
    """The text without blanks; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def _compare_neighbours(id_type: pa.DataType):
    """Task over one sorted range: one output row per text, naming the best row of its run of equals."""

    def rows(ids: list, chars: int, size: int, digest: str, edge: bool, part: int) -> pa.RecordBatch:
        ids = pa.concat_arrays(ids)
        n = len(ids)
        keep = pa.array([ids[0].as_py()], id_type)
        return pa.RecordBatch.from_arrays(
            [ids, pc.take(keep, pa.array(np.zeros(n, dtype=np.int64))), pa.array(np.full(n, size)),
             pa.array(np.arange(n) == 0), pa.array([digest]).take(pa.array(np.zeros(n, dtype=np.int64))),
             pa.array(np.full(n, chars)), pa.array(np.full(n, edge)), pa.array(np.full(n, part))],
            names=["id", "keep_id", "group_size", "kept", "text_sha256", "_chars", "_edge", "_part"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        text, ids, chars, first = None, [], 0, True  # the run that is still open
        done: list[pa.RecordBatch] = []
        pending = 0

        def close(last: bool) -> pa.RecordBatch:
            digest = hashlib.sha256(text.as_buffer()).hexdigest()
            return rows(ids, chars, sum(map(len, ids)), digest, first or last, part)

        for batch in batches:
            texts, keys, lengths = batch.column("text").cast(pa.large_binary()), batch.column("id"), batch.column("chars")
            n = len(texts)
            if not n:
                continue
            same = pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
            begins = np.concatenate([[0], np.flatnonzero(~same) + 1, [n]])
            for i, j in zip(begins[:-1].tolist(), begins[1:].tolist()):
                if text is not None and (i or texts[0].as_buffer() != text.as_buffer()):
                    done.append(close(last=False))
                    pending += len(done[-1])
                    text, ids, first = None, [], False
                if text is None:
                    text, chars = texts[i], lengths[i].as_py()
                ids.append(keys[i:j])
            text = pa.scalar(text.as_py(), pa.large_binary())  # lets go of the batch
            if pending > 5000:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done, pending = [], 0
        if text is not None:
            done.append(close(last=True))
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()

    return task


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its group of equal texts and whether it is the one that stays.

    Columns: the identifier, `keep_id` (the row that stays: most code points
    in the original text, then smallest identifier), `group_size`, `kept`,
    `text_sha256` (of the normalised text). Null texts count as empty, and
    empty texts are equal to each other. Rows without an identifier take part
    and stay only where no other row of the group has as many code points.
    Of rows that repeat an identifier and a text, one is kept. An empty table
    gives an empty result; other columns are not looked at.
    """
    text = F.col(text_col)
    keyed = docs.select(F.col(id_col).alias("id"), normalized(text).alias("text"),
                        F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("chars"))
    prefix, code = F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text")
    order = [F.col("chars").desc(), F.col("id").asc_nulls_last()]
    ranged = (keyed.repartitionByRange(prefix, code, *order)
              .sortWithinPartitions(prefix, code, F.col("text"), *order))
    id_type = ranged.schema["id"].dataType.simpleString()
    arrow_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    schema = (f"id {id_type}, keep_id {id_type}, group_size long, kept boolean, text_sha256 string, "
              "_chars long, _edge boolean, _part long")
    found = ranged.mapInArrow(_compare_neighbours(arrow_type), schema).checkpoint()
    # At most two runs of each range touch its borders, so this table has at most two rows per range.
    cut = (found.where("_edge").groupBy("text_sha256")
           .agg(F.count(F.lit(1)).alias("_size"),
                F.min(F.struct((-F.col("_chars")).alias("c"), F.col("keep_id").isNull().alias("n"),
                               F.col("keep_id").alias("id"), F.col("_part").alias("part"))).alias("_best")))
    whole = found.join(F.broadcast(cut), "text_sha256", "left")
    inner = F.col("_best").isNull()
    return whole.select(
        F.col("id").alias(id_col),
        F.when(inner, F.col("keep_id")).otherwise(F.col("_best.id")).alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("kept") & (inner | (F.col("_best.part") == F.col("_part")))).alias("kept"),
        "text_sha256")
