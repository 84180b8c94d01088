"""Assign records to weighted shards by rendezvous hashing.

Every shard draws a number for every record key, and the record goes to the
shard with the best draw. A draw depends on the key and that one shard alone,
so adding a shard moves records only into it, and a shard's share of the
records follows its weight. All work is in SQL expressions; assigning needs no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one shard are numbered in blocks of about this many.
ROWS_PER_BLOCK = 1_000_000
LEAST_BLOCKS = 32


def _draw(key: Column, shard: Column, weight: Column) -> Column:
    """Exponential waiting time with rate `weight`; the shortest wait wins."""
    bits = F.shiftrightunsigned(F.xxhash64(key, shard), 11).cast("double")
    return -F.log((bits + 0.5) / float(2**53)) / weight


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of each key. Null is a key like any other; weight 0 takes no rows."""
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights) if w > 0])
    draws = F.transform(shards, lambda s: F.struct(_draw(key, s["shard"], s["weight"]).alias("wait"), s["shard"]))
    return F.array_min(draws)["shard"]


def assign_shards(df: DataFrame, key_col: str, weights: Sequence[float]) -> DataFrame:
    """Add `shard` and `grown_shard`, the record's place if one more shard of mean weight were added.

    Rows with equal keys share a shard. Null keys share one too. Columns named
    like the added ones are replaced. An empty table stays empty.
    """
    mean = sum(weights) / sum(w > 0 for w in weights)
    key = F.col(key_col)
    return df.withColumns({"shard": shard_of(key, weights), "grown_shard": shard_of(key, [*weights, mean])})


def number_slots(df: DataFrame, key_col: str, shard_col: str = "shard") -> DataFrame:
    """Add `slot`, numbering the rows of each shard 0, 1, 2, ... without gaps.

    A shard is numbered block by block: keys are hashed into blocks, a small
    table of block sizes gives each block's first slot, and rows count on from
    there in key order. No task holds a whole shard.
    """
    shards = F.col(shard_col)
    rows = df.select(key_col).count()
    blocks = max(LEAST_BLOCKS, rows // ROWS_PER_BLOCK)
    blocked = df.withColumn("_block", F.pmod(F.xxhash64(F.col(key_col), F.lit("block")), F.lit(blocks)))
    sizes = blocked.groupBy(shards.alias("_shard"), "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("_shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_shard", F.col("_block").alias("_of"),
                          F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(shard_col, "_block").orderBy(key_col)
    return (blocked.withColumn("_at", F.row_number().over(inside))
            .join(firsts, (F.col("_block") == F.col("_of")) & (shards == F.col("_shard")))
            .withColumn("slot", F.col("_first") + F.col("_at") - 1)
            .drop("_block", "_of", "_shard", "_first", "_at"))
