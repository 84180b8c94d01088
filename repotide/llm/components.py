"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Map every linked vertex to the smallest vertex it can reach: (vertex, component).

    `links` has columns a and b (long), in any direction, possibly repeated.
    The graph is contracted again and again: each vertex joins the neighbour
    (or itself) that comes first in a fixed random order, and links between
    joined vertices vanish. Random order keeps chains of ascending identifiers
    from taking one round per link. Tables of each round are checkpointed; the
    driver only learns whether links are left.
    """
    known = links.where("a != b").select(F.col("a").cast("long"), F.col("b").cast("long")).distinct().checkpoint()
    joined = None
    while not known.isEmpty():
        both = known.union(known.select("b", "a"))
        place = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))
        nearest = (both.groupBy("a").agg(F.min(place("b")).alias("other"))
                   .select(F.col("a").alias("v"), F.least("other", place("a"))["v"].alias("to"))
                   .withColumnRenamed("v", "of").checkpoint())
        if joined is None:
            joined = nearest.select(F.col("of").alias("vertex"), F.col("to").alias("root"))
        else:
            joined = (joined.join(nearest, F.col("root") == F.col("of"), "left")
                      .select("vertex", F.coalesce("to", "root").alias("root")))
        joined = joined.checkpoint()
        moved = known.join(nearest, F.col("a") == F.col("of")).select(F.col("to").alias("a"), "b")
        moved = moved.join(nearest, F.col("b") == F.col("of")).select("a", F.col("to").alias("b"))
        known = moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        known = known.distinct().checkpoint()
    if joined is None:
        return known.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    least = joined.groupBy("root").agg(F.min("vertex").alias("component"))
    return joined.join(least, "root").select("vertex", "component")
