"""Top-k and full ranking within groups.

`top_k` uses `row_number() <= k`, which Spark plans with a partial
WindowGroupLimit before the shuffle, so each map task forwards at most k rows
per group. `rank_within` ranks groups of any size without putting a group in
one task: it range-partitions by (group, order), numbers rows inside each
partition and adds the row counts of earlier partitions, computed from a table
with one row per (partition, group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.session import materialize


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by `order` (a total order)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_within(df: DataFrame, group_cols: list[str], order: list[Column],
                rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number every row of each group 1, 2, ... by `order`, with no limit.

    The order must be total. Large groups spread over many range partitions;
    the per-partition offsets come from a small table of partition sizes.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c) for c in group_cols] + list(order)
    ranged = (df.repartitionByRange(n, *sort_cols)
              .withColumn("_part", F.spark_partition_id()))
    local_w = Window.partitionBy("_part", *group_cols).orderBy(*order)
    # Range bounds come from a sample, so partition ids are only stable within
    # one evaluation; a stored table pins them for both uses below.
    local = materialize(ranged.withColumn("_local", F.row_number().over(local_w)), "range-ranks")
    sizes = local.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_size"))
    before = (Window.partitionBy(*group_cols).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", *group_cols,
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_part", *group_cols])
            .withColumn(rank_col, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))
