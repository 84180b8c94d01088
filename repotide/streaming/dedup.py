"""First-sighting deduplication held in streaming state.

By default, every name of every epoch is a state entry of its own: a streaming minimum
over its sightings, which Spark keeps and spreads as it does any aggregate. A micro-batch
tells the best sightings it touched, and comparing these with the stored records
gives what changed.

With a retention, rows that come too late are left out, and no state is kept but the time of the newest row:
what a micro-batch brings is compared with the stored records of its epochs. Late rows within the
retention still win their epoch, and repeated deliveries change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repotide.session import folder_names, materialize
from repotide.streaming.common import read_latest, write_batch

# Epochs whose changes are stored in one folder.
BLOCK_EPOCHS = 1024


def best_sightings(stream: DataFrame, epoch_col: str, name_col: str, pref_cols: list[str],
                   value_cols: list[str]) -> DataFrame:
    """The best sighting so far of each (epoch, name) that a micro-batch touches, for a stream in update mode."""
    best = F.min(F.struct(*pref_cols, F.struct(*value_cols).alias("row"))).alias("best")
    return stream.groupBy(epoch_col, F.col(name_col).alias("_name")).agg(best).select(epoch_col, "best.row.*")


def changed_records(best: DataFrame, root: str, schema: str, batch_id: int, epoch_col: str = "epoch",
                    name_col: str = "full_name", order: Callable[[str], Column] | None = None) -> DataFrame:
    """Store and return how micro-batch `batch_id` changes the records, as signed rows.

    `best` holds the best sightings it touched. A record that is replaced is taken back (-1) before the
    new one is added (+1); one that stays gives no row. Only changes of the same blocks of epochs are read.
    If `best` knows this micro-batch alone, `order` gives the preference of a record (the name of a struct), least first.
    """
    spark, path = best.sparkSession, f"{root}/changes"
    values = [c for c in best.columns if c != epoch_col]
    block = F.floor(F.col(epoch_col) / BLOCK_EPOCHS)
    touched = {f"block={r[0]}" for r in best.select(block).distinct().collect()}
    known = [f"{path}/{name}" for name in folder_names(spark, path) if name in touched]
    if known:
        stored = spark.read.schema(f"{schema}, {epoch_col} bigint").option("basePath", path).parquet(*known)
        added = stored.where((F.col("batch_id") < batch_id) & (F.col("sign") > 0))
        before = added.groupBy(epoch_col, F.col(name_col).alias("_name")).agg(
            F.max_by(F.struct(*values), "batch_id").alias("old"))
    else:
        before = spark.createDataFrame([], T.StructType([
            T.StructField(epoch_col, T.LongType()), T.StructField("_name", T.StringType()),
            T.StructField("old", best.select(F.struct(*values).alias("old")).schema["old"].dataType)]))
    new = best.select(F.col(epoch_col).alias("_epoch"), F.struct(*values).alias("new"))
    both = new.join(before, (F.col("_epoch") == F.col(epoch_col)) & F.col(f"new.{name_col}").eqNullSafe(F.col("_name")), "left")
    rows = F.array_compact(F.array(F.when(F.col("old").isNotNull(), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("r"))),
                                   F.struct(F.lit(1).alias("sign"), F.col("new").alias("r"))))
    if order is not None:
        both = both.where(F.col("old").isNull() | (order("new") < order("old")))
    changes = (both.where(~F.col("new").eqNullSafe(F.col("old"))).select("_epoch", F.explode(rows).alias("c"))
               .select("c.sign", "c.r.*", F.col("_epoch").alias(epoch_col)))
    (changes.withColumn("block", block).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("block", "batch_id").parquet(path))
    written = [f"{path}/{name}/batch_id={batch_id}" for name in touched
               if f"batch_id={batch_id}" in folder_names(spark, f"{path}/{name}")]
    columns = [c.split()[0] for c in schema.split(", ")]
    if not written:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*written).select(columns)


def timely_sightings(batch: DataFrame, root: str, batch_id: int, retention: str, epoch_col: str, name_col: str,
                     pref_cols: list[str], value_cols: list[str], time_col: str = "observed_us") -> DataFrame:
    """The best sighting of each (epoch, name) in one micro-batch, without rows that come too late.

    The watermark is the newest time (`time_col`, in microseconds) of the micro-batches before, less
    `retention` (such as "2 hours"). Rows that are not newer than it are dropped.
    """
    spark = batch.sparkSession
    before = read_latest(spark, root, "newest-time", "newest bigint", batch_id)
    newest = before.agg(F.max("newest")).first()[0]
    if newest is not None:
        batch = batch.where(F.col(time_col) > newest - 1000 * _interval_ms(batch, retention))
    best = F.min(F.struct(*pref_cols, F.struct(*value_cols).alias("row"))).alias("best")
    found = materialize(batch.groupBy(epoch_col, F.col(name_col).alias("_name")).agg(best, F.max(time_col).alias("newest"))
                        .select(epoch_col, "best.row.*", "newest"), "timely-sightings")
    write_batch(before.union(found.select("newest")).agg(F.max("newest").alias("newest")), root, "newest-time", batch_id)
    return found.drop("newest")


def _interval_ms(df: DataFrame, interval: str) -> int:
    """Milliseconds in an interval literal such as "2 hours", computed by Spark."""
    row = df.sparkSession.range(1).select(
        (F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {interval}")) / 1000)
        .cast("bigint").alias("ms")).first()
    return int(row["ms"])
