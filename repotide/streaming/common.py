"""Helpers shared by the streaming jobs: idempotent batch tables and running to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.session import delete_folder, folder_names, path_exists, temporary_copies


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows of `table`, replacing that batch's earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, table: str, schema: str | None = None) -> DataFrame:
    """All micro-batches of `table` with their `batch_id`; empty if none were written."""
    path = f"{root}/{table}"
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.parquet(path)


def run_available(stream_writer, checkpoint: str, interval: str | None = None):
    """Run a stream on `checkpoint`.

    Without `interval`, process everything available now, then stop (a rerun
    resumes from the checkpoint). With an interval such as "60 seconds", start
    a micro-batch every interval and return the running query.
    """
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if interval is not None:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
    return query


def for_each_nonempty(handler: Callable[[DataFrame, int], None], persist: bool = True) -> Callable[[DataFrame, int], None]:
    """Wrap a foreachBatch handler so empty micro-batches publish nothing.

    Without `persist` the micro-batch isn't kept: for handlers that read a large one just once.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        # Persist before the emptiness check, so the micro-batch (and any
        # stateful step in it) is evaluated once for all of the handler's writes.
        if persist:
            batch.persist()
        try:
            if not batch.isEmpty():
                with temporary_copies(batch.sparkSession):
                    handler(batch, batch_id)
        finally:
            if persist:
                batch.unpersist()
    return run


def last_written(spark: SparkSession, root: str, table: str, before: int | None = None) -> int | None:
    """The newest micro-batch that wrote `table`, or the newest one earlier than `before`.

    With `before` it steps back over the micro-batches that published nothing,
    each of which is passed only once in a run, so finding the state to build
    on does not get slower as batches pile up.
    """
    if before is None:
        ids = [int(n.removeprefix("batch_id=")) for n in folder_names(spark, f"{root}/{table}")
               if n.startswith("batch_id=")]
        before = max(ids, default=-1) + 1
    for batch_id in range(before - 1, -1, -1):
        if path_exists(spark, f"{root}/{table}/batch_id={batch_id}/_SUCCESS"):
            return batch_id
    return None


def read_latest(spark: SparkSession, root: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    """`table` as its newest micro-batch (earlier than `before`) wrote it; empty if none did."""
    batch_id = last_written(spark, root, table, before)
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{table}/batch_id={batch_id}")


def add_up(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Sums of `values` per `keys`, without keys whose records were all taken back."""
    kinds = {v: rows.schema[v].dataType for v in values}
    sums = rows.groupBy(*keys).agg(*[F.sum(v).cast(kind).alias(v) for v, kind in kinds.items()])
    return sums.where(F.col(values[0]) != 0)


class RunningTable:
    """Running sums that every micro-batch writes anew: the sums before it plus its own changes.

    For few keys, such as languages. A retried micro-batch builds on the same
    earlier sums and replaces its own folder, so nothing counts twice. Of the folders
    written in this run, only the `keep` newest stay (all of them with None).
    """

    def __init__(self, root: str, name: str, keys: list[str], values: list[str], schema: str,
                 keep: int | None = None):
        self.root, self.name, self.keys, self.values, self.schema = root, name, keys, values, schema
        self.keep = keep
        self.written: list[int] = []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The sums that micro-batch `batch_id` builds on."""
        return read_latest(spark, self.root, self.name, self.schema, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest sums."""
        return read_latest(spark, self.root, self.name, self.schema)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write the sums after micro-batch `batch_id`."""
        spark = changes.sparkSession
        rows = self.before(spark, batch_id).unionByName(changes)
        write_batch(add_up(rows, self.keys, self.values), self.root, self.name, batch_id)
        if self.keep is None:
            return
        if batch_id not in self.written:
            self.written.append(batch_id)
        while len(self.written) > self.keep:
            delete_folder(spark, f"{self.root}/{self.name}/batch_id={self.written.pop(0)}")
