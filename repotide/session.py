"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Stream state (first sightings per epoch, seen keys) can outgrow memory; keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "repotide",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and UTC session time."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs write their tables, stream checkpoints and lineage cuts below it, so
    every executor sees the same files and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job below the checkpoint root."""
    return f"{checkpoint_root(spark)}/repotide/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries in a folder; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files in a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hpath).getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    """True when `path` names a single file on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so Python tasks need not import this package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# Folders that `materialize` wrote in this thread, oldest first.
_copies = threading.local()


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Delete, on leaving the block, the intermediate copies that jobs stored inside it.

    Results computed in the block must be written or shown before it ends, as
    they may still read those copies.
    """
    made = _copies.__dict__.setdefault("paths", [])
    start = len(made)
    try:
        yield
    finally:
        for path in made[start:]:
            delete_folder(spark, path)
        del made[start:]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder that the caller itself wrote its final name, in one step."""
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise RuntimeError(f"could not move {source} to {target}")


def materialize(df, name: str):
    """Write `df` once below the checkpoint root and return the table read back.

    For plans that use one expensive intermediate (such as the deduplicated
    records) in several branches: each branch then reads a stored table
    instead of repeating the shuffle, and the lineage is cut on shared
    storage, so a lost executor costs a re-read, not a recomputation. The copy
    stays until an enclosing `temporary_copies` block ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    _copies.__dict__.setdefault("paths", []).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
