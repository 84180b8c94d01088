"""Explicit schemas of the landed tables and readers for them.

Every reader names its schema, so a scan never infers types and column pruning
and filter pushdown reach the Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from repotide.session import is_file

ITEM = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stargazers_count", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("pushed_at", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "repo_sightings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("pushed_at", T.TimestampType()),
    ]),
    "search_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("query_language", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("incomplete_results", T.BooleanType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]),
    "wire_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "panel_posts": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("panel", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("batch_end", T.TimestampType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "query_languages": T.StructType([
        T.StructField("language", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("display_order", T.IntegerType()),
        T.StructField("tracked", T.BooleanType()),
        T.StructField("page_size", T.IntegerType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    """The path of table `name` in `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from `folder` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a file stream.

    `folder` may hold the table as a single `<name>.parquet` file or as a
    folder of that name into which new part files land; both are streamed
    in file order with the declared schema.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
