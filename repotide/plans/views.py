"""SQL access: the landed tables and the dashboard's derived tables as temp views.

    register_views(spark, "/data/landed")
    spark.sql("SELECT language, count FROM totals ORDER BY count, language")

Views are lazy: a query over `totals` runs the records dedup and the count
as one plan, optimized together with the SQL around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.functions.batches import time_of_day_label
from repotide.operators import metrics, panels
from repotide.operators import words as wd
from repotide.plans import sightings
from repotide.session import materialize
from repotide.sources.tables import SCHEMAS, read_table


def derived_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The dashboard's tables under the column names the panels use."""
    records = sightings._records(spark, folder)
    counts = metrics.running_counts(records)
    stats = metrics.batch_stats(records)
    return {
        "records": records,
        "totals": counts.select("language", F.col("repo_count").alias("count")),
        "batch_complements": stats.select(
            "batch_end", "language", (F.lit(metrics.CAPACITY) - F.col("repo_count")).cast("bigint").alias("count")),
        "batch_star_averages": stats.select(
            "batch_end", "language", metrics.mean_stars().alias("star_average")),
        "star_averages": metrics.running_avg_stars(records).select(
            "language", F.col("avg_stars").alias("star_average")),
        "word_counts": wd.running_word_counts(records).select(
            "language", "word", F.col("word_count").alias("count")),
        "wide_totals": panels.totals_wide(counts),
    }


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register the landed tables of `folder` and the derived tables as temp views; return their names."""
    names = []
    for name in SCHEMAS:
        read_table(spark, folder, name).createOrReplaceTempView(name)
        names.append(name)
    for name, df in derived_tables(spark, folder).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def panel_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six current dashboard results by panel name, each with its own columns and a `position` in its order."""
    records = materialize(sightings._records(spark, folder, "observed_at", "stars", "description"), "panel-records")
    stats = materialize(metrics.batch_stats(records), "panel-stats")
    last = stats.join(stats.agg(F.max("batch_end").alias("batch_end")), "batch_end")

    def placed(df: DataFrame, *order: str) -> DataFrame:
        # One row per language: a single window is enough.
        return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))

    totals = stats.groupBy("language").agg(F.sum("repo_count").cast("bigint").alias("count"))
    complements = last.select("language", (metrics.CAPACITY - F.col("repo_count")).cast("bigint").alias("count"),
                              time_of_day_label("batch_end").alias("C_time"))
    ranked = materialize(wd.rank_words(wd.running_word_counts(records)), "panel-words")
    return {
        "data": placed(totals, "count", "language"),
        "datacha": placed(complements, "count", "language"),
        "datastar": placed(last.select("language", metrics.mean_stars().alias("star_average")),
                           "language"),
        **{panel: ranked.where(F.col("language") == language).select(
            F.col("word").alias(column), F.col("word_count").alias("count"), F.col("rank").cast("bigint").alias("position"))
           for panel, language, column in (("data1", "Python", "Pythonwords"), ("data2", "C#", "CSharpwords"),
                                           ("data3", "Java", "Javawords"))},
    }


def panel_select(spark: SparkSession, folder: str) -> DataFrame:
    """All six current panels in one table, one row per panel row, each selected from its named view."""
    parts = []
    for panel, table in panel_tables(spark, folder).items():
        table.createOrReplaceTempView(panel)
        name = next(c for c in table.columns if c == "language" or c.endswith("words"))
        has = lambda column, kind: column if column in table.columns else f"CAST(NULL AS {kind}) AS {column}"
        parts.append(spark.sql(
            f"SELECT '{panel}' AS panel, position, {name} AS name, {has('count', 'BIGINT')}, "
            f"{has('star_average', 'DOUBLE')}, {has('C_time', 'STRING')} FROM {panel}"))
    return reduce(DataFrame.unionByName, parts)
