"""Dashboard panels built from the metric tables.

Every input here is already aggregated: one row per language, per
(batch, language) or per top word. Reshaping them (pivots, payload lists)
therefore works on small tables whose size does not grow with the feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.batches import time_of_day_label
from repotide.operators.metrics import mean_stars

# Points kept in the dashboard's line chart.
HISTORY_POINTS = 6
# Tracked languages as data values, with the column names used for them.
WIDE_COLUMNS = [("Python", "Python"), ("Java", "Java"), ("C#", "CSharp")]


def wide_by_language(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Pivot `value` into Python, Java and CSharp columns, 0 where absent.

    A conditional sum per column, so the pivot needs no value discovery pass.
    """
    aggs = [F.coalesce(F.sum(F.when(F.col("language") == lang, F.col(value))), F.lit(0))
            .cast("bigint").alias(name) for lang, name in WIDE_COLUMNS]
    if keys:
        return df.groupBy(*keys).agg(*aggs)
    return df.agg(*aggs)


def totals_wide(totals: DataFrame) -> DataFrame:
    """One row of three numbers: the tracked languages' running totals."""
    return wide_by_language(totals, "repo_count", [])


def fill_missing_languages(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each tracked language's total, 0 for a language never seen."""
    tracked = lookup.where(F.col("tracked")).select("language", "label")
    return (tracked.join(totals, "language", "left")
            .select("language", "label", F.coalesce("repo_count", F.lit(0)).cast("bigint").alias("repo_count")))


def star_panel(averages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Average-star bars of tracked languages with records, in display order."""
    tracked = lookup.where(F.col("tracked")).select("language", "label", "display_order")
    return tracked.join(averages, "language", "inner").select(
        F.col("display_order").cast("int").alias("position"), "label", "avg_stars")


def latest_batches(series: DataFrame, n: int = HISTORY_POINTS) -> DataFrame:
    """The n greatest distinct batch_end values of a series (at most n rows)."""
    return series.select("batch_end").distinct().orderBy(F.col("batch_end").desc()).limit(n)


def trailing_history(series: DataFrame, n: int = HISTORY_POINTS) -> DataFrame:
    """Series rows at the n latest batch ends; the n ends are a bounded broadcast."""
    return series.join(F.broadcast(latest_batches(series, n)), "batch_end", "left_semi")


def counts_wide(records: DataFrame, keys: list[str]) -> DataFrame:
    """Record counts of Python, Java and C# (as CSharp) per `keys`, in one aggregation."""
    aggs = [F.count(F.when(F.col("language") == lang, 1)).cast("bigint").alias(name) for lang, name in WIDE_COLUMNS]
    return records.groupBy(*keys).agg(*aggs) if keys else records.agg(*aggs)


def complement_wide(batched_records: DataFrame, capacity: int) -> DataFrame:
    """Q2 values of Python, Java and CSharp per batch_end straight from records, 0 where absent.

    One grouped aggregation with map-side combining, instead of a per-language
    aggregate followed by a pivot.
    """
    counts = counts_wide(batched_records, ["batch_end"])
    return counts.select("batch_end", *[
        F.when(F.col(name) > 0, F.lit(capacity) - F.col(name)).otherwise(F.lit(0)).cast("bigint").alias(name)
        for _, name in WIDE_COLUMNS])


def history_wide(series: DataFrame, value: str = "complement") -> DataFrame:
    """Python, Java and CSharp values per batch_end on one time axis, 0 where absent."""
    return wide_by_language(series, value, ["batch_end"])


def order_by_count(totals: DataFrame) -> DataFrame:
    """Totals numbered by count ascending, ties by language; one row per language."""
    w = Window.orderBy(F.col("repo_count").asc(), F.col("language").asc())
    return totals.select(F.row_number().over(w).cast("int").alias("position"), "language", "repo_count")


def batch_language_metrics(stats: DataFrame, pushed: DataFrame, capacity: int) -> DataFrame:
    """Every per-batch figure per language; both inputs are keyed by (batch_end, language)."""
    joined = stats.join(pushed, ["batch_end", "language"], "full")
    return joined.select(
        "batch_end", "language", "repo_count",
        (F.lit(capacity) - F.col("repo_count")).cast("bigint").alias("complement"),
        mean_stars().alias("avg_stars"),
        F.coalesce("pushed_count", F.lit(0)).cast("bigint").alias("pushed_count"))


def _field_getter(field: str):
    return lambda e: e[field]


def _ordered_lists(df: DataFrame, order_col: str, fields: dict[str, str]) -> DataFrame:
    """Collapse a small ranked table into one struct of lists, in `order_col` order."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_o"),
                                                   *[F.col(src).alias(f"_{i}") for i, src in enumerate(fields.values())])))
    cols = [F.transform(F.col("_e"), _field_getter(f"_{i}")).alias(name)
            for i, name in enumerate(fields.keys())]
    return df.agg(entries.alias("_e")).select(F.to_json(F.struct(*cols)).alias("payload"))


# Dashboard panel keys, with the page's column names.
WORD_PANELS = [("data1", "Python", "Pythonwords"), ("data2", "C#", "CSharpwords"),
               ("data3", "Java", "Javawords")]


def panel_payloads(totals: DataFrame, batch_stats_df: DataFrame, top: DataFrame,
                   capacity: int = 150) -> DataFrame:
    """The six dashboard payloads as column-oriented JSON, as of the last batch.

    `totals` is (language, repo_count); `batch_stats_df` is
    (batch_end, language, repo_count, star_sum); `top` is the top words.
    """
    ranked_totals = order_by_count(totals)
    data = _ordered_lists(ranked_totals, "position", {"language": "language", "count": "repo_count"})

    last = batch_stats_df.agg(F.max("batch_end").alias("batch_end"))
    at_last = batch_stats_df.join(F.broadcast(last), "batch_end", "left_semi")
    cha = at_last.select(
        "language", (F.lit(capacity) - F.col("repo_count")).cast("bigint").alias("count"),
        time_of_day_label("batch_end").alias("C_time"))
    cha = cha.withColumn("_o", F.struct("count", "language"))
    datacha = _ordered_lists(cha, "_o", {"language": "language", "count": "count", "C_time": "C_time"})
    star = at_last.select("language", mean_stars().alias("star_average"))
    datastar = _ordered_lists(star, "language", {"language": "language", "star_average": "star_average"})

    parts = [data.select(F.lit("data").alias("panel"), "payload"),
             datacha.select(F.lit("datacha").alias("panel"), "payload"),
             datastar.select(F.lit("datastar").alias("panel"), "payload"),
             word_payloads(top)]
    return reduce(DataFrame.unionByName, parts)


def word_payloads(top: DataFrame) -> DataFrame:
    """The three word panels from one aggregation of the top words by language.

    Each payload maps the panel's word column name and `count` to lists in rank
    order; a language without words gets empty lists.
    """
    spark = top.sparkSession
    keys = spark.createDataFrame(WORD_PANELS, "panel string, language string, name string")
    entries = F.array_sort(F.collect_list(F.struct("rank", "word", "word_count"))).alias("e")
    per_lang = top.groupBy("language").agg(entries)
    joined = keys.join(per_lang, "language", "left")
    e = F.coalesce(F.col("e"), F.array().cast("array<struct<rank:int,word:string,word_count:bigint>>"))
    payload = F.concat(F.lit('{"'), F.col("name"), F.lit('": '),
                       F.to_json(F.transform(e, _field_getter("word"))), F.lit(', "count": '),
                       F.to_json(F.transform(e, _field_getter("word_count"))), F.lit("}"))
    return joined.select("panel", payload.alias("payload"))


def tenths_half_away(total: str, count: str) -> F.Column:
    """total/count rounded half away from zero to tenths, as 'I.D' text, exactly."""
    t = F.abs(F.col(total)).cast("bigint")
    c = F.col(count).cast("bigint")
    tenths = F.floor((t * 20 + c) / (c * 2)).cast("bigint")
    sign = F.when(F.col(total) < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, (tenths / 10).cast("bigint").cast("string"), F.lit("."),
                    (tenths % 10).cast("string"))


SUMMARY_LABELS = [("Python", "Python"), ("Java", "Java"), ("C#", "CSharp")]


def run_summary(records: DataFrame, top: DataFrame) -> DataFrame:
    """Seven lines: run span, then per language total:average and top-ten word pairs."""
    span = records.agg(
        F.floor(F.unix_micros(F.min("observed_at")) / 1_000_000).cast("bigint").alias("s"),
        F.floor(F.unix_micros(F.max("observed_at")) / 1_000_000).cast("bigint").alias("e"))
    lines = [span.select(F.lit(1).alias("line_no"),
                         F.concat_ws(":", F.col("s").cast("string"), F.col("e").cast("string")).alias("line"))]
    stats = records.groupBy("language").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    pairs = (top.groupBy("language").agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.format_string("(%s,%d)", F.col("word"), F.col("word_count")).alias("p")))).alias("ps"))
        .select("language", F.array_join(F.transform("ps", lambda e: e["p"]), ",").alias("pairs")))
    spark = records.sparkSession
    langs = spark.createDataFrame([(i, v, lab) for i, (v, lab) in enumerate(SUMMARY_LABELS)],
                                  "i int, language string, label string")
    per_lang = langs.join(stats, "language", "left").join(pairs, "language", "left")
    totals = per_lang.select(
        (F.col("i") + 2).alias("line_no"),
        F.concat_ws(":", "label", F.coalesce(F.col("n"), F.lit(0)).cast("string"),
                    F.when(F.col("n").isNull(), F.lit("0.0")).otherwise(tenths_half_away("s", "n"))).alias("line"))
    words = per_lang.select((F.col("i") + 5).alias("line_no"),
                            F.concat(F.col("label"), F.lit(":"), F.coalesce("pairs", F.lit(""))).alias("line"))
    return lines[0].unionByName(totals).unionByName(words).select(
        F.col("line_no").cast("int"), "line")
