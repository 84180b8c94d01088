"""Jobs over posted dashboard payloads: current snapshots and the page's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.operators.metrics import CAPACITY
from repotide.session import materialize
from repotide.sources import posts as ps
from repotide.sources.tables import read_table

# Panels shown as word lists, with their page series label and word column.
WORD_SERIES = [("data1", "Python", "Pythonwords"), ("data2", "CSharp", "CSharpwords"),
               ("data3", "Java", "Javawords")]
# Word pairs shown per language.
PAGE_WORDS = 10
# Points in the history chart.
PAGE_HISTORY = 6


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "panel_posts")


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current posted payload of each dashboard panel."""
    return ps.latest_snapshot(_posts(spark, folder))


def panel_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """How many minutes each panel's current payload trails the newest batch."""
    return ps.panel_staleness(_posts(spark, folder))


def _usable(posts: DataFrame, panel: str) -> DataFrame:
    """Posts of `panel` whose payload holds its lists at equal lengths, parsed as `p`."""
    return (posts.where((F.col("panel") == panel) & ps.is_json_object("payload"))
            .withColumn("p", ps.parsed_payload(panel))
            .where(ps.usable(panel)))


def _shown_posts(posts: DataFrame) -> DataFrame:
    """The posts that the page may show, picked in one pass: each panel's newest usable one, for Q2 that of every batch."""
    fits = F.lit(False)
    for panel in ps.PANEL_COLUMNS:
        posts = posts.withColumn(f"p_{panel}", F.when(F.col("panel") == panel, ps.parsed_payload(panel)))
        fits = fits | F.coalesce(ps.usable(panel, f"p_{panel}"), F.lit(False))
    newest = F.max(F.struct("batch_end", "posted_at", "post_id", "batch_id", "payload")).alias("b")
    return (posts.where(ps.is_json_object("payload") & fits)
            .groupBy("panel", F.when(F.col("panel") == "datacha", F.col("batch_end")).alias("of_batch"))
            .agg(newest).select("panel", "b.*"))


def _rows(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Explode a parsed payload's lists into rows with a 1-based position `pos`."""
    zipped = F.arrays_zip(*[F.col(f"p.{src}").alias(dst) for dst, src in names.items()])
    return df.select("*", F.posexplode(zipped).alias("_i", "z")).select(
        "*", *[F.col(f"z.{dst}").alias(dst) for dst in names], (F.col("_i") + 1).alias("pos"))


def serve_dashboard_page(spark: SparkSession, folder: str) -> DataFrame:
    """The page's data as one long table of sections, series and values.

    totals: each tracked language's count in the current totals post, or 0.
    stars: current average stars of tracked languages present.
    words: the first ten word/count pairs of each current word post.
    history: each tracked language's Q2 count, or 0, at the six latest
    batch ends with a usable Q2 post.
    """
    posts = materialize(_shown_posts(_posts(spark, folder)), "shown-posts")
    langs = (read_table(spark, folder, "query_languages").where(F.col("tracked"))
             .select("language", "label", F.col("display_order").cast("int").alias("position")))

    def current(panel: str) -> DataFrame:
        return posts.where(F.col("panel") == panel).withColumn("p", ps.parsed_payload(panel))

    totals_rows = _rows(current("data"), {"language": "language", "count": "count"})
    totals_first = totals_rows.groupBy("language").agg(F.min_by("count", "pos").alias("count"))
    totals = langs.join(totals_first, "language", "left").select(
        F.lit("totals").alias("section"), F.col("label").alias("series"), "position",
        F.lit(None).cast("timestamp").alias("batch_end"), F.col("language").alias("name"),
        F.coalesce(F.col("count"), F.lit(0)).cast("double").alias("value"))

    star_rows = _rows(current("datastar"), {"language": "language", "star_average": "star_average"})
    star_first = star_rows.groupBy("language").agg(F.min_by("star_average", "pos").alias("avg"))
    stars = langs.join(star_first, "language", "inner").select(
        F.lit("stars").alias("section"), F.col("label").alias("series"), "position",
        F.lit(None).cast("timestamp").alias("batch_end"), F.col("language").alias("name"),
        F.col("avg").cast("double").alias("value"))

    word_parts = []
    for panel, series, column in WORD_SERIES:
        rows = _rows(current(panel), {"word": column, "count": "count"}).where(F.col("pos") <= PAGE_WORDS)
        word_parts.append(rows.select(
            F.lit("words").alias("section"), F.lit(series).alias("series"), F.col("pos").cast("int").alias("position"),
            F.lit(None).cast("timestamp").alias("batch_end"), F.col("word").alias("name"),
            F.col("count").cast("double").alias("value")))

    per_batch = posts.where(F.col("panel") == "datacha").select("batch_end", "payload")
    latest = per_batch.orderBy(F.col("batch_end").desc()).limit(PAGE_HISTORY).select(F.unix_micros("batch_end"))
    ends = F.array(*[F.timestamp_micros(F.lit(r[0])) for r in latest.collect()]).cast("array<timestamp>")
    recent = per_batch.where(F.array_contains(ends, F.col("batch_end")))
    cha_rows = _rows(recent.withColumn("p", ps.parsed_payload("datacha")),
                     {"language": "language", "count": "count"})
    cha_first = cha_rows.groupBy("batch_end", "language").agg(F.min_by("count", "pos").alias("count"))
    grid = langs.withColumn("batch_end", F.explode(ends))
    history = grid.join(cha_first, ["batch_end", "language"], "left").select(
        F.lit("history").alias("section"), F.col("label").alias("series"), "position",
        "batch_end", F.col("language").alias("name"),
        F.coalesce(F.col("count"), F.lit(0)).cast("double").alias("value"))

    out = totals.unionByName(stars)
    for part in word_parts:
        out = out.unionByName(part)
    return out.unionByName(history)


def check_posted_totals(spark: SparkSession, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """Per batch and language, how far the posted totals grew beyond what the batch itself reported.

    `gap` is 0 where totals add up. A negative one tells of records lost since the
    batch before, as when a restarted job forgot its running totals.
    """
    posts = _posts(spark, folder)

    def counts(panel: str) -> tuple[DataFrame, DataFrame]:
        """The batches with a usable post, and each language's first count in the newest one."""
        newest = (_usable(posts, panel).groupBy("batch_id")
                  .agg(F.max(F.struct("posted_at", "post_id", "batch_end", "p")).alias("b"))
                  .select("batch_id", "b.batch_end", "b.p"))
        rows = _rows(newest, {"language": "language", "count": "count"})
        first = rows.groupBy("batch_id", "language").agg(F.min_by("count", "pos").alias("count"))
        return materialize(newest.select("batch_id", "batch_end"), f"{panel}-batches"), materialize(first, f"{panel}-counts")

    batches, totals = counts("data")
    reported, left = counts("datacha")
    earlier = totals.select((F.col("batch_id") + 1).alias("batch_id"), "language", F.col("count").alias("before"))
    had_earlier = batches.select((F.col("batch_id") + 1).alias("batch_id"), F.lit(True).alias("had_earlier"))
    had_report = reported.select("batch_id", F.lit(True).alias("had_report"))
    # A payload may list a null language, which equals itself inside a struct.
    keyed = lambda df: df.withColumn("key", F.struct("language")).drop("language")
    languages = totals.select("batch_id", "language").union(earlier.select("batch_id", "language")).distinct()
    rows = (keyed(languages).join(batches, "batch_id").join(had_earlier, "batch_id", "left").join(had_report, "batch_id", "left")
            .join(keyed(totals), ["batch_id", "key"], "left").join(keyed(earlier), ["batch_id", "key"], "left")
            .join(keyed(left).withColumnRenamed("count", "left"), ["batch_id", "key"], "left"))
    total = F.coalesce("count", F.lit(0))
    previous = F.when(F.col("had_earlier"), F.coalesce("before", F.lit(0)))
    added = F.when(F.col("had_report"), F.when(F.col("left").isNull(), 0).otherwise(capacity - F.col("left")))
    return rows.select("batch_id", "key.language", "batch_end", total.alias("total"), previous.alias("previous_total"),
                       added.cast("bigint").alias("added"), (total - previous - added).cast("bigint").alias("gap"))
