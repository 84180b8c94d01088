"""Landed search-API responses: one row per response, its page of items nested.

Flattening is a `posexplode` of the items array; failed requests (null items)
produce no rows. Page merge order within a poll is Java, Python, CSharp, then
any other query language in ascending order, then response id and item index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.operators.scan import carry_forward

# Query languages in the order their pages are merged within a poll.
PAGE_ORDER = ["Java", "Python", "CSharp"]
# Item push times arrive as text in this exact form, always UTC.
PUSHED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# Polls per block of the carry-forward scan; bounds the rows one window task sees.
CARRY_BLOCK_POLLS = 4096


def page_rank(query_language: Column | str = "query_language") -> Column:
    """Position of a page within its poll's merge order; unknown pages after the three."""
    c = F.col(query_language) if isinstance(query_language, str) else query_language
    expr = F.lit(len(PAGE_ORDER))
    for i, lang in reversed(list(enumerate(PAGE_ORDER))):
        expr = F.when(c == F.lit(lang), F.lit(i)).otherwise(expr)
    return expr


def merge_order(prefix: str = "") -> list[Column]:
    """Sort columns giving the merge position of an item within its poll."""
    return [page_rank(f"{prefix}query_language"), F.col(f"{prefix}query_language"),
            F.col(f"{prefix}response_id"), F.col(f"{prefix}item_index")]


def parse_pushed_at(text: Column | str) -> Column:
    """ISO-8601 `YYYY-MM-DDTHH:MM:SSZ` text to a UTC timestamp; anything else gives null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(PUSHED_AT_PATTERN),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def item_fields(item: str = "item") -> list[Column]:
    """Typed item columns: name, language, stars, description and parsed push time."""
    i = F.col(item)
    return [i["full_name"].alias("full_name"), i["language"].alias("language"),
            i["stargazers_count"].alias("stars"), i["description"].alias("description"),
            parse_pushed_at(i["pushed_at"]).alias("pushed_at")]


def scan_items(responses: DataFrame) -> DataFrame:
    """One typed row per item of every response with items; positions from 0."""
    exploded = responses.select(
        "response_id", "poll_id", "query_language", "observed_at",
        F.posexplode("items").alias("item_index", "item"))
    return exploded.select(
        "response_id", F.col("item_index").cast("int"), "poll_id", "query_language",
        "observed_at", *item_fields())


def union_pages(items: DataFrame) -> DataFrame:
    """Number each poll's items 1, 2, ... in merge order; duplicates kept.

    A poll holds a few pages, so the window per poll is small.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("poll_id").orderBy(*merge_order())
    return items.select("poll_id", F.row_number().over(w).cast("bigint").alias("merge_pos"),
                        "response_id", "item_index", "full_name")


def resolve_pages(responses: DataFrame, block_polls: int = CARRY_BLOCK_POLLS) -> DataFrame:
    """For every response, the response whose page it shows (itself when it has items).

    A failed response takes the latest earlier good response of its query
    language; with none it has no source. The scan is blocked by poll so a
    long feed never sits in one task.
    """
    base = responses.select("response_id", "poll_id", "query_language", "observed_at",
                            F.col("items").isNotNull().alias("good"))
    return carry_forward(
        base.withColumn("_good_id", F.when(F.col("good"), F.col("response_id"))),
        ["query_language"], ["poll_id", "response_id"], F.col("_good_id"),
        F.floor(F.col("poll_id") / F.lit(block_polls)), "source_response_id"
    ).drop("_good_id")


def carry_forward_items(responses: DataFrame, block_polls: int = CARRY_BLOCK_POLLS) -> DataFrame:
    """Items of every response's resolved page, keyed by the receiving response.

    Good responses explode their own page where it is read; only failed ones
    join, on the response id of their source (adaptive execution splits a
    source that many failures share).
    """
    own = responses.where(F.col("items").isNotNull()).select(
        "response_id", "poll_id", "query_language", "observed_at",
        F.col("response_id").alias("source_response_id"), "items")
    failed = resolve_pages(responses, block_polls).where(~F.col("good") & F.col("source_response_id").isNotNull())
    carried = failed.drop("good").join(own.select("source_response_id", "items"), "source_response_id")
    exploded = own.unionByName(carried).select(
        "response_id", "poll_id", "query_language", "observed_at", "source_response_id",
        F.posexplode("items").alias("item_index", "item"))
    return exploded.select(
        "response_id", F.col("item_index").cast("int"), "poll_id", "query_language",
        "observed_at", "source_response_id", *item_fields())


def response_health(responses: DataFrame) -> DataFrame:
    """Per query language: responses, failed (null items), empty pages, items, rate-limited."""
    items = F.col("items")
    return responses.groupBy("query_language").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(items.isNull(), 1)).alias("failed"),
        F.count(F.when(items.isNotNull() & (F.size(items) == 0), 1)).alias("empty"),
        F.coalesce(F.sum(F.when(items.isNotNull(), F.size(items))), F.lit(0)).cast("bigint").alias("items"),
        F.count(F.when(F.col("status_code") == 403, 1)).alias("rate_limited"))


def first_items(items: DataFrame, polls_per_epoch: int = 4) -> DataFrame:
    """Keep each (epoch, full_name)'s first item: lowest poll, latest push (null last), merge order.

    Null languages are dropped first. One grouped min over a preference struct,
    so partial aggregation absorbs names that recur on every page.
    """
    kept = items.where(F.col("language").isNotNull())
    best = F.min(F.struct(
        F.col("poll_id").alias("k_poll"),
        F.col("pushed_at").isNull().alias("k_push_null"),
        (-F.unix_micros("pushed_at")).alias("k_push"),
        *[c.alias(f"k_m{i}") for i, c in enumerate(merge_order())],
        F.struct(*[F.col(c) for c in kept.columns]).alias("row"),
    )).alias("best")
    grouped = (kept.withColumn("_epoch", F.floor(F.col("poll_id") / F.lit(polls_per_epoch)))
               .groupBy("_epoch", F.col("full_name").alias("_name")).agg(best))
    return grouped.select("best.row.*")


def missed_updates(responses: DataFrame, block_polls: int = CARRY_BLOCK_POLLS) -> DataFrame:
    """How each page joins up with the one before it of the same query language.

    An update is a repository with its push time as text. A page without a
    single update of the page before may have missed some in between.
    Responses without updates are passed over.
    """
    named = F.filter("items", lambda i: i["full_name"].isNotNull())
    updates = F.array_distinct(F.transform(named, lambda i: F.struct(i["full_name"], i["pushed_at"])))
    pages = (responses.select("response_id", "query_language", "poll_id", updates.alias("updates"))
             .where(F.size("updates") > 0))
    joined = carry_forward(pages, ["query_language"], ["poll_id", "response_id"], F.struct("response_id", "updates"),
                           F.floor(F.col("poll_id") / F.lit(block_polls)), "before", include_current=False)
    shared = F.when(F.col("before").isNull(), 0).otherwise(
        F.size(F.array_intersect("updates", "before.updates"))).cast("bigint")
    counted = joined.withColumn("shared_updates", shared)
    return counted.select(
        "response_id", "query_language", "poll_id", F.col("before.response_id").alias("previous_response_id"),
        (F.size("updates") - F.col("shared_updates")).alias("new_updates"), "shared_updates",
        F.when(F.col("before").isNotNull(), F.col("shared_updates") == 0).alias("missed"))
