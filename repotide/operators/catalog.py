"""One entry per repository, and what its sightings tell about languages and pushes.

A repository is a full name, compared exactly, under whatever languages it was
seen. Its latest sighting (by observation, then push time, then lowest seq) is
one grouped maximum over a struct, which combines on the map side: late or
repeated deliveries change nothing, and a repository seen on every page costs
one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.text import clean_description, split_tokens
from repotide.operators.ranking import top_k
from repotide.operators.records import drop_null_language
from repotide.operators.words import TRACKED_LANGUAGES

# How many times more common a distinctive word is than in the other languages.
TIMES_AS_COMMON = 3


def _latest(*fields: str) -> Column:
    """The greatest sighting of a group, with `fields` of it."""
    return F.max(F.struct("observed_at", "pushed_at", (-F.col("seq")).alias("k_seq"), *[F.col(f).alias(f"v_{f}") for f in fields]))


def repository_catalog(sightings: DataFrame) -> DataFrame:
    """Each repository's latest known state, and when it was first and last seen.

    Also works on a stream, whose state is then the catalog itself.
    """
    latest = _latest("language", "stars", "description").alias("s")
    # The key gets a name of its own: a stream's micro-batch can't be stored while it is a column of the source.
    name = F.col("full_name").alias("name")
    return (drop_null_language(sightings).groupBy(name).agg(latest, F.min("observed_at").alias("first_seen"))
            .select(F.col("name").alias("full_name"), F.col("s.v_language").alias("language"), F.col("s.v_stars").alias("stars"),
                    F.col("s.v_description").alias("description"), "s.pushed_at", "first_seen",
                    F.col("s.observed_at").alias("last_seen")))


def repository_versions(sightings: DataFrame) -> DataFrame:
    """Each repository's language and description over time, as numbered versions with the times they were valid.

    A version lasts while successive sightings agree in both, compared as they came. Of
    sightings at one time only the one with the latest push, then the lowest seq, counts. Sightings are
    sent once, by repository and day, and reduced there to those that differ from the one before. Only these
    are then gathered per repository, so no task holds every sighting of one seen in every poll.
    """
    day = F.floor(F.unix_seconds("observed_at") / 86400)
    placed = (drop_null_language(sightings)
              .select("full_name", day.alias("day"), "observed_at", "pushed_at", "seq", "language", "description")
              .repartition("full_name", "day"))
    at_once = (placed.groupBy("full_name", "day", "observed_at").agg(_latest("language", "description").alias("s"))
               .select("full_name", "day", "observed_at", F.struct(F.col("s.v_language").alias("language"),
                                                                   F.col("s.v_description").alias("description")).alias("state")))

    def changes(seen: DataFrame, *keys: str) -> DataFrame:
        before = F.lag("state").over(Window.partitionBy(*keys).orderBy("observed_at"))
        return seen.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("state"))).drop("before")

    past = Window.partitionBy("full_name").orderBy("observed_at")
    return changes(changes(at_once, "full_name", "day"), "full_name").select(
        "full_name", F.row_number().over(past).cast("bigint").alias("version"), "state.language", "state.description",
        F.col("observed_at").alias("valid_from"), F.lead("observed_at").over(past).alias("valid_to"))


def push_frequency(sightings: DataFrame) -> DataFrame:
    """Per language, how many repositories had one push, two pushes and so on.

    Sightings are first combined per repository and push, so an automated
    repository with pushes on every page spreads over many groups.
    """
    pushes = drop_null_language(sightings).groupBy("full_name", F.col("pushed_at").alias("push")).agg(
        _latest("language").alias("s"))
    per_repository = pushes.groupBy("full_name").agg(
        F.max("s")["v_language"].alias("language"), F.count("push").alias("pushes"))
    return per_repository.groupBy("language", "pushes").agg(F.count(F.lit(1)).alias("repositories"))


def distinctive_words(catalog: DataFrame, k: int = 10, times: int = TIMES_AS_COMMON) -> DataFrame:
    """Each tracked language's most used words that are at least `times` as common there as in the others.

    A word counts once per repository. Shares are taken over the repositories
    that have words, and compared as whole numbers, so that no rounding decides.
    """
    found = (catalog.where(F.col("language").isin(TRACKED_LANGUAGES))
             .select("language", F.array_distinct(F.array_remove(
                 split_tokens(clean_description("description")), "")).alias("words"))
             .where(F.size("words") > 0))
    # One row per language.
    sizes = found.groupBy("language").agg(F.count(F.lit(1)).alias("own"))
    sizes = sizes.withColumn("others", F.sum("own").over(Window.partitionBy()) - F.col("own"))
    counts = (found.select("language", F.explode("words").alias("word")).groupBy("language", "word")
              .agg(F.count(F.lit(1)).alias("repo_count")))
    # A word has at most one row per tracked language.
    elsewhere = F.sum("repo_count").over(Window.partitionBy("word")) - F.col("repo_count")
    compared = counts.withColumn("elsewhere", elsewhere).join(sizes, "language")
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    kept = compared.where(whole("repo_count") * whole("others") >= whole("elsewhere") * whole("own") * times)
    other_share = F.when(F.col("others") > 0, F.col("elsewhere") / F.col("others")).otherwise(F.lit(0.0))
    return top_k(kept, ["language"], [F.col("repo_count").desc(), F.col("word").asc()], k).select(
        "language", F.col("rank").cast("int"), "word", "repo_count",
        (F.col("repo_count") / F.col("own")).alias("share"), other_share.alias("other_share"))
