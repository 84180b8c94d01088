"""Description words of tracked languages: tokens, counts and rankings.

Words are the pieces of a cleaned description split at single spaces, empty
pieces dropped; they compare exactly, so 'The' and 'the' differ. Counting is
one grouped aggregate keyed by (language, word) for all languages at once, with
map-side partial counts, so a very frequent word never concentrates raw rows
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.text import BLANK, split_tokens
from repotide.operators.metrics import star_sum, with_batches
from repotide.operators.ranking import rank_within, top_k

# Languages whose words are counted and shown, as they appear in the data.
TRACKED_LANGUAGES = ["Python", "Java", "C#"]
# Words shown per language on the dashboard.
TOP_WORDS = 10


def tokenize(records: DataFrame) -> DataFrame:
    """(seq, token_pos, token): every piece, empty ones included, positions from 0."""
    return records.select("seq", F.posexplode(split_tokens("description")).alias("token_pos", "token"))


def drop_empty_tokens(tokens: DataFrame) -> DataFrame:
    """Tokens that are not empty, renamed to words."""
    return tokens.where(F.col("token") != "").withColumnRenamed("token", "word")


def filter_languages(records: DataFrame, languages: list[str] | DataFrame = TRACKED_LANGUAGES) -> DataFrame:
    """Records whose language equals a tracked language exactly.

    `languages` is a list of values or a one-column DataFrame of them (such
    as the tracked rows of a language lookup table).
    """
    if isinstance(languages, DataFrame):
        # A semi join keeps each record once however often a language is listed.
        return records.join(languages.select("language"), "language", "left_semi")
    return records.where(F.col("language").isin(list(languages)))


def drop_blank_description(records: DataFrame) -> DataFrame:
    """Drop records whose description is exactly the one-space placeholder."""
    return records.where(F.col("description") != BLANK)


def words(records: DataFrame, languages: list[str] | DataFrame = TRACKED_LANGUAGES,
          keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: (language, *keep, word)."""
    usable = drop_blank_description(filter_languages(records, languages))
    return (usable.select("language", *keep, F.explode(split_tokens("description")).alias("word"))
            .where(F.col("word") != ""))


def running_word_counts(records: DataFrame,
                        languages: list[str] | DataFrame = TRACKED_LANGUAGES) -> DataFrame:
    """Q4 base: occurrences of each word per tracked language since the start."""
    return (words(records, languages).groupBy("language", "word")
            .agg(F.count(F.lit(1)).alias("word_count")))


def batch_word_counts(records: DataFrame, languages: list[str] | DataFrame = TRACKED_LANGUAGES,
                      seconds: int = 60) -> DataFrame:
    """Occurrences of each word per (batch_end, tracked language)."""
    batched = with_batches(records, seconds)
    return (words(batched, languages, keep=("batch_end",))
            .groupBy("batch_end", "language", "word")
            .agg(F.count(F.lit(1)).alias("word_count")))


def record_and_word_counts(records: DataFrame, languages: list[str] = TRACKED_LANGUAGES) -> DataFrame:
    """Records and words per batch and language from one pass over the records.

    Returns (batch_end, language, word, n, star_sum). The row without a word counts
    the records themselves and sums their stars; the others count the words
    of tracked languages.
    """
    found = F.when(F.col("language").isin(languages), F.filter(split_tokens("description"), lambda w: w != ""))
    nothing = F.array(F.lit(None).cast("string"))
    rows = with_batches(records).select("batch_end", "language", "stars", F.explode(
        F.concat(nothing, F.coalesce(found, F.array().cast("array<string>")))).alias("word"))
    return rows.groupBy("batch_end", "language", "word").agg(
        F.count(F.lit(1)).alias("n"), star_sum(F.when(F.col("word").isNull(), F.col("stars"))).alias("star_sum"))


def word_order() -> list:
    """Most frequent first, ties by word in binary order."""
    return [F.col("word_count").desc(), F.col("word").asc()]


def top_words(word_counts: DataFrame, k: int = TOP_WORDS, by: tuple[str, ...] = ("language",)) -> DataFrame:
    """The k most frequent words per group, ties by word in binary order."""
    ranked = top_k(word_counts, list(by), word_order(), k)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "word", "word_count")


def rank_words(word_counts: DataFrame) -> DataFrame:
    """Rank a language's whole vocabulary, spread over range partitions."""
    ranked = rank_within(word_counts, ["language"], word_order())
    return ranked.select("language", F.col("rank").cast("int"), "word", "word_count")


def word_count_map(top: DataFrame) -> DataFrame:
    """One map of word to count per language of the top words, keyed by display label."""
    from repotide.functions.labels import label_for

    entries = F.array_sort(F.collect_list(F.struct("rank", "word", "word_count")))
    pairs = F.transform(entries, lambda e: F.struct(e["word"].alias("key"), e["word_count"].alias("value")))
    return (top.groupBy("language").agg(F.map_from_entries(pairs).alias("words"))
            .select(label_for("language").alias("label"), "words"))
