"""Find passages of benchmark items in documents, by winnowing.

A passage is a run of `window` words of an item. Every run of GRAM words gets a hash,
and each window is represented by the least hash inside it. A window that occurs in a
document has the same representative there, so no shared window can be missed, while
neighbouring windows mostly share theirs and few hashes are left to look up. What
they hit is then extended to whole windows and compared word by word.

All work is in SQL expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.rows import one_row_per_id
from repotide.llm.sql import ascii_lower, let
from repotide.session import materialize

# What separates words, after A-Z are in lower case. Words are runs of letters, digits and characters beyond ASCII.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words per hashed run.
GRAM = 5
# Up to this many documents, the list of documents with a hit is sent to every task; a longer one is joined by shuffle.
SENT_DOCUMENTS = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATOR), "")


def _representatives(words: Column, window: int) -> Column:
    """For each window of `window` words, by its start: the least hash of a run of words inside it."""
    gram = min(GRAM, window)
    starts = lambda length: F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(
        F.array().cast("array<int>"))
    hashes = F.transform(starts(gram), lambda i: F.xxhash64(F.lit(window), *[F.get(words, i + k) for k in range(gram)]))
    if gram == window:
        return hashes
    return let(hashes, lambda h: F.transform(
        starts(window), lambda i: F.least(*[F.get(h, i + k) for k in range(window - gram + 1)])))


def _runs(words: Column, window: int) -> Column:
    """Stretches of windows with one representative: structs of `key`, `window`, and the `first` and `last` start."""
    def build(keys: Column) -> Column:
        inner = F.filter(F.sequence(F.lit(0), F.size(keys) - 1), lambda i: F.get(keys, i) != F.get(keys, i - 1))
        changes = F.concat(F.array(F.lit(0)), inner, F.array(F.size(keys)))
        return let(changes, lambda c: F.transform(F.sequence(F.lit(0), F.size(c) - 2), lambda k: F.struct(
            F.get(keys, F.get(c, k)).alias("key"), F.lit(window).alias("window"),
            F.get(c, k).alias("first"), (F.get(c, k + 1) - 1).alias("last"))))

    none = F.array().cast("array<struct<key:bigint,window:int,first:int,last:int>>")
    return F.when(F.size(words) >= window, let(_representatives(words, window), build)).otherwise(none)


def _text_at(words: Column, start: Column, window: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, window), " ")


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Every window of every item: (item, window, key, passage). An item with fewer words is one window."""
    words = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string").alias("item"),
                                                          words_of(F.col(text_col)).alias("words"))
    words = materialize(words.where(F.size("words") > 0), "item-words")

    def keyed(length: int) -> Column:
        return let(_representatives(F.col("words"), length), lambda keys: F.transform(
            F.sequence(F.lit(0), F.size("words") - length), lambda i: F.struct(
                F.lit(length).alias("window"), F.get(keys, i).alias("key"),
                _text_at(F.col("words"), i, F.lit(length)).alias("passage"))))

    by_length = reduce(lambda rest, length: F.when(F.size("words") == length, keyed(length)).otherwise(rest),
                       range(1, window), keyed(window))
    return words.select("item", F.explode(by_length).alias("w")).select("item", "w.*")


def _span_words(spans: Column) -> Column:
    """How many words sorted spans cover together."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        F.greatest(acc["upto"], s["end"]).alias("upto"),
        (acc["n"] + F.greatest(s["end"] - F.greatest(acc["upto"], s["start"]), F.lit(0))).alias("n")), lambda acc: acc["n"])


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Which words of each document lie in a window of `window` words that an item has too.

    An item with fewer words, but not none, counts as one window. Returns per
    identifier: `n_words`, `n_hit` (words inside such windows), `spans` (where the
    windows are, in words, end exclusive, sorted) and `items` (identifiers of the items,
    as strings in order). Texts without words, null ones included, have no hits.

    Of documents that share an identifier, only the one with the longest text
    counts; documents and items without one are left out. Items that share an identifier
    are one item. Other columns are not looked at.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    named = one_row_per_id(named, "id")
    windows = materialize(item_windows(items, item_col, item_text_col, window), "item-windows")
    lengths = [r[0] for r in windows.select("window").distinct().collect()]  # at most `window` numbers
    keys = materialize(windows.select("key", "window").distinct().withColumn("known", F.lit(True)), "item-keys")

    # Each document gives one row of its own, under a key of its own, and one for each stretch of windows.
    empty = F.array().cast("array<struct<key:bigint,window:int,first:int,last:int>>")
    own = F.struct(F.xxhash64("id").alias("key"), F.lit(0).alias("window"), F.lit(0).alias("first"), F.lit(0).alias("last"))
    stretches = let(words_of(F.col("text")), lambda w: F.struct(
        F.size(w).alias("n"), F.concat(F.array(own), empty, *[_runs(w, n) for n in sorted(lengths)]).alias("runs")))
    rows = named.select("id", stretches.alias("s")).select("id", F.col("s.n").alias("n"), F.explode("s.runs").alias("r"))
    looked_up = rows.select("id", "n", "r.*").join(keys, ["key", "window"], "left").where("window = 0 or known")
    hit = F.when(F.col("window") > 0, F.struct("window", "first", "last"))
    survey = materialize(looked_up.groupBy("id").agg(F.max("n").cast("long").alias("n_words"),
                                                     F.collect_list(hit).alias("hits")), "document-hits")

    hits = materialize(survey.where(F.size("hits") > 0).select("id", "hits"), "hit-documents")
    texts = named.join(F.broadcast(hits) if hits.count() <= SENT_DOCUMENTS else hits, "id")
    extended = let(words_of(F.col("text")), lambda w: F.flatten(F.transform("hits", lambda h: F.transform(
        F.sequence(h["first"], h["last"]), lambda i: F.struct(
            i.alias("start"), (i + h["window"]).alias("end"), _text_at(w, i, h["window"]).alias("passage"))))))
    places = texts.select("id", F.explode(extended).alias("p")).select("id", "p.*")

    # Passages of the same items form one group, so that a document carries few numbers instead of many items.
    owners = windows.groupBy("passage").agg(F.array_sort(F.collect_set("item")).alias("owners"))
    groups = materialize(owners.groupBy("owners").agg(F.collect_list("passage").alias("passages"))
                         .withColumn("group", F.monotonically_increasing_id()), "item-groups")
    passages = materialize(groups.select("group", F.explode("passages").alias("passage")), "item-passages")
    found = materialize(places.join(passages, "passage").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.collect_set("group")).alias("groups")), "found-passages")
    listed = (found.select("groups").distinct().select("groups", F.explode("groups").alias("group"))
              .join(groups.select("group", "owners"), "group").groupBy("groups")
              .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("owners")))).alias("items")))
    return (survey.select("id", "n_words").join(found.join(listed, "groups"), "id", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce(_span_words(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items")))
