"""Group spelling variants: words one letter apart, each led to its most common neighbour.

The vocabulary is held as two tries, one over the words and one over the words read
backwards, with numbered nodes. At each position a word is a pair of nodes, what comes
before it and what comes after. Skipping one letter gives another pair. Words that
meet in a pair differ by exactly that letter: replaced if both skip one there, inserted
or deleted if one of them skips none. So joining integer pairs finds all neighbours.

Every table here grows with the vocabulary. Stored as files such a table looks small enough to be
sent to all tasks, but unpacked it may not fit into memory, so all joins are merge joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.llm.sql import ascii_lower
from repotide.session import materialize

# What separates words, after A-Z are in lower case. Words are runs of a-z and the characters U+00C0 to U+00FF.
NOT_LETTERS = r"[^a-zÀ-ÿ]+"


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Words of all texts, A-Z in lower case, that are long and frequent enough: (word, n)."""
    words = docs.select(F.explode(F.split(ascii_lower(F.col(text_col)), NOT_LETTERS)).alias("word"))
    words = words.where(F.char_length("word") >= least_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _before(word: Column, at: Column) -> Column:
    return F.substring(word, F.lit(1), at)


def _after(word: Column, at: Column) -> Column:
    return F.substring(word, at + 1, F.char_length(word))


def _nodes(words: DataFrame, part, name: str) -> DataFrame:
    """Each word's nodes in one trie, by position. The root, where all words meet, is node 0."""
    places = words.select("word", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at"))
    places = places.withColumn("part", part(F.col("word"), F.col("at")))
    inner = places.where("part != ''")
    numbers = materialize(inner.select("part").distinct().withColumn("node", F.monotonically_increasing_id() + 1), f"{name}-nodes")
    numbered = inner.join(numbers.hint("merge"), "part").select("word", "at", "node").union(
        places.where("part = ''").select("word", "at", F.lit(0).cast("long")))
    # One list per word, in order of position.
    return numbered.groupBy("word").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "node"))),
                                                    lambda p: p["node"]).alias(name))


def neighbours(counts: DataFrame) -> DataFrame:
    """For each of the words (word, n) with a neighbour: `n_near`, how many, and the most frequent one as `best` (n, word).

    Neighbours are words that differ by one inserted, deleted or replaced character. Of
    equally frequent ones, the first in code-point order is the best.
    """
    nodes = (counts.join(_nodes(counts, _before, "prefix").hint("merge"), "word")
             .join(_nodes(counts, _after, "suffix").hint("merge"), "word"))
    # Skipping either of two equal letters in a row gives the same rest: only the first one may meet a shorter word.
    letter = lambda i: F.substring("word", i + 1, F.lit(1))
    gap = lambda i, skipped: F.struct(
        F.get("prefix", i).alias("prefix"), F.get("suffix", i + skipped).alias("suffix"), F.lit(skipped == 1).alias("skips"),
        ((i == 0) | (letter(i) != letter(i - 1))).alias("first") if skipped else F.lit(True).alias("first"))
    last = F.char_length("word")
    gaps = F.concat(F.transform(F.sequence(F.lit(0), last), lambda i: gap(i, 0)),
                    F.transform(F.sequence(F.lit(0), last - 1), lambda i: gap(i, 1)))
    pairs = nodes.select("word", "n", F.explode(gaps).alias("g")).select("g.prefix", "g.suffix", F.struct(
        (-F.col("n")).alias("rank"), "word", "g.skips", "g.first").alias("member"))
    # A pair holds one word as it is at most, and one skipping each letter of the alphabet. Most hold a single word.
    shared = pairs.withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("prefix", "suffix"))).where("k > 1")
    met = (shared.groupBy("prefix", "suffix").agg(F.collect_list("member").alias("members"))
           .select("members", F.explode("members").alias("m")))
    others = F.filter("members", lambda o: (o["word"] != F.col("m.word")) & F.when(
        o["skips"] & F.col("m.skips"), True).otherwise(o["first"] & F.col("m.first")))
    best = F.array_min(F.transform("near", lambda o: F.struct(o["rank"], o["word"])))
    return (met.select("m.word", others.alias("near")).where(F.size("near") > 0)
            .select("word", F.size("near").alias("k"), best.alias("best")).groupBy("word")
            .agg(F.sum("k").alias("n_near"), F.min("best").alias("b"))
            .select("word", "n_near", F.struct((-F.col("b.rank")).alias("n"), F.col("b.word").alias("word")).alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word of each chain of forms (word, form), doubling the steps taken in each turn."""
    reached = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-forms")
    while not reached.where("moved").isEmpty():
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = materialize(reached.join(onward.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return reached.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """The vocabulary of all texts, with each rare word led to a common one that is spelt nearly alike.

    Takes words of `least_length` characters and `least_count` occurrences or more. A
    word's `form` is its most frequent neighbour, if that is at least `ratio` (2 or more) times as frequent,
    else null; `root` is the last word reached by following forms, the word itself without one. Also
    returns `n` and `form_n` (occurrences) and `n_near` (neighbours). Null and empty texts have
    no words, repeated rows count again, and other columns are not looked at.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms never lead in a circle")
    counts = materialize(count_words(docs, text_col, least_length, least_count), "vocabulary")
    leads = F.col("best.n") >= ratio * F.col("n")
    found = materialize(counts.join(neighbours(counts).hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.word")).alias("form"),
        F.when(leads, F.col("best.n")).alias("form_n")), "spelling-neighbours")
    roots = _roots(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
