"""Find credentials in texts: fixed patterns, and strings that look random.

Fixed patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Beyond them, long words are compared under two character Markov
models, one of random strings and one of ordinary identifiers, learned
from labelled samples; a word whose log-likelihood ratio outweighs how rare secrets are
is reported too. Everything runs as SQL expressions inside the scan.

A span is a struct of `kind`, `start` and `end` in code points, end exclusive.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.sql import let

# Kinds in reporting order: name, pattern, group that must reach a length, that length.
# The last two patterns hold their least length themselves, which finds the same spans.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM_KIND = "random"
# Words that the models judge: long runs of these characters with no other letter or digit beside them.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
LONG_WORD = r"(?<![\p{L}\p{N}+/_-])[A-Za-z0-9+/_-]{16,}(?![\p{L}\p{N}+/_-])"
# Ordinary long words outnumber secrets by about e to this power.
LOG_ODDS = 12.0
# Texts whose words and matches serve as labelled samples, spread by hashed identifier.
SAMPLE_TEXTS = 8000

# Matches or spans that are handled together.
BLOCK = 200

_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _blocks(n: Column) -> Column:
    """Numbers of the blocks that `n` array elements make."""
    return F.sequence(F.lit(0), F.greatest(F.ceil(n / BLOCK).cast("int") - 1, F.lit(0)))


def _located(text: Column, pattern: str, kind: str, passes) -> Column:
    """Spans of all leftmost non-overlapping matches for which `passes(match)` holds.

    Matches are walked in blocks, as an array that grows is copied at every step.
    """
    regex = F.lit(pattern)
    matches, between = F.regexp_extract_all(text, regex, F.lit(0)), F.split(text, pattern, -1)
    sized = F.transform(F.arrays_zip(matches.alias("m"), between.alias("b")), lambda p: F.struct(
        F.char_length(p["b"]).alias("gap"), F.char_length(p["m"]).alias("size"), passes(p["m"]).alias("ok")))

    def walk(found: Column, at: Column) -> Column:
        """Spans of a block of matches, of which the first one's gap starts at `at`."""
        return F.aggregate(found, F.struct(at.alias("at"), F.array().cast(_SPANS).alias("found")), lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + p["size"]).alias("at"),
            F.when(p["ok"], F.concat(acc["found"], F.array(F.struct(
                F.lit(kind).alias("kind"), (acc["at"] + p["gap"]).alias("start"),
                (acc["at"] + p["gap"] + p["size"]).alias("end"))))).otherwise(acc["found"]).alias("found")),
            lambda acc: acc["found"])

    def in_blocks(pairs: Column) -> Column:
        block = lambda i: F.slice(pairs, i * BLOCK + 1, F.lit(BLOCK))
        length = lambda i: F.aggregate(block(i), F.lit(0), lambda n, p: n + p["gap"] + p["size"])
        ends = F.aggregate(_blocks(F.size(pairs)), F.array(F.lit(0)),
                           lambda ends, i: F.concat(ends, F.array(F.get(ends, i) + length(i))))
        return let(ends, lambda at: F.flatten(F.transform(_blocks(F.size(pairs)), lambda i: walk(block(i), F.get(at, i)))))

    # The last gap has no match after it.
    found = let(F.filter(sized, lambda p: p["size"].isNotNull()), in_blocks)
    return F.when(F.regexp_like(text, regex), found).otherwise(F.array().cast(_SPANS))


def pattern_spans(text: Column) -> dict[str, Column]:
    """Spans of each fixed pattern, by kind."""
    return {kind: _located(text, pattern, kind,
                           lambda m, p=pattern, g=group, n=least: F.char_length(F.regexp_extract(m, p, g)) >= n)
            for kind, pattern, group, least in KINDS}


def labelled_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Training strings from a bounded sample of texts: (word, secret).

    What the fixed patterns catch is labelled as random, other long words as
    ordinary.
    """
    key = F.col(id_col)
    chosen = docs.select(key).where(key.isNotNull()).orderBy(F.xxhash64(key), key).limit(sample_texts)
    texts = docs.join(F.broadcast(chosen), id_col, "left_semi").select(F.col(text_col).alias("t"))
    caught = [F.regexp_extract_all("t", F.lit(pattern), F.lit(group)) for _, pattern, group, _ in KINDS]
    secrets = texts.select(F.explode(reduce(F.array_union, caught)).alias("word"), F.lit(True).alias("secret"))
    ordinary = F.array_except(F.regexp_extract_all("t", F.lit(LONG_WORD.replace("16", "8")), F.lit(0)),
                              reduce(F.array_union, caught))
    words = texts.select(F.explode(ordinary).alias("word"), F.lit(False).alias("secret"))
    return secrets.where(F.char_length("word") >= 16).union(words)


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character following each other one.

    `samples` has rows (word, secret). Unseen pairs count half; without any
    samples of random strings all successors are equally likely in them.
    """
    n = len(ALPHABET)
    pairs = (samples.select("secret", F.explode(_pair_numbers(F.col("word"))).alias("pair"))
        .where("pair is not null").groupBy("secret", "pair").count())
    counts = {True: [0.5] * (n * n), False: [0.5] * (n * n)}
    for row in pairs.collect():  # at most twice the square of the alphabet
        counts[row["secret"]][row["pair"]] += row["count"]
    # Secrets are few in the sample: even out their model as if every pair had been seen a few times more.
    counts[True] = [c + 3 for c in counts[True]]
    logs = {label: [math.log(c / sum(row)) for row in (found[i:i + n] for i in range(0, n * n, n)) for c in row]
            for label, found in counts.items()}
    return [a - b for a, b in zip(logs[True], logs[False])]


def _pair_numbers(word: Column) -> Column:
    """For each two neighbouring characters of a word, their place in the table of pairs; null beyond the alphabet."""
    places = F.transform(F.split(word, ""), lambda c: F.nullif(F.instr(F.lit(ALPHABET), c), F.lit(0)) - 1)
    return let(places, lambda at: F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: a * len(ALPHABET) + b))


def random_spans(text: Column, ratios: list[float], log_odds: float = LOG_ODDS) -> Column:
    """Spans of long words that are likelier random than ordinary, given how rare secrets are."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def ratio(word: Column) -> Column:
        known = F.filter(_pair_numbers(word), lambda pair: pair.isNotNull())
        return F.aggregate(known, F.lit(0.0), lambda acc, pair: acc + F.get(table, pair))

    return _located(text, LONG_WORD, RANDOM_KIND, lambda m: ratio(m) > log_odds)


def _apart(spans: Column, others: Column) -> Column:
    """Those of the sorted, disjoint `spans` that overlap none of `others`. Each block looks at the others near it only."""
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def block(i: Column) -> Column:
        return let(F.slice(spans, i * BLOCK + 1, F.lit(BLOCK)), lambda own: let(
            F.filter(others, lambda o: (o["start"] < F.element_at(own, -1)["end"]) & (o["end"] > F.get(own, F.lit(0))["start"])),
            lambda near: F.filter(own, lambda s: ~F.exists(near, lambda o: meets(s, o)))))

    return F.when(F.size(spans) > 0, F.flatten(F.transform(_blocks(F.size(spans)), block))).otherwise(spans)


def scan(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """Add `base_spans` (fixed patterns) and `spans` (those and random-looking words outside them).

    Both are ordered by start, then by kind as listed. Null texts count as
    empty and have no spans. No row is dropped.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = F.array(*[F.lit(k) for k, *_ in KINDS], F.lit(RANDOM_KIND))

    def sort(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("k"),
                                                      s["end"], s["kind"]))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))

    found = docs.withColumn("base_spans", sort(F.concat(*pattern_spans(text).values())))
    extra = let(F.struct(F.col("base_spans").alias("b"), random_spans(text, ratios).alias("r")),
                lambda both: _apart(both["r"], both["b"]))
    return found.withColumn("spans", sort(F.concat("base_spans", extra)))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch covered by `spans` (ordered by start) replaced by `mark`.

    The text is cut into one piece for each block of spans, so that long texts with many of them take no longer by the character.
    """
    def step(base: Column, piece: Column):
        def add(acc: Column, s: Column) -> Column:
            gap = F.substring(piece, acc["at"] - base + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
            return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                            F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mark)))
                            .otherwise(acc["out"]).alias("out"))
        return add

    def masked(spans: Column) -> Column:
        last = lambda some: F.coalesce(F.array_max(F.transform(some, lambda s: s["end"])), F.lit(0))
        before = lambda i: last(F.slice(spans, F.lit(1), i * BLOCK))

        def block(i: Column) -> Column:
            return let(F.struct(before(i).alias("base"), before(i + 1).alias("upto")), lambda r: let(
                F.substring(text, r["base"] + 1, r["upto"] - r["base"]), lambda piece: F.aggregate(
                    F.slice(spans, i * BLOCK + 1, F.lit(BLOCK)), F.struct(r["base"].alias("at"), F.lit("").alias("out")),
                    step(r["base"], piece), lambda acc: acc["out"])))

        rest = F.substring(text, last(spans) + 1, F.char_length(text))
        return F.concat(F.array_join(F.transform(_blocks(F.size(spans)), block), ""), rest)

    return F.when(F.size(spans) > 0, let(spans, masked)).otherwise(text)
