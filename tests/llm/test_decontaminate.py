"""Benchmark passages found in documents, against a search for every window in every text."""

import random
import re

from repotide.llm.decontaminate import find_items
from tests.llm.conftest import by_id


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, window):
    owners = {}
    for item, text in items:
        found = words(text)
        size = min(window, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            owners.setdefault(tuple(found[i:i + size]), set()).add(str(item))
    out = {}
    for doc, text in texts.items():
        found, hit, of = words(text), set(), set()
        for size in {len(w) for w in owners}:
            for i in range(len(found) - size + 1):
                if tuple(found[i:i + size]) in owners:
                    of |= owners[tuple(found[i:i + size])]
                    hit.update(range(i, i + size))
        out[doc] = (len(found), len(hit), sorted(of))
    return out


def found_in(docs, items, window=10):
    return {i: (r["n_words"], r["n_hit"], r["items"]) for i, r in by_id(find_items(docs, items, window=window)).items()}


def test_matches_search_for_every_window(spark, documents, odd_texts):
    rng = random.Random(5)
    vocabulary = ["A", "b", "c3", "D'e", "ÄÖ", "漢字", "x-y"]
    some = lambda n: " ".join(rng.choices(vocabulary, k=n))
    # Items of one word, of fewer than a window and of more, two with the same words, and odd ones.
    items = [(i, some(n)) for i, n in enumerate([1, 3, 6, 9, 10, 11, 25, 40])]
    items += [(20, items[6][1]), (20, "zz yy"), (21, None), (22, ""), (23, "?!"), (100, items[7][1].upper())]
    texts = list(odd_texts) + [some(rng.randrange(30)) for _ in range(60)]
    for _, text in items:
        texts += [some(5) + " \n" + (text or "") + "... " + some(5), " ".join((text or "").split()[:12])]
    texts += [" ".join(t or "" for _, t in items)] * 2
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items] + [(None, some(30), "x")],
                                      "item_id long, text string, words string")
    got = found_in(documents(texts), benchmark)
    assert got == expected(dict(enumerate(texts)), items, 10)
    assert sum(hit > 0 for _, hit, _ in got.values()) > 20


def test_every_shared_window_of_prose_is_found(spark, documents, sample_texts):
    texts = [" ".join(words(t)) for t in sample_texts.values()][:60]
    rng = random.Random(6)
    cut = lambda t: " ".join(t.split()[(at := rng.randrange(max(1, len(t.split()) - 14))):at + 14])
    items = [(i, cut(t)) for i, t in enumerate(texts[:20])]
    got = found_in(documents(texts), spark.createDataFrame(items, "item_id long, text string"))
    assert got == expected(dict(enumerate(texts)), items, 10)


def test_empty_tables_and_repeated_identifiers(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert found_in(documents(["a b", "c"]), items.where("false")) == {0: (2, 0, []), 1: (1, 0, [])}
    assert found_in(documents(["a"]).where("false"), items) == {}
    repeated = documents(["a b", "a b c", "a b"], ids=[7, 7, None])
    assert found_in(repeated, items) == {7: (3, 2, ["1"])}
