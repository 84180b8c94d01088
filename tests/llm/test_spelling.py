"""Spelling variants against comparing every word with every other one."""

from collections import Counter
import random
import re

import pytest

from repotide.llm.spelling import neighbours, spelling_variants


def near(a, b):
    """One inserted, deleted or replaced character apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, length, count, ratio):
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    n = Counter(low(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= length and k >= count}
    close = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in close.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(close[w]), n[form[w]] if w in form else None)
    return out


def found(docs, **options):
    rows = [tuple(r) for r in spelling_variants(docs, **options).collect()]
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r[1:] for r in rows}


def test_matches_comparing_all_words(documents, odd_texts):
    rng = random.Random(3)
    words = {"".join(rng.choices("abÀé", k=rng.randrange(1, 7))) for _ in range(250)}
    words = {w: rng.choice([1, 2, 3, 9, 40, 200]) for w in sorted(words)}
    every = [w.upper() if rng.random() < 0.2 else w for w, k in words.items() for _ in range(k)]
    rng.shuffle(every)
    texts = odd_texts + [rng.choice([" ", ", ", "1", "漢"]).join(every[i:i + 50]) for i in range(0, len(every), 50)]
    got = found(documents(texts), least_length=3, least_count=2, ratio=3)
    # Python's upper() also changes letters beyond Z; both sides read the same texts.
    assert got == expected(texts, 3, 2, 3)
    assert any(root not in (w, form) for w, (form, root, *_) in got.items())


def test_doubled_letters_and_ties(documents):
    texts = ["letter"] * 2 + ["leter"] * 10 + ["lettter"] + ["leser"] * 10
    assert found(documents(texts), least_length=3, least_count=1, ratio=2) == {
        "letter": ("leter", "leter", 2, 2, 10), "leter": (None, "leter", 10, 2, None),
        "lettter": ("letter", "leter", 1, 1, 2), "leser": (None, "leser", 10, 1, None)}


def test_no_words(documents):
    assert found(documents([None, "", "short"])) == {}
    with pytest.raises(ValueError):
        spelling_variants(documents([]), ratio=1)


def test_vocabulary_is_never_sent_to_all_tasks(spark, documents):
    counts = spark.createDataFrame([("letter", 9), ("leter", 1)], "word string, n long")
    for result in (neighbours(counts), spelling_variants(documents(["letter leter"]))):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
