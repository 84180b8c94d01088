"""Filters applied one after the other in every order, against counting documents one by one."""

from itertools import permutations
import random
import re

import numpy as np

from repotide.llm.filter_audit import audit, find_failures, minus, union


def failures(texts):
    """What each text fails, by its identifier."""
    out, first = {}, {}
    for i, text in sorted(texts.items()):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": text in first}
        first.setdefault(text, i)
        out[i] = {f for f, failed in fails.items() if failed}
    return out


def expected(texts, parts, good, toxic):
    fails, out = failures(texts), {}
    for part in set(parts.values()):
        ids = {i for i in texts if parts[i] == part}
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in fails[i]}
                removed = left & failing
                left -= removed
                total[name] += len(removed)
                out[part, "".join(order), step] = [len(left), len(removed), len(failing - removed),
                                                   sum(fails[i] == {name} for i in ids), len(removed & good), len(removed & toxic)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def as_dict(df):
    return {tuple(r[:3]): list(r[3:]) for r in df.collect()}


def test_matches_filtering_one_by_one(spark, odd_texts):
    rng = random.Random(8)
    texts = odd_texts + [" ".join(rng.choices(["Aa", "b", "c#", "D", *"efghij"][:rng.randrange(1, 10)] + [str(k) for k in range(300)][:rng.choice([0, 300])],
                                              k=rng.choice([5, 199, 200, 400]))) for _ in range(80)]
    texts += texts[5:40]
    texts = {i * 7 - 50: t for i, t in enumerate(texts)}
    parts = {i: rng.choice(["x", "y", ""]) for i in texts}
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in texts if rng.random() < 0.5] + [(10**6, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(i, t, parts[i] or None, 1) for i, t in texts.items()] + [(None, "a", "x", 1)],
                                 "doc_id long, text string, source string, id int").repartition(5)
    found = find_failures(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    result = audit(found)
    assert result.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                              "toxic_lost", "shapley"]
    assert as_dict(result) == expected(texts, parts, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1})


def test_rows_that_share_an_identifier_are_one_document(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (1, "b#", "y")], "doc_id long, text string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {r["id"]: (r["part"], r["D"], r["E"]) for r in find_failures(docs, none).collect()}
    assert found == {1: ("y", True, False), 2: ("x", False, True)}
    assert as_dict(audit(find_failures(docs.where("false"), none))) == {}


def test_merges_of_sorted_lists():
    rng = random.Random(9)
    for _ in range(50):
        lists = [np.array(sorted(rng.sample(range(60), rng.randrange(40))), dtype=np.int64) for _ in range(4)]
        assert union(lists).tolist() == sorted(set().union(*map(np.ndarray.tolist, lists)))
        assert minus(lists[0], lists[1]).tolist() == sorted(set(lists[0].tolist()) - set(lists[1].tolist()))
