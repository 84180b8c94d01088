"""Near-duplicate groups against all pairs of shingle sets, and signatures against their definition."""

import random
import re

import numpy as np
import pytest

from repotide.llm.components import components
from repotide.llm.near_dedup import near_groups, signatures
from tests.llm.conftest import by_id, thue_morse


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def expected(texts, words, percent):
    sets = {i: shingles(t, words) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in texts:
        for j in texts:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: {"doc_id": i, "n_shingles": len(sets[i]), "component_id": find(i), "kept": find(i) == i} for i in texts}


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_matches_all_pairs(documents, odd_texts, words, percent):
    rng = random.Random(words)
    texts = list(odd_texts)
    for _ in range(4):  # families of edited copies, from light to heavy edits, over the threshold and under it
        base = [f"{rng.randrange(10**6):x}" for _ in range(150)]
        for edits in [0, 0, 1, 1, 2, 3, 4, 5, 6, 8, 12]:
            copy = list(base)
            for at in rng.sample(range(150), edits):
                copy[at] = f"{rng.randrange(10**6):x}"
            texts.append(" ".join(copy[:150 - edits % 3]))
    texts = dict(enumerate(texts))
    assert by_id(near_groups(documents(list(texts.values())), words=words, percent=percent)) == expected(texts, words, percent)


def test_null_and_repeated_identifiers(documents):
    rows = by_id(near_groups(documents(["a b c d e", "a b c d e", "a b c d e", None], ids=[4, None, 4, 2])))
    assert {i: r["component_id"] for i, r in rows.items()} == {4: 4, 2: 2}
    assert near_groups(documents(["a"]).where("false")).count() == 0


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = signatures([np.sort(pool[:2000]), np.sort(pool[1000:])], 1024)  # they share 1000 of 3000
    assert abs(np.mean(a == b) - 1 / 3) < 0.06
    short = signatures([pool[:1], pool[:1], pool[1:3]], 64)
    assert (short[0] == short[1]).all() and len({v >> np.uint64(56) for v in short[0]}) == 64


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 7), (7, 5), (7, 7), (9, 5)] + [(50, i) for i in range(20, 40)]
    found = {r.vertex: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 5: 5, 7: 5, 9: 5, 50: 20, **{i: 20 for i in range(20, 40)}}
    assert components(spark.createDataFrame([(3, 3)], "a long, b long")).count() == 0


def test_regular_words_stay_apart(documents):
    rows = by_id(near_groups(documents([f"x {word} y" for word in thue_morse(10)]), words=3, percent=85))
    assert all(r["kept"] for r in rows.values())
