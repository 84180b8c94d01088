"""Exact duplicates against grouping in plain Python."""

import hashlib
import re
from collections import defaultdict

from repotide.llm.exact_dedup import copy_groups
from tests.llm.conftest import by_id


def expected(texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    out = {}
    for text, rows in groups.items():
        keep = min(rows)[1]
        digest = hashlib.sha256(text.encode()).hexdigest()
        for _, i in rows:
            out[i] = {"doc_id": i, "keep_id": keep, "group_size": len(rows), "kept": i == keep, "text_sha256": digest}
    return out


def test_matches_plain_grouping(documents, odd_texts, sample_texts):
    texts = dict(enumerate(odd_texts + list(sample_texts.values())[:100]))
    assert by_id(copy_groups(documents(list(texts.values())))) == expected(texts)


def test_one_group_over_many_ranges(documents):
    texts = {i: "the same  words" if i % 3 else f"other {i}" for i in range(600)}
    texts[50] = "the same words   and"[:15] + "     "
    assert by_id(copy_groups(documents(list(texts.values())))) == expected(texts)


def test_repeated_and_missing_identifiers(documents):
    rows = copy_groups(documents(["a b", "ab", "a b", "c"], ids=[1, None, 1, None])).collect()
    assert len(rows) == 4
    assert sorted((r.text_sha256, r.kept) for r in rows) == sorted(
        (hashlib.sha256(t).hexdigest(), k) for t, k in ((b"ab", True), (b"ab", False), (b"ab", False), (b"c", True)))


def test_empty_table(documents, spark):
    assert copy_groups(documents(["a"]).where("false")).count() == 0
