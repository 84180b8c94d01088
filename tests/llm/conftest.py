"""Builders of small tables for the corpus operators' tests."""

from __future__ import annotations

import os

import pytest

# Texts at the edges: missing, empty, blank, repeated, tied, long, with odd characters.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "One two", "one  two\n", "a b c", "a b c d", "x" * 3000,
             "wörter und Çedilla ñ 漢字 🎉", " ".join(["again"] * 50), " ".join(f"w{i}" for i in range(400)),
             " ".join(f"w{i}" for i in range(400)) + " tail", "w1 w2\x0bw3\x0cw4\rw5", "tab\tand\x1cother"]


def thue_morse(n):
    """Two words of 2 ** n letters that hashes modulo a power of two can't tell apart."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(2 ** n))
    return word, word.translate(str.maketrans("ab", "ba"))


@pytest.fixture
def documents(spark):
    """A function that makes a documents table, with extra columns named like the operators' own."""

    def make(texts, ids=None):
        rows = [(i, t, "en", -1, "x") for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, id int, kept string").repartition(3)

    return make


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)


@pytest.fixture
def sample_texts():
    """Texts of the smallest test tables by doc_id."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def by_id(df, key="doc_id"):
    """Rows as dicts, by identifier."""
    return {r[key]: r.asDict(recursive=True) for r in df.collect()}
