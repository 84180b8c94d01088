"""Byte-level BPE against the tiktoken library, and its round trip."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from repotide.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_texts, read_ranks, round_trip_digests
from tests.llm.conftest import by_id

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def coders():
    with open(FILE, "rb") as file:
        lines = file.read()
    return ByteBpe(lines), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(lines), special_tokens={})


def test_same_ids_as_tiktoken(coders, odd_texts, sample_texts):
    ours, theirs = coders
    for text in [t or "" for t in odd_texts] + list(sample_texts.values()) + ["  a \n b", "a  b ", "ab" * 4000]:
        ids = ours.encode(text).tolist()
        assert ids == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(codec="utf-8", max_codepoint=0x24F), max_size=60))
def test_any_latin_text(coders, text):
    ours, theirs = coders
    assert ours.encode(text).tolist() == theirs.encode_ordinary(text)


def test_table(documents, odd_texts, coders):
    docs = documents(odd_texts)
    ids, digests = by_id(encode_texts(docs, FILE)), by_id(round_trip_digests(docs, FILE))
    for i, text in enumerate(odd_texts):
        assert ids[i]["ids"] == coders[1].encode_ordinary(text or "")
        assert digests[i]["n_tokens"] == len(ids[i]["ids"])
    assert encode_texts(docs.where("false"), FILE).count() == 0
