"""Packing: token ids against the tokenizer itself, sequences against a plain best-fit decreasing."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repotide.llm import packing
from repotide.llm.packing import TextIds, pack, plan_packing, token_pieces


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(lengths, capacity):
    """How many sequences best-fit decreasing opens, one piece at a time."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    return len(rooms)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=120))
def test_plan_is_best_fit_decreasing(lengths):
    used = defaultdict(list)
    for row in plan_packing(dict(Counter(lengths)), 30).itertuples():
        following = [r for r in plan_packing(dict(Counter(lengths)), 30).itertuples()
                     if r.length == row.length and r.first > row.first]
        end = min((r.first for r in following), default=lengths.count(row.length))
        for n in range(end - row.first):
            used[row.sequence + n // row.each].append((row.offset + n % row.each * row.length, row.length))
    assert sorted(n for places in used.values() for _, n in places) == sorted(lengths)
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 30
    assert len(used) == best_fit(lengths, 30)


def test_pieces_and_places(documents, odd_texts, sample_texts, vocabulary):
    texts = odd_texts + list(sample_texts.values())[:60] + ["<|endoftext|> don't STOP 12²"]
    rows = pack(token_pieces(documents(texts), vocabulary)).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    pieces = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        cut = [(at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes())) for at in range(0, len(ids), 2048)]
        assert pieces[i] == cut, text
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for found in places.values():
        ends = [0, *(o + n for o, n in sorted(found))]
        assert [o for o, _ in sorted(found)] == ends[:-1] and ends[-1] <= 2048
    assert len(places) == best_fit([r.length for r in rows], 2048)


def test_empty_table_and_ids(documents, vocabulary):
    assert pack(token_pieces(documents(["a"]).where("false"), vocabulary)).count() == 0
    (row,) = token_pieces(documents([None]), vocabulary, with_ids=True).collect()
    assert row.ids == [0] and row.length == 1


def test_each_match_is_encoded_once(vocabulary):
    with open(vocabulary, "rb") as file:
        encoder = TextIds(file.read())
    tokenizer, seen = encoder.matches, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            seen.extend(word for text in texts for word in text.split())
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.matches = Recorder()
    list(encoder.encode(pa.array(["The cat.", "the cat, (cat)", "CAT the."])))
    assert sorted(seen) == sorted(["the", "cat", ".", ",", "(", ")"])


def test_ids_do_not_depend_on_how_texts_are_divided(vocabulary, odd_texts, monkeypatch):
    # Made up: characters that libraries lower-case, compose or take for blanks in different ways.
    texts = odd_texts + ["İstanbul ΟΔΟΣ ȺȾ",
                         "a\u00a0b\x85c\u3000d", "e\u0301te\u0301 ½ª²", "we'll 'S ''s \x00 don\u2019t"]
    with open(vocabulary, "rb") as file:
        encoder = TextIds(file.read())
    plain = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    want = [np.array(ids, dtype="<u4").tobytes() for ids in plain]
    for size in (1, 50, 1 << 25):
        monkeypatch.setattr(packing, "TEXT_BYTES", size)
        assert list(encoder.encode(pa.array(texts))) == want
    assert list(encoder.encode(pa.array([], pa.string()))) == []


def test_encoding_lets_go_of_words_early(vocabulary):
    with open(vocabulary, "rb") as file:
        encoder = TextIds(file.read())
    texts = pa.array(["some longish words of one text " * 60] * 1000)
    usual = pa.default_memory_pool()
    pool = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(pool)
    try:
        assert sum(map(len, encoder.encode(texts))) > 1_000_000
    finally:
        pa.set_memory_pool(usual)
    assert pool.max_memory() < 4 * texts.nbytes
