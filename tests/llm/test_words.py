"""Word hashes: the same however texts are taken apart, in bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from repotide.llm import words
from repotide.llm.words import split_words, text_slices


def hashes(texts):
    return np.concatenate([split_words(data, bounds).hashes for _, _, data, bounds in text_slices(pa.array(texts))])


def test_hashes_do_not_depend_on_runs(monkeypatch, odd_texts):
    whole = hashes(odd_texts)
    for size in (1, 7, 100):
        monkeypatch.setattr(words, "HASHED_BYTES", size)
        assert (hashes(odd_texts) == whole).all(), size


def test_hashing_takes_little_more_memory_than_the_text():
    (slice_,) = text_slices(pa.array(["some longish words of one text " * 60] * 1000))
    tracemalloc.start()
    try:
        split_words(*slice_[2:])
        assert tracemalloc.get_traced_memory()[1] < 20 * len(slice_[2])
    finally:
        tracemalloc.stop()
