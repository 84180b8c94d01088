"""Vectorised word and word-window hashes of text columns, for use inside tasks.

Words are maximal runs of bytes other than the blanks 0x20 and 0x09-0x0D.
Every function works on whole Arrow string columns: numpy passes over the
texts' bytes, no Python loop over words. A word's hash joins two polynomials over
its bytes, modulo two primes, taken from running sums and then scrambled. (Modulo a power
of two, some regular patterns of two letters would get equal hashes.)
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2_000_000
# Words are hashed in runs of about this many bytes: each byte takes several 64-bit numbers on the way.
HASHED_BYTES = 250_000

# Prime moduli of the two polynomials, each with its base.
_MODULI = ((2**31 - 1, 1_103_515_245), (2**31 - 19, 1_299_709_337))
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of some consecutive texts: hashes in order, and where each text's words begin."""

    hashes: np.ndarray  # uint64, one per word
    bounds: np.ndarray  # int64, texts + 1: words of text i are hashes[bounds[i]:bounds[i + 1]]
    starts: np.ndarray  # int64 byte position of each word in `data`
    ends: np.ndarray  # int64 byte position after each word
    data: np.ndarray  # uint8, the bytes of the texts
    text_bounds: np.ndarray  # int64, texts + 1: bytes of text i


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that each input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of each base and of its inverse, kept as long as the longest run so far."""

    up = [np.ones(1, dtype=np.uint64) for _ in _MODULI]
    down = [np.ones(1, dtype=np.uint64) for _ in _MODULI]

    @classmethod
    def reach(cls, n: int) -> None:
        for i, (prime, base) in enumerate(_MODULI):
            for powers, factor in ((cls.up, base), (cls.down, pow(base, -1, prime))):
                while len(powers[i]) < n:
                    further = powers[i] * np.uint64(pow(factor, len(powers[i]), prime)) % np.uint64(prime)
                    powers[i] = np.concatenate([powers[i], further])


def _hash_stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each stretch from `starts` to `ends`; stretches are in order and don't overlap."""
    hashes, first = np.empty(len(starts), dtype=np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        end = max(int(np.searchsorted(ends, begin + HASHED_BYTES, side="right")), first + 1)
        hashes[first:end] = _hash_run(data[begin:ends[end - 1]], starts[first:end] - begin, ends[first:end] - begin)
        first = end
    return hashes


def _hash_run(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _Powers.reach(len(data) + 1)
    codes = data.astype(np.uint64) + np.uint64(1)
    joined = np.zeros(len(starts), dtype=np.uint64)
    for (prime, _), up, down in zip(_MODULI, _Powers.up, _Powers.down):
        terms = codes * up[:len(data)]
        if len(data) > 2**24:  # sums of more terms could pass 64 bits
            terms %= np.uint64(prime)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(terms, out=sums[1:])
        value = (sums[ends] - sums[starts]) % np.uint64(prime) * down[starts] % np.uint64(prime)
        joined = (joined << np.uint64(31)) | value
    return scramble(joined)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, byte bounds) of consecutive texts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def split_words(data: np.ndarray, text_bounds: np.ndarray, lower: bool = False) -> Words:
    """The words of each text and their hashes; `lower` maps A-Z to a-z first."""
    n = len(data)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_BLANK[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = text_bounds[:-1][np.diff(text_bounds) > 0]  # a word never runs on into the next text
    begins[edges] = inside[1:-1][edges]
    stops[edges[1:] - 1] = inside[1:-1][edges[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = _hash_stretches(data, starts, ends)
    return Words(hashes, np.searchsorted(starts, text_bounds), starts, ends, data, text_bounds)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two adjacent windows as one, from the hashes of both."""
    return scramble(left * np.uint64(3) + scramble(right))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive values, built by doubling shorter runs.

    Position i covers values i to i + length - 1. Runs that cross from one
    text into the next are included; callers leave those positions out.
    """
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    power, size, done, total = words, 1, None, 0
    while length:
        if length & 1:
            n = len(words) - total - size + 1
            done = power[:n].copy() if done is None else join_hashes(done[:n], power[total:total + n])
            total += size
        length >>= 1
        if length:
            power, size = join_hashes(power[:len(power) - size], power[size:]), size * 2
    return done
