"""Hash the words of many texts at once with numpy, straight from Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time; a longer text makes a slice of its own.
SLICE = 1 << 20
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_values() -> np.ndarray:
    """A random number for each byte; A to Z have those of a to z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


@cache
def _is_space() -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[[32, *range(9, 14)]] = True
    return flags


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.ones((2, size + 1), np.uint64)
    steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes, and where each text begins in them (and the last ends); null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE, "right")) - 1)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def hash_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word (white space around it, A-Z as a-z), and where each text's words begin among them."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    size = 1 << max(20, n.bit_length())
    powers, inverses = _powers(size)
    word = ~_is_space()[data]
    cut = np.zeros(n + 1, bool)
    cut[at] = True
    before = np.concatenate([[False], word[:-1]])
    starts = np.flatnonzero(word & (~before | cut[:-1]))
    after = np.concatenate([word[1:], [False]])
    ends = np.flatnonzero(word & (~after | cut[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(byte_values()[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, at)


def hash_shingles(words: np.ndarray, at: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``n`` words; all its words if it has fewer."""
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        runs += words[k:k + len(runs)] * factors[k]
    runs = mix(runs)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= n:
            yield np.unique(runs[a:b - n + 1])
        elif b > a:
            yield mix((words[a:b] * factors[:b - a]).sum(dtype=np.uint64, keepdims=True))
        else:
            yield np.zeros(0, np.uint64)
