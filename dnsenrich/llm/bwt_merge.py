"""Find repeated substrings by merging Burrows-Wheeler transforms.

A collection of short texts is dealt into shards.  Each shard is sorted by itself and keeps its transform: for every suffix, in order,
the symbol before it.  The shards are then merged without sorting suffixes again: an *interleave* says for each place of the merged
order which shard it is from.  It starts as one shard after the other.  A pass hands every shard's symbols out along the interleave
and sorts the interleave by them, keeping the order of equals; after p passes, places are in the order of their first p symbols.

Each pass also tells where neighbours begin to differ, which is the length of their common prefix.  After enough passes, places that
were never parted are an interval of equal strings: a repeat.

A symbol is the rank of 40 bytes, or of 8 if 40 don't divide the length, so that a few passes reach far.  Texts are taken as rings closed by a byte that UTF-8 never uses.  A string
that runs over the end of its text holds that byte, so it equals no string inside a text, and is left out of the result.
"""

from __future__ import annotations

import numpy as np

END = b"\xff"


def _rings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where each text begins, and the place after each place on its ring."""
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    after = np.arange(1, sizes.sum() + 1)
    after[begins + sizes - 1] = begins
    return np.frombuffer(END.join(texts) + END, np.uint8), begins, after


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Equal keys get equal numbers, from 0 in order."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return ranks


def _symbols(data: np.ndarray, after: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The symbol that begins at each place, the place after it, and the number of its bytes."""
    packed, jump, width = data.astype(np.uint64), after, 8
    while width < 64:
        packed, jump, width = packed << np.uint64(width) | packed[jump], jump[jump], 2 * width
    one = _ranks(packed)
    if length % 40:
        return one, jump, 8
    few = one.max() + 1
    two, twice = _ranks(one * few + one[jump]), jump[jump]
    fourth = twice[twice]
    return _ranks((two * (two.max() + 1) + two[twice]) * few + one[fourth]), jump[fourth], 40


def _sorted_shard(symbols: np.ndarray, jump: np.ndarray, places: np.ndarray, step: int, length: int) -> np.ndarray:
    """The places of one shard in the order of what follows them, over ``length`` bytes at least."""
    local = np.empty(len(jump), np.int64)
    local[places] = np.arange(len(places))
    ranks, jump, reach = _ranks(symbols[places].astype(np.int64)), local[jump[places]], step
    while reach < length and ranks.max() < len(ranks) - 1:
        ranks, jump, reach = _ranks(ranks * len(ranks) + ranks[jump]), jump[jump], 2 * reach
    return places[np.argsort(ranks, kind="stable")]


def repeated_strings(texts: list[bytes], length: int, shards: int = 2) -> np.ndarray:
    """Where strings of ``length`` bytes begin that begin elsewhere too, as (text, place) pairs in order.

    ``length`` is a multiple of 8 and each text has at least ``length`` bytes.
    """
    data, begins, after = _rings(texts)
    symbols, jump, step = _symbols(data, after, length)
    symbols = symbols.astype(np.uint16 if symbols.max() < 1 << 16 else np.uint32)
    before = np.empty_like(jump)
    before[jump] = np.arange(len(jump))

    shards = min(shards, len(texts))
    of_text = np.arange(len(texts)) % shards
    of_place = np.repeat(of_text, np.diff(np.append(begins, len(data))))
    orders = [_sorted_shard(symbols, jump, np.flatnonzero(of_place == k), step, length) for k in range(shards)]
    transforms = [symbols[before[order]] for order in orders]

    interleave = np.repeat(np.arange(shards, dtype=np.uint8), [len(o) for o in orders])
    blocks = np.zeros(len(data), np.int32)
    handed = np.empty(len(data), symbols.dtype)
    for _ in range(length // step):
        for k, transform in enumerate(transforms):
            handed[interleave == k] = transform
        order = np.argsort(handed, kind="stable")
        interleave, blocks, ordered = interleave[order], blocks[order], handed[order]
        parted = (ordered[1:] != ordered[:-1]) | (blocks[1:] != blocks[:-1])
        blocks = np.zeros(len(data), np.int32)
        np.cumsum(parted, out=blocks[1:])
        if blocks[-1] == len(data) - 1:
            return np.zeros((0, 2), np.int64)
    places = np.empty(len(data), np.int64)
    for k, order in enumerate(orders):
        places[interleave == k] = order
    alike = np.concatenate([[True], parted, [True]])
    found = np.sort(places[~(alike[1:] & alike[:-1])])
    text = np.searchsorted(begins, found, "right") - 1
    inside = found + length < np.append(begins, len(data))[text + 1]
    return np.stack([text, found - begins[text]], axis=1)[inside]
