"""The rules of the text operators, stated in plain Python over lists of rows, for comparison on small tables."""

import hashlib
import math
import re
import zlib
from collections import defaultdict

import xxhash

SPACE = "[\x20\x09-\x0D]"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def exact_duplicates(docs):
    """docs: (doc_id, text).  doc_id -> (keep_id, group_size, kept, sha256)"""
    groups = defaultdict(list)
    for i, text in docs:
        groups[re.sub(SPACE, "", text or "")].append((-len(text or ""), i))
    out = {}
    for bare, rows in groups.items():
        keep = min(rows)[1]
        for _, i in rows:
            out[i] = (keep, len(rows), i == keep, hashlib.sha256(bare.encode()).hexdigest())
    return out


def mix_targets(sizes):
    """sizes: source -> words.  Weights 1, 2, 3 in turn, at most three times a source's size, the rest reshared."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        target = {s: 3.0 * sizes[s] if s in capped else rest * weight[s] / free for s in names}
        over = {s for s in names if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def index_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def contamination(docs, items, length=13):
    """doc_id -> (n_words, n_hit, sorted item ids)"""
    windows = defaultdict(set)
    for item, text in items:
        w = index_words(text)
        n = min(length, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[k:k + n])].add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for i, text in docs:
        w, hit, found = index_words(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= items_here
        out[i] = (len(w), len(hit), sorted(map(str, found)))
    return out


def repeated_bytes(docs, length=200):
    """docs: (doc_id, text).  doc_id -> (n_bytes, n_removed, n_spans, sha256 of what stays)"""
    seen = defaultdict(int)
    data = [(i, (text or "").encode()) for i, text in docs]
    for _, b in data:
        for k in range(len(b) - length + 1):
            seen[b[k:k + length]] += 1
    out = {}
    for i, b in data:
        drop = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                drop[k:k + length] = b"\1" * length
        kept = bytes(c for c, d in zip(b, drop) if not d)
        spans = len(re.findall(b"\1+", bytes(drop)))
        out[i] = (len(b), sum(drop), spans, hashlib.sha256(kept).hexdigest())
    return out


def shingles(text, n=3):
    w = [x for x in re.split(SPACE + "+", lower_ascii(text)) if x]
    return {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()


def near_duplicates(docs, n=3, percent=85):
    """doc_id -> (n_shingles, component_id)"""
    sets = [(i, shingles(text, n)) for i, text in docs]
    parent = {i: i for i, _ in docs}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, (i, s) in enumerate(sets):
        for j, t in sets[a + 1:]:
            if s and t and min(len(s), len(t)) * 100 >= percent * max(len(s), len(t)) and 100 * len(s & t) >= percent * len(s | t):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    return {i: (len(s), top(i)) for i, s in sets}


def crc32(text):
    return zlib.crc32((text or "").encode())


def middles(docs, seed=1):
    """doc_id -> (n, form, prefix_chars, middle_chars, output)"""
    out = {}
    for i, text in docs:
        text = text or ""
        n, sha = len(text), hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()
        h = [int(sha[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            out[i] = (n, "plain", None, None, text)
        elif h[3] % 100 < 20:
            out[i] = (n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            out[i] = (n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}")
    return out


def fingerprint(text, n=3):
    """An unsigned 64-bit SimHash over word shingles, repeats included."""
    w = [x for x in re.split(SPACE + "+", lower_ascii(text)) if x]
    hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + n]).encode(), seed=42) for k in range(max(1, len(w) - n + 1))] if w else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    """id -> smallest id that links lead to; ``linked`` judges a pair."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if low[j] < low[i] and linked(i, j):
                    low[i], changed = low[j], True
    return low


def vector_codes(vectors, parts=8, entries=16, rounds=6):
    """vectors: id -> list of components.  (id -> (codes, error), codebooks)"""
    ids = sorted(vectors)
    size = len(vectors[ids[0]]) // parts
    cut = {i: [[math.floor(4096 * x) for x in vectors[i][p * size:(p + 1) * size]] for p in range(parts)] for i in ids}
    books = [[cut[i][p] for i in ids[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for i in ids:
                own.setdefault(nearest(cut[i][p], book)[1], []).append(cut[i][p])
            books[p] = [[sum(x) // len(own[k]) for x in zip(*own[k])] if k in own else entry for k, entry in enumerate(book)]
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in ids}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books
