"""Fingerprint links against a comparison of all pairs, on made-up texts and numbers."""

import random

import numpy as np

from dnsenrich.llm import block_pairs
from dnsenrich.llm import fingerprint_links as f
from dnsenrich.llm.tables import ship_package
from tests.llm import plain


def test_linked_texts(spark):
    """Copies, near copies, texts without words, repeated rows and a missing id."""
    ship_package(spark)
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["ab", "Cd", "é", "fgh", "IJK", "l"]) + str(rng.randrange(99)) for _ in range(n))
    base = some(400).split()
    near = [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in range(0, 400, 20)]
    texts = [None, "", " \n", "one", "ONE", "one two", *near, " ".join(base).upper(), *(some(30) for _ in range(20))]
    rows = list(enumerate(texts)) + [(6, near[0])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(None, near[0], "x")], "doc_id long, text string, fingerprint string")
    got = f.link_by_fingerprint(docs.repartition(3)).collect()
    prints = {i: plain.fingerprint(t) for i, t in rows}
    low = plain.components(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert len(got) == len(rows) + 1 and len(set(low.values())) < len(low) - 10
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got} == {(i, prints[i], low[i]) for i in prints} | {(None, prints[6], low[6])}
    assert f.link_by_fingerprint(docs.limit(0)).isEmpty()


def test_large_group_is_cut_into_blocks(spark, monkeypatch):
    """Numbers a few bits around one centre all share blocks of bits; blocks of 16 members find the same components."""
    ship_package(spark)
    rng = random.Random(8)
    centre = rng.getrandbits(64)
    flip = lambda n: sum(1 << b for b in rng.sample(range(64), n))
    prints = sorted({centre ^ flip(rng.randrange(7)) for _ in range(150)} | {rng.getrandbits(64) for _ in range(50)})
    low = plain.components(range(len(prints)), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    for module in (block_pairs, f):
        monkeypatch.setattr(module, "BLOCK", 16)
    nodes = f.link_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()
    got = {r["node"]: r["component"] for r in nodes}
    groups = {}
    for i, x in enumerate(signed):
        groups.setdefault(low[i], set()).add(x)
    assert {frozenset(g) for g in groups.values() if len(g) > 1} == {frozenset(n for n in got if got[n] == c) for c in got.values()}


def test_pairs_beyond_the_largest_difference_are_discarded():
    prints = np.array([0, 7, 15, 2**64 - 1], np.uint64)
    assert f.tie_groups(np.zeros(4, int), prints, 3).tolist() == [0, 0, 0, 3]
    assert f.tie_groups(np.array([0, 1, 1, 1]), prints, 3).tolist() == [0, 1, 1, 3]
