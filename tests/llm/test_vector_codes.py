"""Vector codes against plain rounds over all vectors and entries, on made-up vectors."""

import random

import numpy as np

from dnsenrich.llm import anchor_trees as a
from dnsenrich.llm import vector_codes as v
from dnsenrich.llm.tables import ship_package
from tests.llm import plain

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def test_codes(spark):
    """Vectors around a few centres, repeated ones, ties, and some that can't be used."""
    ship_package(spark)
    rng = random.Random(2)
    centres = [[rng.uniform(-1, 1) for _ in range(16)] for _ in range(5)]
    rows = [(k, np.float32([x + rng.gauss(0, 0.1) for x in centres[k % 5]]).tolist(), k % 3 or None, "") for k in range(400)]
    rows += [(400 + k, rows[k][1], 1, "") for k in range(30)] + [(500 + k, [0.25 * (k % 3)] * 16, 2, "") for k in range(60)]
    odd = [(-3, None, 1, ""), (-2, [1.0, None] * 8, 1, ""), (-1, [float("nan")] * 16, 1, ""), (-4, [float("inf")] * 16, 1, "")]
    coded, books = v.compress_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3))
    expected, plain_books = plain.vector_codes({r[0]: r[1] for r in rows})
    got = v.with_label_error(coded).collect()
    assert books.tolist() == plain_books
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == expected and len(got) == len(rows)
    by_label = {}
    for r in rows:
        by_label[r[2]] = by_label.get(r[2], 0) + expected[r[0]][1]
    assert {r["label"]: r["label_error"] for r in got} == by_label


def test_few_short_and_no_vectors(spark):
    ship_package(spark)
    few = spark.createDataFrame([(1, [0.5], None, ""), (1, [0.5], None, ""), (None, [], 1, ""), (2, [1e30, 2.0], 1, "")], SCHEMA)
    coded, books = v.compress_vectors(few, parts=2)
    assert books.shape == (2, 4, 1) and [r["error"] for r in coded.collect()] == [0] * 4
    coded, books = v.compress_vectors(few.limit(0))
    assert coded.isEmpty() and v.with_label_error(coded).isEmpty() and v.codebook_digest(books)


def test_balls_are_owned_whole():
    """Points close to far-apart entries are settled by their balls' sums; every ball holds its points."""
    rng = np.random.default_rng(3)
    entries = np.array([[0, 0, 0], [9000, 0, 0], [0, 9000, 0], [5, 5, 9000]])
    points = entries[rng.integers(0, 4, 3000)] + rng.integers(-50, 50, (3000, 3))
    tree = a.grow_tree(points)
    assert sorted(tree.order.tolist()) == list(range(3000))
    for first, last, centre, radius in zip(tree.first, tree.last, tree.centre, tree.radius):
        assert np.sqrt(a.squared(points[tree.order[first:last]], centre)).max() <= radius * (1 + 1e-12)
    balls, _, rest, _ = a.settle(tree, points, entries)
    assert len(rest) == 0 and len(balls) < 20
