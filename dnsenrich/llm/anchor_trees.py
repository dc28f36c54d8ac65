"""Metric trees built by the anchors hierarchy, for assigning many whole-number points to their nearest codebook entries.

A tree is grown from its middle.  Of n points, about sqrt(n) become *anchors*: each new one is the point farthest from its own anchor, and
takes over the points that are closer to it.  Anchors are then merged pairwise into ever larger balls up to the root, and each anchor's
points are split in the same way down to the leaves.  A ball keeps its centre, radius, number of points and their sum.

Entries are assigned from the root down.  Each ball inherits its parent's list of candidate entries and strikes out those that some
other entry beats for every point of the ball.  Where one candidate is left, the ball is wholly owned: its sum and count are used as they
are, and its points are not looked at.  Only points of leaves with several candidates are compared one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Points of a leaf, at most, unless they are all equal.
LEAF = 48


@dataclass
class Tree:
    """``order`` lists the points such that each ball's are the run ``first`` to ``last``; leaves have no children (-1)."""

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    sums: np.ndarray


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def find_anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The number of each point's anchor.

    A point moves only if it is more than half as far from its anchor as that is from the new one, so few distances are computed.
    """
    owner = np.zeros(len(points), np.int64)
    away = np.sqrt(squared(points, points[0]))
    anchors = points[:1]
    for k in range(1, count):
        farthest = int(away.argmax())
        if not away[farthest]:
            break
        new = points[farthest]
        half = np.sqrt(squared(anchors, new)) / 2
        maybe = np.flatnonzero(away >= half[owner])
        to_new = np.sqrt(squared(points[maybe], new))
        closer = to_new < away[maybe]
        owner[maybe[closer]], away[maybe[closer]] = k, to_new[closer]
        anchors = np.vstack([anchors, new])
    return owner


def merge_order(centres: np.ndarray, radii: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of balls to merge, smallest result first; the second of a pair becomes part of the first."""
    centres, radii, sizes = centres.copy(), radii.copy(), sizes.astype(float)
    reach = np.sqrt(squared(centres[:, None], centres)) + radii + radii[:, None]
    np.fill_diagonal(reach, np.inf)
    pairs = []
    for _ in range(len(centres) - 1):
        a, b = sorted(divmod(int(reach.argmin()), len(centres)))
        pairs.append((a, b))
        middle = (centres[a] * sizes[a] + centres[b] * sizes[b]) / (sizes[a] + sizes[b])
        radii[a] = max(np.sqrt(squared(centres[k], middle)) + radii[k] for k in (a, b))
        centres[a], sizes[a] = middle, sizes[a] + sizes[b]
        gone = np.isinf(reach[a])
        reach[a] = np.sqrt(squared(centres, middle)) + radii + radii[a]
        reach[a, gone] = np.inf
        reach[:, a] = reach[a]
        reach[b] = reach[:, b] = np.inf
    return pairs


def grow_tree(points: np.ndarray) -> Tree:
    order: list[np.ndarray] = []
    balls: list[tuple] = []
    placed = 0

    def grow(rows: np.ndarray) -> int:
        nonlocal placed
        owner = find_anchors(points[rows], int(np.sqrt(len(rows)))) if len(rows) > LEAF else np.zeros(len(rows), np.int64)
        groups = [rows[owner == k] for k in range(int(owner.max(initial=0)) + 1)]
        if len(groups) == 1:
            first, placed = placed, placed + len(rows)
            order.append(rows)
            balls.append((first, placed, -1, -1))
            return len(balls) - 1
        centres = np.array([points[g].mean(axis=0) for g in groups])
        radii = np.array([np.sqrt(squared(points[g], c).max()) for g, c in zip(groups, centres)])
        merged: list = list(groups)
        for a, b in merge_order(centres, radii, np.array([len(g) for g in groups])):
            merged[a] = (merged[a], merged[b])
        return join(merged[0])

    def join(node: tuple | np.ndarray) -> int:
        if isinstance(node, np.ndarray):
            return grow(node)
        first = placed
        left, right = join(node[0]), join(node[1])
        balls.append((first, placed, left, right))
        return len(balls) - 1

    grow(np.arange(len(points)))
    at = np.concatenate(order)
    first, last, *children = np.array(balls, np.int64).T
    totals = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[at], axis=0, dtype=np.int64)])
    sums = totals[last] - totals[first]
    centre = sums / np.maximum(last - first, 1)[:, None]
    radius = np.array([np.sqrt(squared(points[at[a:b]], c).max(initial=0)) for a, b, c in zip(first.tolist(), last.tolist(), centre)])
    return Tree(at, first, last, np.array(children).T, centre, radius, sums)


def rows_between(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the runs ``first`` to ``last``, one run after the other."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def settle(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owned balls and their entries, then the remaining points and their entries; of equally near entries the first counts."""
    front, open_ = np.array([len(tree.first) - 1]), np.ones((1, len(entries)), bool)
    balls, owners, leaves, lists = [], [], [], []
    while len(front):
        away = np.where(open_, np.sqrt(squared(tree.centre[front][:, None], entries)), np.inf)
        # An entry goes only if it is farther by more than any rounding, so ties stay open.
        reach = (away.min(axis=1) + 2 * tree.radius[front]) * (1 + 1e-9) + 1e-6
        open_ &= away <= reach[:, None]
        owned, leaf = open_.sum(axis=1) == 1, tree.children[front, 0] < 0
        balls.append(front[owned])
        owners.append(open_[owned].argmax(axis=1))
        leaves.append(front[leaf & ~owned])
        lists.append(open_[leaf & ~owned])
        split = ~leaf & ~owned
        front, open_ = tree.children[front[split]].ravel(), np.repeat(open_[split], 2, axis=0)
    leaf = np.concatenate(leaves)
    sizes = tree.last[leaf] - tree.first[leaf]
    rows = tree.order[rows_between(tree.first[leaf], tree.last[leaf])]
    return np.concatenate(balls), np.concatenate(owners), rows, nearest(points[rows], entries, np.repeat(np.concatenate(lists), sizes, axis=0))


def nearest(points: np.ndarray, entries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    best, code = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    for k, entry in enumerate(entries):
        rows = np.flatnonzero(candidates[:, k])
        distance = squared(points[rows], entry)
        closer = distance < best[rows]
        best[rows[closer]], code[rows[closer]] = distance[closer], k
    return code


def sums_by_entry(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points each entry is nearest to, and their sum."""
    balls, owners, rows, codes = settle(tree, points, entries)
    counts, sums = np.bincount(codes, minlength=len(entries)), np.zeros(entries.shape, np.int64)
    np.add.at(counts, owners, tree.last[balls] - tree.first[balls])
    np.add.at(sums, owners, tree.sums[balls])
    np.add.at(sums, codes, points[rows])
    return counts, sums


def codes_of_points(tree: Tree, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    balls, owners, rows, codes = settle(tree, points, entries)
    out = np.zeros(len(points), np.int64)
    out[rows] = codes
    out[tree.order[rows_between(tree.first[balls], tree.last[balls])]] = np.repeat(owners, tree.last[balls] - tree.first[balls])
    return out
