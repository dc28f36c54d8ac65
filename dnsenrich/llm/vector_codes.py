"""Compress vectors to short codes: one codebook entry for each part of the vector (product quantisation).

Vectors become whole numbers and are cut into equal parts, and each part has a codebook of its own.  Codebooks are fitted by rounds of
assigning every part to its nearest entry and moving each entry to the mean of its parts.  All arithmetic is on whole numbers, so results
do not depend on the order of rows or on how they are spread over tasks.

Each task grows metric trees over the parts of its vectors once (``anchor_trees``) and writes them to the shared folder.  A round reads
the trees, and sends only counts and sums per entry on.

Defined results: vectors that are null or hold null or non-finite components are left out.  Shorter vectors, and those whose length the
parts don't divide, are filled up with zeros.  Components beyond +-65,536 count as that.  Of fewer vectors than entries, each starts an
entry.  A null ``vec_id`` comes after all others.  Equal rows get equal results.  An empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsenrich.llm.anchor_trees import codes_of_points, grow_tree, squared, sums_by_entry
from dnsenrich.llm.tables import free_name, stored

#: Whole-number steps of a component from 0 to 1.
SCALE = 4096
LIMIT = 1 << 28


def whole_numbers(vectors: list, width: int) -> np.ndarray:
    """Rows of ``width`` whole numbers."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = np.clip(np.floor(np.asarray(vector, np.float64) * SCALE), -LIMIT, LIMIT)
    return out


def _plant(parts: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per batch: its ids and labels, and for each part the points and their tree."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = whole_numbers([v.values.to_numpy(zero_copy_only=False) for v in batch.column("vector")], width)
            forest = [(part.astype(np.int32), grow_tree(part)) for part in np.split(whole, parts, axis=1)]
            ends = pa.array([0, batch.num_rows], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, batch.column(c)) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([pickle.dumps(forest)], pa.binary())], ["vec_ids", "labels", "forest"])

    return plant


def _tally(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts and sums of all trees of a task: a row per part, entry and component, component -1 for the count."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for forest in batch.column("forest"):
                for (points, tree), entries, own in zip(pickle.loads(forest.as_py()), books, total):
                    counts, sums = sums_by_entry(tree, points.astype(np.int64), entries)
                    own += np.hstack([sums, counts[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    return tally


def _encode(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, forest in zip(*map(batch.column, ("vec_ids", "labels", "forest"))):
                codes, error = np.zeros((len(ids.values), len(books)), np.uint8), np.zeros(len(ids.values), np.int64)
                for k, ((points, tree), entries) in enumerate(zip(pickle.loads(forest.as_py()), books)):
                    own = codes_of_points(tree, points.astype(np.int64), entries)
                    codes[:, k] = own
                    error += squared(points, entries[own])
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array([row.tobytes().hex() for row in codes]), pa.array(error)], ["vec_id", "label", "code", "error"])

    return encode


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` has ``vec_id, embedding, label``.

    Returns one row per usable vector, ``vec_id, label, code, error``, and the codebooks as an array of part, entry and component.
    ``code`` has two hex digits per part, so there are at most 256 ``entries``; ``error`` is the squared distance in whole-number steps.
    Codebooks start as the vectors with the smallest ids.
    """
    kinds = dict(vectors.dtypes)
    usable = F.expr("embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    kept = vectors.where(usable).select("vec_id", "label", F.col("embedding").alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-max(longest, 1) // parts) * parts
    trees = stored(kept.mapInArrow(_plant(parts, width), f"vec_ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, forest binary"), "vector-trees")
    first = kept.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.stack(np.split(whole_numbers([r["vector"] for r in first], width), parts, axis=1))
    for _ in range(rounds if first else 0):
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for cell, total in trees.select("forest").mapInArrow(_tally(books), "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
            totals.flat[cell] = total
        sums, counts = totals[..., :-1], totals[..., -1:]
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
    return trees.mapInArrow(_encode(books), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the summed ``error`` of all rows with the same label; null is a label of its own."""
    coded = stored(coded, "vector-codes")
    own = free_name(coded, "of_label")
    totals = stored(coded.groupBy(F.col("label").alias(own)).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col(own))).drop(own)


def codebook_digest(books: np.ndarray) -> str:
    """The SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
