"""Training texts with the middle moved to the end, by piece tables.

A document is never copied while it is rearranged.  It is a list of *pieces*, descriptors ``(buffer, start, length)`` over two buffers
that never change: the text and the sentinels ``<P>``, ``<S>`` and ``<M>``.  Cutting splits a descriptor in two, an arrangement permutes
the descriptors, and its inverse puts those of a finished text back in order.  Digests are taken by streaming through the pieces.

Where a document is cut, and whether and how it is rearranged, follow from a digest of the seed and its ``doc_id`` alone, so reruns agree
and no row needs to know of others.

Defined results: a null or empty text stays plain, and so does one that already contains a sentinel, since it could not be told apart
from the added ones.  A prefix, middle or suffix may be empty.  A null ``doc_id`` is cut like an empty one.  Repeated rows get equal
results.  An empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

SENTINELS = ("<P>", "<S>", "<M>")
TEXT, MARKS = 0, 1
#: Places of a cut document's pieces: prefix, middle, suffix, then the sentinels.  An arrangement lists them in the order of the output.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
#: Characters of text that are handed back to Spark at a time; a longer text makes a batch of its own.
BATCH = 8 << 20

PIECES = pa.list_(pa.struct([("buffer", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]))
COLUMNS = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "pieces": PIECES, "output": pa.string(), "output_sha256": pa.string(), "restored_sha256": pa.string()}


class Piece(NamedTuple):
    buffer: int
    start: int
    length: int


MARK_PIECES = tuple(Piece(MARKS, 3 * k, 3) for k in range(3))


def cut(piece: Piece, *places: int) -> list[Piece]:
    """Split a piece at places counted from its start, in ascending order; parts may be empty."""
    edges = [0, *places, piece.length]
    return [Piece(piece.buffer, piece.start + a, b - a) for a, b in zip(edges, edges[1:])]


def content(buffers: tuple[str, ...], pieces: Iterable[Piece]) -> Iterator[str]:
    for buffer, start, length in pieces:
        yield buffers[buffer][start:start + length]


def digest(buffers: tuple[str, ...], pieces: Iterable[Piece]) -> str:
    sha = hashlib.sha256()
    for part in content(buffers, pieces):
        sha.update(part.encode())
    return sha.hexdigest()


def restore(output: str, form: str) -> list[Piece]:
    """The original text as pieces of ``output``."""
    whole = Piece(TEXT, 0, len(output))
    if form == "plain":
        return [whole]
    order, edges = ARRANGEMENTS[form], []
    for place in order:
        if place >= 3:
            at = output.index(SENTINELS[place - 3], edges[-1] if edges else 0)
            edges += [at, at + 3]
    pieces = cut(whole, *edges)[1:]
    return [pieces[order.index(place)] for place in range(3)]


def choose(doc_id: object, text: str, seed: int, plain_percent: int, spm_percent: int) -> tuple[str, list[Piece]]:
    """The form of a document and its pieces in order."""
    sha = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, suffix_first = (int(sha[k:k + 8], 16) for k in range(0, 32, 8))
    whole = Piece(TEXT, 0, len(text))
    if not text or plain % 100 >= 100 - plain_percent or any(mark in text for mark in SENTINELS):
        return "plain", [whole]
    form = "spm" if suffix_first % 100 < spm_percent else "psm"
    pieces = [*cut(whole, *sorted((first % (len(text) + 1), second % (len(text) + 1)))), *MARK_PIECES]
    return form, [pieces[place] for place in ARRANGEMENTS[form]]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One row per document: ``doc_id, n, form, prefix_chars, middle_chars, pieces, output, output_sha256, restored_sha256``.

    ``form`` is ``psm`` (``<P>``prefix``<S>``suffix``<M>``middle), ``spm`` (``<S>``suffix``<P>``prefix``<M>``middle) or ``plain``.
    ``output`` is the training text, ``restored_sha256`` the digest of the original as rebuilt from it.  Lengths are in characters.
    """
    marks = "".join(SENTINELS)

    def row(doc_id: object, text: str) -> tuple:
        form, pieces = choose(doc_id, text, seed, plain_percent, spm_percent)
        output = "".join(content((text, marks), pieces))
        prefix, middle = (None, None) if form == "plain" else (pieces[ARRANGEMENTS[form].index(k)].length for k in (0, 1))
        described = [piece._asdict() for piece in pieces]
        return len(text), form, prefix, middle, described, output, digest((text, marks), pieces), digest((output,), restore(output, form))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, first, held = batch.column("doc_id"), [], 0, 0
            for k, (doc_id, text) in enumerate(zip(ids.to_pylist(), batch.column("text"))):
                text = text.as_py() or ""
                rows.append(row(doc_id, text))
                held += len(text)
                if held >= BATCH or k + 1 == batch.num_rows:
                    made = [pa.array(column, kind) for column, kind in zip(zip(*rows), COLUMNS.values())]
                    yield pa.RecordBatch.from_arrays([ids.slice(first, len(rows)), *made], ["doc_id", *COLUMNS])
                    rows, first, held = [], k + 1, 0

    kinds = "n long, form string, prefix_chars long, middle_chars long, pieces array<struct<buffer int, start long, length long>>, output string, output_sha256 string, restored_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(arrange, f"doc_id {dict(docs.dtypes)['doc_id']}, {kinds}")
