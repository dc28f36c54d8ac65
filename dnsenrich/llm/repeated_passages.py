"""Remove passages that occur more than once in a corpus, by merging Burrows-Wheeler transforms of its parts.

Every string of ``length`` bytes that also begins anywhere else, in the same text or another, is removed wherever it is.

To bring equal strings together without moving the corpus for each of its places, a string is filed under its *anchor*: the group of
``ANCHOR`` bytes in it with the smallest hash.  Equal strings have equal anchors.  Neighbouring strings mostly share theirs, so a text
falls into *stretches* of about a hundred strings each.

1. Stretches are counted by anchor.  What is under an anchor that occurs once can't repeat and goes no further.
2. The stretches that are left are cut out of their texts.
3. The stretches under one anchor are searched for repeated strings by merging transforms (``bwt_merge``).
4. What was found is joined back to the documents and cut out.

Only step 3 needs the stretches of an anchor in one place, once for each different text that they have, or twice if it recurs.  At the edges of a passage that
very many documents share, these are as many as the documents.  Beyond ``LARGE`` bytes, the strings under an anchor are therefore filed
again, each under a hash of all its bytes.  Two places of each hash that recurs are merged, and what they show holds for all its places.

Defined results: a null text is empty.  Identical rows count as occurrences of their own, so both lose what they share.  Texts shorter
than ``length`` stay whole.  An empty table gives an empty table.  Rows are told apart by a 64-bit hash of ``doc_id`` and text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsenrich.llm.bwt_merge import repeated_strings
from dnsenrich.llm.tables import small_side, stored, text_or_empty
from dnsenrich.llm.word_hashes import BASE, mix, text_slices

ANCHOR = 32
#: Bits of a string's smallest hash that tell the anchor's place in its slice.
PLACE_BITS = 22
#: Bytes of stretches that are merged at a time; an anchor with more of them is merged alone.
UNIT = 60_000
#: Bytes of different stretches under one anchor, beyond which their strings are filed one by one.
LARGE = 1_000_000


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For each place, the smallest (hash, place) of the groups of bytes in the string that begins there."""
    hashes, width = mix(np.arange(1, 257, dtype=np.uint64))[data], 1
    factor = 0x9E3779B97F4A7C15
    while width < ANCHOR:
        hashes, width, factor = hashes[:-width] * np.uint64(factor) + hashes[width:], 2 * width, factor * factor % (1 << 64)
    low = np.uint64((1 << PLACE_BITS) - 1)
    lowest, width, span = mix(hashes) & ~low | np.arange(len(hashes), dtype=np.uint64), 1, length - ANCHOR + 1
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    return np.minimum(lowest[:len(lowest) - (span - width)], lowest[span - width:])


def _stretches(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, anchor, first string, number of strings and number of places of the anchor, for each stretch of a slice."""
    found = []
    most = 1 << PLACE_BITS
    for begin in range(0, max(1, len(data) - length + 1), most - length):
        piece = data[begin:begin + most - 1]
        if len(piece) < length:
            continue
        lowest = _anchors(piece, length)
        inside = np.ones(len(lowest), bool)
        for end in at[np.searchsorted(at, begin, "right"):].tolist():
            inside[max(0, end - begin - length + 1):max(0, end - begin)] = False
        places = np.flatnonzero(inside)
        if not len(places):
            continue
        lowest = lowest[places]
        anchor = lowest >> np.uint64(PLACE_BITS)
        gap = np.diff(places) != 1
        moved = np.concatenate([[0], np.cumsum(gap | (lowest[1:] != lowest[:-1]))])
        first = np.flatnonzero(np.concatenate([[True], gap | (anchor[1:] != anchor[:-1])]))
        last = np.append(first[1:], len(places)) - 1
        text = np.searchsorted(at, places[first] + begin, "right") - 1
        found.append((text, anchor[first].view(np.int64), places[first] + begin - at[text], last - first + 1, moved[last] - moved[first] + 1))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 5


def _finder(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_key").to_numpy()
            for row, data, at in text_slices(batch.column("text")):
                text, *rest = _stretches(data, at, length)
                arrays = [pa.array(keys[row + text]), *(pa.array(c.astype(t)) for c, t in zip(rest, (np.int64, np.int32, np.int32, np.int32)))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_key", "anchor", "first", "strings", "places"])

    return find


def _cutter(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Name each stretch by its bytes, and add these bytes the first time that a task meets them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                rows = batch.slice(k, 200)
                out: list[list] = [[] for _ in range(7)]
                for key, text, wanted in zip(rows.column("doc_key").to_pylist(), rows.column("text").cast(pa.binary()).to_pylist(), rows.column("wanted")):
                    anchor, first, strings, places = (c.to_pylist() for c in wanted.values.flatten())
                    for a, f, s, p in zip(anchor, first, strings, places):
                        own = text[f:f + s + length - 1]
                        name = int.from_bytes(blake2b(own, digest_size=8).digest(), "little", signed=True)
                        for column, value in zip(out, (key, a, name, f, s, p, None if name in seen else own)):
                            column.append(value)
                        seen.add(name)
                types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], ["doc_key", "anchor", "stretch", "first", "strings", "places", "bytes"])

    return cut


def _merger(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of repeated strings, ``stretch, low, high``, in batches sorted by anchor.

    A row without bytes says that its stretch occurs more than once; a second copy of it is merged too.
    """

    def merge(unit: dict[tuple[int, int], bytes]) -> Iterator[pa.RecordBatch]:
        if unit:
            names, copy = np.array(list(unit), np.int64).T
            found = repeated_strings(list(unit.values()), length)
            found = found[copy[found[:, 0]] == 0]
            if len(found):
                new = np.concatenate([[True], (found[1:, 0] != found[:-1, 0]) | (found[1:, 1] != found[:-1, 1] + 1)])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(found)) - 1
                yield pa.RecordBatch.from_arrays([pa.array(names[found[first, 0]]), pa.array(found[first, 1].astype(np.int32)), pa.array((found[last, 1] + 1).astype(np.int32))], ["stretch", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, size = {}, 0
        group, copied, several, anchor = {}, set(), False, None
        for batch in batches:
            for a, name, places, own in zip(*(batch.column(c).to_pylist() for c in ("anchor", "stretch", "places", "bytes"))):
                if a != anchor:
                    group |= {(k, 1): group[k, 0] for k in copied}
                    if len(group) > 1 or several:
                        added = sum(map(len, group.values())) + len(group)
                        if size + added > UNIT:
                            yield from merge(unit)
                            unit, size = {}, 0
                        unit |= group
                        size += added
                    group, copied, several, anchor = {}, set(), False, a
                if own is None:
                    copied.add(name)
                else:
                    group[name, 0] = own
                    several |= places > 1
        group |= {(k, 1): group[k, 0] for k in copied}
        if len(group) > 1 or several:
            unit |= group
        yield from merge(unit)

    return run


def _hasher(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The strings of each stretch, ``stretch, place, string``, named by a hash of all their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("stretch").to_numpy()
            for row, data, at in text_slices(batch.column("bytes")):
                hashes, width = mix(np.arange(1, 257, dtype=np.uint64))[data], 1
                while width < length:
                    step = min(width, length - width)
                    hashes, width = mix(hashes[:-step] * np.uint64(BASE) + hashes[step:]), width + step
                places = np.arange(len(hashes))
                text = np.searchsorted(at, places, "right") - 1
                inside = places + length <= at[text + 1]
                text, places = text[inside], places[inside]
                yield pa.RecordBatch.from_arrays([pa.array(names[row + text]), pa.array((places - at[text]).astype(np.int32)), pa.array(hashes[inside].view(np.int64))], ["stretch", "place", "string"])

    return run


def _merged(stretches: DataFrame, length: int) -> DataFrame:
    """Runs of strings that repeat among the ``stretches`` of an anchor."""
    return stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_merger(length), "stretch long, low int, high int")


def _merged_by_string(stretches: DataFrame, length: int) -> DataFrame:
    """The same runs as from ``_merged``, without bringing the stretches of an anchor together."""
    strings = stored(stretches.select("stretch", "bytes").mapInArrow(_hasher(length), "stretch long, place int, string long"), "strings")
    place = F.struct("stretch", "place")
    recurring = strings.groupBy("string").agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one != other")
    pairs = recurring.selectExpr("string", "inline(array(struct(string as name, one.*), struct(~string as name, other.*)))")
    texts = pairs.join(stretches.select("stretch", "bytes"), "stretch").select(F.col("string").alias("anchor"), F.col("name").alias("stretch"), F.lit(1).alias("places"), F.expr(f"substring(bytes, place + 1, {length})").alias("bytes"))
    repeated = small_side(stored(_merged(texts, length).select(F.col("stretch").alias("string")), "repeated-strings"))
    found = strings.join(repeated, "string").withColumn("run", F.expr("place - row_number() over (partition by stretch order by place)"))
    return found.groupBy("stretch", "run").agg(F.min("place").alias("low"), (F.max("place") + 1).alias("high")).drop("run")


def _remover(length: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def remove(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, own in zip(texts.cast(pa.binary()), runs):
            text = text.as_py()
            if not own.is_valid:
                kept.append(text), removed.append(0), spans.append(0)
                continue
            low, high = (c.to_numpy(zero_copy_only=False) for c in own.values.flatten())
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, low, 1)
            np.add.at(edges, high + length - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[0]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    return remove


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    ``kept`` has the bytes that stay; a cut can part the bytes of a character.  ``length`` is a multiple of 8 and at least 40.
    """
    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select(F.col("doc_id").cast(kind), F.xxhash64("doc_id", "text").alias("doc_key"), text_or_empty().alias("text"))
    texts = rows.select("doc_key", "text").where(F.octet_length("text") >= length)
    found = stored(texts.mapInArrow(_finder(length), "doc_key long, anchor long, first int, strings int, places int"), "stretches")
    repeated = found.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1").select("anchor")
    wanted = found.join(repeated, "anchor").groupBy("doc_key").agg(F.collect_set(F.struct("anchor", "first", "strings", "places")).alias("wanted"))
    cut = texts.join(wanted, "doc_key").mapInArrow(_cutter(length), "doc_key long, anchor long, stretch long, first int, strings int, places int, bytes binary")
    members = stored(cut, "repeated-anchors")

    by_anchor = members.where("bytes is not null").select("anchor", "stretch", "places", "bytes")
    large = by_anchor.groupBy("anchor").agg(F.sum(F.octet_length("bytes")).alias("size")).where(F.col("size") > LARGE)
    large = F.broadcast(stored(large.select("anchor"), "large-anchors"))
    copied = members.groupBy("anchor", "stretch").agg(F.count("*").alias("n")).where("n > 1").selectExpr("anchor", "stretch", "0 as places", "cast(null as binary) as bytes")
    # What is under a large anchor is merged with its own copies only; what its stretches share is found string by string.
    alone = by_anchor.unionByName(copied).join(large.withColumn("large", F.lit(True)), "anchor", "left").withColumn("anchor", F.when(F.col("large"), F.col("stretch")).otherwise(F.col("anchor")))
    merged = _merged(alone.drop("large"), length)
    if not large.isEmpty():
        merged = merged.unionByName(_merged_by_string(by_anchor.join(large, "anchor", "left_semi").dropDuplicates(["stretch"]), length))
    runs = members.select("doc_key", "stretch", "first").join(merged, "stretch")
    runs = runs.groupBy("doc_key").agg(F.collect_set(F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))).alias("runs"))
    remove = F.arrow_udf(_remover(length), "kept binary, n_removed long, n_spans long")
    told = rows.join(stored(runs, "repeats"), "doc_key", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), remove("text", "runs").alias("r"))
    return told.select("doc_id", "n_bytes", "r.n_removed", "r.n_spans", "r.kept")
