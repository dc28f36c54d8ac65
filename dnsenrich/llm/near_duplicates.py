"""Near duplicates by circulant MinHash, with exact verification.

1. Each text becomes the set of its distinct word shingles, hashed.  Texts with equal sets form a *class*, handled once from here on.
2. One permutation places the shingles on a circle.  A second one numbers the circle's places, and shifted by k it gives the k-th
   coordinate of the signature: the smallest number that the set's places have.  So two permutations make all coordinates, and
   those of one shingle are neighbours in one table.
3. Coordinates are hashed in bands.  Classes that share a band are compared by their whole signatures; those whose similarity could
   be at or above the threshold are tied together, and what hangs together is a *family*.
4. Within a family all pairs are verified on their full shingle sets, by products of 0/1 matrices.

No step emits pairs: bands and families give each member one tie to the smallest member it hangs together with.  The members of a band of
more than ``BLOCK`` are tied without a look at their signatures.

A family of more than ``BLOCK`` members is cut into blocks.  Each block is first verified together with a few members that all blocks of
the family get.  Most members then hang together already, and two of them need no comparison.  Only the others are compared with all
blocks, one pair of blocks at a time.  No task holds more than two blocks, and a family of near copies costs about as much as its size.

The number of bands follows from the threshold: a pair at the threshold shares none with a chance under ``MISS``.

Defined results: a text of fewer words than a shingle has one shingle, all its words.  A null or empty text has an empty set and is
linked with nothing.  Texts with equal sets are linked.  A null ``doc_id`` is last in order.  An empty table gives an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsenrich.llm.block_pairs import BLOCK
from dnsenrich.llm.tables import free_name, small_side, stored
from dnsenrich.llm.word_hashes import hash_shingles, hash_words, mix, text_slices
from dnsenrich.operators.components import connected_components

CIRCLE = 1 << 20
ROWS_A_BAND = 7
MISS = 1e-5
#: Members of a large family that are verified against all others.
COMMON = 64


def band_count(similarity: float) -> int:
    return math.ceil(math.log(MISS) / math.log1p(-(similarity**ROWS_A_BAND)))


def signature_table(coordinates: int, seed: int = 99) -> np.ndarray:
    """Row p has the coordinates of a shingle at place p of the circle."""
    ranks = np.argsort(mix(np.arange(CIRCLE, dtype=np.uint64) + np.uint64(seed)), kind="stable").astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:coordinates]]), coordinates)


def signature(shingles: np.ndarray, table: np.ndarray) -> np.ndarray:
    places = (shingles >> np.uint64(44)).astype(np.int64)
    parts = [table[places[k:k + 4096]].min(axis=0) for k in range(0, len(places), 4096)]
    return np.minimum.reduce(parts)


def _signer(words: int, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingle set size, set key, band hashes and a signature of one byte per coordinate."""
    bands = band_count(similarity)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = signature_table(bands * ROWS_A_BAND)
        factors = mix(np.arange(1, ROWS_A_BAND + 1, dtype=np.uint64))
        of_band = mix(np.arange(bands, dtype=np.uint64))
        for batch in batches:
            for first, data, at in text_slices(batch.column("text")):
                sizes, keys, rows = [], [], []
                for s in hash_shingles(*hash_words(data, at), words):
                    sizes.append(len(s))
                    keys.append(int(mix(s).sum(dtype=np.uint64)))
                    rows.append(signature(s, table) if len(s) else np.zeros(table.shape[1], np.uint32))
                rows = np.stack(rows)
                hashes = mix((rows.reshape(len(rows), bands, ROWS_A_BAND) * factors).sum(axis=2, dtype=np.uint64) + of_band)
                ids = batch.select(["doc_id", "doc_key"]).slice(first, len(rows))
                ends = pa.array(np.arange(0, hashes.size + 1, bands, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, pa.array(sizes, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(hashes.ravel().view(np.int64))), pa.array([r.tobytes() for r in rows.astype(np.uint8)], pa.binary())],
                    ["doc_id", "doc_key", "n_shingles", "set_key", "bands", "sketch"])

    return sign


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """The runs of equal keys in sorted batches."""
    held, key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = tuple(c[a] for c in columns)
            if held and own != key:
                yield key, pa.Table.from_batches(held)
                held = []
            key = own
            held.append(batch.slice(a, b - a))
    if held:
        yield key, pa.Table.from_batches(held)


def _ties(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric yes/no matrix the lowest row that it hangs together with."""
    low = np.arange(len(alike))
    while True:
        near = np.minimum(low, np.where(alike, low, len(low)).min(axis=1))
        near = near[near]
        if (near == low).all():
            return low
        low = near


def _tie_rows(classes: np.ndarray, alike: np.ndarray) -> Iterator[pa.RecordBatch]:
    low = _ties(alike)
    own = np.flatnonzero(low != np.arange(len(low)))
    if len(own):
        yield pa.RecordBatch.from_arrays([pa.array(classes[own]), pa.array(classes[low[own]])], ["a", "b"])


def _by_sketch(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tie classes of a band whose sizes allow the similarity and whose signatures agree enough for it, by six deviations."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _groups(batches, ["band"]):
            if group.num_rows < 2:
                continue
            sketches = np.stack([np.frombuffer(x, np.uint8) for x in group.column("sketch").to_pylist()])
            sizes = group.column("n_shingles").to_numpy()
            k = sketches.shape[1]
            least = k * (similarity - 6 * math.sqrt(similarity * (1 - similarity) / k))
            alike = np.minimum.outer(sizes, sizes) >= similarity * np.maximum.outer(sizes, sizes) - 1e-6
            for row, own in enumerate(sketches):
                alike[row] &= (sketches == own).sum(axis=1) >= least
            yield from _tie_rows(group.column("set_key").to_numpy(), alike)

    return compare


def _by_sets(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tie classes of a family whose full sets have the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _groups(batches, ["family", "i", "j"]):
            if group.num_rows < 2:
                continue
            sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            owners = np.repeat(np.arange(len(sets)), sizes)
            _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            shared = count > 1
            number = np.cumsum(shared) - 1
            owners, column = owners[shared[column]], number[column[shared[column]]]
            order = np.argsort(column, kind="stable")
            owners, column = owners[order], column[order]
            common = np.zeros((len(sets), len(sets)), np.float64)
            for start in range(0, int(shared.sum()), 8192):
                a, b = np.searchsorted(column, [start, start + 8192])
                has = np.zeros((len(sets), min(8192, int(shared.sum()) - start)), np.float32)
                has[owners[a:b], column[a:b] - start] = 1
                common += has @ has.T
            yield from _tie_rows(group.column("set_key").to_numpy(), 100 * common >= percent * (np.add.outer(sizes, sizes) - common))

    return compare


def _verified(sets: DataFrame, percent: int) -> DataFrame:
    """Ties ``a, b`` between sets that meet in a group ``family, i, j``; ``b`` is the first set by ``rank`` that ``a`` hangs together with."""
    keys = ["family", "i", "j"]
    return sets.repartition(*keys).sortWithinPartitions(*keys, "rank").mapInArrow(_by_sets(percent), "a long, b long")


def _large_family_ties(sets: DataFrame, percent: int) -> DataFrame:
    """Ties within families of more than ``BLOCK`` members; ``sets`` is a stored table."""
    columns, ranks = ["set_key", "shingles", "rank", "family", "i", "j"], 1 << 30
    blocks = F.ceil(F.col("size") / F.lit(BLOCK)).cast("int")
    blocked = sets.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # The members that all blocks get have the lowest ranks, so in each block the others are tied to the same one of them.
    common = blocked.where(F.col("rank") < F.lit(float(COMMON * ranks)) / F.col("size")).withColumn("i", every_block).where("i != own")
    first = blocked.withColumn("i", F.col("own")).unionByName(common).withColumn("j", F.col("i")).select(columns)
    ties = stored(_verified(first, percent), "first-ties")

    tied = ties.groupBy(F.col("a").alias("set_key")).agg(F.min("b").alias("to"))
    parts = stored(blocked.select("set_key", "family").join(tied, "set_key", "left").withColumn("to", F.coalesce("to", "set_key")), "first-parts")
    sizes = parts.groupBy("family", "to").agg(F.count("*").alias("members"))
    main = sizes.groupBy("family").agg(F.max_by("to", F.struct("members", "to")).alias("main"), F.sum("members").alias("all"), F.max("members").alias("joined"))
    rest = stored(main.select("family", "main", F.ceil((F.col("all") - F.col("joined")) / F.lit(BLOCK)).cast("int").alias("rest_blocks")).where("rest_blocks > 0"), "unjoined")
    open_ = parts.join(rest, "family").select("set_key", "rest_blocks", (F.col("to") != F.col("main")).alias("apart"))
    again = blocked.join(open_, "set_key").withColumn("other", F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("rest_blocks")).cast("int"))
    # A group i, j holds block i of all members and block j of those apart from the main part.
    everyone = again.withColumn("i", F.col("own")).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)))
    apart = again.where("apart").withColumn("j", F.col("other")).withColumn("i", every_block).where("i != own")
    return ties.unionAll(_verified(everyone.select(columns).unionAll(apart.select(columns)), percent))


def link_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, doc_key, n_shingles, component``.

    Documents are linked if 100 times the shingles they share are at least ``percent`` times those that either has; ``component``
    names what hangs together by links and is null for empty sets.  ``doc_key`` is ``xxhash64(doc_id, text)``.
    """
    similarity = percent / 100
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    signed = stored(rows.mapInArrow(_signer(words, similarity), f"doc_id {kind}, doc_key long, n_shingles long, set_key long, bands array<long>, sketch binary"), "signatures")
    classes = stored(signed.where("n_shingles > 0").dropDuplicates(["set_key"]), "classes")

    banded = classes.select("set_key", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("size"), F.min("set_key").alias("first")).where("size > 1"), "shared-bands")
    large = banded.join(shared.where(F.col("size") > BLOCK), "band").select(F.col("set_key").alias("a"), F.col("first").alias("b"))
    members = banded.join(shared.where(F.col("size") <= BLOCK), "band").join(classes.select("set_key", "n_shingles", "sketch"), "set_key")
    small = members.repartition("band").sortWithinPartitions("band").mapInArrow(_by_sketch(similarity), "a long, b long")
    families = connected_components(small.unionAll(large)).withColumnRenamed("node", "set_key").withColumnRenamed("component", "family")

    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    wanted = stored(families.join(sizes, "family").join(classes.select("set_key", "doc_key"), "set_key"), "families")
    texts = rows.select("doc_key", "text").join(small_side(wanted), "doc_key")
    sets = stored(texts.mapInArrow(_shingler(words), "set_key long, family long, size long, shingles binary"), "shingle-sets")
    sets = sets.withColumn("rank", F.pmod(F.xxhash64("set_key", F.lit(3)), F.lit(1 << 30)))
    ties = _verified(sets.where(F.col("size") <= BLOCK).withColumn("i", F.lit(0)).withColumn("j", F.lit(0)), percent)
    if not wanted.where(F.col("size") > BLOCK).isEmpty():
        ties = ties.unionAll(_large_family_ties(sets.where(F.col("size") > BLOCK), percent))
    linked = connected_components(ties).withColumnRenamed("node", "set_key")
    out = signed.select("doc_id", "doc_key", "n_shingles", "set_key").join(linked, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key"))
    return out.select("doc_id", "doc_key", "n_shingles", component.alias("component"))


def _shingler(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, at in text_slices(batch.column("text")):
                sets = [s.tobytes() for s in hash_shingles(*hash_words(data, at), words)]
                ids = batch.select(["set_key", "family", "size"]).slice(first, len(sets))
                yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(sets, pa.binary())], ["set_key", "family", "size", "shingles"])

    return shingle


def component_ids(linked: DataFrame) -> DataFrame:
    """``linked`` with ``component_id``: the smallest ``doc_id`` of the component, or the document's own if its set is empty."""
    linked = stored(linked, "linked")
    lowest = stored(linked.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("lowest")), "lowest-ids")
    return linked.join(lowest, "component", "left").withColumn("component_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("lowest"))).drop("lowest")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, columns unchanged, without all but one of each component: the smallest ``doc_id`` stays.

    Rows without words all stay.
    """
    linked = stored(link_near_duplicates(docs, words, percent).where("component is not null"), "linked")
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col("doc_key").alias("key"))
    best = stored(linked.groupBy("component").agg(F.min(order)["key"].alias("best")), "best-rows")
    keys = linked.join(best, "component").groupBy("doc_key").agg(F.count("*").alias("copies"), F.max(F.col("doc_key") == F.col("best")).alias("stays"))
    odd = stored(keys.where("not stays or copies > 1"), "not-alone")
    key, copies, stays = (free_name(docs, x) for x in ("doc_key", "copies", "stays"))
    told = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(small_side(odd.toDF(key, copies, stays)), key, "left")
    alone = told.where(F.col(copies).isNull())
    repeated = told.where(F.col(stays) & (F.col(copies) > 1)).dropDuplicates([key])
    return alone.unionByName(repeated).select(*docs.columns)
