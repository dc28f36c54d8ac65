"""Near duplicates by 64-bit fingerprints, linked through pivot distance tables.

1. A text's fingerprint has a bit set where more than half of the hashes of its word shingles have it (SimHash).  Equal fingerprints are
   handled once from here on.
2. Fingerprints that differ in few bits agree in whole blocks of bits: cut into two blocks more than bits may differ, at least two are
   equal.  So fingerprints only meet in groups that share two blocks, once for each choice of two.
3. Where they meet, a table of their distances to many reference fingerprints is computed first.  By the triangle inequality, two
   fingerprints are at least as far apart as their distances to any reference differ.  Pairs whose largest difference exceeds the limit
   are discarded, and the distance of the rest is computed.

No step emits pairs: each group gives a member one tie to the lowest member that it hangs together with.  Groups of more than ``BLOCK``
fingerprints are cut into blocks, and each pair of blocks is compared by itself.

Defined results: a text of fewer words than a shingle has one shingle, all its words.  A null text or one without words has the
fingerprint zero and is linked like any other.  A null ``doc_id`` is never the smallest of a group unless all are null.  An empty table
gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dnsenrich.llm.block_pairs import BLOCK, in_block_pairs, join_up, whole_groups
from dnsenrich.llm.tables import stored
from dnsenrich.llm.word_hashes import mix
from dnsenrich.operators.components import connected_components

HASH_SEED = 42
#: Shingles whose bits are counted at a time.
SLICE = 1 << 16
REFERENCES = mix(np.arange(1, 33, dtype=np.uint64))


def fingerprint(text: bytes, words: int = 3) -> int:
    """The SimHash of a UTF-8 text; A-Z count as a-z, and words are parted by ASCII white space."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(words, len(parts))
    spans = zip(starts[:len(parts) - n + 1].tolist(), ends[n - 1:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64)
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), SLICE):
        counts += np.unpackbits(hashes[k:k + SLICE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(words: int) -> Callable[[pa.Array], pa.Array]:
    def of_texts(texts: pa.Array) -> pa.Array:
        raw = pc.fill_null(texts, "").cast(pa.large_binary())
        return pa.array(np.array([fingerprint(x.as_py(), words) for x in raw], np.uint64).view(np.int64))

    return of_texts


def block_masks(differing: int) -> list[int]:
    """For each choice of two out of ``differing + 2`` blocks of bits, a signed number with the bits of these two."""
    edges = np.linspace(0, 64, differing + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]


def tie_groups(group: np.ndarray, prints: np.ndarray, differing: int) -> np.ndarray:
    """For each fingerprint the lowest row of its group that it hangs together with.  Rows of a group follow each other."""
    distances = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    low, step = np.arange(len(prints)), 1
    near = np.flatnonzero(group[1:] == group[:-1])
    while len(near):
        far = np.abs(distances[near] - distances[near + step]).max(axis=1) > differing
        left = near[~far]
        left = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= differing]
        join_up(low, left, left + step)
        step += 1
        near = near[near + step < len(prints)]
        near = near[group[near] == group[near + step]]
    return low


def _compare(differing: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, table in whole_groups(batches, ["choice", "bits", "i", "j"]):
            prints = table.column("fingerprint").to_numpy()
            low = tie_groups(group, prints.view(np.uint64), differing)
            tied = np.flatnonzero(low != np.arange(len(low)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[tied]), pa.array(prints[low[tied]])], ["a", "b"])

    return compare


def link_fingerprints(prints: DataFrame, differing: int = 3) -> DataFrame:
    """``node, component`` for each of the distinct ``fingerprint`` that is linked with another one, directly or through others."""
    shared = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in block_masks(differing)])).alias("choice", "bits")
    met = prints.select("fingerprint", shared)
    large = stored(met.groupBy("choice", "bits").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK), "large-groups")
    sized = met.join(large, ["choice", "bits"], "left").withColumn("size", F.coalesce("size", F.lit(1)))
    keys = ["choice", "bits", "i", "j"]
    dealt = in_block_pairs(sized, "fingerprint", "size").repartition(*keys).sortWithinPartitions(*keys)
    return connected_components(dealt.mapInArrow(_compare(differing), "a long, b long"))


def link_by_fingerprint(docs: DataFrame, words: int = 3, differing: int = 3) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``, the latter the smallest ``doc_id`` that links lead to."""
    signed = stored(docs.select("doc_id", F.arrow_udf(_fingerprints(words), "long")("text").alias("fingerprint")), "fingerprints")
    prints = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "distinct-fingerprints")
    linked = link_fingerprints(prints, differing).withColumnRenamed("node", "fingerprint")
    members = stored(prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "members")
    lowest = stored(members.groupBy("component").agg(F.min("lowest").alias("component_id")), "lowest-ids")
    ids = stored(members.join(lowest, "component").select("fingerprint", "component_id"), "component-ids")
    return signed.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
