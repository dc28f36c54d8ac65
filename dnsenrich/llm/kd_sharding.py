"""K-d tree partitioning: cut a corpus into shards of near equal bytes that are coherent in their metadata.

Starting from all documents, each node is split at the weighted median (weight: bytes) of the metadata dimension along which it
is widest, until each leaf is one shard.  A node that must become an odd number of shards is split in that proportion.

The upper levels, down to at most ``DISTRICTS`` nodes, are cut without sorting: sums of bytes in equal bins along the node's dimension,
then again within the bin that holds the median, until the cut is exact enough.  All nodes of a level share these passes, and only the
bins' sums reach the driver: at most ``BINS`` for all nodes together.

A district that must become several shards is cut further where its rows are: running sums of bytes along its widest dimension give each
cut, and cuts stay in tables.  So what reaches the driver does not grow with the number of shards.

A coordinate is a 31-bit value followed by 20 hashed bits of the row, so that a value shared by many documents (a source with a
third of them, thousands of equal texts) can itself be cut.  Numbers keep their order, text values are ordered by a checksum.

Defined results: null texts have no bytes, null metadata is one value of its own, identical rows may land in the same shard, and
an empty table gives an empty table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsenrich.llm.tables import free_name, numbered_within, stored

BINS = 1 << 16
DISTRICTS = 1024
TIE_BITS = 20
#: A cut may miss the exact median by this share of the node's bytes.
NEAR_ENOUGH = 0.0002


def _coordinate(column: Column, kind: str, tie: Column) -> Column:
    top = F.lit((1 << 31) - 1)
    if kind in ("tinyint", "smallint", "int", "bigint", "float", "double") or kind.startswith("decimal"):
        value = F.least(F.greatest(F.coalesce(column.cast("long"), F.lit(0)), F.lit(0)), top)
    else:
        value = F.shiftright(F.crc32(F.encode(F.coalesce(column.cast("string"), F.lit("")), "utf-8")), 1)
    return F.shiftleft(value.cast("long"), TIE_BITS) + F.pmod(tie, F.lit(1 << TIE_BITS))


def cut_tree(points: DataFrame, dimensions: int, leaves: int) -> list[list[tuple]]:
    """The cuts of each upper level, as rows ``(node, d, cut, step)``; a node is named by the first of its districts.

    ``points`` is a stored table with ``weight`` and ``at``, an array of coordinates.
    """
    districts = min(leaves, DISTRICTS)
    levels: list[list[tuple]] = []
    whole: dict[int, float] = {}
    nodes = {0: districts}  # node -> number of its districts
    while any(n > 1 for n in nodes.values()):
        placed = place(points, levels)
        extents = [f(F.col("at")[d]).alias(f"{k}{d}") for d in range(dimensions) for k, f in (("lo", F.min), ("hi", F.max))]
        todo = []
        for r in placed.groupBy("shard").agg(F.sum("weight").alias("weight"), *extents).collect():
            wide = [r[f"hi{d}"] - r[f"lo{d}"] for d in range(dimensions)]
            whole = whole or {d: max(1, w) for d, w in enumerate(wide)}
            n = nodes[r["shard"]]
            if n > 1:
                d = max(range(dimensions), key=lambda d: wide[d] / whole[d])
                todo.append({"node": r["shard"], "d": d, "lo": r[f"lo{d}"], "hi": r[f"hi{d}"] + 1, "below": 0, "want": r["weight"] * share_below(r["shard"], n, districts, leaves), "near": r["weight"] * NEAR_ENOUGH})
        if not todo:
            break
        levels.append([(c["node"], c["d"], c["cut"], nodes[c["node"]] // 2) for c in _find_cuts(placed, todo)])
        nodes = {k: v for node, n in nodes.items() for k, v in ([(node, n)] if n == 1 else [(node, n // 2), (node + n // 2, n - n // 2)])}
    return levels


def first_shard(district: int, districts: int, leaves: int) -> int:
    return district * leaves // districts


def share_below(node: int, n: int, districts: int, leaves: int) -> float:
    """The share of a node's shards that lies in the lower half of its ``n`` districts."""
    start, middle, end = (first_shard(k, districts, leaves) for k in (node, node + n // 2, node + n))
    return (middle - start) / (end - start)


def _of_node(shard: str, nodes: list[int], values: list[int]) -> Column:
    """The value of each row's node, looked up in a constant array; null if the node has none."""
    own = dict(zip(nodes, values))
    return F.get(F.array(*[F.lit(own.get(k)).cast("long") for k in range(max(nodes) + 1)]), F.col(shard))


def place(df: DataFrame, levels: list[list[tuple]], at: str = "at", shard: str = "shard") -> DataFrame:
    """Add the shard of each row, level by level, without joins."""
    placed = df.withColumn(shard, F.lit(0))
    for level in levels:
        d, cut, step = (_of_node(shard, [c[0] for c in level], [c[k] for c in level]) for k in (1, 2, 3))
        beyond = F.when(F.get(F.col(at), d.cast("int")) >= cut, step).otherwise(0)
        placed = placed.withColumn(shard, (F.col(shard) + beyond).cast("int"))
    return placed


def cut_districts(placed: DataFrame, dimensions: int, leaves: int) -> list[DataFrame]:
    """The cuts of each lower level, as stored tables ``node, n, d, cut``; a node is named by its first shard and has ``n`` of them.

    ``placed`` has ``weight``, ``at`` and ``shard``, the district.
    """
    districts = min(leaves, DISTRICTS)
    levels, most = [], -(-leaves // districts)
    if most == 1:
        return levels
    points = _name_districts(placed, leaves)
    ends = [f(F.col("at")[d]) for d in range(dimensions) for f in (F.max, F.min)]
    whole = points.agg(*ends).first()
    while most > 1:
        wide = F.array(*[(ends[2 * d] - ends[2 * d + 1]) / F.lit(float(max(1, (whole[2 * d] or 0) - (whole[2 * d + 1] or 0)))) for d in range(dimensions)])
        nodes = points.where("n > 1").groupBy("node", "n").agg(F.sum("weight").alias("all"), wide.alias("wide"))
        nodes = stored(nodes.select("node", "all", (F.array_position("wide", F.array_max("wide")) - 1).cast("int").alias("d")), "kd-nodes")
        along = points.join(nodes, "node").withColumn("x", F.get("at", F.col("d")))
        below = F.sum("weight").over(Window.partitionBy("node").orderBy("x")) - F.col("weight") / 2
        beyond = along.withColumn("below", below).where("below > all * floor(n / 2) / n")
        levels.append(stored(beyond.groupBy("node", "n", "d").agg(F.min("x").alias("cut")), "kd-cuts"))
        points = stored(_cut(points, levels[-1]), "kd-points")
        most = -(-most // 2)
    return levels


def _name_districts(placed: DataFrame, leaves: int, shard: str = "shard", node: str = "node", n: str = "n") -> DataFrame:
    """Add each row's ``node``, the first shard of its district, and ``n``, the number of the district's shards."""
    first = [F.floor((F.col(shard).cast("long") + k) * F.lit(leaves) / F.lit(min(leaves, DISTRICTS))).cast("int") for k in (0, 1)]
    return placed.withColumn(node, first[0]).withColumn(n, first[1] - first[0])


def _cut(df: DataFrame, cuts: DataFrame, at: str = "at", node: str = "node", n: str = "n") -> DataFrame:
    """Move each row of a node that is cut to its half."""
    own, d, cut, size = (free_name(df, x) for x in ("cut_node", "cut_d", "cut_at", "cut_n"))
    told = df.join(cuts.select(F.col("node").alias(own), F.col("d").alias(d), F.col("cut").alias(cut), F.col("n").alias(size)), F.col(node) == F.col(own), "left")
    half = F.floor(F.col(n) / 2).cast("int")
    up = F.get(F.col(at), F.col(d)) >= F.col(cut)
    moved = told.withColumn(node, F.when(up, F.col(node) + half).otherwise(F.col(node))).withColumn(n, F.when(up, F.col(n) - half).when(F.col(n) > 1, half).otherwise(F.col(n)))
    return moved.drop(own, d, cut, size)


def _find_cuts(placed: DataFrame, todo: list[dict]) -> list[dict]:
    done = []
    while todo:
        for c in todo:
            c["width"] = max(1, math.ceil((c["hi"] - c["lo"]) / (BINS // len(todo))))
        d, lo, hi, width = (_of_node("shard", [c["node"] for c in todo], [c[k] for c in todo]) for k in ("d", "lo", "hi", "width"))
        own = placed.select("shard", "weight", F.get("at", d.cast("int")).alias("at"), lo.alias("lo"), hi.alias("hi"), width.alias("width"))
        bins = own.where("at >= lo and at < hi").groupBy(F.col("shard").alias("node"), F.expr("cast((at - lo) div width as int)").alias("bin"))
        sums: dict[int, list] = {}
        for r in bins.agg(F.sum("weight").alias("weight")).collect():
            sums.setdefault(r["node"], []).append((r["bin"], r["weight"]))
        rest = []
        for c in todo:
            below = c["below"]
            for k, weight in sorted(sums[c["node"]]):
                if below + weight >= c["want"]:
                    break
                below += weight
            start = c["lo"] + k * c["width"]
            short, over = c["want"] - below, below + weight - c["want"]
            if c["width"] == 1 or min(short, over) <= c["near"]:
                done.append(c | {"cut": start if short <= over else start + c["width"]})
            else:
                rest.append(c | {"lo": start, "hi": start + c["width"], "below": below})
        todo = rest
    return done


def _points(docs: DataFrame, dimensions: tuple[str, ...]) -> tuple[Column, Column, Column]:
    """Size, checksum and coordinates of the rows of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size, crc = (F.octet_length(text) + 1).cast("long"), F.crc32(F.encode(text, "utf-8"))
    tie = F.xxhash64(F.col("doc_id"), crc)
    return size, crc, F.array(*[_coordinate(F.col(d), dict(docs.dtypes)[d], tie) for d in dimensions], _coordinate(size, "bigint", tie))


def shard_count(points: DataFrame, target_bytes: int) -> int:
    return max(1, math.ceil((points.agg(F.sum("weight")).first()[0] or 0) / target_bytes))


def _in_shards(df: DataFrame, points: DataFrame, dimensions: int, shards: int, at: str = "at", shard: str = "shard") -> DataFrame:
    """Add each row's shard to ``df``, by cuts that are found on ``points``."""
    upper = cut_tree(points, dimensions, shards)
    placed = place(df, upper, at, shard)
    if shards <= DISTRICTS:
        return placed
    lower = cut_districts(place(points, upper), dimensions, shards)
    node, n = free_name(placed, "node"), free_name(placed, "n")
    placed = _name_districts(placed, shards, shard, node, n)
    for cuts in lower:
        placed = _cut(placed, cuts, at, node, n)
    return placed.withColumn(shard, F.col(node)).drop(node, n)


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, dimensions: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 1, and is itself the last dimension.  Without a number of ``shards``, leaves reach
    ``target_bytes``.  ``slot`` numbers the documents of a shard from 0 without gaps.
    """
    size, crc, at = _points(docs, dimensions)
    points = stored(docs.select("doc_id", size.alias("weight"), crc.alias("text_crc32"), at.alias("at")), "kd-points")
    placed = stored(_in_shards(points, points, len(dimensions) + 1, shards or shard_count(points, target_bytes)).drop("at"), "kd-leaves")
    return numbered_within(placed, "shard", ["doc_id", "text_crc32"], "slot").select("doc_id", F.col("weight").alias("size"), "text_crc32", "shard", "slot")


def add_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, dimensions: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """The rows of ``docs``, texts included, with their ``shard`` (underscores are added if the name is taken).

    Cuts are found on rows without text; placing the documents then needs no shuffle.  Write the result partitioned by ``shard``.
    """
    size, _, at = _points(docs, dimensions)
    points = stored(docs.select(size.alias("weight"), at.alias("at")), "kd-points")
    shard, where = free_name(docs, "shard"), free_name(docs, "at")
    return _in_shards(docs.withColumn(where, at), points, len(dimensions) + 1, shards or shard_count(points, target_bytes), where, shard).drop(where)
