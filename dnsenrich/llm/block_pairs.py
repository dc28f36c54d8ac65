"""Compare the members of groups of any size without holding a whole group in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a block.
BLOCK = 1024


def in_block_pairs(df: DataFrame, member: str, size: str) -> DataFrame:
    """Deal the members of each group over blocks and send each row to every pair ``i, j`` of blocks that its own block is in.

    ``size`` is the number of rows of the row's group; a group that fits in one block is the pair 0, 0.
    """
    blocks = F.ceil(F.col(size) / F.lit(BLOCK)).cast("int")
    dealt = df.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    spread = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return spread.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("blocks", "own", "other", size)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Regroup batches that are sorted by ``keys`` so that none parts a group; with each comes the number of each row's group."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        number = _numbers(held, keys)
        last = int(np.searchsorted(number, number[-1]))
        if last:
            yield number[:last], held.slice(0, last)
            held = held.slice(last)
    if held is not None:
        yield _numbers(held, keys), held


def _numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    for key in keys:
        column = table.column(key).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.cumsum(new)


def join_up(low: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Tie the rows ``a`` to the rows ``b``.  ``low`` has for each row the lowest one that it hangs together with, and is updated."""
    while True:
        apart = low[a] != low[b]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        x, y = low[a], low[b]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low != low[low]).any():
            low[:] = low[low]
