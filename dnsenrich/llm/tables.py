"""Helpers shared by the text operators: stored intermediate tables, row keys and free column names."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsenrich.session import scratch_dir

#: What counts as white space in word counts and normalised texts.
SPACES = r"\x20\x09-\x0D"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application, so that it need not be installed there."""
    context = spark.sparkContext
    if getattr(context, "_text_package_sent", False):
        return
    package = Path(__file__).parents[1]
    archive = Path(tempfile.mkdtemp(prefix="run-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    context._text_package_sent = True


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared folder and continue from the written table.

    Later steps then neither repeat the work nor depend on files that one executor holds.
    """
    path = os.path.join(scratch_dir(df.sparkSession, name), "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 200_000, max_bytes: int = 32 << 20) -> DataFrame:
    """``df`` with a broadcast hint if its rows and their bytes, as text, prove it small; beyond that, joins with it shuffle.

    ``df`` should be a stored table, since it is read to measure it.
    """
    if df.count() > max_rows or (df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0) > max_bytes:
        return df
    return F.broadcast(df)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def unit_hash(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def numbered_within(df: DataFrame, group: str, order: list[str], number: str, rows_per_part: int = 1_000_000) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... without gaps in each ``group``, however large the group.

    Rows of a group are dealt by hash over parts of about ``rows_per_part`` rows.  Each part is numbered by itself, after the
    rows of the parts before it.  ``df`` should be a stored table, since it is read twice.
    """
    parts = max(1, -(-df.count() // rows_per_part))
    part, before, size = "_part", "_before", "_size"
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy(group, part).agg(F.count("*").alias(size))
    offsets = sizes.select(group, part, (F.expr(f"sum({size}) over (partition by {group} order by {part})") - F.col(size)).alias(before))
    rank = F.expr(f"row_number() over (partition by {group}, {part} order by {', '.join(order)})") - 1
    return dealt.withColumn(number, rank).join(offsets, [group, part]).withColumn(number, (F.col(number) + F.col(before)).cast("long")).drop(part, before)
