"""Tab-separated report files.

Spark writes a report as a folder of part files, each starting with the
header, so the write stays parallel at any size.  Cells are written verbatim:
no trimming, an empty string stays empty, and a cell holding a tab, a quote or
a line break is quoted with doubled quotes so that reading it back yields the
same cell.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_tsv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a tab-separated report with header, replacing whatever ``path`` held."""
    writer = df.write.mode("overwrite").options(**TSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_header_only(groups: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Add a report with a header and no rows to ``path`` for each row of ``groups``, in a folder named by its columns."""
    lines = groups.withColumn("value", F.lit("\t".join(columns)))
    lines.write.mode("append").partitionBy(*groups.columns).text(path)


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_tsv`; every cell is a string."""
    opts = dict(TSV_OPTIONS, multiLine="true")
    # Every cell is text, so an empty cell reads back as '' rather than null.
    return spark.read.options(**opts).csv(path).na.fill("")
