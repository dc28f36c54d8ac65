"""Request lists: one row per submitted line, exactly as written apart from the line ending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def strip_one_cr(line: Column) -> Column:
    """Remove exactly one trailing carriage return; spaces, case and blank lines stay."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def scan_domain_list(requests: DataFrame, kind: str = "domain", key_name: str = "domain") -> DataFrame:
    """Requests of one kind as ``(request_id, batch_id, <key_name>)``.

    No trimming, case folding, comment removal or de-duplication: a repeated
    line is a repeated row, and a blank line is the key ``''``.
    """
    return (requests.filter(F.col("kind") == kind)
            .select("request_id", "batch_id", strip_one_cr(F.col("line")).alias(key_name)))


def read_domain_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read list files line by line into ``(domain)``, splitting only on line feed.

    Spark's default reader would also split on a lone carriage return, so the
    separator is set explicitly and one trailing CR is removed per line.
    """
    return spark.read.text(path, lineSep="\n").select(strip_one_cr(F.col("value")).alias("domain"))


def read_domain_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read many list files into ``(batch_id, domain)``; the files of list n are in ``folder/batch_id=n``."""
    lines = spark.read.schema("value string, batch_id long").text(folder, lineSep="\n")
    return lines.select("batch_id", strip_one_cr(F.col("value")).alias("domain"))
