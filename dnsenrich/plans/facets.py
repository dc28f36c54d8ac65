"""Facet tables: built from raw responses, written once, and read back for lookups.

``store_facets_from_raw`` writes any number of facet tables from one pass over
the raw responses, ``store_facet`` one.  A pipeline that runs the ingestion job
(:mod:`dnsenrich.plans.ingest_job`) reads its tables with ``read_facets``; the
history tables are partitioned by record type, so a lookup of one type reads
one partition.
"""

from __future__ import annotations

import os
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsenrich import schemas as S
from dnsenrich.operators import ingest

# The newest-response copy: the raw columns without ``attempts``.
NEWEST_SCHEMA = T.StructType([f for f in S.RAW_RESPONSES.fields if f.name != "attempts"])


def facet_path(root: str, facet: str) -> str:
    return os.path.join(root, facet)


def write_facet(df: DataFrame, root: str, facet: str) -> None:
    writer = df.write.mode("overwrite")
    if facet in S.HISTORY_FACETS:
        writer = writer.partitionBy("rr_type")
    writer.parquet(facet_path(root, facet))


def read_facet(spark: SparkSession, root: str, facet: str) -> DataFrame:
    schema = S.facet_schema(facet)
    df = spark.read.schema(schema).parquet(facet_path(root, facet))
    return df.select(*schema.fieldNames())


def read_facets(spark: SparkSession, root: str, facets: Iterable[str] = S.FACETS) -> dict[str, DataFrame]:
    return {f: read_facet(spark, root, f) for f in facets}


def store_facet(raw: DataFrame, root: str, facet: str) -> DataFrame:
    """Write one facet table built from ``raw`` under ``root``, replacing it, and return it read back."""
    write_facet(ingest.ingest_facet(raw, facet), root, facet)
    return read_facet(raw.sparkSession, root, facet)


def responses_for(raw: DataFrame, requests: DataFrame, rr_types: Iterable[str] | None = None) -> DataFrame:
    """The responses that ``requests`` ask for, so that no other body is shuffled or decoded.

    The first column of ``requests`` is the lookup key.  History responses are narrowed to ``rr_types``, if given.  Spark broadcasts a
    short list of keys, and filters the scan by a Bloom filter of a long one.
    """
    asked = requests.select(F.col(requests.columns[0]).alias("_asked")).distinct()
    if rr_types is not None:
        raw = raw.filter(~F.col("facet").isin(*S.HISTORY_FACETS) | F.col("rr_type").isin(*rr_types))
    return raw.join(asked, F.col("key") == F.col("_asked"), "left_semi")


def store_facets_from_raw(spark: SparkSession, raw: DataFrame, root: str, facets: Iterable[str] = S.FACETS,
                          payload: bool = True) -> dict[str, DataFrame]:
    """Write the facet tables built from ``raw`` under ``root`` and return them read back.

    Without ``payload``, only whether a lookup failed and why is written, and payload columns read as null.

    The raw table is read once: one grouped pass keeps the newest response per
    ``(facet, key, rr_type)`` and is written to ``root/newest`` partitioned by
    facet, and each facet table is decoded from its own partition of that copy.
    """
    facets = list(facets)
    newest_path = os.path.join(root, "newest")
    wanted = raw.filter(raw["facet"].isin(*facets))
    ingest.newest_per_lookup(wanted).write.mode("overwrite").partitionBy("facet").parquet(newest_path)
    newest = spark.read.schema(NEWEST_SCHEMA).parquet(newest_path)
    for facet in facets:
        table = ingest.facet_from_newest(newest, facet)
        write_facet(table if payload else table.select(*S.FACET_KEYS[facet], "fetched_at", "error"), root, facet)
    return read_facets(spark, root, facets)
