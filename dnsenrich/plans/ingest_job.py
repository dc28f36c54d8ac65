"""The whole ingestion job: raw responses in, eight facet tables and a quarantine out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsenrich import schemas as S
from dnsenrich.operators import fetch_plan, ingest
from dnsenrich.plans.facets import store_facets_from_raw
from dnsenrich.session import scratch_dir
from dnsenrich.sources.tables import read_table


def ingest_all_facets(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Write the eight facet tables and the quarantine under ``out_root``; return counts per facet.

    The raw table is read twice in all, not once per facet: once for the
    newest response per lookup, from which every facet table is decoded
    (:func:`store_facets_from_raw`), and once for the quarantine, which judges
    every raw row.

    Output folders are overwritten, so a rerun over the same input gives the
    same tables and counts.  Counts are read back from the written tables.
    """
    stored = store_facets_from_raw(spark, raw, out_root)
    ingest.quarantine_responses(raw).write.mode("overwrite").parquet(os.path.join(out_root, "quarantine"))
    quarantined = (spark.read.parquet(os.path.join(out_root, "quarantine"))
                   .groupBy("facet").agg(F.count(F.lit(1)).alias("quarantined")))
    counts = None
    for facet in S.FACETS:
        c = stored[facet].agg(F.lit(facet).alias("facet"), F.count(F.lit(1)).alias("keys"),
                              F.count_if(F.col("error").isNull()).alias("ok_keys"))
        counts = c if counts is None else counts.unionByName(c)
    return (counts.join(quarantined, "facet", "left")
            .select("facet", "keys", "ok_keys", (F.col("keys") - F.col("ok_keys")).alias("failed_keys"),
                    F.coalesce(F.col("quarantined"), F.lit(0)).alias("quarantined")))


def ingest_all_facets_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest_all_facets(spark, read_table(spark, base, "raw_responses"), scratch_dir(spark, "ingest_all"))


def plan_fetches_job(spark: SparkSession, base: str) -> DataFrame:
    """Lookups the requests need that were never fetched, with how many requests need each."""
    return fetch_plan.plan_fetches(read_table(spark, base, "lookup_requests"), read_table(spark, base, "raw_responses"))


def refetch_candidates_job(spark: SparkSession, base: str) -> DataFrame:
    """Lookups whose newest response failed for a reason worth retrying."""
    return fetch_plan.refetch_candidates(read_table(spark, base, "raw_responses"))
