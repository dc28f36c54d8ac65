"""Deciding what to fetch: lookups never fetched, and lookups worth fetching again."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsenrich.sources.domain_list import strip_one_cr

# Lookups each kind of request needs: (facet, record type or None).
NEEDS = {
    "domain": [("categorization", None), ("cooccurrences", None), ("related", None), ("security", None),
               ("tags", None), ("domain_history", "A")],
    "ip": [("ip_history", "A"), ("ip_malicious", None)],
}


def needed_lookups(requests: DataFrame) -> DataFrame:
    """One row per (request, needed lookup): ``request_id, facet, key, rr_type``."""
    def needs(kind: str):
        return F.array(*[F.struct(F.lit(f).alias("facet"), F.lit(t).cast("string").alias("rr_type"))
                         for f, t in NEEDS[kind]])
    per_kind = F.when(F.col("kind") == "domain", needs("domain")).when(F.col("kind") == "ip", needs("ip"))
    return (requests.filter(F.col("kind").isin(*NEEDS))
            .select("request_id", strip_one_cr(F.col("line")).alias("key"), F.explode(per_kind).alias("n"))
            .select("request_id", "n.facet", "key", "n.rr_type"))


def plan_fetches(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Each distinct needed lookup with no stored response at all, and how many requests need it."""
    needed = needed_lookups(requests).groupBy("facet", "key", "rr_type").agg(F.count(F.lit(1)).alias("requests"))
    fetched = raw.select("facet", "key", "rr_type").distinct()
    cond = [needed[c].eqNullSafe(fetched[c]) for c in ("facet", "key", "rr_type")]
    return needed.join(fetched, cond[0] & cond[1] & cond[2], "left_anti")


def refetch_candidates(raw: DataFrame) -> DataFrame:
    """Lookups whose newest response timed out or failed on the server side (status 5xx).

    Client errors and undecodable bodies with status 200 are not retried.
    ``attempts_total`` adds the attempts of the group's distinct responses.
    """
    distinct = raw.dropDuplicates()
    newest = F.max_by(F.struct("fetched_at", "http_status", "error"), F.struct("fetched_at", "body"))
    grouped = distinct.groupBy("facet", "key", "rr_type").agg(
        newest.alias("r"), F.sum("attempts").cast("long").alias("attempts_total"))
    return (grouped.filter(F.col("r.http_status").isNull() | (F.col("r.http_status") >= 500))
            .select("facet", "key", "rr_type", F.col("r.fetched_at").alias("last_fetched_at"),
                    F.col("r.error").alias("last_error"), "attempts_total"))


def failed_lookups(raw: DataFrame, retry_on: Iterable[int]) -> DataFrame:
    """``facet, key, rr_type, http_status`` of lookups whose newest response timed out or has a status in ``retry_on``."""
    newest = F.max_by(F.struct("http_status"), F.struct("fetched_at", "body"))
    grouped = raw.groupBy("facet", "key", "rr_type").agg(newest.alias("r")).select("facet", "key", "rr_type", "r.http_status")
    return grouped.filter(F.col("http_status").isNull() | F.col("http_status").isin(*retry_on))
