"""Keeping stored facet and enrichment tables current as responses arrive.

The state behind the facet tables is the newest raw response per
``(facet, key, rr_type)``.  Merging keeps, per key, the response with the
latest ``fetched_at`` (ties to the greater body): a maximum, so merging is
order-insensitive and idempotent — a late old response never replaces a newer
one, and merging a batch twice changes nothing.  Facet tables are the same
decoding as the one-shot ingestion applied to this state.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsenrich import schemas as S
from dnsenrich.operators import enrich as E
from dnsenrich.operators import ingest

STATE_SCHEMA = T.StructType([f for f in S.RAW_RESPONSES.fields if f.name != "attempts"])


def merge_newest(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Newest response per (facet, key, rr_type) over the stored state and a batch."""
    rows = state.select(*STATE_SCHEMA.fieldNames()).unionByName(batch.select(*STATE_SCHEMA.fieldNames()))
    return ingest.newest_per_lookup(rows)


def state_summary(state: DataFrame) -> DataFrame:
    """``(facet, key, rr_type, fetched_at, failed)`` of every key in the state."""
    parsed = state.select("*", ingest.J.parse(F.col("body")).alias("_v"))
    reason = ingest.failure_reason()
    return parsed.select("facet", "key", "rr_type", "fetched_at", reason.isNotNull().alias("failed"))


def changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(facet, key, rr_type)`` whose newest response differs between two states."""
    cols = ["facet", "key", "rr_type", "fetched_at", "body"]
    a = after.select(*cols)
    b = before.select(*cols)
    cond = [a[c].eqNullSafe(b[c]) for c in cols]
    return a.join(b, cond[0] & cond[1] & cond[2] & cond[3] & cond[4], "left_anti").select("facet", "key", "rr_type")


def of_domains(responses: DataFrame) -> DataFrame:
    """The responses that the enrichment of domains depends on (record type A for history)."""
    return responses.filter(F.col("facet").isin(*S.DOMAIN_FACETS) & ((F.col("facet") != "domain_history") | (F.col("rr_type") == "A")))


def lasting_responses(merged: DataFrame) -> DataFrame:
    """The responses that were the newest of their lookup from their ``merge`` on, with the merge ``until`` which they were (null: still).

    A response that arrives later than a newer one never counts.
    """
    newest = F.struct("fetched_at", "body")
    rr_type = F.when(F.col("facet").isin(*S.HISTORY_FACETS), F.col("rr_type"))
    in_order = Window.partitionBy("facet", "key", rr_type).orderBy("merge", "fetched_at", "body")
    before = F.max(newest).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    counting = merged.withColumn("_before", before).filter(F.col("_before").isNull() | (newest > F.col("_before"))).drop("_before")
    return counting.withColumn("until", F.lead("merge").over(in_order))


def facet_versions(lasting: DataFrame, versions: DataFrame) -> dict[str, DataFrame]:
    """The domain facet tables as they were at each of ``versions`` (``domain, merge``), from :func:`lasting_responses`.

    In place of the domain, their key is the pair of domain and merge.  Each response is decoded once, however long it lasts.
    """
    moments = versions.select(F.col("domain").alias("_domain"), F.struct("domain", "merge").alias("_moment"))
    tables = {}
    for facet in S.DOMAIN_FACETS:
        rows = ingest.decode_responses(lasting.filter(F.col("facet") == facet), facet, "merge", "until")
        at = F.col("_moment.merge")
        valid = (F.col("domain") == F.col("_domain")) & (at >= F.col("merge")) & (F.col("until").isNull() | (at < F.col("until")))
        tables[facet] = rows.join(moments, valid).withColumn("domain", F.col("_moment")).drop("_domain", "_moment", "merge", "until")
    return tables


def enrichment_rows(requests: DataFrame, facets: Mapping[str, DataFrame], key: str = "domain") -> DataFrame:
    """The kept requests with the narrowed stored enrichment: status, rip_score, threat_type."""
    columns = [F.col(c) for c in ("status", "rip_score", "threat_type")]
    return E.kept(E.judged(requests, facets, S.DOMAIN_FACETS, columns, key=key))
