"""Day-by-day upkeep of stored facet and enrichment tables.

Raw responses are merged by UTC day of ``fetched_at`` into the newest-response
state (:class:`NewestState`).  Each merge has a number of its own, one above the
last, and a ledger keeps the row count and content hash that each day had when
it was merged.  A later run merges every day that is new or has changed since,
so responses that arrive late are not lost, whatever was committed or compacted
meanwhile.  The newest response per key wins, so merging a day again is safe.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsenrich.operators import upsert as U
from dnsenrich.plans.delta_state import FacetTables, NewestState
from dnsenrich.plans.store import BucketTable, LedgerTable, utc_day
from dnsenrich.session import scratch_dir, stored
from dnsenrich.sources.domain_list import scan_domain_list
from dnsenrich.sources.tables import read_table

ENRICHMENT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("domain", T.StringType()),
    T.StructField("status", T.LongType()), T.StructField("rip_score", T.DoubleType()),
    T.StructField("threat_type", T.StringType()),
])
VERSIONED_ENRICHMENT = T.StructType([*ENRICHMENT_SCHEMA.fields, T.StructField("since", T.LongType()), T.StructField("until", T.LongType())])
DAY_LEDGER = T.StructType([
    T.StructField("day", T.IntegerType()), T.StructField("rows", T.LongType()), T.StructField("content", T.LongType()),
])


def _days(raw: DataFrame) -> dict[int, tuple[int, int]]:
    """Row count and order-free content hash of each UTC day: one small row per day, never the rows themselves."""
    content = F.bit_xor(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in raw.columns]))
    found = raw.groupBy(utc_day(F.col("fetched_at")).alias("day")).agg(F.count("*").alias("rows"), content.alias("content"))
    return {r["day"]: (r["rows"], r["content"]) for r in found.collect() if r["day"] is not None}


def _day_rows(raw: DataFrame, day: int) -> DataFrame:
    """The rows of one UTC day, by a range of ``fetched_at`` that the Parquet scan can skip files by."""
    start, end = (F.timestamp_micros(F.lit(d * 86_400_000_000)) for d in (day, day + 1))
    return raw.filter((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))


def merge_days(spark: SparkSession, raw: DataFrame, root: str, on_merge=None) -> NewestState:
    """Merge every new or changed day into the newest-response state under ``root/state``.

    ``on_merge(number, rows, after)`` sees the merged rows and the state after each merge; only when it returns does the
    ledger record the day, so a run that stops in between repeats the day.
    """
    state = NewestState(spark, os.path.join(root, "state"))
    ledger = LedgerTable(spark, os.path.join(root, "days"), DAY_LEDGER)
    merged: dict[int, tuple[int, int]] = {}
    for number in ledger.batches():
        for r in ledger.read_batch(number).collect():
            merged[r["day"]] = (r["rows"], r["content"])
    for day, content in sorted(_days(raw).items()):
        if merged.get(day) == content:
            continue
        last = state.latest()
        number = 0 if last is None else last + 1
        rows = _day_rows(raw, day)
        state.merge(rows, number)
        if on_merge is not None:
            on_merge(number, rows, state.read(number))
        ledger.write(spark.createDataFrame([(day, *content)], DAY_LEDGER), number)
    return state


def upsert_facet_tables(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Merge each day's responses into stored state, then what changed into the facet tables; summarise the final state.

    The facet tables are under ``root/facets``; read them with :class:`FacetTables`.  They are brought up to date once per run, however
    many days it merges.  After a stop in between, the next run includes what the last one had left.
    """
    state = merge_days(spark, read_table(spark, base, "raw_responses"), root)
    FacetTables(spark, os.path.join(root, "facets")).catch_up(state)
    return U.state_summary(state.read())


def upsert_facet_tables_job(spark: SparkSession, base: str) -> DataFrame:
    return upsert_facet_tables(spark, base, scratch_dir(spark, "upsert_facet_tables"))


class StoredEnrichment:
    """The enrichment of requests, kept current by domain, as it is now and as it was after each merge of responses.

    Each row holds from the merge ``since`` it is valid, and ``until`` which (null: still).  The table lies in buckets by domain, so only
    the buckets of domains with new responses are written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = BucketTable(spark, root, VERSIONED_ENRICHMENT, ["domain"])

    def catch_up(self, state: NewestState, requests: DataFrame) -> None:
        """Re-enrich the requests whose facet rows changed in merges that this table has not seen, once for each such merge.

        All merges are worked on together: the time does not grow with their number, only with the responses in them.
        """
        done = self.table.heads.latest()
        later = [b for b in state.batches() if done is None or b > done]
        if not later:
            return
        merged = U.of_domains(state.deltas.read_numbered(later, "merge"))
        versions = merged.select(F.col("key").alias("domain"), "merge").distinct()
        if done is not None:  # what these domains had before
            changed = merged.select("key").distinct()
            merged = merged.unionByName(U.of_domains(state.read(done)).join(changed, "key", "left_semi").withColumn("merge", F.lit(done).cast("long")))
            versions = versions.unionByName(changed.select(F.col("key").alias("domain"), F.lit(done).cast("long").alias("merge")))
        until = F.lead("merge").over(Window.partitionBy("domain").orderBy("merge"))
        versions = stored(versions.withColumn("until", until), "changed-domains")
        facets = U.facet_versions(stored(U.lasting_responses(merged), "lasting-responses", "facet"), versions)
        affected = requests.join(versions, "domain").withColumn("moment", F.struct("domain", "merge"))
        rows = U.enrichment_rows(affected, facets, "moment").withColumnRenamed("merge", "since")
        self.table.replace(versions.select("domain").distinct(), rows, later[-1])

    def read(self, merge: int | None = None) -> DataFrame:
        """The enrichment as it is now, or as it was after ``merge``."""
        if merge is None:
            rows = self.table.read().filter(F.col("until").isNull())
        else:
            written = min(b for b in self.table.heads.versions() if b >= merge)
            rows = self.table.read(written).filter((F.col("since") <= merge) & (F.col("until").isNull() | (F.col("until") > merge)))
        return rows.select(*ENRICHMENT_SCHEMA.fieldNames())


def upsert_enrichment(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Merge each day's responses, then re-enrich only the requests whose facet rows changed, as of each of these days."""
    requests = scan_domain_list(read_table(spark, base, "lookup_requests")).drop("batch_id")
    enrichment = StoredEnrichment(spark, os.path.join(root, "enrichment"))
    enrichment.catch_up(merge_days(spark, read_table(spark, base, "raw_responses"), root), requests)
    return enrichment.read()


def upsert_enrichment_job(spark: SparkSession, base: str) -> DataFrame:
    return upsert_enrichment(spark, base, scratch_dir(spark, "upsert_enrichment"))
