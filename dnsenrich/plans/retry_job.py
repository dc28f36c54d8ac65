"""A queue of failed lookups, each with the time of its next try.

The queue is a stored table with one version per run.  A run fetches only the lookups that are due, once each, stores their responses,
and then writes the next version: a lookup leaves the queue on an answer that is not worth retrying or after ``max_tries`` tries, and
waits twice as long after each failure.  A run that stops in between is repeated by the next one, which uses the responses that the
stopped run has stored.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsenrich import schemas as S
from dnsenrich.operators.fetch_plan import failed_lookups
from dnsenrich.plans.store import LedgerTable, SnapshotTable
from dnsenrich.sources.fetch import FetchFn, fetch_responses

RETRY_ON = (429, *range(500, 600))
#: ``due_at`` is null once a lookup has left the queue.
QUEUE = T.StructType([
    T.StructField("facet", T.StringType()), T.StructField("key", T.StringType()), T.StructField("rr_type", T.StringType()),
    T.StructField("tries", T.LongType()), T.StructField("http_status", T.IntegerType()), T.StructField("due_at", T.TimestampType()),
])


class RetryQueue:
    def __init__(self, spark: SparkSession, root: str, retry_on: Iterable[int] = RETRY_ON, max_tries: int = 6,
                 delay: dt.timedelta = dt.timedelta(minutes=5)):
        self.spark, self.retry_on, self.max_tries, self.delay = spark, tuple(retry_on), max_tries, delay
        self.versions = SnapshotTable(spark, os.path.join(root, "queue"), QUEUE)
        self.responses = LedgerTable(spark, os.path.join(root, "responses"), S.RAW_RESPONSES)

    def start(self, raw: DataFrame, now: dt.datetime) -> None:
        """Queue the lookups whose newest response in ``raw`` is worth retrying, all due at once; an existing queue stays as it is."""
        if self.versions.latest() is None:
            found = failed_lookups(raw, self.retry_on)
            self.versions.write(found.select("*", F.lit(0).cast("long").alias("tries"), F.lit(now).alias("due_at")), 0)

    def read(self) -> DataFrame:
        return self.versions.read_latest()

    def next_due(self) -> dt.datetime | None:
        """When the next lookup is due, or null if none is waiting."""
        return self.read().agg(F.min(F.unix_micros("due_at")).alias("at")).select(F.timestamp_micros("at")).first()[0]

    def run(self, fetch: FetchFn, now: dt.datetime, partitions: int = 8) -> None:
        """Fetch what is due at ``now``; ``fetch`` also sees the number of ``tries`` so far."""
        run = self.versions.latest() + 1
        queue = self.read()
        due = queue.filter(F.col("due_at") <= F.lit(now))
        if run not in self.responses.batches():
            self.responses.write(fetch_responses(due, fetch, partitions=partitions, max_attempts=1), run)
        answers = self.responses.read_batch(run).select(*[F.col(c).alias(f"_{c}") for c in ("facet", "key", "rr_type")], F.col("http_status").alias("_status"), F.lit(True).alias("_asked"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("facet", "key", "rr_type")]
        joined = queue.join(answers, same[0] & same[1] & same[2], "left")
        tries = F.col("tries") + F.coalesce(F.col("_asked").cast("long"), F.lit(0))
        again = (F.col("_status").isNull() | F.col("_status").isin(*self.retry_on)) & (tries < self.max_tries)
        wait = F.make_dt_interval(secs=F.lit(self.delay.total_seconds()) * F.pow(F.lit(2.0), F.col("tries")))
        due_at = F.when(F.col("_asked"), F.when(again, F.lit(now) + wait)).otherwise(F.col("due_at"))
        status = F.when(F.col("_asked"), F.col("_status")).otherwise(F.col("http_status"))
        self.versions.write(joined.select("facet", "key", "rr_type", tries.alias("tries"), status.alias("http_status"), due_at.alias("due_at")), run)
