"""Queries about malicious domains and the pair count, against rows stated by hand or plain Python."""

import datetime as dt
import random

from dnsenrich.operators import derive, ingest
from tests.small_tables import at, frame


def _facet(spark, facet, rows):
    return ingest.ingest_facet(frame(spark, "raw_responses", rows), facet)


def log(spark, rows):
    """Rows of ``(client, domain, hours)``."""
    return frame(spark, "dns_queries", [(at(h), client, "DE", domain, "A", at(h)) for client, domain, h in rows])


def test_pairs_of_a_busy_client(spark):
    """A bucket cut into many blocks gives the pairs that plain loops find."""
    draw = random.Random(5)
    points = {(client, draw.choice("abcdef"), draw.randrange(0, 7200)) for client, n in ((1, 150), (2, 6)) for _ in range(n)}
    df = spark.createDataFrame([(c, d, at(s / 3600), 1) for c, d, s in points], "client long, domain string, ts timestamp, n long")
    expected = {}
    for c, a, t in points:
        for c2, b, t2 in points:
            if c == c2 and a != b and t < t2 <= t + 1800:
                expected[a, b] = expected.get((a, b), 0) + 1
    got = derive.follow_counts_between(df, df, 1800, block=8)
    assert {(r.domain, r.related): r.score for r in got.collect()} == expected


def test_many_pairs_are_shared_by_many_tasks(spark, monkeypatch):
    """However few partitions the session has, a task sums and ranks a bounded number of pairs; the log is made up."""
    monkeypatch.setattr(derive, "PAIRS_PER_TASK", 100)
    names = [f"n{i:02d}.test" for i in range(60)]
    asked = [(at(i / 1000), 1, "DE", name, "A", at(1)) for i, name in enumerate(names)]
    points = derive.query_points(frame(spark, "dns_queries", [*asked, *asked]))
    follows = derive.follow_counts(points)
    assert follows.rdd.getNumPartitions() >= 17  # 1,770 pairs
    assert sorted((r.domain, r.related, r.score) for r in follows.collect()) == [(a, b, 1) for i, a in enumerate(names) for b in names[i + 1:]]
    related = derive.build_related(frame(spark, "dns_queries", asked), k=3)
    assert related.rdd.getNumPartitions() >= 17
    assert sorted((r.domain, r.rank, r.related) for r in related.collect()) == [(a, k + 1, b) for i, a in enumerate(names) for k, b in enumerate(names[i + 1:i + 4])]
