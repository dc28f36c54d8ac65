"""Fetching against made-up services: bulk requests, choice of retried answers, and the queue of failed lookups."""

import datetime as dt
import json
import os
import tempfile

import pytest

from dnsenrich.operators import ingest
from dnsenrich.plans.retry_job import RetryQueue
from dnsenrich.sources.fetch import fetch_responses, store_bulk_responses
from tests.small_tables import DAY, frame, response


def test_many_domains_in_one_request(spark):
    asked = ["", "a.test", "A.test", "bü.test ", "gone.test", "x.test", "y.test"]

    def answer(request, rows):
        domains = json.loads(request)
        assert domains == [r["domain"] for r in rows] and len(domains) <= 3
        if "x.test" in domains:
            return 404, None
        return 200, json.dumps({d: {"status": len(d)} for d in domains if d != "gone.test"})

    needed = spark.createDataFrame([(d,) for d in asked + asked], "domain string")
    responses = store_bulk_responses(needed, answer, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "bulk"), domains_a_request=3, partitions=1)
    requests = responses.collect()
    assert sorted(len(r.domains) for r in requests) == [1, 3, 3] and sorted(d for r in requests for d in r.domains) == sorted(asked)
    failed = next(r.domains for r in requests if r.error)
    rows = {r.domain: (r.status, r.error) for r in ingest.categorizations_from_bulk(responses).collect()}
    assert rows == {d: (None, "http_404") if d in failed else (None, "not_found") if d == "gone.test" else (len(d), None) for d in asked}


@pytest.mark.parametrize(("retry_on", "attempts"), [((429,), 3), ((), 1)])
def test_which_answers_are_tried_again(spark, retry_on, attempts):
    needed = spark.createDataFrame([("tags", "a.test", None)], "facet string, key string, rr_type string")
    row = fetch_responses(needed, lambda row: (429, None), partitions=1, max_attempts=3, retry_on=retry_on).first()
    assert (row.attempts, row.error) == (attempts, "http_429")


def test_queue_is_resumed_until_all_is_answered(spark):
    """One lookup recovers at its third try, one is gone, one never answers; a run stops after it stored its responses."""
    raw = frame(spark, "raw_responses", [response("tags", key, None, status=status, error="e") for key, status in (("slow", 503), ("gone", 429), ("dead", None), ("client", 404))]
                + [response("tags", "fine", "[]", 2), response("tags", "fine", None, 1, status=500)])
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    calls = spark.sparkContext.accumulator(0)

    def answer(row):
        calls.add(1)
        if row["key"] == "dead":
            raise TimeoutError
        return (404, None) if row["key"] == "gone" else (200 if row["tries"] == 2 else 503, "[]")

    queue = RetryQueue(spark, root, max_tries=4, delay=dt.timedelta(minutes=1))
    queue.start(raw, DAY)
    queue.start(raw.limit(0), DAY)
    queue.run(answer, DAY)
    queue.run(answer, DAY + dt.timedelta(seconds=59))  # nothing is due yet
    assert calls.value == 3 and {r.key: r.tries for r in queue.read().collect()} == {"slow": 1, "gone": 1, "dead": 1}

    write = queue.versions.write
    queue.versions.write = lambda *_: (_ for _ in ()).throw(RuntimeError)
    with pytest.raises(RuntimeError):
        queue.run(answer, queue.next_due())
    assert calls.value == 5
    queue.versions.write = write
    queue = RetryQueue(spark, root, max_tries=4, delay=dt.timedelta(minutes=1))
    while (due := queue.next_due()) is not None:
        queue.run(answer, due)
    assert {r.key: (r.tries, r.http_status) for r in queue.read().collect()} == {"slow": (3, 200), "gone": (1, 404), "dead": (4, None)}
    assert calls.value == 3 + 4 + 1 == queue.responses.read_all().count()
