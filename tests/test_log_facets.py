"""Facets derived from logs, and stored facet tables and responses, over a few rows whose results are stated by hand."""

import datetime as dt
import os
import tempfile

import pytest

from dnsenrich import schemas as S
from dnsenrich.plans import derive_job, ingest_job
from dnsenrich.sources.fetch import store_responses
from tests.small_tables import at, folder, frame, response, verdict


def _day(n):
    return dt.date(2024, 5, n)


@pytest.fixture(scope="module")
def logs(spark):
    """Two names that share an address, one of them twice with different TTLs on a day; one client asks for both."""
    seen = [("www.abab.co.test", _day(1), "A", "IN", 60, "192.0.2.1"), ("www.abab.co.test", _day(3), "A", "IN", 300, "192.0.2.1"),
            ("www.abab.co.test", _day(3), "A", "IN", 90, "192.0.2.1"), ("abab.co.test", _day(3), "A", "IN", 30, "192.0.2.1"),
            ("zzzz.test", _day(3), "A", "IN", 30, "198.51.100.7"), ("zzzz.test", _day(3), "MX", "IN", 10, "mail.zzzz.test")]
    asked = [(at(0), 1, "DE", "abab.co.test", "A", at(0)), (at(0.01), 1, "DE", "zzzz.test", "A", at(0.01)),
             (at(5), 2, "FR", "abab.co.test", "A", at(5))]
    return folder(
        spark, dns_observations=seen, dns_queries=asked, suffixes=[("test",), ("co.test",)],
        networks=[("192.0.2.0", 24, 64500, "DE", 50.0, 8.0), ("198.51.100.0", 24, 64501, "FR", 48.0, 2.0)],
        lookup_requests=[(1, 1, "domain", "abab.co.test", at(0)), (2, 1, "domain", "unseen.test", at(0))])


def test_entropy_of_registered_labels(spark, logs):
    rows = {r.domain: (r.label, r.entropy) for r in derive_job.name_entropy_job(spark, logs).collect()}
    assert rows == {"www.abab.co.test": ("abab", 1.0), "abab.co.test": ("abab", 1.0), "zzzz.test": ("zzzz", 0.0)}


def test_names_on_an_address(spark, logs):
    rows = {r.ip: r for r in derive_job.ip_name_diversity_job(spark, logs).collect()}
    assert set(rows) == {"192.0.2.1", "198.51.100.7"}
    shared = rows["192.0.2.1"]
    assert (shared.rr_count, shared.ld2_count, shared.ld3_count, shared.ld2_1_count, shared.ld2_2_count) == (2, 1, 1, 1, 1)
    assert (shared.div_ld2, shared.div_ld3) == (0.5, 0.5)


def test_record_history(spark, logs):
    rows = {(r.domain, r.rr_type): r for r in derive_job.build_domain_history_facet_job(spark, logs).collect()}
    assert set(rows) == {("www.abab.co.test", "A"), ("abab.co.test", "A"), ("zzzz.test", "A"), ("zzzz.test", "MX")}
    www = rows["www.abab.co.test", "A"]
    assert [(p.first_seen, p.last_seen) for p in www.periods] == [("2024-05-01", "2024-05-03")]
    assert [(r.rr, r.ttl, r.type) for r in www.records] == [("192.0.2.1", 300, "A")]  # the greatest TTL of the last day
    assert (www.ttls_min, www.ttls_max, www.base_domain, www.is_subdomain) == (60, 300, "abab.co.test", True)
    assert [r.rr for r in rows["zzzz.test", "MX"].records] == ["mail.zzzz.test"]


def test_all_facets_from_logs(spark, logs):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r.facet: r.rows for r in derive_job.derive_all_facets(spark, logs, out).collect()}
    assert counts == {"related": 1, "cooccurrences": 2, "security": 3, "domain_history": 4, "ip_history": 2}
    asked = spark.createDataFrame([("192.0.2.1",), ("192.0.2.1",), ("203.0.113.9",)], "ip string")
    names = {r.ip: ([x.rr for x in r.rrs], r.features.rr_count) for r in derive_job.read_ip_history(spark, out, asked).collect()}
    assert names == {"192.0.2.1": (["abab.co.test.", "www.abab.co.test."], 2)}


def test_names_of_a_busy_address_lie_in_bounded_rows(spark):
    seen = [(f"n{i}.test", _day(1 + i % 3), "A", "IN", 60, "192.0.2.1") for i in range(500)] + [("a.test", _day(1), "A", "IN", 60, "192.0.2.2")]
    observations = frame(spark, "dns_observations", [*seen, *seen[:50], ("a.test", _day(1), "A", "IN", 60, "no address")])
    rows = derive_job.address_names(observations, per_row=50).collect()
    assert {r.ip for r in rows} == {"192.0.2.1", "192.0.2.2"}
    assert max(len(r.names) for r in rows) < 100
    assert sorted(x.domain for r in rows for x in r.names) == sorted(row[0] for row in seen)
    requests = spark.createDataFrame([(1, "192.0.2.1"), (2, "192.0.2.1"), (3, "203.0.113.9"), (4, None)], "request_id long, ip string")
    got = {r.request_id: r for r in derive_job.enrich_ips_from_logs(requests, observations, spark.createDataFrame([("test",)], "suffix string")).collect()}
    assert [x.rr for x in got[1].rrs] == [x.rr for x in got[2].rrs] == [f"{name}." for name in sorted(row[0] for row in seen[:500])]
    assert (got[1].rrs[0].name, got[1].features.rr_count) == ("192.0.2.1", 500)
    assert [(got[i].rrs, got[i].features) for i in (3, 4)] == [([], None)] * 2


def test_requests_enriched_from_logs(spark, logs):
    rows = {r.request_id: r for r in derive_job.enrich_from_logs_job(spark, logs).collect()}
    assert [x.domain for x in rows[1].related] == [x.domain for x in rows[1].cooccurrences] == ["zzzz.test"]
    assert [(x.country_code, x.visit_ratio) for x in rows[1].geodiversity] == [("DE", 0.5), ("FR", 0.5)]
    assert (rows[2].related, rows[2].cooccurrences, rows[2].geodiversity) == ([], [], [])


def test_counts_of_ingested_facets(spark):
    raw = frame(spark, "raw_responses", [verdict("a.test", 1), verdict("a.test", 0, 1), verdict("b.test", 1), response("categorization", "b.test", None, 2, status=500, error="http_500"),
                                         response("tags", "a.test", "not json")])
    rows = ingest_job.ingest_all_facets(spark, raw, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    got = {r.facet: (r["keys"], r.ok_keys, r.failed_keys, r.quarantined) for r in rows}
    assert got == {f: (0, 0, 0, 0) for f in S.FACETS} | {"categorization": (2, 1, 1, 1), "tags": (1, 0, 1, 1)}


def test_responses_are_fetched_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def answer(row):
        calls.add(1)
        return 200, "[]"

    needed = spark.createDataFrame([("tags", "a.test", None), ("tags", "b.test", None)], "facet string, key string, rr_type string")
    stored = store_responses(needed, answer, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "responses"), partitions=2)
    assert sorted(r.key for r in stored.collect()) == ["a.test", "b.test"]
    assert stored.count() == calls.value == 2


def test_observations_are_grouped_in_parts_of_bounded_size(spark, monkeypatch):
    """With more observations than the session's partitions should hold, each domain is grouped whole in one of several parts."""
    from dnsenrich.plans import derive_job
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(derive_job, "OBSERVATIONS_PER_TASK", 100)
    observations = spark.range(partitions * 400).selectExpr("concat('d', id % 1000) as domain", "id as ttl")
    sizes = []

    def build(part):
        sizes.append(part.count())
        return part.groupBy("domain").agg({"ttl": "sum"})

    built = derive_job.in_parts(observations, "domain", build)
    assert sorted(built.collect()) == sorted(observations.groupBy("domain").agg({"ttl": "sum"}).collect())
    assert len(sizes) == 4 and max(sizes) < partitions * 200
