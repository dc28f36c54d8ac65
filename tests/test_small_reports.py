"""Lookups, rejects and reports over a few requests whose results are stated by hand."""

import glob
import os

import pytest

from dnsenrich import schemas as S
from dnsenrich.operators import ingest
from dnsenrich.plans import facets, jobs
from dnsenrich.session import stored
from dnsenrich.sources.tsv import read_tsv
from tests.small_tables import at, folder, frame, response, verdict


@pytest.fixture(scope="module")
def base(spark):
    lines = [(1, 7, "domain", "good.test"), (2, 7, "domain", "good.test\r"), (3, 7, "domain", "bad.test"),
             (4, 8, "domain", "unknown.test"), (5, 8, "domain", "bad.test"), (6, 9, "ip", "192.0.2.1"), (7, 9, "ip", "192.0.2.2"),
             (8, 9, "ip", "192.0.2.3")]
    return folder(
        spark,
        lookup_requests=[(*line, at(0)) for line in lines],
        raw_responses=[
            verdict("good.test", 1, security_categories=["5", "6"], content_categories=[]),
            verdict("bad.test", -1),
            response("security", "good.test", {"threat_type": "none"}),
            response("security", "bad.test", None, status=500, error="http_500"),
            response("related", "good.test", "not json"),
            response("cooccurrences", "good.test", {"pfs2": [["a.test", 0.75], ["b.test", 0.25]]}),
            response("domain_history", "good.test", {"rrs_tf": []}, rr_type="A"),
            response("domain_history", "good.test", None, rr_type="MX", status=404, error="http_404"),
            response("ip_history", "192.0.2.1", {"rrs": [{"rr": "x.test", "name": "n", "ttl": 5, "class": "IN", "type": "A"}]}, rr_type="A"),
            response("ip_malicious", "192.0.2.1", [{"name": "evil.test", "id": 3}]),
            response("ip_malicious", "192.0.2.2", None, status=500, error="http_500"),
            response("nonsense", "k", "{}"),
        ],
        category_labels=[("5", "Five"), ("5", "Fifth")])


def test_a_facet_that_is_off_drops_nothing(spark, base):
    rows = jobs.report_cooccurrences_only_job(spark, base).collect()
    assert sorted((r.request_id, r.Status, r.Cooccurrences, r.ThreatType) for r in rows) == [
        (i, "1", "a.test:0.75, b.test:0.25", "none") for i in (1, 2)]
    assert jobs.enrich_domains_job(spark, base).count() == 0  # the related facet of good.test failed


def test_each_list_has_a_report(spark, base):
    out = folder(spark)
    rows = jobs.report_each_list_job(spark, base, out).collect()
    assert sorted((r.request_id, r.batch_id) for r in rows) == [(1, 7), (2, 7)]
    assert len(glob.glob(os.path.join(out, "reports", "batch_id=7", "part-*"))) == 1
    files = glob.glob(os.path.join(out, "reports", "batch_id=8", "part-*"))
    assert [open(f).read() for f in files] == ["Domain\tStatus\tRIPScore\tThreatType\n"]
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert sorted((r.request_id, r.facet, r.error) for r in rejects) == [
        (3, "security", "http_500"), (4, "categorization", "not_found"), (5, "security", "http_500")]


def test_addresses(spark, base):
    rows = jobs.enrich_ips_job(spark, base).collect()
    assert sorted((r.ip, r["names"], r.malicious) for r in rows) == [("192.0.2.1", ["x.test"], ["evil.test"]), ("192.0.2.3", [], [])]


def test_quarantine(spark, base):
    rows = jobs.quarantine_responses_job(spark, base).collect()
    assert sorted((r.facet, r.key, r.reason) for r in rows) == [
        ("domain_history", "good.test", "http_404"), ("ip_malicious", "192.0.2.2", "http_500"), ("nonsense", "k", "undecodable"),
        ("related", "good.test", "undecodable"), ("security", "bad.test", "http_500")]


def test_several_record_types(spark, base):
    rows = jobs.lookup_domain_history_types_job(spark, base, ["MX", "A", "MX"]).filter("domain = 'good.test'").collect()
    assert sorted((r.request_id, r.rr_type, r.periods, r.error) for r in rows) == [
        (1, "A", [], None), (1, "MX", None, "http_404"), (2, "A", [], None), (2, "MX", None, "http_404")]
    for lookup in (jobs.lookup_domain_history_job, jobs.lookup_ip_history_job):
        with pytest.raises(ValueError):
            lookup(spark, "/no/such/folder", "mx")


def test_labels_keep_order_nulls_and_unknown_ids(spark):
    raw = frame(spark, "raw_responses", [verdict("a.test", 1, security_categories=["6", "5", "5"], content_categories=[]), verdict("b.test", 0)])
    labels = frame(spark, "category_labels", [("5", "Five"), ("5", "Fifth"), ("6", None)])
    from dnsenrich.operators.lookup import label_categories
    got = {r.domain: (r.security_categories, r.content_categories) for r in label_categories(ingest.ingest_facet(raw, "categorization"), labels).collect()}
    assert got == {"a.test": (["6", "Fifth", "Fifth"], []), "b.test": (None, None)}


DOCUMENTED = """
APIKey = "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx"
Status = true

[Cooccurrences]
  Domain = true
  Score = true

[Security]
  RIPScore = true
  ThreatType = true
"""


def test_only_requested_keys_are_decoded(spark, base):
    """All lookups over one made-up request for a name and one for an address, with responses for many others."""
    names = folder(
        spark, lookup_requests=[(1, 1, "domain", "a.test", at(0)), (2, 1, "ip", "192.0.2.1", at(0))],
        raw_responses=[row for d in ("a.test", *(f"other{k}.test" for k in range(20))) for row in (
            verdict(d, 1, content_categories=["7"]), response("cooccurrences", d, {"pfs2": [["b.test", 1]]}), response("related", d, {"tb1": [["c.test", 4]]}),
            response("security", d, {"rip_score": -1.5}), response("tags", d, [{"url": "u", "category": "c", "period": {"begin": "2024-01-01", "end": "Current"}}]),
            response("domain_history", d, {"rrs_tf": [], "features": {"age": 3}}, rr_type="A"), response("domain_history", d, {"rrs_tf": []}, rr_type="NS"),
            response("ip_history", "192.0.2.1" if d == "a.test" else d, {"rrs": [{"rr": "x.test"}], "features": {"rr_count": 1}}, rr_type="A"),
            response("ip_malicious", "192.0.2.1" if d == "a.test" else d, [{"name": "evil.test", "id": 1}]))])
    stored = []
    write = facets.write_facet

    def spy(df, root, facet):
        write(df, root, facet)
        stored.append(facets.read_facet(spark, root, facet).count())

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(facets, "write_facet", spy)
        got = {name: [r.asDict(True) for r in getattr(jobs, f"lookup_{name}_job")(spark, names).collect()] for name in S.FACETS}
        assert jobs.enrich_domains_job(spark, names).count() == 1
    assert stored == [1] * (len(S.FACETS) + len(S.DOMAIN_FACETS))
    assert all(len(rows) == 1 and rows[0]["error"] is None for rows in got.values())
    assert got["categorization"][0] == {"request_id": 1, "domain": "a.test", "status": 1, "security_categories": None, "content_categories": ["7"], "error": None}
    assert got["cooccurrences"][0]["cooccurrences"] == [{"domain": "b.test", "score": 1.0}]
    assert got["related"][0]["related"] == [{"domain": "c.test", "score": 4}]
    assert (got["security"][0]["rip_score"], got["security"][0]["attack"]) == (-1.5, None)
    assert got["tags"][0]["tags"] == [{"url": "u", "category": "c", "period": {"begin": "2024-01-01", "end": "Current"}}]
    assert (got["domain_history"][0]["periods"], got["domain_history"][0]["age"]) == ([], 3)
    assert got["ip_history"][0]["rrs"][0]["rr"] == "x.test"
    assert got["ip_malicious"][0]["names"] == ["evil.test"]


def test_list_files(spark, base):
    lists = folder(spark)
    os.mkdir(os.path.join(lists, "batch_id=3"))
    with open(os.path.join(lists, "batch_id=3", "names.txt"), "wb") as f:
        f.write(b"good.test\r\n\nodd.test")
    raw = frame(spark, "raw_responses", [verdict("good.test", 1), verdict("", 0)])
    out = folder(spark)
    rows = jobs.enrich_domain_lists(spark, lists, raw, out).collect()
    assert sorted((r.batch_id, r.domain, r.status, r.tags) for r in rows) == [(3, "", 0, []), (3, "good.test", 1, [])]
    assert [tuple(r) for r in spark.read.parquet(os.path.join(out, "rejects")).collect()] == [(3, "odd.test", "categorization", "not_found")]


def test_bulk_bodies(spark):
    bodies = spark.createDataFrame([(1, '{"a.test": {"status": 1, "security_categories": ["2", "1"]}, "": {}}'), (2, None), (3, "no")], "batch_id long, body string")
    rows = ingest.decode_bulk_categorization(bodies).collect()
    assert sorted(map(tuple, rows)) == [(1, "", None, None, None), (1, "a.test", 1, ["2", "1"], None)]
