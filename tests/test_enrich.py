"""Enrichment, rejects, counts and lookups against a plain-Python statement of the rules."""

import collections

import pytest

from dnsenrich import schemas as S
from dnsenrich.plans import jobs
from dnsenrich.sources.tables import read_table
from tests import python_decoder as P
from tests.test_ingest import _expected


def _line(line):
    return line[:-1] if line.endswith("\r") else line


def _facet_state(raw_rows):
    """facet -> key -> (error, value) for the six domain facets (history: type A)."""
    out = {}
    for facet in S.DOMAIN_FACETS:
        exp = _expected(raw_rows, facet)
        if facet == "domain_history":
            out[facet] = {k[0]: v for k, v in exp.items() if k[1] == "A"}
        else:
            out[facet] = {k[0]: v for k, v in exp.items()}
    return out


def _judge(requests, state):
    kept, rejects = [], []
    for r in requests:
        if r["kind"] != "domain":
            continue
        d = _line(r["line"])
        fails = []
        for facet in S.DOMAIN_FACETS:
            hit = state[facet].get(d)
            if hit is None:
                if facet == "categorization":
                    fails.append((facet, "not_found"))
            elif hit[0] is not None:
                fails.append((facet, hit[0]))
        if fails:
            rejects += [(r["request_id"], d, f, e) for f, e in fails]
        else:
            kept.append((r["request_id"], r["batch_id"], d))
    return kept, rejects


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    base = request.getfixturevalue(request.param)
    raw_rows = [r.asDict() for r in read_table(spark, base, "raw_responses").collect()]
    requests = [r.asDict() for r in read_table(spark, base, "lookup_requests").collect()]
    state = _facet_state(raw_rows)
    return base, requests, state


def test_enrich_and_rejects(spark, case):
    base, requests, state = case
    kept, rejects = _judge(requests, state)
    got = jobs.enrich_domains_job(spark, base).collect()
    assert sorted(r.request_id for r in got) == sorted(k[0] for k in kept)
    for row in got:
        d = row.domain
        cat = state["categorization"][d][1]
        assert row.status == cat["status"] and row.security_categories == cat["security_categories"]
        sec = state["security"].get(d)
        assert row.rip_score == (sec[1]["rip_score"] if sec else None)
        rel = state["related"].get(d)
        assert [(x.domain, x.score) for x in row.related] == (rel[1]["list"] if rel else [])
        hist = state["domain_history"].get(d)
        assert len(row.records) == (len(hist[1]["records"] or []) if hist else 0)
    got_rej = sorted(tuple(r) for r in jobs.drop_failed_domains_job(spark, base).collect())
    assert got_rej == sorted(rejects)


def test_counts(spark, case):
    base, requests, state = case
    kept, rejects = _judge(requests, state)
    lines = collections.Counter(r["batch_id"] for r in requests if r["kind"] == "domain")
    written = collections.Counter(k[1] for k in kept)
    batch_of = {r["request_id"]: r["batch_id"] for r in requests}
    per_facet = collections.Counter((batch_of[rid], f) for rid, _, f, _ in rejects)
    rows = jobs.enrichment_counts_job(spark, base).collect()
    assert {r.batch_id for r in rows} == set(lines)
    for row in rows:
        b = row.batch_id
        assert row.lines_read == lines[b] and row.rows_written == written[b]
        assert row.rows_rejected == lines[b] - written[b]
        for f in S.DOMAIN_FACETS:
            assert row[f"rejects_{f}"] == per_facet[(b, f)]


def test_example_report(spark, case):
    base, requests, state = case
    rows = {r.request_id: r for r in jobs.report_status_rip_threat_job(spark, base).collect()}
    for r in requests:
        if r["kind"] != "domain":
            continue
        d = _line(r["line"])
        cat, sec = state["categorization"].get(d), state["security"].get(d)
        dropped = cat is None or cat[0] is not None or (sec is not None and sec[0] is not None)
        assert (r["request_id"] not in rows) == dropped
        if not dropped:
            row = rows[r["request_id"]]
            assert row.Domain == d and row.Status == str(cat[1]["status"] or 0)
            rip = sec[1]["rip_score"] if sec else None
            assert float(row.RIPScore) == (rip or 0.0)
            assert row.ThreatType == ((sec[1]["threat_type"] if sec else None) or "")


def test_lookups_keep_every_request(spark, case):
    base, requests, state = case
    n_domain = sum(1 for r in requests if r["kind"] == "domain")
    n_ip = sum(1 for r in requests if r["kind"] == "ip")
    cat = jobs.lookup_categorization_job(spark, base).collect()
    assert len(cat) == n_domain
    for row in cat:
        hit = state["categorization"].get(row.domain)
        assert row.error == ("not_found" if hit is None else hit[0])
    assert jobs.lookup_ip_malicious_job(spark, base).count() == n_ip
    with pytest.raises(ValueError):
        from dnsenrich.operators.lookup import check_record_type
        check_record_type("a")


def _labels(spark, base):
    """id -> least non-null label (code-point order equals UTF-8 byte order)."""
    out = {}
    for r in read_table(spark, base, "category_labels").collect():
        if r.label is not None and (r.id not in out or r.label < out[r.id]):
            out[r.id] = r.label
    return out


def test_labelled_categories(spark, case):
    base, requests, state = case
    names = _labels(spark, base)

    def relabel(ids):
        return None if ids is None else [names.get(i, i) for i in ids]

    ok = {d: v for d, (err, v) in state["categorization"].items() if err is None}
    got = {r.domain: r for r in jobs.label_categories_job(spark, base).collect()}
    assert set(got) == set(ok)
    for d, v in ok.items():
        assert got[d].status == v["status"]
        assert got[d].security_categories == relabel(v["security_categories"])
        assert got[d].content_categories == relabel(v["content_categories"])
    report = {r.request_id: r for r in jobs.report_labelled_categories_job(spark, base).collect()}
    expected = {}
    for r in requests:
        d = _line(r["line"])
        if r["kind"] == "domain" and d in ok:
            v = ok[d]
            expected[r["request_id"]] = (d, str(v["status"] or 0),
                                         ", ".join(relabel(v["security_categories"]) or []),
                                         ", ".join(relabel(v["content_categories"]) or []))
    assert {k: (x.Domain, x.Status, x.SecurityCategories, x.ContentCategories) for k, x in report.items()} == expected
