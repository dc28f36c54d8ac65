"""Spark facet decoding against a plain-Python statement of the same rules."""

import collections

import pytest

from dnsenrich import schemas as S
from dnsenrich.operators import ingest
from dnsenrich.sources.tables import read_table
from tests import python_decoder as P


def _expected(raw_rows, facet):
    groups = collections.defaultdict(list)
    for r in raw_rows:
        if r["facet"] != facet:
            continue
        k = (r["key"], r["rr_type"]) if facet in S.HISTORY_FACETS else (r["key"],)
        groups[k].append(r)
    out = {}
    for k, rows in groups.items():
        r = P.newest(rows)
        ok = r["error"] is None and r["http_status"] == 200
        value = P.decode(facet, r["key"], r["body"]) if ok else P.FAIL
        if value is P.FAIL:
            out[k] = (r["error"] or "undecodable", None)
        else:
            out[k] = (None, value)
    return out


def _actual_payload(facet, row):
    if facet == "categorization":
        return {n: row[n] for n in ("status", "security_categories", "content_categories")}
    if facet in ("cooccurrences", "related"):
        return {"list": [(x["domain"], x["score"]) for x in row[facet]]}
    if facet == "security":
        out = {n: row[n] for n in P.SECURITY_NUMS + ["fastflux", "attack", "threat_type"]}
        for g in ("geodiversity", "geodiversity_normalized", "tld_geodiversity"):
            out[g] = None if row[g] is None else [(x["country_code"], x["visit_ratio"]) for x in row[g]]
        return out
    if facet == "tags":
        return {"tags": [{"url": t["url"], "category": t["category"],
                          "period": None if t["period"] is None else t["period"].asDict()} for t in row["tags"]]}
    if facet == "domain_history":
        out = {n: row[n] for n, _ in P.DOMAIN_FEATURES}
        out["locations"] = None if row["locations"] is None else [(p["lat"], p["lon"]) for p in row["locations"]]
        out["periods"] = None if row["periods"] is None else [p.asDict() for p in row["periods"]]
        out["records"] = None if row["records"] is None else [r.asDict() for r in row["records"]]
        return out
    if facet == "ip_history":
        return {"rrs": None if row["rrs"] is None else [r.asDict() for r in row["rrs"]],
                "features": None if row["features"] is None else row["features"].asDict()}
    if facet == "ip_malicious":
        return {"malicious": [m.asDict() for m in row["malicious"]]}
    raise ValueError(facet)


@pytest.mark.parametrize("facet", S.FACETS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_facet_matches_python_rules(spark, request, facet, folder):
    base = request.getfixturevalue(folder)
    raw = read_table(spark, base, "raw_responses")
    expected = _expected([r.asDict() for r in raw.collect()], facet)
    table = ingest.ingest_facet(raw, facet).collect()
    keys = S.FACET_KEYS[facet]
    actual = {tuple(r[k] for k in keys): r for r in table}
    assert set(actual) == set(expected)
    for k, (err, value) in expected.items():
        row = actual[k]
        assert row["error"] == err, (k, row["error"], err)
        if err is None:
            assert _actual_payload(facet, row) == value, k
