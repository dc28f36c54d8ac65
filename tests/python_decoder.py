"""A plain-Python statement of the response decoding rules, used to check the Spark decoders.

It works one body at a time on the driver and is only meant for small test
tables.
"""

from __future__ import annotations

import json

FAIL = object()


def _reject_constant(name):
    raise ValueError(name)


def parse(body):
    if body is None or body == "":
        return FAIL
    try:
        return json.loads(body, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return FAIL


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v):
    return (isinstance(v, (int, float))) and not isinstance(v, bool)


def scalar(obj, name, kind):
    """Value of an optional scalar member, or FAIL; absent and null read as None."""
    if name not in obj or obj[name] is None:
        return None
    v = obj[name]
    ok = {"int": is_int, "num": is_num, "str": lambda x: isinstance(x, str),
          "bool": lambda x: isinstance(x, bool)}[kind](v)
    if not ok:
        return FAIL
    return float(v) if kind == "num" else v


def str_list(obj, name, elem="str"):
    if name not in obj or obj[name] is None:
        return None
    v = obj[name]
    if not isinstance(v, list):
        return FAIL
    out = []
    for x in v:
        if x is None:
            out.append(None)
        elif elem == "str" and isinstance(x, str):
            out.append(x)
        elif elem == "int" and is_int(x):
            out.append(x)
        else:
            return FAIL
    return out


def pairs(v, num_kind):
    if not isinstance(v, list):
        return FAIL
    out = []
    for p in v:
        if not isinstance(p, list) or len(p) < 2 or not isinstance(p[0], str) or not is_num(p[1]):
            return FAIL
        score = float(p[1]) if num_kind == "num" else int(p[1])
        out.append((p[0], score))
    return out


def obj_fields(o, spec):
    """spec: list of (name, kind); returns dict or FAIL."""
    out = {}
    for name, kind in spec:
        if kind in ("int", "num", "str", "bool"):
            v = scalar(o, name, kind)
        elif kind == "strlist":
            v = str_list(o, name)
        elif kind == "intlist":
            v = str_list(o, name, "int")
        elif kind == "locs":
            v = None
            if name in o and o[name] is not None:
                if not isinstance(o[name], list):
                    return FAIL
                v = []
                for x in o[name]:
                    if not isinstance(x, dict):
                        return FAIL
                    f = obj_fields(x, [("lat", "num"), ("lon", "num")])
                    if f is FAIL:
                        return FAIL
                    v.append((f["lat"], f["lon"]))
        else:
            raise ValueError(kind)
        if v is FAIL:
            return FAIL
        out[name] = v
    return out


RECORD = [("name", "str"), ("ttl", "int"), ("class", "str"), ("type", "str"), ("rr", "str")]
SECURITY_NUMS = ["dga_score", "perplexity", "entropy", "securerank2", "pagerank", "asn_score", "prefix_score",
                 "rip_score", "popularity", "geoscore", "ks_test"]
DOMAIN_FEATURES = [("age", "int"), ("ttls_min", "int"), ("ttls_max", "int"), ("ttls_mean", "num"),
                   ("ttls_median", "num"), ("ttls_stddev", "num"), ("country_codes", "strlist"),
                   ("asns", "intlist"), ("prefixes", "strlist"), ("rips", "int"), ("div_rips", "num"),
                   ("locations", "locs"), ("geo_distance_sum", "num"), ("geo_distance_mean", "num"),
                   ("non_routable", "bool"), ("mail_exchanger", "bool"), ("cname", "bool"),
                   ("ff_candidate", "bool"), ("rips_stability", "num"), ("base_domain", "str"),
                   ("is_subdomain", "bool")]
IP_FEATURES = [("rr_count", "int"), ("ld2_count", "int"), ("ld3_count", "int"), ("ld2_1_count", "int"),
               ("ld2_2_count", "int"), ("div_ld2", "num"), ("div_ld3", "num"), ("div_ld2_1", "num"),
               ("div_ld2_2", "num")]


def _records(v):
    if v is None:
        return None
    if not isinstance(v, list):
        return FAIL
    out = []
    for r in v:
        if not isinstance(r, dict):
            return FAIL
        f = obj_fields(r, RECORD)
        if f is FAIL:
            return FAIL
        out.append(f)
    return out


def decode(facet, key, body):
    """Decoded payload dict, or FAIL."""
    doc = parse(body)
    if doc is FAIL:
        return FAIL
    if facet == "categorization":
        if not isinstance(doc, dict) or not isinstance(doc.get(key), dict):
            return FAIL
        return obj_fields(doc[key], [("status", "int"), ("security_categories", "strlist"),
                                     ("content_categories", "strlist")])
    if facet in ("cooccurrences", "related"):
        member = "pfs2" if facet == "cooccurrences" else "tb1"
        if not isinstance(doc, dict):
            return FAIL
        if member not in doc:
            return {"list": []}
        ps = pairs(doc[member], "num" if facet == "cooccurrences" else "trunc")
        return FAIL if ps is FAIL else {"list": ps}
    if facet == "security":
        if not isinstance(doc, dict):
            return FAIL
        out = obj_fields(doc, [(n, "num") for n in SECURITY_NUMS] + [("fastflux", "bool"), ("attack", "str"),
                                                                     ("threat_type", "str")])
        if out is FAIL:
            return FAIL
        for g in ("geodiversity", "geodiversity_normalized", "tld_geodiversity"):
            if g not in doc:
                out[g] = None
                continue
            ps = pairs(doc[g], "num")
            if ps is FAIL:
                return FAIL
            out[g] = ps
        return out
    if facet == "tags":
        if not isinstance(doc, list):
            return FAIL
        out = []
        for t in doc:
            if not isinstance(t, dict):
                return FAIL
            f = obj_fields(t, [("url", "str"), ("category", "str")])
            if f is FAIL:
                return FAIL
            period = t.get("period")
            if period is None:
                f["period"] = None
            elif isinstance(period, dict):
                pf = obj_fields(period, [("begin", "str"), ("end", "str")])
                if pf is FAIL:
                    return FAIL
                f["period"] = pf
            else:
                return FAIL
            out.append(f)
        return {"tags": out}
    if facet == "domain_history":
        if not isinstance(doc, dict):
            return FAIL
        periods = doc.get("rrs_tf")
        records = None
        plist = None
        if periods is not None:
            if not isinstance(periods, list):
                return FAIL
            plist, records = [], []
            for p in periods:
                if not isinstance(p, dict):
                    return FAIL
                d = obj_fields(p, [("first_seen", "str"), ("last_seen", "str")])
                if d is FAIL:
                    return FAIL
                rs = _records(p.get("rrs"))
                if rs is FAIL:
                    return FAIL
                plist.append(d)
                for r in rs or []:
                    records.append(dict(d, **r))
        feats = doc.get("features")
        if feats is None:
            f = {n: None for n, _ in DOMAIN_FEATURES}
        elif isinstance(feats, dict):
            f = obj_fields(feats, DOMAIN_FEATURES)
            if f is FAIL:
                return FAIL
        else:
            return FAIL
        return dict(f, periods=plist, records=records)
    if facet == "ip_history":
        if not isinstance(doc, dict):
            return FAIL
        rs = _records(doc.get("rrs"))
        if rs is FAIL:
            return FAIL
        feats = doc.get("features")
        if feats is None:
            f = None
        elif isinstance(feats, dict):
            f = obj_fields(feats, IP_FEATURES)
            if f is FAIL:
                return FAIL
        else:
            return FAIL
        return {"rrs": rs, "features": f}
    if facet == "ip_malicious":
        if not isinstance(doc, list):
            return FAIL
        out = []
        for m in doc:
            if not isinstance(m, dict):
                return FAIL
            f = obj_fields(m, [("name", "str"), ("id", "int")])
            if f is FAIL:
                return FAIL
            out.append(f)
        return {"malicious": out}
    return FAIL


def newest(rows):
    """Newest response of a group: latest fetched_at, ties to the greater body (UTF-8 bytes, null lowest)."""
    def rank(r):
        b = r["body"]
        return (r["fetched_at"], b is not None, (b or "").encode("utf-8"))
    return max(rows, key=rank)
