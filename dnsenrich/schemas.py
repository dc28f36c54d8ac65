"""Explicit schemas of the input tables and of the typed facet tables.

Nothing is inferred: every table is read with one of these schemas so that a
malformed file fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

# ---------------------------------------------------------------- input tables

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

RAW_RESPONSES = T.StructType([
    T.StructField("facet", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("rr_type", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

DNS_OBSERVATIONS = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("seen_on", T.DateType()),
    T.StructField("rr_type", T.StringType()),
    T.StructField("rr_class", T.StringType()),
    T.StructField("ttl", T.LongType()),
    T.StructField("rr", T.StringType()),
])

DNS_QUERIES = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("client", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("qtype", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

NETWORKS = T.StructType([
    T.StructField("prefix", T.StringType()),
    T.StructField("prefix_length", T.IntegerType()),
    T.StructField("asn", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

SUFFIXES = T.StructType([T.StructField("suffix", T.StringType())])

CATEGORY_LABELS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("label", T.StringType()),
])

INPUT_TABLES = {
    "lookup_requests": LOOKUP_REQUESTS,
    "raw_responses": RAW_RESPONSES,
    "dns_observations": DNS_OBSERVATIONS,
    "dns_queries": DNS_QUERIES,
    "networks": NETWORKS,
    "suffixes": SUFFIXES,
    "category_labels": CATEGORY_LABELS,
}

# ---------------------------------------------------------------- facet payloads

COOCCURRENCE = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
RELATED = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("score", T.LongType()),
])
GEO = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("visit_ratio", T.DoubleType()),
])
TAG = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("period", T.StructType([
        T.StructField("begin", T.StringType()),
        T.StructField("end", T.StringType()),
    ])),
])
PERIOD = T.StructType([
    T.StructField("first_seen", T.StringType()),
    T.StructField("last_seen", T.StringType()),
])
RECORD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("ttl", T.LongType()),
    T.StructField("class", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("rr", T.StringType()),
])
DATED_RECORD = T.StructType(PERIOD.fields + RECORD.fields)
LOCATION = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])
MALICIOUS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("id", T.LongType()),
])

SECURITY_FIELDS = [
    ("dga_score", T.DoubleType()), ("perplexity", T.DoubleType()), ("entropy", T.DoubleType()),
    ("securerank2", T.DoubleType()), ("pagerank", T.DoubleType()), ("asn_score", T.DoubleType()),
    ("prefix_score", T.DoubleType()), ("rip_score", T.DoubleType()), ("popularity", T.DoubleType()),
    ("fastflux", T.BooleanType()),
    ("geodiversity", T.ArrayType(GEO)), ("geodiversity_normalized", T.ArrayType(GEO)),
    ("tld_geodiversity", T.ArrayType(GEO)),
    ("geoscore", T.DoubleType()), ("ks_test", T.DoubleType()),
    ("attack", T.StringType()), ("threat_type", T.StringType()),
]

DOMAIN_FEATURE_FIELDS = [
    ("age", T.LongType()), ("ttls_min", T.LongType()), ("ttls_max", T.LongType()),
    ("ttls_mean", T.DoubleType()), ("ttls_median", T.DoubleType()), ("ttls_stddev", T.DoubleType()),
    ("country_codes", T.ArrayType(T.StringType())), ("asns", T.ArrayType(T.LongType())),
    ("prefixes", T.ArrayType(T.StringType())), ("rips", T.LongType()), ("div_rips", T.DoubleType()),
    ("locations", T.ArrayType(LOCATION)), ("geo_distance_sum", T.DoubleType()),
    ("geo_distance_mean", T.DoubleType()), ("non_routable", T.BooleanType()),
    ("mail_exchanger", T.BooleanType()), ("cname", T.BooleanType()), ("ff_candidate", T.BooleanType()),
    ("rips_stability", T.DoubleType()), ("base_domain", T.StringType()), ("is_subdomain", T.BooleanType()),
]

IP_FEATURES = T.StructType([
    T.StructField("rr_count", T.LongType()), T.StructField("ld2_count", T.LongType()),
    T.StructField("ld3_count", T.LongType()), T.StructField("ld2_1_count", T.LongType()),
    T.StructField("ld2_2_count", T.LongType()), T.StructField("div_ld2", T.DoubleType()),
    T.StructField("div_ld3", T.DoubleType()), T.StructField("div_ld2_1", T.DoubleType()),
    T.StructField("div_ld2_2", T.DoubleType()),
])

# Payload columns of every facet table, in table order (key columns, fetched_at
# and error are added around them).
FACET_PAYLOAD = {
    "categorization": [("status", T.LongType()),
                       ("security_categories", T.ArrayType(T.StringType())),
                       ("content_categories", T.ArrayType(T.StringType()))],
    "cooccurrences": [("cooccurrences", T.ArrayType(COOCCURRENCE))],
    "related": [("related", T.ArrayType(RELATED))],
    "security": SECURITY_FIELDS,
    "tags": [("tags", T.ArrayType(TAG))],
    "domain_history": [("periods", T.ArrayType(PERIOD)), ("records", T.ArrayType(DATED_RECORD))]
    + DOMAIN_FEATURE_FIELDS,
    "ip_history": [("rrs", T.ArrayType(RECORD)), ("features", IP_FEATURES)],
    "ip_malicious": [("malicious", T.ArrayType(MALICIOUS))],
}

# Key columns of each facet table.
FACET_KEYS = {
    "categorization": ["domain"],
    "cooccurrences": ["domain"],
    "related": ["domain"],
    "security": ["domain"],
    "tags": ["domain"],
    "domain_history": ["domain", "rr_type"],
    "ip_history": ["ip", "rr_type"],
    "ip_malicious": ["ip"],
}

FACETS = list(FACET_KEYS)
DOMAIN_FACETS = ["categorization", "cooccurrences", "related", "security", "tags", "domain_history"]
IP_FACETS = ["ip_history", "ip_malicious"]
HISTORY_FACETS = ["domain_history", "ip_history"]

# Record types the history lookups accept, exactly and case-sensitively.
RECORD_TYPES = ("A", "NS", "MX", "TXT", "CNAME")


def facet_schema(facet: str) -> T.StructType:
    """Full schema of a stored facet table: keys, payload, fetched_at, error."""
    fields = [T.StructField(k, T.StringType()) for k in FACET_KEYS[facet]]
    fields += [T.StructField(n, t) for n, t in FACET_PAYLOAD[facet]]
    fields += [T.StructField("fetched_at", T.TimestampType()), T.StructField("error", T.StringType())]
    return T.StructType(fields)
