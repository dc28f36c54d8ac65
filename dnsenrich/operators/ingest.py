"""Decode raw service responses into the eight typed facet tables.

Each facet table holds one row per lookup key (and record type for the two
history facets): the newest response for that key, decoded with a strict JSON
shape.  A response that failed, came back with a status other than 200, or does
not have its facet's shape leaves a row whose payload is null and whose
``error`` says why, so a lookup against the table can tell "failed" from
"never fetched".  :func:`quarantine_responses` sets every failing response
aside with its reason.

The newest response is chosen by a grouped ``max_by`` keyed on
``(fetched_at, body)``: a partial aggregate runs before the shuffle, so repeated
fetches of a hot key collapse map-side, and only the winning body is decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsenrich import schemas as S
from dnsenrich.functions import json_shape as J

_STR = J.Scalar("string", "string")
_INT = J.Scalar("integer", "bigint")
_NUM = J.Scalar("number", "double")
_BOOL = J.Scalar("boolean", "boolean")
_REQ_STR = J.Scalar("string", "string", nullable=False, required=True)
_REQ_NUM = J.Scalar("number", "double", nullable=False, required=True)
_REQ_TRUNC = J.Scalar("number", "bigint", nullable=False, required=True)

_RECORD = J.Object((("name", _STR), ("ttl", _INT), ("class", _STR), ("type", _STR), ("rr", _STR)),
                   nullable=False)
_GEO_LIST = J.Array(J.Pair(("country_code", "visit_ratio"), (_REQ_STR, _REQ_NUM)), nullable=False)

def _spark_to_shape(dtype: T.DataType):
    """Shape for a features member typed as in the facet schema."""
    if isinstance(dtype, T.LongType):
        return _INT
    if isinstance(dtype, T.DoubleType):
        return _NUM
    if isinstance(dtype, T.StringType):
        return _STR
    if isinstance(dtype, T.BooleanType):
        return _BOOL
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        if isinstance(elem, T.StructType):
            return J.Array(J.Object(tuple((f.name, _spark_to_shape(f.dataType)) for f in elem.fields),
                                    nullable=False))
        return J.Array(_spark_to_shape(elem))
    raise TypeError(dtype)


_DOMAIN_FEATURES = J.Object(tuple((n, _spark_to_shape(t)) for n, t in S.DOMAIN_FEATURE_FIELDS))
_IP_FEATURES = J.Object(tuple((f.name, _spark_to_shape(f.dataType)) for f in S.IP_FEATURES.fields))


def _empty(dtype: T.DataType) -> Column:
    return F.array().cast(dtype)


# Body shapes, one per facet.  Categorization is special: its record sits
# under a member named exactly like the key, so its shape applies to that member.
SHAPES = {
    "categorization": J.Object((("status", _INT),
                                ("security_categories", J.Array(_STR)),
                                ("content_categories", J.Array(_STR))),
                               nullable=False, required=True),
    "cooccurrences": J.Object((
        ("pfs2", J.Absent(J.Array(J.Pair(("domain", "score"), (_REQ_STR, _REQ_NUM)), nullable=False),
                          T.ArrayType(S.COOCCURRENCE))),
    ), nullable=False, required=True),
    "related": J.Object((
        ("tb1", J.Absent(J.Array(J.Pair(("domain", "score"), (_REQ_STR, _REQ_TRUNC)), nullable=False),
                         T.ArrayType(S.RELATED))),
    ), nullable=False, required=True),
    "security": J.Object(tuple(
        (n, _GEO_LIST if isinstance(t, T.ArrayType) else _spark_to_shape(t)) for n, t in S.SECURITY_FIELDS
    ), nullable=False, required=True),
    "tags": J.Array(J.Object((("url", _STR), ("category", _STR),
                              ("period", J.Object((("begin", _STR), ("end", _STR))))),
                             nullable=False),
                    nullable=False, required=True),
    "domain_history": J.Object((
        ("rrs_tf", J.Array(J.Object((("first_seen", _STR), ("last_seen", _STR), ("rrs", J.Array(_RECORD))),
                                    nullable=False))),
        ("features", _DOMAIN_FEATURES),
    ), nullable=False, required=True),
    "ip_history": J.Object((("rrs", J.Array(_RECORD)), ("features", _IP_FEATURES)),
                           nullable=False, required=True),
    "ip_malicious": J.Array(J.Object((("name", _STR), ("id", _INT)), nullable=False),
                            nullable=False, required=True),
}


def decode_body(facet: str, parsed: Column, key: Column, body: Column) -> tuple[Column, Column]:
    """``(value, ok)`` of a parsed body for ``facet``; ``key`` locates the categorization record."""
    if facet == "categorization":
        record = F.try_element_at(J.as_object_map(parsed), key)
        return J.decode_body(record, SHAPES[facet], body)
    return J.decode_body(parsed, SHAPES[facet], body)


_BUILT: dict = {}


def _built(name: str, build):
    """Expression trees are built once per Spark application and reused by every plan.

    Building a facet decoder issues thousands of calls into the JVM; the finished
    Column only refers to columns by name, so any DataFrame can reuse it.
    """
    from pyspark import SparkContext
    sc = SparkContext._active_spark_context
    key = (sc.applicationId if sc is not None else None, name)
    if key not in _BUILT:
        _BUILT[key] = build()
    return _BUILT[key]


def _payload_columns(facet: str, value: Column) -> list[Column]:
    """Facet payload columns, in table order, from a decoded value."""
    if facet == "categorization":
        return [value["status"].alias("status"),
                value["security_categories"].alias("security_categories"),
                value["content_categories"].alias("content_categories")]
    if facet == "cooccurrences":
        return [value["pfs2"].cast(T.ArrayType(S.COOCCURRENCE)).alias("cooccurrences")]
    if facet == "related":
        return [value["tb1"].cast(T.ArrayType(S.RELATED)).alias("related")]
    if facet == "security":
        return [value[n].cast(t).alias(n) for n, t in S.SECURITY_FIELDS]
    if facet == "tags":
        return [value.cast(T.ArrayType(S.TAG)).alias("tags")]
    if facet == "domain_history":
        periods = F.transform(value["rrs_tf"], lambda p: F.struct(p["first_seen"].alias("first_seen"),
                                                                    p["last_seen"].alias("last_seen")))
        records = F.flatten(F.transform(
            value["rrs_tf"],
            lambda p: F.transform(
                F.coalesce(p["rrs"], _empty(T.ArrayType(S.RECORD))),
                lambda r: F.struct(p["first_seen"].alias("first_seen"), p["last_seen"].alias("last_seen"),
                                   *[r[f.name].alias(f.name) for f in S.RECORD.fields]))))
        feats = value["features"]
        return ([periods.cast(T.ArrayType(S.PERIOD)).alias("periods"),
                 records.cast(T.ArrayType(S.DATED_RECORD)).alias("records")]
                + [feats[n].cast(t).alias(n) for n, t in S.DOMAIN_FEATURE_FIELDS])
    if facet == "ip_history":
        return [value["rrs"].cast(T.ArrayType(S.RECORD)).alias("rrs"),
                value["features"].cast(S.IP_FEATURES).alias("features")]
    if facet == "ip_malicious":
        return [value.cast(T.ArrayType(S.MALICIOUS)).alias("malicious")]
    raise ValueError(f"unknown facet {facet}")


def newest_responses(raw: DataFrame, facet: str) -> DataFrame:
    """One response per lookup key of ``facet``: latest ``fetched_at``, ties to the greater body.

    Body order is binary (UTF-8 byte) order and a null body ranks lowest, which
    is how Spark orders struct fields inside ``max_by``.
    """
    keys = ["key", "rr_type"] if facet in S.HISTORY_FACETS else ["key"]
    newest = F.max_by(F.struct("fetched_at", "http_status", "body", "error"), F.struct("fetched_at", "body"))
    return (raw.filter(F.col("facet") == facet)
            .groupBy(*keys)
            .agg(newest.alias("r"))
            .select(*keys, "r.fetched_at", "r.http_status", "r.body", "r.error"))


def newest_per_moment(responses: DataFrame) -> DataFrame:
    """Of the responses of one facet that were fetched for a key at the same moment, the one that counts: the greatest body."""
    chosen = F.max_by(F.struct("http_status", "body", "error"), F.struct("body"))
    return (responses.groupBy("key", "fetched_at").agg(chosen.alias("r"))
            .select("key", "fetched_at", "r.http_status", "r.body", "r.error"))


def newest_per_lookup(rows: DataFrame) -> DataFrame:
    """One response per ``(facet, key, rr_type)`` over all facets in a single grouped pass.

    The winner is the one :func:`newest_responses` picks; because that choice is
    a maximum, reducing these rows again by ``key`` alone gives the same
    result as reducing the raw rows, which is how the facets keyed without a
    record type are read from it.
    """
    newest = F.max_by(F.struct("fetched_at", "http_status", "body", "error"), F.struct("fetched_at", "body"))
    return (rows.groupBy("facet", "key", "rr_type").agg(newest.alias("r"))
            .select("facet", "key", "rr_type", "r.fetched_at", "r.http_status", "r.body", "r.error"))


def facet_from_newest(newest: DataFrame, facet: str) -> DataFrame:
    """The typed table of ``facet`` from a :func:`newest_per_lookup` frame (or a stored copy of it)."""
    rows = newest.filter(F.col("facet") == facet)
    if facet not in S.HISTORY_FACETS:
        rows = newest_responses(rows, facet)
    return decode_responses(rows, facet)


def _shape(facet: str) -> tuple[Column, Column]:
    """Cached ``(value, ok)`` of ``facet`` over the columns ``_v`` (parsed body), ``key`` and ``body``."""
    return _built(f"shape:{facet}", lambda: decode_body(facet, F.col("_v"), F.col("key"), F.col("body")))


def decode_responses(responses: DataFrame, facet: str, *others: str) -> DataFrame:
    """Decode a frame of responses (key, [rr_type], fetched_at, http_status, body, error) into facet rows.

    Columns named in ``others`` stay as they are, after the keys.
    """
    key_names = S.FACET_KEYS[facet]
    keys = ["key"] + (["rr_type"] if len(key_names) == 2 else []) + list(others)
    staged = responses.select(*keys, "fetched_at", "http_status", "error", "body",
                              J.parse(F.col("body")).alias("_v"))

    def build():
        value, ok = _shape(facet)
        fetched_ok = F.col("error").isNull() & F.coalesce(F.col("http_status") == 200, F.lit(False))
        cols = _payload_columns(facet, F.col("_value"))
        names = [n for n, _ in S.FACET_PAYLOAD[facet]]
        payload = [F.when(F.col("_ok"), c).alias(n) for c, n in zip(cols, names)]
        error = F.when(F.col("_ok"), F.lit(None).cast("string")).otherwise(
            F.coalesce(F.col("error"), F.lit("undecodable")))
        return (fetched_ok & F.col("_v").isNotNull() & ok).alias("_ok"), value.alias("_value"), payload, error

    ok_col, value_col, payload, error = _built(f"decode:{facet}", build)
    decoded = staged.select(*keys, "fetched_at", "error", ok_col, value_col)
    return decoded.select(F.col("key").alias(key_names[0]), *keys[1:], *payload, "fetched_at",
                          error.alias("error"))


def ingest_facet(raw: DataFrame, facet: str) -> DataFrame:
    """The typed facet table of ``facet`` built from raw responses."""
    return decode_responses(newest_responses(raw, facet), facet)


def failure_reason() -> Column:
    """Why one response cannot serve as a lookup result, or null when it can.

    Reads the columns ``facet``, ``key``, ``http_status``, ``body``, ``error``
    and ``_v`` (the parsed body); a facet outside the eight always fails.
    """
    def build():
        facet = F.col("facet")
        shape_ok = F.lit(False)
        for f in reversed(S.FACETS):
            shape_ok = F.when(facet == f, _shape(f)[1]).otherwise(shape_ok)
        http_status, body, error = F.col("http_status"), F.col("body"), F.col("error")
        return (F.when(error.isNotNull(), error)
                .when(~F.coalesce(http_status == 200, F.lit(False)),
                      F.concat(F.lit("http_"), F.coalesce(http_status.cast("string"), F.lit("null"))))
                .when(body.isNull() | (body == ""), F.lit("empty"))
                .when(F.col("_v").isNull() | ~shape_ok, F.lit("undecodable")))
    return _built("failure_reason", build)


def quarantine_responses(raw: DataFrame) -> DataFrame:
    """Every distinct raw response that cannot serve as a lookup result, with its reason.

    Each row is judged on its own, newest or not.  The reason is computed
    row-locally first, so only the failing few percent reach the shuffle that
    removes exact repeats.
    """
    staged = raw.select("*", J.parse(F.col("body")).alias("_v"))
    reason = failure_reason()
    failing = staged.select(*S.RAW_RESPONSES.fieldNames(), reason.alias("reason")).filter(
        F.col("reason").isNotNull())
    return (failing.dropDuplicates(S.RAW_RESPONSES.fieldNames())
            .select("facet", "key", "rr_type", "fetched_at", "http_status", "body", "reason"))


BULK_BODY = "map<string, struct<status: bigint, security_categories: array<string>, content_categories: array<string>>>"


def decode_bulk_categorization(bodies: DataFrame) -> DataFrame:
    """One row per member of each bulk body, with the other columns of ``bodies`` first.

    A ``body`` is a JSON object that answers for many domains: each member is named like a domain and holds its ``status`` and
    category lists.  Absent fields are null.  A null or undecodable body gives no rows.
    """
    others = [c for c in bodies.columns if c != "body"]
    members = bodies.select(*others, F.explode(F.from_json("body", BULK_BODY)).alias("domain", "answer"))
    return members.select(*others, "domain", "answer.*")


def categorizations_from_bulk(responses: DataFrame) -> DataFrame:
    """``domain, status, security_categories, content_categories, error`` for every domain that bulk ``responses`` asked for.

    A domain that its answer leaves out has the error ``not_found``, and all domains of a failed request have that request's error.
    """
    asked = responses.select("error", F.from_json("body", BULK_BODY).alias("answers"), F.explode("domains").alias("domain"))
    answer = F.try_element_at("answers", F.col("domain"))
    missing = F.when(F.col("answers").isNull(), "undecodable").when(~F.map_contains_key("answers", F.col("domain")), "not_found")
    return asked.select("domain", answer.alias("answer"), F.coalesce("error", missing).alias("error")).select("domain", "answer.*", "error")
