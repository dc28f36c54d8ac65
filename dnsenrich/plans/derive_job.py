"""Jobs that rebuild facets from the DNS logs and enrich requests with them.

``derive_all_facets`` writes related, co-occurrence, security (name entropy
and visitor geography), record-history and IP-history facet tables in the
same shape the ingestion job writes, so enrichment reads them unchanged.  Only
the names on an address, which can be very many, are a table of their own.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsenrich import schemas as S
from dnsenrich.functions import net
from dnsenrich.operators import derive as D
from dnsenrich.plans.facets import facet_path, read_facet, read_facets, write_facet
from dnsenrich.session import scratch_dir, stored
from dnsenrich.sources.domain_list import scan_domain_list
from dnsenrich.sources.tables import read_table

NAMES_PER_ROW = 1000
# Observations that one task groups.
OBSERVATIONS_PER_TASK = 1 << 18


def _obs(spark, base):
    return read_table(spark, base, "dns_observations")


def _queries(spark, base):
    return read_table(spark, base, "dns_queries")


def ttl_statistics_job(spark: SparkSession, base: str) -> DataFrame:
    return D.ttl_statistics(_obs(spark, base))


def hosting_footprint_job(spark: SparkSession, base: str) -> DataFrame:
    return D.hosting_footprint(_obs(spark, base), read_table(spark, base, "networks"))


def geo_spread_job(spark: SparkSession, base: str) -> DataFrame:
    return D.geo_spread(_obs(spark, base), read_table(spark, base, "networks"))


def record_flags_job(spark: SparkSession, base: str) -> DataFrame:
    return D.record_flags(_obs(spark, base))


def base_domains_job(spark: SparkSession, base: str) -> DataFrame:
    return D.base_domains(_obs(spark, base), read_table(spark, base, "suffixes"))


def name_entropy_job(spark: SparkSession, base: str) -> DataFrame:
    return D.name_entropy(_obs(spark, base), read_table(spark, base, "suffixes"))


def ip_name_diversity_job(spark: SparkSession, base: str) -> DataFrame:
    return D.ip_name_diversity(_obs(spark, base), read_table(spark, base, "suffixes"))


def build_rr_periods_job(spark: SparkSession, base: str) -> DataFrame:
    return D.build_rr_periods(_obs(spark, base))


def visitor_geodiversity_job(spark: SparkSession, base: str) -> DataFrame:
    return D.visitor_geodiversity(_queries(spark, base))


def build_related_job(spark: SparkSession, base: str) -> DataFrame:
    return D.build_related(_queries(spark, base))


def build_cooccurrences_job(spark: SparkSession, base: str) -> DataFrame:
    return D.build_cooccurrences(_queries(spark, base))


# ------------------------------------------------------------------ facets from logs

def related_facet(related_rows: DataFrame) -> DataFrame:
    lists = D.ranked_list(related_rows, [("related", "domain"), ("score", "score")], "related", S.RELATED)
    return lists.select("domain", "related", F.lit(None).cast("timestamp").alias("fetched_at"),
                        F.lit(None).cast("string").alias("error"))


def cooccurrences_facet(cooc_rows: DataFrame) -> DataFrame:
    lists = D.ranked_list(cooc_rows, [("cooccurring", "domain"), ("score", "score")], "cooccurrences",
                          S.COOCCURRENCE)
    return lists.select("domain", "cooccurrences", F.lit(None).cast("timestamp").alias("fetched_at"),
                        F.lit(None).cast("string").alias("error"))


def geodiversity_lists(geo_rows: DataFrame) -> DataFrame:
    return D.ranked_list(geo_rows, [("country_code", "country_code"), ("visit_ratio", "visit_ratio")],
                         "geodiversity", S.GEO)


def security_facet(geo_rows: DataFrame, entropy: DataFrame) -> DataFrame:
    """The security facet's log-derivable part: name entropy and visitor geography; other scores null."""
    geo = geodiversity_lists(geo_rows)
    both = geo.join(entropy.select("domain", "entropy"), "domain", "full")
    cols = []
    for name, dtype in S.SECURITY_FIELDS:
        cols.append(F.col(name) if name in ("geodiversity", "entropy") else F.lit(None).cast(dtype).alias(name))
    return both.select("domain", *cols, F.lit(None).cast("timestamp").alias("fetched_at"),
                       F.lit(None).cast("string").alias("error"))


def in_parts(observations: DataFrame, key: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``build(observations)``, for results that each value of ``key`` has by itself.

    A session has a fixed number of shuffle partitions, so their tasks would grow with the observations.  The values of ``key`` are
    therefore dealt over so many parts that a task of any step gets about ``OBSERVATIONS_PER_TASK`` observations.
    """
    partitions = int(observations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = math.ceil(observations.count() / (partitions * OBSERVATIONS_PER_TASK))
    if parts <= 1:
        return build(observations)
    dealt = stored(observations.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")), "observation-parts", "_part")
    return reduce(DataFrame.unionByName, [build(dealt.filter(F.col("_part") == part).drop("_part")) for part in range(parts)])


def _latest(column: str) -> F.Column:
    """The value on the last day seen; of several that day, the one with the greatest TTL."""
    return F.max_by(column, F.struct("seen_on", "ttl", "rr_class"))


def domain_history_facet(observations: DataFrame, networks: DataFrame, suffixes: DataFrame,
                         as_of: dt.date = dt.date(2026, 3, 30)) -> DataFrame:
    """The record-history facet per (domain, rr_type): periods newest first, records and 21 features.

    Hosting, location and flag features describe the whole domain and repeat
    for each of its record types; TTL features are per record type.  The
    service's own scores ``ff_candidate`` and ``rips_stability`` have no
    definition over logs and stay null.
    """
    obs = stored(observations.dropDuplicates(), "distinct-observations")
    periods = D.build_rr_periods(obs)
    ttl_last = (obs.groupBy("domain", "rr_type", "rr")
                .agg(_latest("ttl").alias("ttl"), _latest("rr_class").alias("rr_class")))
    recs = (periods.select("domain", "rr_type", "first_seen", "last_seen", "newest_rank",
                           F.explode("rrs").alias("rr"))
            .join(ttl_last, ["domain", "rr_type", "rr"], "left"))
    record = F.struct(F.col("first_seen").cast("string").alias("first_seen"),
                      F.col("last_seen").cast("string").alias("last_seen"),
                      F.concat(F.col("domain"), F.lit(".")).alias("name"), F.col("ttl"),
                      F.col("rr_class").alias("class"), F.col("rr_type").alias("type"), F.col("rr"))
    history = (recs.groupBy("domain", "rr_type")
               .agg(F.array_sort(F.collect_list(F.struct("newest_rank", "rr", record.alias("r")))).alias("_rs"),
                    F.array_sort(F.collect_set(F.struct("newest_rank", F.col("first_seen").cast("string")
                                                        .alias("first_seen"),
                                                        F.col("last_seen").cast("string").alias("last_seen"))))
                    .alias("_ps")))
    history = history.select(
        "domain", "rr_type",
        F.transform("_ps", lambda p: F.struct(p["first_seen"].alias("first_seen"), p["last_seen"].alias("last_seen")))
        .cast(T.ArrayType(S.PERIOD)).alias("periods"),
        F.transform("_rs", lambda e: e["r"]).cast(T.ArrayType(S.DATED_RECORD)).alias("records"))
    # What the last joins combine is stored first: a task that did all these steps would hold the memory of each at once.
    history = stored(history, "record-histories")
    ttl = D.ttl_statistics(obs).drop("observations")
    hosted = stored(D.hosted_records(obs, networks), "hosted-records")
    host, locations = stored(D.footprints(hosted), "footprints"), D.domain_locations(hosted)
    spread = stored(D.distances(locations).select("domain", "geo_distance_sum", "geo_distance_mean"), "distances")
    places = locations.groupBy("domain").agg(
        F.array_sort(F.collect_list(F.struct("lat", "lon"))).alias("locations"))
    flags = D.record_flags(obs, as_of).withColumn("age", F.col("age").cast("long"))
    bases = stored(D.base_domains(obs, suffixes), "base-domains")
    per_domain = (flags.join(host, "domain", "left").join(spread, "domain", "left")
                  .join(places, "domain", "left")
                  .join(bases.select("domain", "base_domain", "is_subdomain"), "domain", "left"))
    per_domain = stored(per_domain, "domain-features")
    out = history.join(ttl, ["domain", "rr_type"], "left").join(per_domain, "domain", "left")
    cols = [F.col("domain"), F.col("rr_type"), F.col("periods"), F.col("records")]
    for name, dtype in S.DOMAIN_FEATURE_FIELDS:
        cols.append(F.col(name).cast(dtype).alias(name) if name in out.columns
                    else F.lit(None).cast(dtype).alias(name))
    return out.select(*cols, F.lit(None).cast("timestamp").alias("fetched_at"),
                      F.lit(None).cast("string").alias("error"))


def address_names(observations: DataFrame, per_row: int = NAMES_PER_ROW) -> DataFrame:
    """``(ip, part, names)``: the names seen on each address by A records, in rows of about ``per_row`` names.

    A hash of the name picks its part, so neither a row nor a task grows with the names of a busy address.
    """
    valid = (F.col("rr_type") == "A") & net.ipv4_to_long(F.col("rr")).isNotNull()
    seen = stored(observations.filter(valid).groupBy("domain", F.col("rr").alias("ip"))
                  .agg(_latest("ttl").alias("ttl"), _latest("rr_class").alias("class")), "names-by-address")
    parts = F.ceil(F.count(F.lit(1)) / F.lit(per_row)).cast("int").alias("parts")
    busy = stored(seen.groupBy("ip").agg(parts).filter("parts > 1"), "busy-addresses")
    part = F.pmod(F.xxhash64("domain"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    record = F.struct("domain", F.col("ip").alias("name"), "ttl", "class", F.lit("A").alias("type"), F.concat("domain", F.lit(".")).alias("rr"))
    return (seen.join(busy, "ip", "left").select("ip", part, record.alias("record"))
            .groupBy("ip", "part").agg(F.array_sort(F.collect_list("record")).alias("names")))


def address_features(observations: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The IP-history facet for A records without its lists of names: how diverse the names on each address are."""
    features = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.IP_FEATURES.fields])
    return D.ip_name_diversity(observations, suffixes).select(
        "ip", F.lit("A").alias("rr_type"), F.lit(None).cast(T.ArrayType(S.RECORD)).alias("rrs"), features.alias("features"),
        F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("string").alias("error"))


def with_names(features: DataFrame, names: DataFrame, addresses: DataFrame) -> DataFrame:
    """IP-history facet rows with whole lists of names, for the distinct ``addresses`` (column ``ip``) only."""
    lists = (names.join(addresses, "ip", "left_semi").groupBy("ip").agg(F.array_sort(F.flatten(F.collect_list("names"))).alias("_names"))
             .select("ip", F.transform("_names", lambda r: F.struct(*[r[f.name].alias(f.name) for f in S.RECORD.fields]))
                     .cast(T.ArrayType(S.RECORD)).alias("rrs")))
    return features.drop("rrs").join(addresses, "ip", "left_semi").join(lists, "ip").select(*S.facet_schema("ip_history").fieldNames())


def read_ip_history(spark: SparkSession, root: str, addresses: DataFrame) -> DataFrame:
    """The IP-history facet of ``addresses`` from the tables that :func:`derive_all_facets` wrote under ``root``."""
    names = spark.read.parquet(facet_path(root, "ip_names"))
    return with_names(read_facet(spark, root, "ip_history"), names, addresses.select("ip").distinct())


def build_domain_history_facet_job(spark: SparkSession, base: str) -> DataFrame:
    """The record-history facet built from passive DNS, networks and suffixes."""
    networks, suffixes = read_table(spark, base, "networks"), read_table(spark, base, "suffixes")
    return in_parts(_obs(spark, base), "domain", lambda obs: domain_history_facet(obs, networks, suffixes))


def derive_all_facets(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """Write every log-derived facet table under ``out_root``; return row counts per facet.

    The names on each address are a table of their own, in rows of bounded size; :func:`read_ip_history` joins them to the facet.
    """
    obs, queries = _obs(spark, base), _queries(spark, base)
    networks, suffixes = read_table(spark, base, "networks"), read_table(spark, base, "suffixes")
    follows = stored(D.follow_counts(stored(D.query_points(queries), "query-points")), "follow-counts")
    related = D.top_k(follows, "related", D.DEFAULT_TOP_K)
    cooc = D.normalise_top_k(D.both_ways(follows), D.DEFAULT_TOP_K)
    tables = {
        "related": related_facet(related),
        "cooccurrences": cooccurrences_facet(cooc),
        "security": security_facet(D.visitor_geodiversity(queries), D.name_entropy(obs, suffixes)),
        "domain_history": in_parts(obs, "domain", lambda part: domain_history_facet(part, networks, suffixes)),
        "ip_history": in_parts(obs, "rr", lambda part: address_features(part, suffixes)),
    }
    for facet, df in tables.items():
        write_facet(df.select(*S.facet_schema(facet).fieldNames()), out_root, facet)
    write_facet(in_parts(obs, "rr", address_names), out_root, "ip_names")
    written = read_facets(spark, out_root, tables)
    counts = [written[f].agg(F.lit(f).alias("facet"), F.count(F.lit(1)).alias("rows")) for f in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def derive_all_facets_job(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild every log-derived facet into a fresh folder; return row counts per facet."""
    return derive_all_facets(spark, base, scratch_dir(spark, "derive_all_facets"))


def enrich_from_logs(requests: DataFrame, queries: DataFrame) -> DataFrame:
    """``requests`` (``request_id, domain``) with related and co-occurring domains and visitor countries from the log.

    Only pairs with a requested domain are counted.  The lists are stored per requested domain and then joined once, so that Spark
    can split a domain that very many requests name.
    """
    asked = stored(requests.select("domain").distinct(), "requested-domains")
    points = stored(D.query_points(queries), "query-points")
    own = stored(points.join(asked, "domain", "left_semi"), "requested-points")
    after = stored(D.follow_counts_between(own, points), "follow-counts")
    before = D.follow_counts_between(points, own).select(F.col("related").alias("domain"), F.col("domain").alias("related"), "score")
    near = stored(after.unionAll(before), "near-counts")
    related = D.ranked_list(D.top_k(after, "related", D.DEFAULT_TOP_K), [("related", "domain"), ("score", "score")], "related", S.RELATED)
    cooc = D.ranked_list(D.normalise_top_k(near, D.DEFAULT_TOP_K), [("cooccurring", "domain"), ("score", "score")], "cooccurrences", S.COOCCURRENCE)
    geo = geodiversity_lists(D.visitor_geodiversity(queries.join(asked, "domain", "left_semi")))
    lists = asked.join(related, "domain", "left").join(cooc, "domain", "left").join(geo, "domain", "left")
    out = requests.join(stored(lists, "lists-from-logs"), "domain", "left")
    filled = [F.coalesce(F.col(name), F.array().cast(T.ArrayType(element))).alias(name)
              for name, element in (("related", S.RELATED), ("cooccurrences", S.COOCCURRENCE), ("geodiversity", S.GEO))]
    return out.select("request_id", "domain", *filled)


def enrich_from_logs_job(spark: SparkSession, base: str) -> DataFrame:
    """Each domain request with related and co-occurring domains and visitor countries from the log."""
    return enrich_from_logs(scan_domain_list(read_table(spark, base, "lookup_requests")), _queries(spark, base))


def enrich_ips_from_logs(requests: DataFrame, observations: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``requests`` (``request_id, ip``) with the names that passive DNS saw on each address and how diverse they are.

    Only observations of requested addresses are grouped.  An address without any has an empty list and null features.
    """
    asked = stored(requests.select("ip").distinct(), "requested-addresses")
    seen = stored(observations.join(asked, F.col("rr") == F.col("ip"), "left_semi"), "requested-observations")
    facet = stored(with_names(address_features(seen, suffixes), address_names(seen), asked), "names-from-logs")
    rrs = F.coalesce("rrs", F.array().cast(T.ArrayType(S.RECORD))).alias("rrs")
    return requests.join(facet, "ip", "left").select("request_id", "ip", rrs, "features")


def enrich_ips_from_logs_job(spark: SparkSession, base: str) -> DataFrame:
    """Each address request with the names that passive DNS saw on it."""
    requests = scan_domain_list(read_table(spark, base, "lookup_requests"), kind="ip", key_name="ip")
    return enrich_ips_from_logs(requests, _obs(spark, base), read_table(spark, base, "suffixes"))
