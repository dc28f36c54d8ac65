"""Facets derived from the user's own DNS logs.

Passive DNS observations give record-history periods, TTL statistics, hosting
footprint, geographic spread, record flags and per-IP name diversity; the
resolver query log gives visitor geography and related / co-occurring domains.
Every operator is a grouped aggregation or a bounded window, built so that one
hot domain, client or address holding a large share of the rows is split by
partial aggregation or AQE rather than landing whole in one task.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsenrich.functions import names as N
from dnsenrich.functions import net
from dnsenrich.session import stored

DEFAULT_WITHIN_SECONDS = 30 * 60
DEFAULT_TOP_K = 10
# Points of one client and time slice that are compared one by one.
PAIR_BLOCK = 64
# Points of one client and time bucket beyond which its first domains are dealt over several pieces.
PAIR_PIECE = 1 << 16
# Rows of pairs that one task sums or ranks.
PAIRS_PER_TASK = 1 << 20
# Pieces over which the partners of one domain are dealt.
PARTNER_PIECES = 4
DEFAULT_MAX_GAP_DAYS = 3
EARTH_RADIUS_KM = 6371.0
# Addresses whose ranges are searched in one piece.
ADDRESS_BLOCK = 1 << 16


# ------------------------------------------------------------------ passive DNS

def ttl_statistics(observations: DataFrame) -> DataFrame:
    """TTL minimum, maximum, mean, median and population deviation per (domain, rr_type).

    Distinct rows weigh one each.  All aggregates are partial-aggregatable (the
    exact median keeps a value-to-count map, bounded by the distinct TTLs).
    """
    distinct = observations.dropDuplicates()
    return (distinct.groupBy("domain", "rr_type")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.min("ttl").alias("ttls_min"),
                 F.max("ttl").alias("ttls_max"),
                 F.avg("ttl").alias("ttls_mean"),
                 F.median("ttl").cast("double").alias("ttls_median"),
                 F.stddev_pop("ttl").alias("ttls_stddev")))


def a_records(observations: DataFrame) -> DataFrame:
    """Distinct ``(domain, ip, address)`` of rows with rr_type exactly 'A' and a dotted-quad rr."""
    return (observations.filter(F.col("rr_type") == "A")
            .select("domain", F.col("rr").alias("ip"), net.ipv4_to_long(F.col("rr")).alias("address"))
            .filter(F.col("address").isNotNull())
            .dropDuplicates(["domain", "ip"]))


def _longest_prefixes(addresses: DataFrame, nets: DataFrame) -> DataFrame:
    """Each ``address`` with the rows of ``nets`` of its longest prefix, found by an equi-join for each possible length."""
    lengths = F.explode(F.sequence(F.lit(0), F.lit(32))).alias("prefix_length")
    candidates = addresses.select("address", lengths).withColumn("_key", net.network_key(F.col("address"), F.col("prefix_length")))
    matched = candidates.join(nets, ["prefix_length", "_key"]).drop("_key")
    return (matched.withColumn("_best", F.max("prefix_length").over(Window.partitionBy("address")))
            .filter(F.col("prefix_length") == F.col("_best")).drop("_best"))


def disjoint_ranges(networks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nested prefixes cut into ranges that don't overlap: the ranges' ``start``, and the networks rows of each that has any.

    A range reaches to the next start.  Ranges are also cut at every 65,536th address, so that each such block of addresses can be
    worked on by itself.
    """
    nets = networks.filter(F.col("prefix_length").between(0, 32)).withColumn("_key", net.network_key(net.prefix_network(F.col("prefix")), F.col("prefix_length")))
    nets = nets.filter(F.col("_key").isNotNull()).select("prefix", "prefix_length", "asn", "country_code", "lat", "lon", "_key")
    first = F.call_function("shiftleft", F.col("_key"), F.lit(32) - F.col("prefix_length"))
    edges = nets.select("prefix_length", first.alias("first")).distinct()
    edges = edges.withColumn("end", F.col("first") + F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(32) - F.col("prefix_length")))
    blocks = edges.select("first", F.explode(F.sequence(F.col("first") - F.pmod("first", F.lit(ADDRESS_BLOCK)), F.col("end") - 1, F.lit(ADDRESS_BLOCK).cast("long"))).alias("block"))
    starts = blocks.select(F.greatest("first", "block").alias("address")).unionAll(edges.select("end")).distinct()
    return starts.withColumnRenamed("address", "start"), _longest_prefixes(starts, nets).withColumnRenamed("address", "start")


def address_networks(addresses: DataFrame, networks: DataFrame) -> DataFrame:
    """Longest-prefix match: each distinct address with the networks rows of its longest containing prefix.

    Addresses and the starts of :func:`disjoint_ranges` are sorted together, and each address belongs to the last start before it: one
    row per address, however many prefix lengths there are.  Addresses no prefix contains are absent.
    """
    starts, of_range = disjoint_ranges(networks)
    none = F.lit(None).cast("long")
    events = addresses.select("address").distinct().select("address", none.alias("start")).unionAll(starts.select("start", "start"))
    in_order = Window.partitionBy(F.shiftright("address", 16)).orderBy("address", F.col("start").isNull())
    placed = events.select("address", F.col("start").isNull().alias("asked"), F.last("start", ignorenulls=True).over(in_order).alias("start"))
    return placed.filter("asked").join(of_range, "start").select("address", "prefix", "prefix_length", "asn", "country_code", "lat", "lon")


def hosted_records(observations: DataFrame, networks: DataFrame) -> DataFrame:
    """Each domain's addresses with their networks rows (null if none): ``domain, ip, prefix, asn, country_code, lat, lon``.

    The networks of addresses are stored first, so that Spark can split an address that very many domains share.
    """
    recs = a_records(observations)
    matched = stored(address_networks(recs, networks), "address-networks")
    return recs.join(matched, "address", "left").select("domain", "ip", "prefix", "asn", "country_code", "lat", "lon")


def footprints(hosted: DataFrame) -> DataFrame:
    """Per domain of :func:`hosted_records`: distinct addresses, their prefixes, origin ASNs and countries."""
    return (hosted.groupBy("domain")
            .agg(F.count_distinct("ip").alias("rips"),
                 F.array_sort(F.collect_set("prefix")).alias("prefixes"),
                 F.array_sort(F.collect_set("asn")).alias("asns"),
                 F.array_sort(F.collect_set("country_code")).alias("country_codes"))
            .withColumn("div_rips", F.size("prefixes") / F.col("rips"))
            .select("domain", "rips", "prefixes", "asns", "country_codes", "div_rips"))


def hosting_footprint(observations: DataFrame, networks: DataFrame) -> DataFrame:
    """Per domain with A records: distinct addresses, their prefixes, origin ASNs and countries."""
    return footprints(hosted_records(observations, networks))


def _haversine(a: Column, b: Column) -> Column:
    lat1, lon1 = F.radians(a["lat"]), F.radians(a["lon"])
    lat2, lon2 = F.radians(b["lat"]), F.radians(b["lon"])
    h = (F.pow(F.sin((lat2 - lat1) / 2), 2)
         + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(h))


def domain_locations(hosted: DataFrame) -> DataFrame:
    """Distinct ``(domain, lat, lon)`` of :func:`hosted_records`."""
    return hosted.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("domain", "lat", "lon").distinct()


def geo_spread(observations: DataFrame, networks: DataFrame) -> DataFrame:
    """Distinct hosting locations per domain and the haversine distance sum and mean over their pairs."""
    return distances(domain_locations(hosted_records(observations, networks)))


def distances(locs: DataFrame, block_size: int = 256) -> DataFrame:
    """Per domain the number of its locations and the haversine distance sum and mean over their pairs.

    The pair sum is computed block-wise: a domain's locations are hashed into
    blocks of about ``block_size``, blocks are paired within the domain
    (``i <= j``), and each block pair sums its distances with higher-order
    functions.  No row per location pair is ever produced, and a domain with
    many locations spreads over many tasks.
    """
    counts = locs.groupBy("domain").agg(F.count(F.lit(1)).alias("locations"))
    blocked = (locs.join(counts, "domain")
               .withColumn("_blocks", F.ceil(F.col("locations") / F.lit(block_size)))
               .withColumn("_block", F.pmod(F.xxhash64("lat", "lon"), F.col("_blocks")))
               .groupBy("domain", "_block")
               .agg(F.collect_list(F.struct("lat", "lon")).alias("_pts")))
    left = blocked.select("domain", F.col("_block").alias("_bi"), F.col("_pts").alias("_pi"))
    right = blocked.select(F.col("domain").alias("_d2"), F.col("_block").alias("_bj"), F.col("_pts").alias("_pj"))
    pairs = left.join(right, (left["domain"] == right["_d2"]) & (left["_bi"] <= right["_bj"]))
    zero = F.lit(0.0).cast("double")

    def cross_sum(pi: Column, pj: Column) -> Column:
        return F.aggregate(pi, zero, lambda acc, a: acc + F.aggregate(pj, zero, lambda s, b: s + _haversine(a, b)))

    def inner_sum(pi: Column) -> Column:
        idx = F.sequence(F.lit(0), F.size(pi) - 1)
        return F.aggregate(idx, zero, lambda acc, i: acc + F.aggregate(
            F.slice(pi, i + 2, F.size(pi)), zero, lambda s, b: s + _haversine(F.get(pi, i), b)))

    block_sum = F.when(F.col("_bi") == F.col("_bj"), inner_sum(F.col("_pi"))).otherwise(
        cross_sum(F.col("_pi"), F.col("_pj")))
    sums = pairs.groupBy("domain").agg(F.sum(block_sum).alias("geo_distance_sum"))
    return (counts.join(sums, "domain")
            .select("domain", "locations", "geo_distance_sum",
                    (F.col("geo_distance_sum") / F.col("locations")).alias("geo_distance_mean")))


def record_flags(observations: DataFrame, as_of: dt.date | str = dt.date(2026, 3, 30)) -> DataFrame:
    """Per domain: days since first seen, and whether any private address, MX or CNAME was seen.

    Duplicates cannot change a minimum or a logical or, so no de-duplication
    shuffle is needed.
    """
    as_of_col = F.lit(as_of).cast("date")
    address = net.ipv4_to_long(F.col("rr"))
    private_a = (F.col("rr_type") == "A") & address.isNotNull() & net.is_non_routable(address)
    return (observations.groupBy("domain")
            .agg(F.datediff(as_of_col, F.min("seen_on")).alias("age"),
                 F.coalesce(F.bool_or(private_a), F.lit(False)).alias("non_routable"),
                 F.coalesce(F.bool_or(F.col("rr_type") == "MX"), F.lit(False)).alias("mail_exchanger"),
                 F.coalesce(F.bool_or(F.col("rr_type") == "CNAME"), F.lit(False)).alias("cname")))


def base_domains(domains: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Per distinct name: its longest public suffix, registered base domain and subdomain flag.

    Each name's label tails are the candidate suffixes; an equi-join with the
    suffix table and a per-name minimum of the tail position pick the longest match.
    """
    names = domains.select("domain").distinct()
    cands = names.select("domain", F.explode(N.suffix_candidates(F.col("domain"))).alias("c")).select(
        "domain", F.col("c.pos").alias("pos"), F.col("c.candidate").alias("suffix"))
    sfx = suffixes.select("suffix").distinct()
    best = (cands.join(sfx, "suffix")
            .groupBy("domain").agg(F.min_by("suffix", "pos").alias("suffix"), F.min("pos").alias("pos")))
    out = names.join(best, "domain", "left")
    base = F.when(F.col("suffix").isNotNull(),
                  F.concat(F.get(N.labels(F.col("domain")), F.col("pos") - 2), F.lit("."), F.col("suffix")))
    return (out.withColumn("base_domain", base)
            .select("domain", "suffix", "base_domain",
                    (F.col("base_domain").isNotNull()
                     & (F.length("domain") > F.coalesce(F.length("base_domain"), F.lit(0)))).alias("is_subdomain")))


def name_entropy(domains: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Shannon entropy in bits of each base domain's registered label."""
    bases = base_domains(domains, suffixes).filter(F.col("base_domain").isNotNull())
    label = F.expr("substring(base_domain, 1, length(base_domain) - length(suffix) - 1)")
    return (bases.select("domain", label.alias("label"))
            .select("domain", "label", N.shannon_entropy(F.col("label")).alias("entropy")))


def ip_name_diversity(observations: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Per address: distinct names on it and distinct second- and third-level names, with ratios."""
    recs = a_records(observations).select("ip", "domain")
    bases = base_domains(recs.select("domain"), suffixes)
    ls = N.labels(F.col("domain"))
    n_before = F.size(ls) - F.size(N.labels(F.col("suffix")))  # labels before the suffix
    named = recs.join(bases, "domain", "left").select(
        "ip", "domain",
        F.col("base_domain").alias("ld2"),
        F.when(n_before >= 2, F.concat_ws(".", F.get(ls, n_before - 2), F.col("base_domain"))).alias("ld3"),
        F.when(F.col("suffix").isNotNull(), F.get(ls, n_before - 1)).alias("ld2_1"),
        F.when(n_before >= 2, F.concat_ws(".", F.get(ls, n_before - 2), F.get(ls, n_before - 1))).alias("ld2_2"))
    agg = named.groupBy("ip").agg(
        F.count_distinct("domain").alias("rr_count"),
        F.count_distinct("ld2").alias("ld2_count"),
        F.count_distinct("ld3").alias("ld3_count"),
        F.count_distinct("ld2_1").alias("ld2_1_count"),
        F.count_distinct("ld2_2").alias("ld2_2_count"))
    return agg.select("ip", "rr_count", "ld2_count", "ld3_count", "ld2_1_count", "ld2_2_count",
                      *[(F.col(f"{c}_count") / F.col("rr_count")).alias(f"div_{c}")
                        for c in ("ld2", "ld3", "ld2_1", "ld2_2")])


def daily_record_sets(observations: DataFrame) -> DataFrame:
    """``(domain, rr_type, seen_on, rrs)``: the sorted distinct records seen each day."""
    return (observations.groupBy("domain", "rr_type", "seen_on")
            .agg(F.array_sort(F.collect_set("rr")).alias("rrs")))


def periods_from_days(days: DataFrame, max_gap_days: int = DEFAULT_MAX_GAP_DAYS) -> DataFrame:
    """Merge daily record sets into periods: a changed set or a longer gap starts a new period.

    The window per (domain, rr_type) sees one row per observed day, so its size
    is bounded by the calendar, not by the number of observations.
    """
    w = Window.partitionBy("domain", "rr_type").orderBy("seen_on")
    prev_day, prev_set = F.lag("seen_on").over(w), F.lag("rrs").over(w)
    starts = days.withColumn(
        "_new", F.when(prev_day.isNull() | (F.datediff(F.col("seen_on"), prev_day) > max_gap_days)
                       | (prev_set != F.col("rrs")), 1).otherwise(0))
    numbered = starts.withColumn("_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = (numbered.groupBy("domain", "rr_type", "_period")
               .agg(F.min("seen_on").alias("first_seen"), F.max("seen_on").alias("last_seen"),
                    F.first("rrs").alias("rrs"), F.count(F.lit(1)).cast("int").alias("days_seen")))
    newest = Window.partitionBy("domain", "rr_type").orderBy(F.col("first_seen").desc())
    return periods.select("domain", "rr_type", "first_seen", "last_seen", "rrs", "days_seen",
                          F.row_number().over(newest).alias("newest_rank"))


def build_rr_periods(observations: DataFrame, max_gap_days: int = DEFAULT_MAX_GAP_DAYS) -> DataFrame:
    """History periods per (domain, rr_type), newest first ranked 1."""
    return periods_from_days(daily_record_sets(observations), max_gap_days)


# ------------------------------------------------------------------ resolver log

def visitor_geodiversity(queries: DataFrame) -> DataFrame:
    """Each domain's share of distinct queries by client country, ranked largest first."""
    counted = (distinct_queries(queries.filter(F.col("country_code").isNotNull()))
               .groupBy("domain", "country_code").agg(F.count(F.lit(1)).alias("_n")))
    per_domain = Window.partitionBy("domain")
    ranked = Window.partitionBy("domain").orderBy(F.col("visit_ratio").desc(), F.col("country_code"))
    return (counted.withColumn("visit_ratio", F.col("_n") / F.sum("_n").over(per_domain))
            .withColumn("rank", F.row_number().over(ranked))
            .select("domain", "country_code", "visit_ratio", "rank"))


def _tasks(df: DataFrame, rows: int) -> int:
    """So many tasks that each gets about ``PAIRS_PER_TASK`` of ``rows``, and every core has one."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / PAIRS_PER_TASK))


def sum_pairs(pairs: DataFrame, rows: int | None = None) -> DataFrame:
    """``(domain, related, score)``: the sum of ``score`` per pair of domains, in tasks of bounded size.

    Pairs grow faster than the log, so their number, and not the session's number of partitions, decides how many tasks share them.
    Without ``rows``, a bound on that number, ``pairs`` are counted first and should be stored.
    """
    rows = pairs.count() if rows is None else rows
    return pairs.repartition(_tasks(pairs, rows), "domain", "related").groupBy("domain", "related").agg(F.sum("score").alias("score"))


def distinct_queries(queries: DataFrame) -> DataFrame:
    """Exact repeats once, in tasks of bounded size.  The rows are counted first."""
    return queries.repartition(_tasks(queries, 2 * queries.count()), "client", "domain", "ts").dropDuplicates()


def query_points(queries: DataFrame) -> DataFrame:
    """Distinct queries folded to ``(client, domain, ts, n)``: n distinct rows share that moment."""
    return (distinct_queries(queries)
            .groupBy("client", "domain", "ts").agg(F.count(F.lit(1)).alias("n")))


def follow_counts_between(first: DataFrame, later: DataFrame, within_seconds: int = DEFAULT_WITHIN_SECONDS,
                          block: int = PAIR_BLOCK) -> DataFrame:
    """``(domain, related, score)`` over pairs of a ``first`` point and a ``later`` point of one client.

    The pair counts when the later point's domain differs and its time lies in ``(t, t + within]``.  Time is cut into buckets as
    long as the window.  A later point then follows the first points of its own bucket that come before it, and those of the bucket
    before that come at or after the same place in it.

    So only places within a bucket are compared, and a busy client's bucket is halved until a slice has about ``block`` points.
    Where two points first fall into different halves, that alone decides their order, so these halves' counts per domain are
    multiplied.  Only points that share a slice are compared one by one.  The work of a busy client thus grows with its queries
    times its domains, not with the square of its queries.
    """
    width = int(within_seconds) * 1_000_000
    us = F.unix_micros("ts")
    at = F.pmod(us, F.lit(width))
    bucket = ((us - at) / width).cast("long")
    a = first.select("client", bucket.alias("bucket"), F.col("domain").alias("a"), at.alias("at"), F.col("n").alias("na"))
    buckets = F.explode(F.array(F.struct(bucket.alias("bucket"), F.lit(0).alias("side")), F.struct((bucket - 1).alias("bucket"), F.lit(1).alias("side"))))
    b = later.select("client", buckets.alias("in"), F.col("domain").alias("b"), at.alias("at"), F.col("n").alias("nb")).select("client", "in.*", "b", "at", "nb")
    points = (a.select("client", "bucket", "a").unionAll(b.select("client", "bucket", F.lit(None).cast("string")))
              .repartition(_tasks(first, first.count() + 2 * later.count()), "client", "bucket").groupBy("client", "bucket")
              .agg(F.count(F.lit(1)).alias("points"), F.count_distinct("a").alias("domains")))
    seen = Observation()
    points = points.observe(seen, F.sum(F.col("points") * (1 + F.col("domains") / 4)).alias("pairs"))  # a third of the points are first ones
    busy = stored(points.filter(F.col("points") > block).select(
        "client", "bucket", F.ceil(F.log2(F.col("points") / F.lit(block))).cast("int").alias("halvings"),
        F.ceil(F.col("points") / F.lit(PAIR_PIECE)).cast("int").alias("pieces")), "busy-buckets")
    expected = int(seen.get["pairs"] or 0)
    tasks = _tasks(first, expected)

    if busy.isEmpty():
        pairs = a.withColumnRenamed("at", "t").join(b, ["client", "bucket"]).filter(F.expr("a != b and if(side = 0, t < at, t >= at)"))
        return sum_pairs(pairs.select(F.col("a").alias("domain"), F.col("b").alias("related"), (F.col("na") * F.col("nb")).alias("score")), expected)

    def sliced(rows: DataFrame) -> DataFrame:
        return (rows.join(busy, ["client", "bucket"], "left").withColumn("halvings", F.coalesce("halvings", F.lit(0)))
                .withColumn("pieces", F.coalesce("pieces", F.lit(1))).withColumn("slice", F.expr(f"shiftleft(at, halvings) div {width}")))

    a = sliced(a).withColumn("piece", F.pmod(F.xxhash64("a"), F.col("pieces")).cast("int"))
    b = sliced(b).withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    key = ["client", "bucket", "piece"]
    near = (a.select(*key, "slice", "a", "na", F.col("at").alias("t")).repartition(tasks, *key, "slice").join(b.repartition(tasks, *key, "slice"), [*key, "slice"])
            .filter(F.expr("a != b and if(side = 0, t < at, t >= at)")).select("a", "b", (F.col("na") * F.col("nb")).alias("n")))

    def halves(rows: DataFrame, domain: str, n: str, side: Column) -> DataFrame:
        """Counts per domain of each half; ``side`` is the half whose first points count."""
        level = rows.filter("halvings > 0").withColumn("level", F.explode(F.sequence(F.lit(1), F.col("halvings"))))
        level = level.withColumn("node", F.expr(f"shiftleft(at, level) div {width}")).withColumn("half", F.col("node") % 2)
        level = level.withColumn("first_half", side).filter("first_half is not null").withColumn("parent", F.shiftright("node", 1))
        return level.repartition(tasks, *key, "level", "parent", "first_half").groupBy(*key, "level", "parent", "first_half", domain).agg(F.sum(n).alias(n))

    # On side 0 first points in the lower half count for later ones in the upper half, on side 1 the other way round.
    far = halves(a, "a", "na", F.col("half")).join(halves(b, "b", "nb", F.expr("if(half != side, side, null)")), [*key, "level", "parent", "first_half"])
    far = far.filter("a != b").select("a", "b", (F.col("na") * F.col("nb")).alias("n"))
    return sum_pairs(near.unionAll(far).toDF("domain", "related", "score"), expected)


def follow_counts(points: DataFrame, within_seconds: int = DEFAULT_WITHIN_SECONDS) -> DataFrame:
    """Follow-pair counts among all points of the log."""
    return follow_counts_between(points, points, within_seconds)


def top_k(scored: DataFrame, other: str, k: int) -> DataFrame:
    """Keep each domain's k highest scores, ties by the other name ascending; rank from 1.  ``scored`` is counted first and should be stored.

    The best of each piece of a domain's partners are found first, so a domain with very many is never ranked in one task.
    """
    tasks = _tasks(scored, scored.count())
    best = [F.col("score").desc(), F.col(other)]
    pieces = scored.withColumn("_piece", F.pmod(F.xxhash64(other), F.lit(PARTNER_PIECES))).repartition(tasks, "domain", "_piece")
    kept = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("domain", "_piece").orderBy(*best))).filter(F.col("rank") <= k)
    w = Window.partitionBy("domain").orderBy(*best)
    return kept.drop("_piece", "rank").repartition(tasks, "domain").withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def build_related(queries: DataFrame, within_seconds: int = DEFAULT_WITHIN_SECONDS, k: int = DEFAULT_TOP_K
                  ) -> DataFrame:
    """Each domain's top-k related domains: asked by the same client shortly after it."""
    follows = stored(follow_counts(stored(query_points(queries), "query-points"), within_seconds), "follow-counts")
    return top_k(follows, "related", k).select("domain", "related", "score", "rank")


def both_ways(follows: DataFrame) -> DataFrame:
    """Follow counts and, as rows of their own, the same with the two domains exchanged."""
    return follows.unionByName(follows.select(F.col("related").alias("domain"), F.col("domain").alias("related"), "score"))


def normalise_top_k(mirrored: DataFrame, k: int) -> DataFrame:
    """Each domain's top-k co-occurring domains from stored counts :func:`both_ways`, scores scaled to sum to 1."""
    counts = stored(sum_pairs(mirrored).withColumnRenamed("related", "cooccurring"), "cooccurrence-counts")
    kept = top_k(counts, "cooccurring", k)
    total = Window.partitionBy("domain")
    return kept.select("domain", "cooccurring", (F.col("score") / F.sum("score").over(total)).alias("score"),
                       "rank")


def build_cooccurrences(queries: DataFrame, within_seconds: int = DEFAULT_WITHIN_SECONDS,
                        k: int = DEFAULT_TOP_K) -> DataFrame:
    """Each domain's top-k co-occurring domains, scores scaled to sum to 1."""
    follows = stored(follow_counts(stored(query_points(queries), "query-points"), within_seconds), "follow-counts")
    return normalise_top_k(both_ways(follows), k)


def ranked_list(rows: DataFrame, fields: list[tuple[str, str]], name: str, element: T.StructType) -> DataFrame:
    """Fold ranked rows into one ordered list per domain: ``(domain, <name>)``."""
    entry = F.struct(F.col("rank"), *[F.col(src).alias(dst) for src, dst in fields])
    folded = rows.groupBy("domain").agg(F.array_sort(F.collect_list(entry)).alias("_l"))
    return folded.select("domain", F.transform("_l", lambda e: F.struct(
        *[e[dst].alias(dst) for _, dst in fields])).cast(T.ArrayType(element)).alias(name))
