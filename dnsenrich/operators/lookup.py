"""Lookups: attach one facet row to every request by exact key equality.

A lookup is a left outer join of the request list with a facet table that is
unique on its key, so it never adds or drops rows and keeps repeated requests.
Every result carries the facet's ``error`` so a caller can drop or report
failed lookups.  Give it a stored facet table: the join then shuffles both sides
itself, and Spark can split a domain that very many requests name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsenrich import schemas as S

# Facet payload columns that read as an empty list when the key has no facet row.
EMPTY_WHEN_MISSING = {"cooccurrences", "related", "tags", "periods", "records", "rrs", "malicious"}


def check_record_type(rr_type: str) -> str:
    """Accept exactly A, NS, MX, TXT or CNAME (case-sensitive); anything else is an error."""
    if rr_type not in S.RECORD_TYPES:
        raise ValueError(f"unsupported record type {rr_type!r}; expected one of {', '.join(S.RECORD_TYPES)}")
    return rr_type


def facet_side(facet_table: DataFrame, facet: str, rr_type: str | None = None, prefix: str = "") -> DataFrame:
    """Facet rows ready to join: the key, payload, ``<prefix>error`` and a ``<prefix>found`` marker.

    History facets are narrowed to one record type first; the filter reaches the
    scan, which prunes the ``rr_type`` partitions of a stored table.
    """
    key = S.FACET_KEYS[facet][0]
    if facet in S.HISTORY_FACETS:
        facet_table = facet_table.filter(F.col("rr_type") == check_record_type(rr_type or "A"))
    payload = [n for n, _ in S.FACET_PAYLOAD[facet]]
    return facet_table.select(F.col(key).alias(f"{prefix}key"), *payload,
                              F.col("error").alias(f"{prefix}error"),
                              F.lit(True).alias(f"{prefix}found"))


def attach(requests: DataFrame, key: str, facet_table: DataFrame, facet: str, rr_type: str | None = None,
           prefix: str = "") -> DataFrame:
    """Left-join one facet onto requests keyed by column ``key``."""
    side = facet_side(facet_table, facet, rr_type, prefix)
    joined = requests.join(side, requests[key] == side[f"{prefix}key"], "left").drop(f"{prefix}key")
    return joined.withColumn(f"{prefix}found", F.coalesce(F.col(f"{prefix}found"), F.lit(False)))


def _payload(facet: str, found: str) -> list:
    cols = []
    for name, dtype in S.FACET_PAYLOAD[facet]:
        if name in EMPTY_WHEN_MISSING:
            cols.append(F.when(F.col(found), F.col(name)).otherwise(F.array().cast(dtype)).alias(name))
        else:
            cols.append(F.col(name))
    return cols


def lookup(requests: DataFrame, facet_table: DataFrame, facet: str, rr_type: str | None = None) -> DataFrame:
    """Per request: the facet payload and the lookup error.

    ``requests`` has ``request_id`` and the facet's key column (``domain`` or
    ``ip``).  With no facet row, lists are empty, scalars null and ``error`` is
    null, except for categorization, where a missing row is the error
    ``not_found``.
    """
    if facet in S.HISTORY_FACETS:
        check_record_type(rr_type or "A")
    key = S.FACET_KEYS[facet][0]
    joined = attach(requests.select("request_id", key), key, facet_table, facet, rr_type, prefix="_f_")
    error = F.col("_f_error")
    if facet == "categorization":
        error = F.when(F.col("_f_found"), error).otherwise(F.lit("not_found"))
    return joined.select("request_id", key, *_payload(facet, "_f_found"), error.alias("error"))


def lookup_history_types(requests: DataFrame, history: DataFrame, rr_types: Sequence[str] = S.RECORD_TYPES) -> DataFrame:
    """Per request and record type: the domain's history of that type, or why that type's lookup failed.

    A type without a facet row has empty lists and nulls.  A failed type leaves the domain's other types as they are.
    """
    types = list(dict.fromkeys(check_record_type(t) for t in rr_types))
    wanted = requests.select("request_id", "domain", F.explode(F.array(*[F.lit(t) for t in types])).alias("rr_type"))
    payload = [n for n, _ in S.FACET_PAYLOAD["domain_history"]]
    side = history.select(F.col("domain").alias("_domain"), F.col("rr_type").alias("_type"), *payload, "error", F.lit(True).alias("_hit"))
    joined = wanted.join(side, (F.col("domain") == F.col("_domain")) & (F.col("rr_type") == F.col("_type")), "left")
    joined = joined.withColumn("_found", F.col("_hit").isNotNull())
    return joined.select("request_id", "domain", "rr_type", *_payload("domain_history", "_found"), "error")


def lookup_ip_malicious(requests: DataFrame, facet_table: DataFrame) -> DataFrame:
    """Per IP request: names of known malicious domains in the service's order, without ids."""
    joined = lookup(requests, facet_table, "ip_malicious")
    names = F.transform(F.col("malicious"), lambda m: m["name"])
    return joined.select("request_id", "ip", names.alias("names"), "error")


def label_table(category_labels: DataFrame) -> DataFrame:
    """``(id, label)`` with one row per id: the least non-null label in binary order."""
    return (category_labels.filter(F.col("label").isNotNull())
            .groupBy("id").agg(F.min("label").alias("label")))


CATEGORY_LISTS = ("security_categories", "content_categories")


def apply_labels(categorization: DataFrame, category_labels: DataFrame) -> DataFrame:
    """The categorization facet with category ids replaced by names; other columns unchanged.

    List elements become rows, join the labels and are put back in order.  An id without a label stays as it is.
    """
    def items_of(c: str) -> Column:
        return F.transform(F.coalesce(F.col(c), F.array().cast("array<string>")),
                           lambda x, i: F.struct(F.lit(c).alias("list"), i.alias("pos"), x.alias("id")))

    named = (categorization.select("domain", F.inline(F.concat(*[items_of(c) for c in CATEGORY_LISTS])))
             .join(label_table(category_labels), "id", "left")
             .select(F.col("domain").alias("_domain"), "list", F.struct("pos", F.coalesce("label", "id").alias("name")).alias("item")))
    lists = named.groupBy("_domain").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("list") == c, F.col("item")))).alias(f"_{c}") for c in CATEGORY_LISTS])

    def relabelled(c: str) -> Column:
        names = F.transform(F.col(f"_{c}"), lambda item: item["name"])
        return F.when(F.size(c) > 0, names).otherwise(F.col(c)).alias(c)

    joined = categorization.join(lists, F.col("domain") == F.col("_domain"), "left")
    return joined.select(*[relabelled(c) if c in CATEGORY_LISTS else F.col(c) for c in categorization.columns])


def label_categories(categorization: DataFrame, category_labels: DataFrame) -> DataFrame:
    """Successful categorization records with category names instead of ids, in list order."""
    ok = categorization.filter(F.col("error").isNull())
    return apply_labels(ok, category_labels).select("domain", "status", *CATEGORY_LISTS)

