"""Runnable jobs over a folder of input tables, one function per job.

Each function takes a SparkSession and the folder holding the input tables
(``lookup_requests``, ``raw_responses``, ``dns_observations``, ...) and returns
the job's result as a DataFrame.  Jobs that also write files put them in a
fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dnsenrich import schemas as S
from dnsenrich.operators import enrich as E
from dnsenrich.operators import ingest
from dnsenrich.operators import lookup as L
from dnsenrich.operators import report as R
from dnsenrich.plans.facets import responses_for, store_facet, store_facets_from_raw
from dnsenrich.session import scratch_dir, stored
from dnsenrich.sources import tsv
from dnsenrich.sources.domain_list import read_domain_lists, scan_domain_list
from dnsenrich.sources.selection import read_selection
from dnsenrich.sources.tables import read_table

EXAMPLE_SELECTION = ("Status", "RIPScore", "ThreatType")


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_responses")


def _domain_requests(spark: SparkSession, base: str) -> DataFrame:
    return scan_domain_list(read_table(spark, base, "lookup_requests"))


def _ip_requests(spark: SparkSession, base: str) -> DataFrame:
    return scan_domain_list(read_table(spark, base, "lookup_requests"), kind="ip", key_name="ip")


def _facet(spark: SparkSession, base: str, facet: str) -> DataFrame:
    """One whole facet table, written in a folder of its own and read back."""
    return store_facet(_raw(spark, base), scratch_dir(spark, "facets"), facet)


def _answers(spark: SparkSession, base: str, requests: DataFrame, facet: str, rr_types: Sequence[str] = ("A",)) -> DataFrame:
    """The rows of one facet table that ``requests`` ask for, written and read back."""
    wanted = responses_for(_raw(spark, base), requests.select(S.FACET_KEYS[facet][0]), rr_types)
    return store_facet(wanted, scratch_dir(spark, "facets"), facet)


def _facets(spark: SparkSession, base: str, requests: DataFrame, facets: Sequence[str], **options) -> dict[str, DataFrame]:
    """The rows of several facet tables that ``requests`` ask for, written from one pass over the raw responses and read back."""
    wanted = responses_for(_raw(spark, base), requests.select(S.FACET_KEYS[facets[0]][0]), ("A",)) if facets else _raw(spark, base)
    return store_facets_from_raw(spark, wanted, scratch_dir(spark, "facets"), facets, **options)


def _kept(judged: DataFrame, out_dir: str, *reject_columns: str) -> DataFrame:
    """The kept requests.

    Judged requests are stored once, under ``out_dir``.  The rejected ones become the table ``rejects``, one row per failing facet, and
    the numbers of requests read, written and rejected, observed while storing, the table ``counts``.
    """
    counts, path = Observation(), os.path.join(out_dir, "judged")
    stays = F.size("_rejects") == 0
    judged.observe(counts, F.count(F.lit(1)).alias("lines_read"), F.count_if(stays).alias("rows_written"),
                   F.count_if(~stays).alias("rows_rejected")).write.mode("overwrite").parquet(path)
    spark = judged.sparkSession
    spark.createDataFrame([counts.get], "lines_read long, rows_written long, rows_rejected long").write.mode("overwrite").parquet(os.path.join(out_dir, "counts"))
    judged = spark.read.schema(judged.schema).parquet(path)
    E.rejects(judged, *reject_columns).write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
    return E.kept(judged)


# ------------------------------------------------------------------ scans

def scan_domain_list_job(spark: SparkSession, base: str) -> DataFrame:
    """Submitted domain lines, one row per line, exactly as written apart from the line ending."""
    return _domain_requests(spark, base)


# ------------------------------------------------------------------ ingestion

def _ingest(facet: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return _facet(spark, base, facet)
    job.__name__ = f"ingest_{facet}_job"
    job.__doc__ = f"Write the typed {facet} facet table: the newest decoded response per key, or why it failed."
    return job


ingest_categorization_job = _ingest("categorization")
ingest_cooccurrences_job = _ingest("cooccurrences")
ingest_related_job = _ingest("related")
ingest_security_job = _ingest("security")
ingest_tags_job = _ingest("tags")
ingest_domain_history_job = _ingest("domain_history")
ingest_ip_history_job = _ingest("ip_history")
ingest_ip_malicious_job = _ingest("ip_malicious")


def quarantine_responses_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantine table: every distinct response that cannot serve as a lookup result, with its reason."""
    return stored(ingest.quarantine_responses(_raw(spark, base)), "quarantine")


# ------------------------------------------------------------------ lookups

def _lookup(facet: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        requests = _ip_requests(spark, base) if facet in S.IP_FACETS else _domain_requests(spark, base)
        return L.lookup(requests, _answers(spark, base, requests, facet), facet)
    job.__name__ = f"lookup_{facet}_job"
    job.__doc__ = f"Each request with its {facet} facet row, or the reason the lookup failed."
    return job


def _lookup_history(facet: str):
    def job(spark: SparkSession, base: str, rr_type: str = "A") -> DataFrame:
        L.check_record_type(rr_type)
        requests = _ip_requests(spark, base) if facet in S.IP_FACETS else _domain_requests(spark, base)
        return L.lookup(requests, _answers(spark, base, requests, facet, [rr_type]), facet, rr_type)
    job.__name__ = f"lookup_{facet}_job"
    job.__doc__ = f"Each request with its {facet} facet row of one record type, or the reason the lookup failed."
    return job


lookup_categorization_job = _lookup("categorization")
lookup_cooccurrences_job = _lookup("cooccurrences")
lookup_related_job = _lookup("related")
lookup_security_job = _lookup("security")
lookup_tags_job = _lookup("tags")
lookup_domain_history_job = _lookup_history("domain_history")
lookup_ip_history_job = _lookup_history("ip_history")


def lookup_domain_history_types_job(spark: SparkSession, base: str, rr_types: Sequence[str] = S.RECORD_TYPES) -> DataFrame:
    """Each request with the domain's history of several record types, one row per type."""
    for rr_type in rr_types:
        L.check_record_type(rr_type)
    requests = _domain_requests(spark, base)
    return L.lookup_history_types(requests, _answers(spark, base, requests, "domain_history", rr_types), rr_types)


def lookup_ip_malicious_job(spark: SparkSession, base: str) -> DataFrame:
    """Each IP request with the names of known malicious domains on it, in order."""
    requests = _ip_requests(spark, base)
    return L.lookup_ip_malicious(requests, _answers(spark, base, requests, "ip_malicious"))


def label_categories_job(spark: SparkSession, base: str) -> DataFrame:
    """Categorization records with category names in place of ids."""
    cat = _facet(spark, base, "categorization")
    return L.label_categories(cat, read_table(spark, base, "category_labels"))


# ------------------------------------------------------------------ enrichment

def enrich_domains_job(spark: SparkSession, base: str) -> DataFrame:
    """Every kept domain request with all six domain facets in one typed row; the others go to a rejects table."""
    requests = _domain_requests(spark, base).drop("batch_id")
    return _kept(E.judge_domains(requests, _facets(spark, base, requests, S.DOMAIN_FACETS)), scratch_dir(spark, "enrich_domains"))


def enrich_domain_lists(spark: SparkSession, lists: str, raw: DataFrame, out_dir: str) -> DataFrame:
    """Enrich list files, one folder ``lists/batch_id=<n>`` each, with all six domain facets: one row per kept line.

    Facet tables and the table of rejected lines (list, domain, facet, error) are written under ``out_dir``.
    """
    requests = read_domain_lists(spark, lists)
    wanted = responses_for(raw, requests.select("domain"), ("A",))
    facets = store_facets_from_raw(spark, wanted, os.path.join(out_dir, "facets"), S.DOMAIN_FACETS)
    return _kept(E.judge_domains(requests, facets), out_dir, "batch_id", "domain")


def drop_failed_domains_job(spark: SparkSession, base: str) -> DataFrame:
    """Requests the full enrichment drops, once per failing facet, with the reason."""
    requests = _domain_requests(spark, base).drop("batch_id")
    return E.drop_failed_domains(requests, _facets(spark, base, requests, S.DOMAIN_FACETS, payload=False))


def enrichment_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Per submitted list: lines read, rows written, rows rejected, rejects per facet."""
    requests = _domain_requests(spark, base)
    return E.enrichment_counts(requests, _facets(spark, base, requests, S.DOMAIN_FACETS, payload=False))


def enrich_ips_job(spark: SparkSession, base: str) -> DataFrame:
    """Every kept IP request with the names seen on it and the known malicious names; the others go to a rejects table."""
    requests = _ip_requests(spark, base).drop("batch_id")
    return _kept(E.judge_ips(requests, _facets(spark, base, requests, S.IP_FACETS)), scratch_dir(spark, "enrich_ips"), "request_id", "ip")


# ------------------------------------------------------------------ text projections

def project_categorization_job(spark: SparkSession, base: str) -> DataFrame:
    return R.project_categorization(ingest.ingest_facet(_raw(spark, base), "categorization"))


def project_security_job(spark: SparkSession, base: str) -> DataFrame:
    return R.project_security(ingest.ingest_facet(_raw(spark, base), "security"))


def project_rr_features_job(spark: SparkSession, base: str) -> DataFrame:
    return R.project_rr_features(ingest.ingest_facet(_raw(spark, base), "domain_history"))


def flatten_rr_periods_job(spark: SparkSession, base: str) -> DataFrame:
    return R.flatten_rr_periods(ingest.ingest_facet(_raw(spark, base), "domain_history"))


def flatten_cooccurrences_job(spark: SparkSession, base: str) -> DataFrame:
    return R.flatten_cooccurrences(ingest.ingest_facet(_raw(spark, base), "cooccurrences"))


def flatten_related_job(spark: SparkSession, base: str) -> DataFrame:
    return R.flatten_related(ingest.ingest_facet(_raw(spark, base), "related"))


def flatten_tags_job(spark: SparkSession, base: str) -> DataFrame:
    return R.flatten_tags(ingest.ingest_facet(_raw(spark, base), "tags"))


def format_doubles_job(spark: SparkSession, base: str) -> DataFrame:
    return R.format_doubles(ingest.ingest_facet(_raw(spark, base), "security"))


# ------------------------------------------------------------------ reports

def select_fields_job(spark: SparkSession, base: str, selection=("DGAScore", "SecurityCategories", "Status")
                      ) -> DataFrame:
    """A report of the given fields (any order, any case) in the fixed report order."""
    judged, fields = _judged_report(spark, base, selection)
    return E.kept(judged).select("request_id", *R.report_columns(fields))


def _judged_report(spark: SparkSession, base: str, selection: Iterable[str], category_labels: DataFrame | None = None):
    selection = list(selection)
    needed = R.needed_facets(R.select_fields(selection), labels=category_labels is not None)
    requests = _domain_requests(spark, base)
    return R.judged_report(requests, _facets(spark, base, requests, needed), selection, category_labels)


def write_report(spark: SparkSession, base: str, selection: Iterable[str], out_dir: str,
                 category_labels: DataFrame | None = None) -> DataFrame:
    """Enrich the domain requests, write the TSV report and the rejects table, return the report rows."""
    judged, fields = _judged_report(spark, base, selection, category_labels)
    rows = _kept(judged, out_dir).select("request_id", *R.report_columns(fields))
    tsv.write_tsv(rows.drop("request_id"), os.path.join(out_dir, "report"))
    return rows


def report_by_selection_file(spark: SparkSession, base: str, selection_path: str, out_dir: str) -> DataFrame:
    """The report that a TOML selection file asks for, written as TSV with a rejects table."""
    names, labels = R.flat_selection(read_selection(spark, selection_path))
    return write_report(spark, base, names, out_dir, read_table(spark, base, "category_labels") if labels else None)


def report_status_rip_threat_job(spark: SparkSession, base: str) -> DataFrame:
    """The example report: status, RIP score and threat type, written as TSV with a rejects table."""
    return write_report(spark, base, EXAMPLE_SELECTION, scratch_dir(spark, "report_status_rip_threat"))


def report_cooccurrences_only_job(spark: SparkSession, base: str) -> DataFrame:
    """The example report with co-occurring domains and without related ones, whose failures then drop nothing."""
    return write_report(spark, base, ("Cooccurrences", *EXAMPLE_SELECTION), scratch_dir(spark, "report_cooccurrences_only"))


def write_tsv_report_job(spark: SparkSession, base: str) -> DataFrame:
    """The full 46-column report, written as TSV with a rejects table."""
    return write_report(spark, base, R.ALL_FIELDS, scratch_dir(spark, "write_tsv_report"))


def report_labelled_categories_job(spark: SparkSession, base: str) -> DataFrame:
    """Status and category names per kept request; only categorization is read."""
    judged, fields = _judged_report(spark, base, ("Status", "SecurityCategories", "ContentCategories"),
                                    read_table(spark, base, "category_labels"))
    return E.kept(judged).select("request_id", *R.report_columns(fields))


def report_each_list_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One TSV report per submitted list, plus one rejects table for all lists.

    Rows are first gathered by list into pieces of even size: a short list has one file, a long one several.  A list whose rows were
    all dropped still gets a header-only report.
    """
    out_dir = out_dir or scratch_dir(spark, "report_each_list")
    judged, fields = _judged_report(spark, base, EXAMPLE_SELECTION)
    rows = _kept(judged, out_dir).select("request_id", "batch_id", *R.report_columns(fields))
    reports = os.path.join(out_dir, "reports")
    tsv.write_tsv(rows.drop("request_id").hint("rebalance", F.col("batch_id")), reports, partition_by=["batch_id"])
    empty = _domain_requests(spark, base).select("batch_id").distinct().join(rows.select("batch_id").distinct(), "batch_id", "left_anti")
    tsv.write_header_only(empty, reports, R.header(fields))
    return rows
