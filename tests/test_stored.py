"""Streams and day-by-day upserts end where the one-shot batch jobs end, across restarts."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dnsenrich import schemas as S
from dnsenrich.plans import jobs
from dnsenrich.plans.upsert_job import StoredEnrichment, upsert_enrichment
from dnsenrich.sources.tables import read_table
from tests.small_tables import at, folder, response, verdict


def _split_copy(src: str, name: str, parts: int, order_by: str | None = None) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files (stored order kept) inside a new landing folder."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = []
    step = max(1, (table.num_rows + parts - 1) // parts)
    for i in range(parts):
        piece = table.slice(i * step, step)
        path = os.path.join(land, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return land, paths


def _stream(spark, folder, name):
    return spark.readStream.schema(S.INPUT_TABLES[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def _restartable(spark, odd, name, run):
    """Run a stream over the first half of the files, stop, then over the rest from the same checkpoint."""
    land, paths = _split_copy(odd, name, 4)
    hold = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in paths[2:]:
        shutil.move(p, os.path.join(hold, os.path.basename(p)))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run(_stream(spark, land, name), out)
    for p in paths[2:]:
        shutil.move(os.path.join(hold, os.path.basename(p)), p)
    return run(_stream(spark, land, name), out)


def test_several_days_are_enriched_together(spark):
    """Three days come in one run and one more, with a late response, in the next; all names and responses are made up."""
    def others(domain, hours):
        return [response("cooccurrences", domain, {}, hours), response("security", domain, {"rip_score": -1.5, "threat_type": "none"}, hours)]

    days = [[verdict("a.test", 1, 1), verdict("b.test", 1, 2), *others("a.test", 3)],
            [verdict("a.test", -1, 25), response("tags", "b.test", None, 26, status=500, error="http_500")],
            [response("tags", "b.test", [], 50), verdict("c.test", 0, 51)],
            [verdict("a.test", 0, 73), response("tags", "c.test", None, 74, status=500, error="http_500")]]
    requests = [(i, 1, "domain", name, at(0)) for i, name in enumerate(["a.test", "b.test", "c.test", "a.test", "none.test"])]
    a, b, c = ("a.test", -1.5), ("b.test", None), ("c.test", None)
    after = [[(0, 1, *a), (1, 1, *b), (3, 1, *a)], [(0, -1, *a), (3, -1, *a)], [(0, -1, *a), (1, 1, *b), (2, 0, *c), (3, -1, *a)],
             [(0, 0, *a), (1, 1, *b), (3, 0, *a)]]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    enrichment = StoredEnrichment(spark, os.path.join(root, "enrichment"))

    def rows(df):
        return sorted((r.request_id, r.status, r.domain, r.rip_score) for r in df.collect())

    for count, written in ((3, [2]), (4, [2, 3]), (4, [2, 3])):
        raw = [r for day in days[:count] for r in day]
        base = folder(spark, lookup_requests=requests, raw_responses=raw)
        assert rows(upsert_enrichment(spark, base, root)) == after[count - 1]
        assert enrichment.table.heads.versions() == written  # one write a run, however many days it merges
    assert [rows(enrichment.read(merge)) for merge in range(4)] == after
    late = folder(spark, lookup_requests=requests, raw_responses=[*raw, verdict("a.test", 1, 4), verdict("none.test", 1, 5)])
    assert rows(upsert_enrichment(spark, late, root)) == [*after[3], (4, 1, "none.test", None)]
