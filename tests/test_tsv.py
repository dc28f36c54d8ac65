"""TSV reports read back to the same cells; an empty report still has its header."""

import os
import tempfile

from dnsenrich.sources import tsv


def test_round_trip_and_empty(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("a\tb", "say \"hi\"", "line1\nline2"), (" padded ", "", "plain"), ("x", "-", "é ü")]
    df = spark.createDataFrame(rows, "Domain string, Status string, ThreatType string")
    tsv.write_tsv(df, os.path.join(out, "r"))
    back = tsv.read_tsv(spark, os.path.join(out, "r"))
    assert back.columns == ["Domain", "Status", "ThreatType"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    tsv.write_tsv(df.limit(0), os.path.join(out, "e"))
    text = "".join(open(os.path.join(out, "e", f)).read() for f in os.listdir(os.path.join(out, "e"))
                   if f.endswith(".csv"))
    assert text == "Domain\tStatus\tThreatType\n"
    tsv.write_tsv(df.limit(1), os.path.join(out, "r"))
    assert tsv.read_tsv(spark, os.path.join(out, "r")).count() == 1


def test_domain_list_files(spark):
    from dnsenrich.sources.domain_list import read_domain_list_files
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(out, "list.txt")
    with open(path, "wb") as fh:
        fh.write(b"a.test\r\n\n  B.Test \r\nx\ry\na.test")
    got = [r.domain for r in read_domain_list_files(spark, path).collect()]
    assert got == ["a.test", "", "  B.Test ", "x\ry", "a.test"]
