"""Fill-in-the-middle texts against a plain statement of the rule, on made-up texts."""

import hashlib

from dnsenrich.llm import fill_in_middle as f
from dnsenrich.llm.tables import ship_package
from tests.llm import plain


def test_pieces_are_cut_permuted_and_restored():
    text = "naïve 日本 text"
    parts = f.cut(f.Piece(f.TEXT, 0, len(text)), 3, 3)
    assert list(f.content((text, ""), parts)) == ["naï", "", text[3:]]
    assert f.digest((text, ""), parts) == hashlib.sha256(text.encode()).hexdigest()
    output = "<P>a <<S>b<<M>c"
    assert "".join(f.content((output,), f.restore(output, "psm"))) == "a <cb<"


def test_all_forms(spark):
    """Texts with sentinels, near-sentinels, no text, wide characters and a very long one."""
    ship_package(spark)
    texts = [None, "", "x", "a<P>b", "<M", "P>", "é日本🙂" * 50, "two\r\nlines ", "long " * 300_000]
    rows = [(k, texts[k % len(texts)], "odd") for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(2)
    got = f.fill_in_middle(docs).collect()
    expected = plain.middles([r[:2] for r in rows])
    assert {r["form"] for r in got} == {"plain", "psm", "spm"} and len(got) == len(rows)
    for r in got:
        text = rows[r["doc_id"]][1] or ""
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected[r["doc_id"]]
        assert r["output_sha256"] == hashlib.sha256(r["output"].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    assert len({tuple(map(str, r)) for r in f.fill_in_middle(docs).collect()}) == 1
    assert f.fill_in_middle(docs.limit(0)).isEmpty()
