"""The corpus pipeline over made-up tables in which it is known which texts are bad, near copies or hold benchmark text."""

import random

import corpus_pipeline
from dnsenrich.llm.tables import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def write_tables(spark, folder, docs, labels, benchmark):
    for name, rows, schema in (("documents", docs, DOCS), ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_what_each_stage_removes(spark, tmp_path):
    """Good texts are prose and bad ones shout one word. Some others are copies with one changed word or hold a benchmark passage."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(30)
    texts = {k: prose(120) for k in range(300)}
    bad = {k: (word() + "!! ") * 80 for k in range(300, 360)}
    copies = {400 + k: texts[k].replace(texts[k].split()[60], "changed", 1) for k in range(20)}
    tainted = {500 + k: prose(50) + " " + passage + " " + prose(40) for k in range(10)}
    every = texts | bad | copies | tainted
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 2}", len(t)) for k, t in every.items()]
    write_tables(spark, tmp_path, rows, [(k, 1, 0) for k in range(0, 300, 2)] + [(k, 0, 0) for k in bad], [(1, passage)])

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    names = list(left)
    assert left[names[0]] == set(every) - set(bad)
    assert left[names[1]] == set(texts) | set(tainted)
    assert left[names[2]] == set(texts)
    assert left[names[4]] == left[names[3]] <= set(texts)
    assert docs.columns == [*(c.split()[0] for c in DOCS.split(", ")), "shard"] and {r["shard"] for r in docs.collect()} <= set(range(16))


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
