"""The text operators against plain statements of their rules, on small made-up rows with nulls, copies and very long texts."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dnsenrich.llm import exact_duplicates, kd_sharding, near_duplicates, phrase_index, quality_classifier, quote_linking, repeated_passages, source_mixing, token_counts, token_records
from dnsenrich.llm.bwt_merge import repeated_strings
from dnsenrich.llm.tables import ship_package
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, size int, shard int"


def _texts():
    """Made-up texts: random words, exact and near copies, a shared passage, and odd ones."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    some = lambda n: " ".join(word() for _ in range(n))
    base, passage = some(150), some(50)
    near = [base.split() for _ in range(4)]
    for k, w in enumerate(near[1:], 1):
        w[10 * k] = "changed"
    return [None, "", " \t\n", "one", "One", "a b c", base, base.upper(), base + "  ", *map(" ".join, near), some(40) + " " + passage, passage + "\n" + some(30), "na " * 400, some(6000), *(some(60) for _ in range(12)), base]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    rows = [(k, t, None if k % 5 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", k, None) for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(_texts()))


def by_id(df):
    out = {r["doc_id"]: r for r in df.collect()}
    return out


def test_exact_duplicates(docs, rows):
    got = by_id(exact_duplicates.mark_duplicates(docs))
    assert {i: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for i, r in got.items()} == plain.exact_duplicates(rows)


def test_copies_become_neighbours(spark):
    """Made-up texts, one of them so frequent that it is spread over pieces; all copies of the others meet in one run."""
    made = [(k, "the same  text") for k in range(90)] + [(90 + k, f"text {k // 3}" + " " * (k % 2)) for k in range(60)]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(4)
    runs = exact_duplicates.sorted_runs(docs).collect()
    assert {r["run_size"] for r in runs if r["doc_id"] >= 90} == {3} and {r["pieces"] for r in runs if r["doc_id"] >= 90} == {1}
    assert sum(r["nth"] == 1 for r in runs if r["doc_id"] < 90) > 2
    got = by_id(exact_duplicates.mark_duplicates(docs))
    assert {i: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for i, r in got.items()} == plain.exact_duplicates(made)


def test_near_duplicates(docs, rows):
    got = by_id(near_duplicates.component_ids(near_duplicates.link_near_duplicates(docs, 3, 85)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == plain.near_duplicates(rows)
    left = near_duplicates.drop_near_duplicates(docs.unionAll(docs.where("doc_id = 6")), 3, 85)
    assert left.columns == docs.columns
    expected = plain.near_duplicates(rows)
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(i for i, (n, c) in expected.items() if i == c)


def test_near_duplicates_in_a_large_family(spark, monkeypatch):
    """Made-up texts that each change a few words of one text: with blocks of 8, most join at once and the rest is found after."""
    ship_package(spark)
    rng = random.Random(6)
    base = [f"w{k}" for k in range(120)]
    made = []
    for i in range(90):
        words = list(base)
        for k in rng.sample(range(120), rng.choice([1, 2, 3, 4, 5, 6])):
            words[k] = f"x{rng.randrange(10**6)}"
        made.append((i, " ".join(words)))
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "COMMON", 4)
    compared = []
    verify = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda sets, percent: compared.append(sets.count()) or verify(sets, percent))
    got = by_id(near_duplicates.component_ids(near_duplicates.link_near_duplicates(spark.createDataFrame(made, "doc_id long, text string"), 3, 85)))
    expected = plain.near_duplicates(made)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == expected
    assert len({c for _, c in expected.values()}) > 5 and len(compared) == 3


def test_repeated_passages(docs, rows):
    got = by_id(repeated_passages.remove_repeats(docs))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for i, r in got.items()} == plain.repeated_bytes(rows)


def test_passage_in_many_surroundings_is_merged_in_small_parts(spark, monkeypatch, tmp_path):
    """Made-up texts around one passage, some with a word before it or a whole text in common."""
    ship_package(spark)
    rng = random.Random(5)
    some = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, whole = some(500), some(300)
    rows = [(k, some(250) + rng.choice(["", " the", " of the"]) + passage + some(250)) for k in range(80)]
    rows += [(80, whole + passage), (81, whole + passage), (82, "ab" * 300 + passage)]
    merger = repeated_passages._merger

    def measured(length):
        inner = merger(length)

        def run(batches):
            def seen():
                sizes = {}
                for batch in batches:
                    for anchor, own in zip(batch.column("anchor").to_pylist(), batch.column("bytes").to_pylist()):
                        sizes[anchor] = sizes.get(anchor, 0) + len(own or b"")
                    yield batch
                (tmp_path / os.urandom(8).hex()).write_text(str(max(sizes.values(), default=0)))

            yield from inner(seen())

        return run

    monkeypatch.setattr(repeated_passages, "_merger", measured)
    monkeypatch.setattr(repeated_passages, "LARGE", 5000, raising=False)
    got = by_id(repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for i, r in got.items()} == plain.repeated_bytes(rows)
    assert 0 < max(int(f.read_text()) for f in tmp_path.iterdir()) <= 5000


def test_whole_repeats_are_found_by_merging(spark, monkeypatch):
    """Made-up texts that are copies of each other lose nothing when merging finds nothing."""
    ship_package(spark)
    rng = random.Random(9)
    text = "".join(rng.choice("abcdefgh ") for _ in range(900))
    copies = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    assert {r["n_removed"] for r in repeated_passages.remove_repeats(copies).collect()} == {900}

    def nothing(length):
        return lambda batches: (batch.select(["stretch"]).slice(0, 0) for batch in batches if batch.num_rows < 0)

    monkeypatch.setattr(repeated_passages, "_merger", nothing)
    assert {r["n_removed"] for r in repeated_passages.remove_repeats(copies).collect()} == {0}


def test_merged_transforms_find_all_repeats():
    rng = random.Random(3)
    for shards, n in ((1, 16), (2, 16), (3, 16), (2, 40)):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(n, n + 44))) for _ in range(12)]
        texts += [texts[0][1:] + b"a", texts[1] + b"b"]
        seen = [t[k:k + n] for t in texts for k in range(len(t) - n + 1)]
        expected = [(i, k) for i, t in enumerate(texts) for k in range(len(t) - n + 1) if seen.count(t[k:k + n]) > 1]
        assert list(map(tuple, repeated_strings(texts, n, shards).tolist())) == expected


def test_phrases(spark, docs, rows):
    items = [(1, " ".join(_texts()[6].split()[20:45])), (2, "A, b; c!"), (3, None), (4, ""), (2, "a b c")]
    found = by_id(phrase_index.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert {i: (r["n_words"], r["n_hit"], sorted(map(str, r["items"]))) for i, r in found.items()} == plain.contamination(rows, items)


def test_proximity(spark):
    """Words may stand one place off when that is asked for."""
    index = spark.createDataFrame([(1, 1, p, t) for p, t in enumerate([5, 6, 9, 7])], "doc_id long, doc_key long, pos int, term int")
    phrase = spark.createDataFrame([(8, 3, 0, 5), (8, 3, 1, 6), (8, 3, 2, 7)], "phrase long, n int, offset int, term int")
    assert phrase_index.match_phrases(index, phrase).count() == 0
    assert [r["start"] for r in phrase_index.match_phrases(index, phrase, slop=1).collect()] == [0]


def test_mixing(docs, rows):
    plan = by_id(source_mixing.plan_copies(docs))
    sizes = {}
    for i, text in rows:
        source = None if i % 7 == 0 else f"s{i % 3}"
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = plain.mix_targets(sizes)
    for i, r in plan.items():
        source = None if i % 7 == 0 else f"s{i % 3}"
        assert r["target"] == pytest.approx(targets[source]) and r["copies"] - targets[source] / sizes[source] < 1 and r["copies"] <= 3
    mixed = source_mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan.values())


def test_sharding(docs, rows):
    placed = by_id(kd_sharding.shard_documents(docs.where("doc_id != 16"), shards=3))
    totals = {}
    for r in placed.values():
        totals.setdefault(r["shard"], []).append(r)
        assert r["text_crc32"] == plain.crc32(rows[r["doc_id"]][1])
    assert sorted(totals) == [0, 1, 2] and all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in totals.values())
    sizes = [sum(r["size"] for r in own) for own in totals.values()]
    assert max(sizes) - min(sizes) < 3 * max(r["size"] for r in placed.values())
    assert kd_sharding.add_shards(docs, shards=3).columns == [*docs.columns, "shard_"]


def test_many_shards_are_cut_inside_districts(spark, monkeypatch):
    """Made-up texts of near equal length, four districts and 13 shards; rows of ``docs`` go to the same shards as their sizes did."""
    ship_package(spark)
    made = spark.range(2600).selectExpr("id doc_id", "repeat('x', cast(20 + pmod(id, 7) as int)) text", "concat('s', pmod(id, 3)) source", "'en' lang")
    monkeypatch.setattr(kd_sharding, "DISTRICTS", 4)
    placed = {r["doc_id"]: r["shard"] for r in kd_sharding.shard_documents(made, shards=13).collect()}
    sizes = {}
    for i, shard in placed.items():
        sizes[shard] = sizes.get(shard, 0) + 21 + i % 7
    assert sorted(sizes) == list(range(13)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert {r["doc_id"]: r["shard"] for r in kd_sharding.add_shards(made, shards=13).collect()} == placed


def test_token_counts_and_cache(docs, rows, tmp_path):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_file=model).encode
    for _ in range(2):
        got = by_id(token_counts.count_tokens(docs, model, str(tmp_path / "cache")))
        assert {i: r["n_tokens"] for i, r in got.items()} == {i: len(encode(t or "")) for i, t in rows}
    cache = docs.sparkSession.read.parquet(str(tmp_path / "cache"))
    assert cache.count() == cache.select("digest").distinct().count() == len({t or "" for _, t in rows})


def test_token_records_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    got = by_id(token_records.read_records(*token_records.write_records(docs, path, end_id=1)))
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[i]["ids"], got[i]["start"]) == (ids, start)
        start += len(ids)


def test_quality(spark, docs):
    """Made-up good texts are prose, made-up bad ones repeat a word; the bad ones are never labelled for the fit."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    texts = [(k, " ".join(word() for _ in range(80)) if k % 5 else (word() + "!! ") * 60) for k in range(300)]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(150) if k % 5], "doc_id long, quality int")
    model = quality_classifier.fit_quality_model(made, labels, prior=0.8)
    scores = by_id(made.unionAll(docs.select("doc_id", "text").where("text is null")).withColumn("score", quality_classifier.quality_score(model)("text")))
    assert all((scores[k]["score"] >= 0.3) == (k % 5 > 0) for k in range(151, 300))


def test_quality_without_labels_or_texts(spark, docs):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, quality int")
    for texts in (docs, docs.limit(0)):
        model = quality_classifier.fit_quality_model(texts, labels)
        assert {r["score"] for r in texts.select(quality_classifier.quality_score(model)("text").alias("score")).collect()} <= {0.5}


def test_estimated_prior():
    """Made-up features: 30% of the unlabelled rows are like the trusted ones, the others lie apart."""
    rng = np.random.default_rng(1)
    good, unlabelled = rng.normal(2, 1, (2000, 3)), np.vstack([rng.normal(2, 1, (1200, 3)), rng.normal(-2, 1, (2800, 3))])
    assert abs(quality_classifier.estimate_prior(good, rng.permutation(unlabelled)) - 0.3) < 0.05


def test_quotes(spark):
    """A made-up thread with nested quotes, a reply to an earlier message and one without a known original."""
    ship_package(spark)
    thread = [(1, 0, "Who  comes\ntomorrow?"), (1, 1, "I do.\n\nOn Monday, a friend wrote:\n> who comes tomorrow?"), (1, 2, "Good.\n> I do.\n>\n> > Who comes tomorrow?"), (1, 3, "Me too.\n> Who comes tomorrow?"), (1, 4, "What?\n> Never said."), (1, 5, None)]
    got = {r["message"]: r for r in quote_linking.link_quotes(spark.createDataFrame(thread, "thread long, message long, text string")).collect()}
    assert {k: (r["answers"], r["first_message"], r["depth"], r["place"]) for k, r in got.items()} == {0: (None, 0, 0, 0), 1: (0, 0, 1, 1), 2: (1, 0, 2, 3), 3: (0, 0, 1, 2), 4: (None, 4, 0, 0), 5: (None, 5, 0, 0)}
    assert got[1]["text"] == "I do." and got[5]["text"] == ""


def test_quotes_in_parts_and_without_keys(spark):
    """Made-up messages: one in two parts and a copy, two without a number, and three without a thread, of which two share a number."""
    ship_package(spark)
    rows = [(1, 0, "Who comes?"), (1, 1, "Where?"), (1, 2, "The first part.\n> Who comes?"), (1, 2, "The second part."), (1, 2, "The second part."), (1, 3, "Fine.\n> The second part."),
            (1, None, "Late.\n> Where?"), (1, None, "Later.\n> Late."), (None, 0, "Lost."), (None, 1, "Found.\n> Lost."), (None, 1, "Gone.")]
    got = quote_linking.link_quotes(spark.createDataFrame(rows, "thread long, message long, text string")).collect()
    assert {r["text"]: tuple(r)[:5] for r in got} == {
        "Who comes?": (1, 0, None, 0, 0), "Where?": (1, 1, None, 1, 0), "The first part.\n\nThe second part.": (1, 2, 0, 0, 1), "Fine.": (1, 3, 2, 0, 2),
        "Late.": (1, None, 1, 1, 1), "Later.\n> Late.": (1, None, None, None, 0), "Lost.": (None, 0, None, 0, 0), "Found.": (None, 1, 0, 0, 1), "Gone.": (None, 1, None, 1, 0)}
    assert len(got) == 9


def test_only_linked_quotes_go(spark):
    """Made-up messages with code, prompts, lines that start with a mark though nobody wrote them, broken lines and both kinds of line ends."""
    ship_package(spark)
    code = "    for x in y:\n        f(x)\n\n>>> f()\n0\n\n> Nobody wrote this.\n\ttabs \n"
    thread = [(0, code), (1, "a friend wrote:\n>     for x in y:\n>\n>>>> f()\n> \ttabs \n  Mine.\n\n>>> g()"), (2, "One long line of several words.\r\nShort.\r\n"),
              (3, "> One long line\n> of several words.\n> Short.\n\nFine.\n\n>> 0\n> gone forever, with more words"), (4, "> > One long line\n> of several words.\nYes\r\n\r\nNo"), (5, code)]
    got = {r["message"]: (r["answers"], r["text"]) for r in quote_linking.link_quotes(spark.createDataFrame([(1, *r) for r in thread], "thread long, message long, text string")).collect()}
    assert got == {0: (None, code), 1: (0, "  Mine.\n\n>>> g()"), 2: (None, thread[2][1]), 3: (2, "Fine.\n\n>> 0\n> gone forever, with more words"), 4: (3, "Yes\r\n\r\nNo"), 5: (None, code)}


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert token_counts.count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).isEmpty()
    assert exact_duplicates.mark_duplicates(none).isEmpty()
    assert near_duplicates.link_near_duplicates(none).isEmpty()
    assert repeated_passages.remove_repeats(none).isEmpty()
    assert source_mixing.mix_sources(none).isEmpty()
    assert kd_sharding.add_shards(none, shards=4).isEmpty()
    assert quote_linking.link_quotes(none.selectExpr("doc_id thread", "doc_id message", "text")).isEmpty()
    assert phrase_index.find_contamination(none, none.select(F.col("doc_id").alias("item_id"), "text")).isEmpty()
    assert token_records.read_records(*token_records.write_records(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)).isEmpty()
