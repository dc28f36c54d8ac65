"""Find passages of a benchmark in a corpus with a distributed positional inverted index.

The index holds a posting ``(doc_id, doc_key, pos, term)`` for each place of the corpus that has a word of the benchmark; other
words can't match.  One more posting per document, after its last word, tells its length.  It is built in one pass over the texts, and all later steps read the index alone.

A phrase is looked up from its rarest word: each posting of that word, less the word's offset in the phrase, is where the phrase
would start.  These starts are intersected with the postings of the next rarest words, and those that are left with the postings of
all words.  Common words thus never meet each other, only the few places that rare words leave.  With ``slop``, words may stand up
to that many places off: a proximity match.

Defined results: null and empty texts have no words and match nothing.  A benchmark item without words has no phrase.  Rows that are
identical share their result.  Empty tables give empty results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsenrich.llm.tables import free_name, small_side, stored

#: Words consist of digits, ASCII letters and everything beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Distinct benchmark words that are broadcast at a time; more take further passes over the corpus.
WORDS_A_PASS = 500_000
#: The term of the empty string, whose posting tells the number of words of a document.
END = 0
#: Stands for a null ``doc_id`` in the index.
NO_ID = -(1 << 63)
KEY = ["doc_id", "doc_key"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, A to Z in lower case, followed by one empty string."""
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    bare = F.regexp_replace(F.coalesce(lower, F.lit("")), f"^{BETWEEN}", "")
    return F.when(bare == "", F.array(F.lit(""))).otherwise(F.split(F.concat(bare, F.lit(" ")), BETWEEN))


def benchmark_phrases(benchmark: DataFrame, length: int = 13) -> DataFrame:
    """``phrase, item_id, n, offset, word``: each run of ``length`` words of an item, or all words of an item that has fewer."""
    w = benchmark.select("item_id", F.filter(words(F.col("text")), lambda x: x != "").alias("w")).where(F.size("w") > 0)
    n = F.least(F.size("w"), F.lit(length))
    runs = w.select("item_id", n.alias("n"), F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - n + 1), lambda i: F.slice("w", i, n))).alias("run"))
    texts = runs.groupBy("run", "n").agg(F.collect_set("item_id").alias("items")).withColumn("phrase", F.xxhash64("run"))
    return texts.select("phrase", "items", "n", F.posexplode("run").alias("offset", "word"))


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The stored postings of the words in ``vocabulary`` (``word, term``).

    ``doc_key`` is a hash of the row, so that rows with one ``doc_id`` stay apart; a null ``doc_id`` is stored as ``NO_ID``.
    """
    ids = [F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc_key")]
    places = docs.select(*ids, F.posexplode(words(F.col("text"))).alias("pos", "word"))
    passes = max(1, -(-vocabulary.count() // WORDS_A_PASS))
    parts = [vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == k) for k in range(passes)]
    found = [places.join(F.broadcast(part), "word").select(*KEY, "pos", "term") for part in parts]
    return stored(reduce(DataFrame.unionAll, found), "postings")


def match_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0, rare: int = 3) -> DataFrame:
    """``doc_id, doc_key, phrase, start, n``: where all words of a phrase stand at their places, or up to ``slop`` off.

    ``phrases`` has ``phrase, n, offset, term``; ``rare`` is the number of words whose postings are intersected first.
    """
    counts = index.groupBy("term").count()
    by_rarity = F.expr("row_number() over (partition by phrase order by count, term, offset)")
    ranked = phrases.join(counts, "term").withColumn("found", F.expr("count(*) over (partition by phrase)"))
    ranked = stored(ranked.where("found = n").withColumn("rank", by_rarity).drop("count", "found"), "ranked-phrases")

    rarest = index.join(small_side(ranked.where(F.col("rank") <= rare)), "term")
    near = _off(rarest.withColumn("start", F.col("pos") - F.col("offset")), "start", slop, F.col("rank") > 1)
    near = near.groupBy(*KEY, "phrase", "n", "start").agg(F.count_distinct("rank").alias("ranks"), F.min("rank").alias("first"))
    near = near.where((F.col("first") == 1) & (F.col("ranks") == F.least("n", F.lit(rare))))
    starts = stored(near.select(*KEY, "phrase", "n", "start"), "phrase-starts")

    expected = starts.join(small_side(ranked.select("phrase", "offset", "term")), "phrase").withColumn("pos", F.col("start") + F.col("offset"))
    hits = _off(expected, "pos", slop, F.lit(True)).join(index, [*KEY, "pos", "term"], "left_semi")
    full = hits.groupBy(*KEY, "phrase", "n", "start").agg(F.count_distinct("offset").alias("seen"))
    return full.where("seen = n").drop("seen")


def _off(df: DataFrame, place: str, slop: int, where: Column) -> DataFrame:
    """Repeat rows with ``place`` up to ``slop`` lower and higher."""
    if not slop:
        return df
    shifts = F.when(where, F.sequence(F.lit(-slop), F.lit(slop))).otherwise(F.array(F.lit(0)))
    return df.withColumn("shift", F.explode(shifts)).withColumn(place, F.col(place) + F.col("shift")).drop("shift")


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """One row per document: ``doc_id, doc_key, n_words, n_hit, items``.

    ``n_hit`` counts the words inside any occurrence of a phrase of ``length`` words; ``items`` lists the benchmark items that have
    such phrases.  ``doc_key`` is ``xxhash64(doc_id, text)``.
    """
    phrases = stored(benchmark_phrases(benchmark, length), "phrases")
    terms = phrases.select("word").distinct().select("word", F.expr("row_number() over (order by word)").alias("term"))
    end = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(END).alias("term"))
    vocabulary = stored(terms.unionByName(end), "vocabulary")
    index = build_index(docs, vocabulary)
    found = stored(match_phrases(index.where(F.col("term") != END), phrases.join(vocabulary, "word").select("phrase", "n", "offset", "term")), "phrase-matches")
    places = found.select(*KEY, F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n") - 1)).alias("pos")).distinct()
    hit = places.groupBy(*KEY).agg(F.count("*").alias("n_hit"))
    of_items = small_side(phrases.where("offset = 0").select("phrase", F.explode("items").alias("item")))
    items = found.select(*KEY, "phrase").distinct().join(of_items, "phrase").groupBy(*KEY).agg(F.collect_set("item").alias("items"))
    ends = index.where(F.col("term") == END).select(*KEY, F.col("pos").cast("long").alias("n_words"))
    rows = ends.join(hit.join(items, KEY, "left"), KEY, "left")
    none = F.array().cast(dict(items.dtypes)["items"])
    return rows.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "doc_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))


def is_contaminated(least_share: float = 0.05) -> Column:
    """Over ``find_contamination``: hit words are at least this share of all."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(least_share))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 13, least_share: float = 0.05) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that aren't contaminated."""
    bad = find_contamination(docs, benchmark, length).where(is_contaminated(least_share)).select(F.col("doc_key")).distinct()
    key = free_name(docs, "doc_key")
    bad = small_side(stored(bad.withColumnRenamed("doc_key", key), "contaminated"))
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(bad, key, "left_anti").select(*docs.columns)
