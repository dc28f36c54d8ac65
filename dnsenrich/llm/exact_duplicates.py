"""Exact duplicates by sorting content.

Texts without their white space are range-partitioned at sampled splitters and sorted, which puts equal texts side by side, and
neighbours are compared in full.  Splitters hold only the beginning of a text and a hash of the rest, so that samples of long texts don't
burden the driver.

A text with more copies than an average partition has rows is *frequent*; there are fewer such texts than partitions.  Its copies are
dealt over several pieces, which are sorted like texts of their own, and only the best row of each piece is compared with the others.

Of equal texts, the row with the most characters in the original text stays, then the one with the smallest ``doc_id``.

Defined results: a null text counts as empty, and all empty texts are equal.  Identical rows with one ``doc_id`` are one group, all
marked kept if that id stays.  A null ``doc_id`` comes after all others.  An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsenrich.llm.tables import SPACES, stored, text_or_empty

#: Characters of a text that its splitter holds.
START = 32


def sorted_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, chars, text_sha256`` with the run of equal texts that the row was found in.

    ``best`` is the row of the run that stays and ``run_size`` its length; ``pieces`` is the number of runs that the text is spread over.
    """
    text = text_or_empty()
    bare = F.regexp_replace(text, f"[{SPACES}]+", "")
    rows = docs.select("doc_id", bare.alias("bare"), F.substring(bare, 1, START).alias("start"), F.xxhash64(bare).alias("rest"), F.char_length(text).alias("chars"))
    fair = max(1, docs.count() // int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    frequent = rows.groupBy("start", "rest").agg(F.ceil(F.count("*") / F.lit(fair)).alias("pieces")).where("pieces > 1")
    dealt = rows.join(F.broadcast(stored(frequent, "frequent-texts")), ["start", "rest"], "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    ranged = dealt.withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.col("pieces"))).repartitionByRange("start", "rest", "piece")
    best_first = Window.partitionBy("start", "rest", "piece", "bare").orderBy(F.col("chars").desc(), F.col("doc_id").asc_nulls_last())
    run = best_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("doc_id"))
    found = ranged.select("doc_id", F.sha2(F.col("bare"), 256).alias("text_sha256"), "pieces", F.row_number().over(best_first).alias("nth"), F.first(order).over(best_first).alias("best"), F.count("*").over(run).alias("run_size"))
    return stored(found, "sorted-runs")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    runs = sorted_runs(docs)
    heads = runs.where("pieces > 1 and nth = 1").groupBy("text_sha256").agg(F.min("best").alias("best"), F.sum("run_size").alias("run_size"))
    spread = runs.where("pieces > 1").select("doc_id", "text_sha256").join(F.broadcast(stored(heads, "frequent-heads")), "text_sha256")
    columns = [F.col("doc_id"), F.col("best.doc_id").alias("keep_id"), F.col("run_size").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), F.col("text_sha256")]
    return runs.where("pieces = 1").select(columns).unionAll(spread.select(columns))
