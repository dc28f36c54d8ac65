"""Mix sources to target weights by repeating documents.

Tokens (here: words) are summed per source.  Each source has a weight and gets its share of all words, but never more than
``max_repeats`` times its own; what it can't take goes to the other sources by weight.  Target over size is the source's rate.
Each document is emitted ``floor(rate)`` times, and once more if a number hashed from the seed and the row lies below the
fraction.  Reruns therefore agree, and no row needs to know of others.

Defined results: a null source is a source of its own and the last in order.  A null or empty text has size 0; it is emitted as
often as its source's rate says and adds no words.  Identical rows share one decision.  An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsenrich.llm.tables import free_name, small_side, stored, unit_hash, word_count


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, max_repeats: float = 3.0) -> DataFrame:
    """``sizes`` has one row per source: ``source``, ``source_size``.  Adds ``target``.

    Sources in code point order, null last, take the ``weights`` in turn.  With sources in order of cap over weight, the level
    at which the rest is shared is (total - caps before) / (weights from here on), at its largest: it rises while a source
    is capped and falls from the first that isn't.
    """
    everywhere = Window.partitionBy()
    by_name = everywhere.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    cap = F.col("source_size") * F.lit(float(max_repeats))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))).withColumn("cap", cap)
    by_room = everywhere.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onwards))
    target = F.least(F.col("cap"), F.max("level").over(everywhere) * F.col("weight"))
    return levels.select("source", F.col("source_size").cast("long").alias("source_size"), target.alias("target"))


def plan_copies(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, copies``."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), unit_hash(seed, F.col("doc_id"), F.col("text")).alias("draw"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = small_side(stored(source_targets(sizes, weights, share, max_repeats), "source-targets")).withColumnRenamed("source", "of_source")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")), "left")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    return joined.select("doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, all columns unchanged, each as often as the plan says."""
    sizes = docs.select("source", word_count(F.col("text")).alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, max_repeats), "source-targets")
    rate, of_source, copy = free_name(docs, "rate"), free_name(docs, "of_source"), free_name(docs, "copy")
    rates = targets.select(F.col("source").alias(of_source), F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias(rate))
    extra = (unit_hash(seed, F.col("doc_id"), F.col("text")) < F.col(rate) - F.floor(rate)).cast("long")
    joined = docs.join(small_side(rates), F.col("source").eqNullSafe(F.col(of_source)), "left")
    return joined.withColumn(copy, F.explode(F.array_repeat(F.lit(0), (F.floor(rate) + extra).cast("int")))).select(*docs.columns)
