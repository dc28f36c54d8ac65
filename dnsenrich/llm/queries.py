"""The text operators applied to a folder of tables.

Each function takes ``(spark, folder)`` and returns one row per document (or message) of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsenrich.llm import (exact_duplicates, fill_in_middle, fingerprint_links, kd_sharding, near_duplicates, phrase_index, quality_classifier, quote_linking,
                           repeated_passages, source_mixing, token_counts, token_records, vector_codes)
from dnsenrich.llm.tables import read_table
from dnsenrich.session import checkpoint_root


def mix_by_source_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document adds to a mix in which sources weigh 1, 2, 3 in turn."""
    plan = source_mixing.plan_copies(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in 13-word passages of the benchmark, and whether they are 5% or more."""
    found = phrase_index.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    contaminated = (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), contaminated.alias("contaminated"))


def shard_by_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """16 shards of near equal bytes, split along source, language and size."""
    placed = kd_sharding.shard_documents(read_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mark_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of texts that are equal but for white space."""
    return exact_duplicates.mark_duplicates(read_table(spark, folder, "documents"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% or more of their 3-word shingles, directly or through others."""
    linked = near_duplicates.component_ids(near_duplicates.link_near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85))
    return linked.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def write_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token id records, each ending in token 1, and describe them as read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files, manifest = token_records.write_records(read_table(spark, folder, "documents"), tokenizer, end_id=1)
    return token_records.read_records(files, manifest, with_ids=False)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4,096.  Counts are kept in the shared folder for later runs."""
    model, cache = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), os.path.join(checkpoint_root(spark), "token-count-cache")
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), model, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good.  Every fifth document by hash is held out: the model never sees it."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "utf-8")) % 5 == 0
    model = quality_classifier.fit_quality_model(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 200-byte strings that occur more than once."""
    cleaned = repeated_passages.remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle texts of all documents: where each was cut, and digests of the new text and of the original rebuilt from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"), seed=1, plain_percent=10, spm_percent=20)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def link_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in 3 bits or fewer, directly or through others."""
    linked = fingerprint_links.link_by_fingerprint(read_table(spark, folder, "documents"), words=3, differing=3)
    return linked.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as 8 codebook entries of 16, and how much that loses."""
    coded, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"), parts=8, entries=16, rounds=6)
    return vector_codes.with_label_error(coded).select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def rebuild_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of a discussion list in the order of their conversations, each without what it quotes."""
    messages = read_table(spark, folder, "messages").select(F.col("thread_id").alias("thread"), F.col("message_id").alias("message"), "text")
    return quote_linking.link_quotes(messages)
