"""Token counts of documents from a cache keyed by content.

The cache holds ``(version, digest, n_tokens)``: the digest of a tokenizer file, the digest of a text, and its number of tokens.
Documents are joined to it by digest.  Texts that it lacks are encoded once each, however many documents have them, and appended; all
counts are then read from the cache.  Another tokenizer has another version, so its counts never mix with those of the first.

A text is normalised only by taking null as empty, since any other change could change its count.

Defined results: a null text has 0 bytes and the count of an empty text.  Repeated rows each get their count.  If a run is lost after
it appended to the cache, the next one finds its counts there; an entry that is there twice counts once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsenrich.llm.tables import stored, text_or_empty
from dnsenrich.llm.words_of_texts import distinct_words, sums_by_text
from dnsenrich.session import scratch_dir

CACHE_SCHEMA = "digest binary, n_tokens long, version string"
#: How sentencepiece writes a blank.
BLANK = "▁"


def _by_word(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece spans the end of a word, so that a text's count is the sum of its words' counts."""
    return all(BLANK not in processor.id_to_piece(i).lstrip(BLANK) for i in range(processor.get_piece_size()))


def sentencepiece_counter(model: bytes) -> Callable[[str], Column]:
    """A column function: text to its number of tokens, without begin and end tokens.

    Texts whose words are parted by single blanks are counted by distinct word; the others are encoded whole.
    """
    loaded: dict = {}

    def count(texts: pa.Array) -> pa.Array:
        if not loaded:
            processor = sentencepiece.SentencePieceProcessor(model_proto=model)
            loaded.update(processor=processor, by_word=_by_word(processor))
        processor = loaded["processor"]
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, f"^$|^ | $|  |[{BLANK}  -​　]").to_numpy(zero_copy_only=False)
        whole = uneven if loaded["by_word"] else np.ones(len(texts), bool)
        counts = np.zeros(len(texts), np.int64)
        if whole.any():
            counts[whole] = [len(x) for x in processor.encode(texts.filter(pa.array(whole)).to_pylist(), num_threads=1)]
        if not whole.all():
            at, numbers, words = distinct_words(texts.filter(pa.array(~whole)), at_blanks=True)
            sizes = np.array([len(x) for x in processor.encode(words, num_threads=1)])
            counts[~whole] = sums_by_text(sizes[numbers], at)
        return pa.array(counts)

    return F.arrow_udf(count, "long")


def count_tokens(docs: DataFrame, model_path: str, cache_path: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens``.

    ``model_path`` is a sentencepiece model that the Spark driver can read.  ``cache_path`` is a folder that all executors share;
    without one the cache starts empty and serves this call alone.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    cache_path = cache_path or os.path.join(scratch_dir(spark, "token-counts"), "cache")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("version").parquet(cache_path)

    def cached() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("version") == version).select("digest", "n_tokens")

    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    missing = docs.select(digest, text_or_empty().alias("text")).join(cached(), "digest", "left_anti").dropDuplicates(["digest"])
    count = sentencepiece_counter(model)
    fresh = missing.select("digest", count("text").alias("n_tokens"), F.lit(version).alias("version"))
    fresh.write.mode("append").partitionBy("version").parquet(cache_path)
    rows = docs.select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), digest)
    counts = stored(cached().dropDuplicates(["digest"]), "counts-by-text")
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
