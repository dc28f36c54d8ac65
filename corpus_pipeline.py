"""Prepare a corpus for training: five stages, each over all rows that the one before kept.

``run(spark, folder)`` applies them to the folder's ``documents`` table.  A stage takes ``(spark, docs, folder)``.  Its result is written
as Parquet in the session's shared folder and read again as the next one's ``docs``.  All stages but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsenrich.llm.kd_sharding import add_shards
from dnsenrich.llm.near_duplicates import drop_near_duplicates
from dnsenrich.llm.phrase_index import drop_contaminated
from dnsenrich.llm.quality_classifier import fit_quality_model, quality_score
from dnsenrich.llm.source_mixing import mix_sources
from dnsenrich.llm.tables import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose chance of being good is 0.3 or more, by a model learned from the folder's ``labels``."""
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(model)("text") >= 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% or more of its 5-word shingles."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than 5% is text of the folder's ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mix_sources(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with one of 16 shards of near equal bytes."""
    return add_shards(docs, shards=16)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_by_weight),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
