"""Read the input tables with explicit schemas.

Tables live as Parquet under one base directory, ``<base>/<name>.parquet``.
Reading with a declared schema keeps column pruning and filter pushdown intact
and makes a type drift in the landing zone fail at read time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dnsenrich.schemas import INPUT_TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table (``lookup_requests``, ``raw_responses``, ...) from ``base_dir``."""
    schema = INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Read one input table as a stream of files in arrival order.

    ``<base>/<name>.parquet`` may be a folder that new part files land in, or
    a single file, which is streamed by watching ``base`` for that name.
    """
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
