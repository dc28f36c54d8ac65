"""Selection files: TOML settings that switch report fields on, in sections."""

from __future__ import annotations

import tomllib

from pyspark.sql import SparkSession


def read_selection(spark: SparkSession, path: str) -> dict:
    """The settings of a file that any of Spark's file systems can hold, for :func:`dnsenrich.operators.report.flat_selection`."""
    return tomllib.loads(spark.read.text(path, wholetext=True).first()[0])
