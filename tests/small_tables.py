"""Small input tables that tests build; all names, responses and log rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from dnsenrich import schemas as S

DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def response(facet, key, body, hours=0.0, rr_type=None, status=200, error=None):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (facet, key, rr_type, at(hours), status, 1, text, error)


def verdict(domain, status, hours=0.0, **fields):
    return response("categorization", domain, {domain: {"status": status, **fields}}, hours)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, S.INPUT_TABLES[table])


def folder(spark, **tables) -> str:
    """A new folder with the given tables, each a list of rows."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base
