"""The fetch stage: call the remote lookup service once per needed (facet, key, rr_type), or for many domains at once.

Keys are de-duplicated and spread over ``partitions`` tasks; each task calls
the caller's ``fetch`` function for its rows inside ``mapInPandas``, so the
number of tasks bounds the requests in flight.  Credentials stay inside the
caller's function and never enter a DataFrame.

Retry rules: an answer whose status is in ``retry_on`` (by default 5xx) or a
transport error (an exception from ``fetch``) is tried again, up to
``max_attempts`` tries in all, with exponential backoff; any other answer is
final.  Every lookup yields exactly one raw-response row, success or failure.

``fetch_responses`` and ``fetch_in_bulk`` are lazy, so each action on them calls the
service again; ``store_responses`` calls it once and returns what was stored.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Container
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from dnsenrich import schemas as S

FetchFn = Callable[[dict], "tuple[int | None, str | None]"]
BulkFetchFn = Callable[[str, "list[dict]"], "tuple[int | None, str | None]"]
SERVER_ERRORS = range(500, 600)
BULK_RESPONSE = "domains array<string>, fetched_at timestamp, http_status int, attempts int, body string, error string"


def _caller(max_attempts: int, retry_on: Container[int], backoff_seconds: float) -> Callable[..., dict]:
    """A function that calls the service until its answer is final.

    It is made here, and captures plain values only, so that a worker needs nothing beyond pandas to run it.
    """
    def call(fetch: Callable, *args) -> dict:
        status, body, error, attempts = None, None, None, 0
        while attempts < max_attempts:
            attempts += 1
            try:
                status, body = fetch(*args)
                error = None if status == 200 else f"http_{status}"
            except Exception:  # a transport failure: always retried
                status, body, error = None, None, "timeout"
            if error is None or (status is not None and status not in retry_on):
                break
            if attempts < max_attempts and backoff_seconds > 0:
                time.sleep(backoff_seconds * (2 ** (attempts - 1)))
        return {"fetched_at": dt.datetime.now(dt.timezone.utc), "http_status": status, "attempts": attempts,
                "body": body if error is None else (body or None), "error": error}

    return call


def fetch_responses(needed: DataFrame, fetch: FetchFn, partitions: int = 8, max_attempts: int = 6,
                    backoff_seconds: float = 0.0, retry_on: Container[int] = SERVER_ERRORS) -> DataFrame:
    """Fetch every distinct ``(facet, key, rr_type)`` of ``needed``; rows follow the raw-response schema.

    ``fetch`` receives the row as a dict (its extra columns included) and returns
    ``(http_status, body)`` or raises on a transport failure.
    """
    lookups = needed.dropDuplicates(["facet", "key", "rr_type"]).repartition(partitions, "facet", "key")
    columns, call = S.RAW_RESPONSES.fieldNames(), _caller(max_attempts, retry_on, backoff_seconds)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [{"facet": r["facet"], "key": r["key"], "rr_type": r["rr_type"]} | call(fetch, r) for r in pdf.to_dict("records")]
            out = pd.DataFrame(rows, columns=columns)
            out["http_status"] = out["http_status"].astype("Int32")
            out["attempts"] = out["attempts"].astype("int32")
            yield out

    return lookups.mapInPandas(run, schema=S.RAW_RESPONSES)


def fetch_in_bulk(needed: DataFrame, fetch: BulkFetchFn, domains_a_request: int = 500, partitions: int = 8, max_attempts: int = 6,
                  backoff_seconds: float = 0.0, retry_on: Container[int] = SERVER_ERRORS) -> DataFrame:
    """Fetch every distinct ``domain`` of ``needed`` with few requests: one row per request, with the ``domains`` it asked for.

    ``fetch`` receives the request, a JSON array of domains, and their rows as dicts.  Each domain is in one request only.
    """
    spread = needed.dropDuplicates(["domain"]).repartition(partitions, "domain")
    call = _caller(max_attempts, retry_on, backoff_seconds)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[dict] = []

        def ask(rows: list[dict]) -> pd.DataFrame:
            domains = [r["domain"] for r in rows]
            out = pd.DataFrame([{"domains": domains} | call(fetch, json.dumps(domains, ensure_ascii=False), rows)])
            out["http_status"] = out["http_status"].astype("Int32")
            return out

        for pdf in batches:
            waiting += pdf.to_dict("records")
            while len(waiting) >= domains_a_request:
                yield ask(waiting[:domains_a_request])
                waiting = waiting[domains_a_request:]
        if waiting:
            yield ask(waiting)

    return spread.mapInPandas(run, schema=BULK_RESPONSE)


def store_responses(needed: DataFrame, fetch: FetchFn, path: str, **options) -> DataFrame:
    """Fetch as :func:`fetch_responses` does, append the responses to the table at ``path``, and return the whole table."""
    fetch_responses(needed, fetch, **options).write.mode("append").parquet(path)
    return needed.sparkSession.read.schema(S.RAW_RESPONSES).parquet(path)


def store_bulk_responses(needed: DataFrame, fetch: BulkFetchFn, path: str, **options) -> DataFrame:
    """Fetch as :func:`fetch_in_bulk` does, append the responses to the table at ``path``, and return the whole table."""
    fetch_in_bulk(needed, fetch, **options).write.mode("append").parquet(path)
    return needed.sparkSession.read.schema(BULK_RESPONSE).parquet(path)
