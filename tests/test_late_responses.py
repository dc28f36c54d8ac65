"""Responses that arrive after their day was merged still count, before and after a compaction."""

import datetime as dt
import tempfile

from dnsenrich import schemas as S
from dnsenrich.operators import ingest
from dnsenrich.operators import upsert as U
from dnsenrich.plans.upsert_job import merge_days


def _response(day, hour, key, body):
    """An invented response."""
    return ("tags", key, None, dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc), 200, 1, body, None)


def _state(df):
    return sorted((r["key"], r["fetched_at"], r["body"]) for r in df.select("key", "fetched_at", "body").collect())


def test_late_rows_are_merged(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [_response(1, 1, "a.test", "[]"), _response(2, 1, "a.test", "[1]"), _response(2, 1, "b.test", "[2]")]
    late = [_response(1, 5, "new.test", "[3]"), _response(1, 6, "b.test", "[4]"), _response(2, 9, "a.test", "[5]")]
    later = [_response(d, 2, f"k{d}.test", "[6]") for d in range(3, 9)]  # enough merges for a compaction
    after_that = [_response(1, 9, "last.test", "[7]"), _response(2, 23, "b.test", "[8]")]
    merges = []
    for k, more in enumerate((late, later, after_that, [])):
        have = spark.createDataFrame(rows, S.RAW_RESPONSES)
        state = merge_days(spark, have, root, on_merge=lambda number, *_: merges.append(number))
        assert _state(state.read()) == _state(ingest.newest_per_lookup(have.select(*U.STATE_SCHEMA.fieldNames()))), k
        rows = rows + more
    assert state.snapshots.versions()
    assert merges == list(range(len(merges))) == list(range(12))
