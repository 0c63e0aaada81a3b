import datetime as dt

import pytest

from pagewright.operators import incidents as ops
from pagewright.plans import calls, incidents, ledger, storage
from tests.compare import assert_same

CASES = [
    (calls.response_types, calls.RESPONSE_TYPES_SQL),
    (calls.fetch_failures, calls.FETCH_FAILURES_SQL),
    (ledger.in_progress_owners, ledger.IN_PROGRESS_OWNERS_SQL),
    (incidents.assemble_incidents, incidents.ASSEMBLE_INCIDENTS_SQL),
    (incidents.incident_history, incidents.INCIDENT_HISTORY_SQL),
    (incidents.unanswered_keys, incidents.UNANSWERED_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_returning_status_starts_a_new_period(spark):
    # Made-up landing rows: open, open, closed, none, open again, and a row without a time.
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [("IN1", day(n), s, day(20), "r", n) for n, s in ((1, "open"), (2, "open"), (3, "closed"), (4, None), (5, "open"))]
    landing = spark.createDataFrame([*rows, rows[0], ("IN2", None, "open", day(1), "r", 1)],
                                    "id string, updatedOn timestamp, status_status string, _ingested_at timestamp, "
                                    "_request_id string, _page_no long")
    got = [(r.status_status, r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in ops.incident_history(landing).orderBy("valid_from").collect()]
    assert got == [("open", 1, 3), ("closed", 3, 4), (None, 4, 5), ("open", 5, None)]


def test_compacted_files_hold_every_row(spark, sf_dir):
    parts = storage.compacted_landing_files(spark, sf_dir).collect()
    assert sum(p["rows"] for p in parts) == spark.read.parquet(f"{sf_dir}/landing.parquet").count()
    assert all(1 <= p["files"] <= p["rows"] and p["bytes"] > 0 for p in parts)
    assert len({p["ingest_date"] for p in parts}) == len(parts)
