import datetime as dt

import duckdb
import pytest

from pagewright.operators import fold
from pagewright.plans import fold as jobs

TERMINAL = ("done", "dead")


def sequential_fold(events, max_attempts=5):
    s = dict(source=None, request_id=None, page_no=None, status=None, attempts=None, owner=None,
             lease_expires_at=None, raw_uri=None, raw_written_at=None, loaded_at=None,
             record_count=None, last_error=None, updated_at=None)
    for e in events:
        ev, changed = e["event"], True
        if ev == "planned":
            s.update(status="pending", attempts=0, source=e["source"], request_id=e["request_id"],
                     page_no=e["page_no"])
        elif ev == "paused":
            if s["status"] in TERMINAL:
                changed = False
            else:
                s.update(status="pending", owner=None, lease_expires_at=None)
        elif ev == "started":
            if s["status"] in TERMINAL:
                changed = False
            else:
                s.update(status="in_progress", attempts=(s["attempts"] or 0) + 1, owner=e["owner"],
                         lease_expires_at=e["lease_expires_at"])
        elif ev == "raw_written":
            s.update(raw_uri=e["raw_uri"], raw_written_at=e["ts"])
        elif ev == "loaded":
            s.update(status="done", loaded_at=e["ts"], record_count=e["record_count"],
                     lease_expires_at=None, last_error=None)
        elif ev == "error":
            s.update(last_error=None if e["last_error"] is None else e["last_error"][:4000])
        elif ev == "lease_expired" and s["status"] == "in_progress":
            if (s["attempts"] or 0) < max_attempts:
                s.update(status="pending", owner=None, lease_expires_at=None)
            else:
                s.update(status="dead")
        else:
            changed = False
        if changed:
            s["updated_at"] = e["ts"]
    return s


def brute_force(root):
    con = duckdb.connect()
    con.execute("set timezone='UTC'")
    cur = con.execute(f"select distinct * from '{root}/page_events.parquet' order by job_id, seq")
    cols = [d[0] for d in cur.description]
    jobs_events = {}
    for row in cur.fetchall():
        r = dict(zip(cols, row))
        jobs_events.setdefault(r["job_id"], []).append(r)
    return {j: sequential_fold(evs) for j, evs in jobs_events.items()}


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc)
    return v


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir", "small_dir"])
def test_fold_matches_sequential_rules(spark, request, which):
    root = request.getfixturevalue(which)
    want = brute_force(root)
    got = {r["job_id"]: r.asDict() for r in jobs.fold_ledger(spark, root).collect()}
    assert set(got) == set(want)
    for job, w in want.items():
        g = got[job]
        for k, v in w.items():
            assert norm(g[k]) == norm(v), (job, k, g[k], v)


def test_fold_edge_cases(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    def at(m):
        return t0 + dt.timedelta(minutes=m)

    # Made-up event logs, one per case.
    logs = {
        "dead_then_loaded": ["planned", "started", "lease_expired", "started", "lease_expired", "started",
                             "lease_expired", "started", "lease_expired", "started", "lease_expired", "loaded"],
        "start_after_done": ["planned", "started", "raw_written", "loaded", "started", "paused", "redelivered"],
        "paused_running": ["planned", "started", "paused", "lease_expired"],
        "error_kept": ["planned", "started", "error", "lease_expired"],
    }
    rows = []
    for job, evs in logs.items():
        for i, ev in enumerate(evs):
            rows.append((job, i, at(i), ev, "casebook" if ev == "planned" else None, "r" if ev == "planned" else None,
                         0 if ev == "planned" else None, "wk-1" if ev == "started" else None,
                         at(i + 5) if ev == "started" else None, "u" if ev == "raw_written" else None,
                         7 if ev == "loaded" else None, "x" * 5000 if ev == "error" else None))
    rows.append(rows[3])  # an exact repeat
    schema = ("job_id string, seq long, ts timestamp, event string, source string, request_id string, "
              "page_no int, owner string, lease_expires_at timestamp, raw_uri string, record_count int, "
              "last_error string")
    got = {r["job_id"]: r for r in fold.fold_ledger(spark.createDataFrame(rows, schema)).collect()}
    assert got["dead_then_loaded"]["status"] == "done" and got["dead_then_loaded"]["attempts"] == 5
    assert got["dead_then_loaded"]["owner"] == "wk-1"
    assert got["start_after_done"]["status"] == "done" and got["start_after_done"]["attempts"] == 1
    assert got["start_after_done"]["updated_at"].replace(tzinfo=None) == at(3).replace(tzinfo=None)
    assert got["paused_running"]["status"] == "pending" and got["paused_running"]["owner"] is None
    assert got["paused_running"]["updated_at"].replace(tzinfo=None) == at(2).replace(tzinfo=None)
    assert len(got["error_kept"]["last_error"]) == 4000 and got["error_kept"]["status"] == "pending"


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_fetch_rate_matches_sql(spark, request, which):
    from tests.compare import assert_same
    root = request.getfixturevalue(which)
    assert_same(jobs.fetch_rate(spark, root), root, jobs.FETCH_RATE_SQL)
