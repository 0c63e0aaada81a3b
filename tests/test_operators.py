"""Small built inputs for edge cases the stores do not show."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagewright.functions.columns import flatten_names, stamp_lineage
from pagewright.operators import current as cur
from pagewright.operators import ledger as led
from pagewright.operators import reports as rep

AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
LEDGER = ("job_id string, request_id string, source string, page_no int, page_payload string, status string, "
          "attempts int, owner string, lease_expires_at timestamp, raw_uri string, raw_written_at timestamp, "
          "loaded_at timestamp, record_count int, last_error string, created_at timestamp, updated_at timestamp")


def ledger_rows(spark, rows):
    """Ledger rows made up for a test: defaults plus the given overrides."""
    base = dict(job_id=None, request_id="r", source="casebook", page_no=0, page_payload="{}", status="pending",
                attempts=0, owner=None, lease_expires_at=None, raw_uri=None, raw_written_at=None,
                loaded_at=None, record_count=None, last_error=None, created_at=AS_OF, updated_at=AS_OF)
    cols = [c.split()[0] for c in LEDGER.split(", ")]
    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows], LEDGER)


def test_flatten_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, c int")
    assert flatten_names(df).columns == ["a_b", "c"]
    with pytest.raises(ValueError):
        flatten_names(spark.createDataFrame([(1, 2)], "`a.b` int, a_b int"))


def test_stamp_lineage_replaces_fields(spark):
    df = spark.createDataFrame([("x", "old")], "id string, _request_id string")
    out = stamp_lineage(df, F.lit("r1"), F.lit(3), F.lit("u"), AS_OF).first()
    assert out["_request_id"] == "r1" and out["_page_no"] == 3


def test_current_view_laws(spark):
    t1, t2 = AS_OF - dt.timedelta(days=2), AS_OF - dt.timedelta(days=1)
    schema = "id string, threads_id string, updatedOn timestamp, _ingested_at timestamp, _request_id string, _page_no long"
    rows = [
        ("IN1", "TH1", t1, t1, "r1", 0),   # base
        ("IN1", "TH1", t2, t1, "r2", 0),   # real update wins
        ("IN1", "TH1", t1, t2, "r3", 0),   # stale refetch loses to the update
        ("IN1", None, t1, t1, "r1", 0),    # null thread is its own key
        ("IN1", "", t1, t1, "r1", 0),      # empty thread differs from null
        ("IN2", "TH9", None, t2, "r1", 0),  # null source time ranks lowest
        ("IN2", "TH9", t1, None, "r1", 1),
    ]
    df = spark.createDataFrame(rows, schema)
    won = {(r["id"], r["threads_id"]): r["_request_id"] + str(r["_page_no"]) for r in cur.current_view(df).collect()}
    assert won == {("IN1", "TH1"): "r20", ("IN1", None): "r10", ("IN1", ""): "r10", ("IN2", "TH9"): "r11"}
    replayed = cur.current_view(df.unionByName(df).unionByName(df.orderBy(F.rand(1))))
    assert replayed.exceptAll(cur.current_view(df)).count() == 0
    merged = cur.merge_current(cur.current_view(df.limit(3)), df)
    assert merged.exceptAll(cur.current_view(df)).count() == 0
    assert cur.merge_current(merged, df).exceptAll(merged).count() == 0


def test_sweep_boundaries_and_idempotence(spark):
    lease = AS_OF
    led_df = ledger_rows(spark, [
        dict(job_id="a", status="in_progress", attempts=1, owner="w", lease_expires_at=AS_OF - dt.timedelta(seconds=1)),
        dict(job_id="b", status="in_progress", attempts=5, owner="w", lease_expires_at=AS_OF - dt.timedelta(seconds=1)),
        dict(job_id="c", status="in_progress", attempts=1, owner="w", lease_expires_at=lease),  # exactly at as_of
        dict(job_id="d", status="in_progress", attempts=1, owner="w", lease_expires_at=None),
    ])
    disp = spark.createDataFrame([(1, "a", "doing", None, AS_OF)],
                                 "id long, job_id string, status string, worker_id long, queued_at timestamp")
    dec = {r["job_id"]: r for r in led.sweep_decisions(led_df, disp, AS_OF).collect()}
    assert set(dec) == {"a", "b"}
    assert dec["a"]["new_status"] == "pending" and dec["a"]["requeue_dispatch"] is False
    assert dec["b"]["new_status"] == "dead" and dec["b"]["requeue_dispatch"] is None
    swept = led.apply_sweep(led_df, AS_OF)
    rows = {r["job_id"]: r for r in swept.collect()}
    assert rows["a"]["owner"] is None and rows["b"]["owner"] == "w"
    assert led.sweep_decisions(swept, disp, AS_OF).count() == 0


def test_controls_tie_and_runnable(spark):
    t = AS_OF
    ctl = spark.createDataFrame([("casebook", False, t), ("casebook", True, t), ("Casebook", False, t)],
                                "source string, paused boolean, updated_at timestamp")
    flags = {r["source"]: r["paused"] for r in led.apply_controls(ctl).collect()}
    assert flags == {"casebook": True, "Casebook": False}
    resumed = led.apply_controls(ctl, spark.createDataFrame([("casebook", False, t + dt.timedelta(seconds=1))],
                                                            "source string, paused boolean, updated_at timestamp"))
    assert {r["source"]: r["paused"] for r in resumed.collect()}["casebook"] is False
    pages = ledger_rows(spark, [dict(job_id="x", status="failed"), dict(job_id="y", status="done"),
                                dict(job_id="z", source="paydesk")])
    assert {r["job_id"] for r in led.runnable_pages(pages, ctl).collect()} == {"z"}
    assert {r["job_id"] for r in led.runnable_pages(pages).collect()} == {"x", "z"}


def test_health_on_empty_input(spark):
    empty_ledger = ledger_rows(spark, [dict(job_id="x")]).limit(0)
    hb = spark.createDataFrame([], "id long, last_heartbeat timestamp")
    disp = spark.createDataFrame([], "id long, job_id string, status string, worker_id long, queued_at timestamp")
    row = rep.health_summary(empty_ledger, hb, disp, AS_OF).collect()
    assert len(row) == 1 and tuple(row[0]) == (0, 0, 0, 0, 0)


def test_liveness_threshold_is_strict(spark):
    hb = spark.createDataFrame([(1, AS_OF - dt.timedelta(seconds=60)), (2, AS_OF - dt.timedelta(seconds=59.999999))],
                               "id long, last_heartbeat timestamp")
    states = {r["id"]: r["state"] for r in rep.worker_liveness(hb, AS_OF).collect()}
    assert states == {1: "stale", 2: "live"}


def test_nested_status_counts(spark, sf_dir):
    ledger = spark.read.parquet(f"{sf_dir}/ledger.parquet")
    flat = {(r["source"], r["status"]): r["pages"] for r in rep.status_counts(ledger).collect()}
    nested = {(r["source"], k): v for r in rep.status_count_maps(ledger).collect() for k, v in r["counts"].items()}
    assert nested == flat


def test_local_checkpoint_uris_become_plain_paths():
    from pagewright.session import plain_local
    assert plain_local("file:/tmp/a/b") == "/tmp/a/b"
    assert plain_local("file:///tmp/a") == "/tmp/a"
    assert plain_local("s3a://bucket/x") == "s3a://bucket/x"
    assert plain_local("/tmp/c") == "/tmp/c"


def test_raw_uri_keeps_large_page_numbers(spark):
    from pagewright.operators.raw import raw_uri, scan_raw
    df = spark.createDataFrame([("req-007", 123456, dt.date(2026, 1, 2)), ("req-007", 7, dt.date(2026, 1, 2))],
                               "request_id string, page_no int, day date")
    uris = [r[0] for r in df.select(raw_uri(F.lit("casebook"), F.col("day"), F.col("request_id"),
                                            F.col("page_no"))).collect()]
    assert uris == ["raw/source=casebook/dt=2026-01-02/request=req-007/page=123456.json",
                    "raw/source=casebook/dt=2026-01-02/request=req-007/page=00007.json"]
    scanned = scan_raw(spark.createDataFrame([(u, bytearray(b"{}")) for u in uris], "raw_uri string, body binary"))
    assert sorted((r["request_id"], r["page_no"]) for r in scanned.collect()) == [("req-007", 7), ("req-007", 123456)]
