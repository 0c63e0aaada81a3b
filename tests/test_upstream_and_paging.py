import datetime as dt
import json
import math

import duckdb
import pytest
from pagewright.plans import upstream as jobs
from tests.compare import assert_same


def test_null_share_brute_force(spark, odd_dir):
    df = duckdb.connect().execute(f"select * from '{odd_dir}/incident.parquet'").df()
    got = {r["column_name"]: r for r in jobs.null_share(spark, odd_dir).collect()}
    assert len(got) == 32
    for c in df.columns:
        nulls = int(df[c].isna().sum())
        assert got[c]["nulls"] == nulls
        assert got[c]["total"] == len(df)
        assert math.isclose(got[c]["pct"], 100.0 * nulls / len(df))


def brute_force_plan(spec_text, source):
    if source != "casebook":
        return None
    try:
        spec = json.loads(spec_text)
    except ValueError:
        return None
    if not isinstance(spec, dict):
        return None
    for k in ("incident_ids", "order_ids"):
        v = spec.get(k)
        if v is not None and not isinstance(v, list):
            return None
    for k in ("incident_ids", "order_ids"):
        v = spec.get(k)
        if isinstance(v, list) and v:
            return k, [x if isinstance(x, str) else json.dumps(x) for x in v]
    return None


def test_export_pages_brute_force(spark, sf_dir):
    con = duckdb.connect()
    con.execute("set timezone='UTC'")
    bodies = {r["job_id"]: (json.loads(r["body"]), r["count"]) for r in jobs.export_pages(spark, sf_dir).collect()}
    pages = con.execute(f"select job_id, page_payload from '{sf_dir}/ledger.parquet' where source='casebook'").fetchall()
    inc = con.execute(f"select id, order_id from '{sf_dir}/incident.parquet'").fetchall()
    thr = con.execute(f"select incident_id, count(*) from '{sf_dir}/thread.parquet' group by 1").fetchall()
    nthreads = dict(thr)
    assert set(bodies) == {p[0] for p in pages}
    for job, payload in pages:
        spec = json.loads(payload)
        ids = set(spec.get("incident_ids") or [])
        orders = set(spec.get("order_ids") or [])
        parents = sorted({i for i, o in inc if i in ids or o in orders})
        doc, count = bodies[job]
        assert doc["count"] == count == len(doc["incidents"])
        assert count == sum(max(1, nthreads.get(p, 0)) for p in parents)
        got_ids = [e["id"] for e in doc["incidents"]]
        assert got_ids == sorted(got_ids)
        for e in doc["incidents"]:
            assert len(e) == 35


def test_export_element_values(spark, sf_dir):
    """Each exported record carries the upstream values under the export keys."""
    con = duckdb.connect()
    con.execute("set timezone='UTC'")
    inc = {r[0]: r for r in con.execute(
        f"select id, issue_parent_id, order_item_unit_id, updated_on, resolution_deadline_breach "
        f"from '{sf_dir}/incident.parquet'").fetchall()}
    thr = {r[0]: r for r in con.execute(
        f"select thread_id, created_at, communication_id from '{sf_dir}/thread.parquet'").fetchall()}

    def iso(t):
        return None if t is None else t.astimezone(dt.timezone.utc).isoformat(timespec="microseconds")

    checked = 0
    for row in jobs.export_pages(spark, sf_dir).collect():
        elements = json.loads(row["body"])["incidents"]
        for i, e in enumerate(elements):
            p = inc[e["id"]]
            assert e["issue.parentResponse.id"] == p[1]
            assert e["orderItemUnitId"] == (None if p[2] is None else int(p[2]))
            assert e["updatedOn"] == iso(p[3])
            assert e["resolutionDeadlineBreach"] == p[4]
            assert "threads.id" in e and "subject" in e
            if e["threads.id"] is not None:
                t = thr[e["threads.id"]]
                assert e["threads.createdAt"] == iso(t[1])
                assert e["threads.communicationId"] == (None if t[2] is None else int(t[2]))
            if i:
                prev = elements[i - 1]
                if prev["id"] == e["id"] and prev["threads.createdAt"] and e["threads.createdAt"]:
                    assert (prev["threads.createdAt"], prev["threads.id"]) <= (e["threads.createdAt"], e["threads.id"])
            checked += 1
    assert checked > 0


def test_second_source_needs_only_a_spec(spark, sf_dir):
    """A made-up second source with its own array field and keys reuses the parser unchanged."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    from pagewright.operators import records as rec
    from pagewright.sources.spec import ExportField, SourceSpec
    spec = SourceSpec(name="shipdesk", key_fields=("payment_ids",), parent_key_columns={"payment_ids": "id"},
                      fields=(ExportField("key", "key", "parent", T.StringType()),
                              ExportField("value", "value", "parent", T.LongType())),
                      array_field="items", parent_id="key")
    bodies = [b'{"items": [{"key": "SH1", "value": 5}, {"key": "SH2", "value": null}], "count": 2}',
              b'{"items": [{"key": "SH3", "value": "many"}], "count": 1}']
    raw_pages = spark.createDataFrame(
        [(f"raw/source=shipdesk/dt=2026-01-01/request=r/page={i:05d}.json", bytearray(b)) for i, b in enumerate(bodies)],
        "raw_uri string, body binary")
    parsed = rec.parse_pages(raw_pages, spec)
    assert sorted(r["reason"] or "ok" for r in parsed.collect()) == ["bad_row", "ok"]
    rows = rec.landing_rows(parsed, F.lit(None).cast("timestamp"), spec).collect()
    assert sorted((r["key"], r["value"]) for r in rows) == [("SH1", 5), ("SH2", None)]
