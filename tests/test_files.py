"""Records that arrive as CSV: files of any column order, and pages of a source that answers in CSV. All values are made up."""

import csv
import dataclasses
import datetime as dt
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagewright.operators.records import landing_rows, parse_pages, parse_csv_bodies
from pagewright.plans import files, refresh
from pagewright.sources.spec import CASEBOOK, SHIPDESK, get_source

NOW = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
KEYS = CASEBOOK.export_keys


def write(path, records, keys=KEYS):
    def cell(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    lines = [",".join(keys), *[",".join(cell(r.get(k)) for k in keys) for r in records]]
    path.write_bytes(("\n".join(lines) + "\n").encode())


def test_files_load_whole_or_not_at_all(spark, tmp_path):
    drop = tmp_path / "drop" / "deep er"
    drop.mkdir(parents=True)
    odd = {"id": "IN1", "subject": ' a "b",\r\nc\n ', "queue": "", "orderItemId": "1" * 38, "updatedOn": "2026-01-02T03:04:05.678901+00:00",
           "status.id": "-7", "threads.systemThread": "true"}
    write(drop / "good.csv", [odd, {"id": "IN2", "threads.id": "nothing"}])
    write(drop / "reversed.csv", [odd], KEYS[::-1])
    write(drop / "text_number.csv", [{"id": "IN3"}, {"id": "IN4", "status.id": "x"}])
    write(drop / "no_id.csv", [{"subject": "x"}])
    write(drop / "unknown.csv", [{"id": "IN5"}], [*KEYS[:-1], "other"])
    (drop / "broken.csv").write_text(",".join(KEYS) + "\nIN6,1\n")
    write(drop / "none.csv", [])
    out = f"{tmp_path}/out"
    landed = files.load_files(spark, f"{tmp_path}/drop", out, NOW, run="one").collect()
    names = [r._raw_uri.split("-", 1)[1] for r in landed]
    assert sorted(names) == ["good.csv", "good.csv", "reversed.csv"]
    for row in [r for r in landed if r.id == "IN1"]:
        assert (row.subject, row.queue, int(row.orderItemId), row.status_id, row.threads_systemThread, row.trackingId) == (
            odd["subject"], "", int("1" * 38), -7, True, None)
        assert row.updatedOn.microsecond == 678901
    assert {r.raw_uri.split("-", 1)[1]: r.reason for r in spark.read.parquet(f"{out}/rejected/run=one").collect()} == {
        "text_number.csv": "bad_row", "no_id.csv": "bad_row", "unknown.csv": "unknown_column", "broken.csv": "malformed_csv"}
    for row in spark.read.parquet(f"{out}/file_manifest/run=one").collect():
        data = Path(f"{out}/files/run=one/raw_root/{row.raw_uri}").read_bytes()
        assert data == (drop / row.raw_uri.split("-", 1)[1]).read_bytes()
        assert (row.byte_size, row.sha256) == (len(data), hashlib.sha256(data).hexdigest())


def test_a_source_that_answers_in_csv(spark):
    spec = dataclasses.replace(SHIPDESK, parse=parse_csv_bodies)
    bodies = [b'value,key\n1,a\n,"b\nc"\n3,""\n', b"key,value\na,x\n", b"key,other\na,1\n", b"key,value\n", b"", b"key,value\na,1,2\n", b"key,value\n,1\n", None]
    rows = [(f"raw/source=shipdesk/dt=2026-01-01/request=r/page={n:05d}.json", body and bytearray(body)) for n, body in enumerate(bodies)]
    parsed = parse_pages(spark.createDataFrame(rows, "raw_uri string, body binary"), spec)
    assert [r.reason for r in parsed.orderBy("raw_uri").collect()] == [
        None, "bad_row", "bad_row", None, "malformed_csv", "malformed_csv", "bad_row", "malformed_csv"]
    got = landing_rows(parsed, NOW, spec).select("key", "value", "_page_no").collect()
    assert sorted(map(tuple, got), key=str) == [("", 3, 0), ("a", 1, 0), ("b\nc", None, 0)]


def test_unknown_sources_are_errors(spark, small_dir):
    with pytest.raises(ValueError, match="known: .'casebook', 'paydesk', 'shipdesk'"):
        refresh.load_item_pages(spark, small_dir, ("shipdesk", "Paydesk"))
    assert get_source("paydesk").table == "paydesk_items"


def test_a_body_stored_twice_is_repaired_once(spark, tmp_path):
    uri = "raw/source=shipdesk/dt=2026-01-01/request=r/page=00000.json"
    body = bytearray(b'{"items": [{"key": "a", "value": 1}]}')
    raw = spark.createDataFrame([(uri, body)] * 2, "raw_uri string, body binary")
    ledger = spark.createDataFrame([("j", "shipdesk", uri, NOW - dt.timedelta(hours=1), None, "pending", None, None, None)],
                                   "job_id string, source string, raw_uri string, raw_written_at timestamp, loaded_at timestamp, "
                                   "status string, record_count int, last_error string, updated_at timestamp")
    found = refresh.repair_pages(ledger, raw, f"{tmp_path}/repair", NOW)
    assert [tuple(r) for r in found.collect()] == [("j", "shipdesk", "loaded", 1)]
    assert spark.read.parquet(f"{tmp_path}/repair/landing/format=items").where(F.col("key") == "a").count() == 1
