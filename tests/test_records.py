import json

import duckdb
import pytest
from pyspark.sql import functions as F

from pagewright.operators import records as rec
from pagewright.plans import records as jobs
from pagewright.plans import upstream as up_jobs
from pagewright.sources.spec import CASEBOOK

KNOWN = set(CASEBOOK.export_keys)
INTS = {f.key for f in CASEBOOK.fields if f.dtype.typeName() in ("long", "decimal")}
BOOLS = {f.key for f in CASEBOOK.fields if f.dtype.typeName() == "boolean"}


def brute_force_reason(body: bytes):
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        doc = json.loads(text)
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "malformed_json"
    for e in doc.get("incidents") or []:
        if not isinstance(e, dict) or e.get("id") is None or set(e) - KNOWN:
            return "bad_row"
        for k, v in e.items():
            if v is None:
                continue
            if k in INTS and (isinstance(v, bool) or not isinstance(v, int)):
                return "bad_row"
            if k in BOOLS and not isinstance(v, bool):
                return "bad_row"
    return None


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_quarantine_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    rows = duckdb.connect().execute(f"select raw_uri, body from '{root}/raw_pages.parquet'").fetchall()
    want = {u: brute_force_reason(bytes(b)) for u, b in rows if "source=casebook/" in u}
    want = {u: r for u, r in want.items() if r}
    got = {r["raw_uri"]: r["reason"] for r in jobs.quarantine_bad_pages(spark, root).collect()}
    assert got == want


def test_replay_matches_landing_for_loaded_pages(spark, sf_dir):
    replayed = jobs.replay_raw(spark, sf_dir)
    landing = spark.read.parquet(f"{sf_dir}/landing.parquet")
    cols = [c for c in CASEBOOK.landing_columns if c != "_ingested_at"]
    loaded = landing.select("_raw_uri").distinct()
    mine = replayed.join(loaded, "_raw_uri", "left_semi").select(cols).distinct()
    theirs = landing.join(replayed.select("_raw_uri").distinct(), "_raw_uri", "left_semi").select(cols).distinct()
    assert mine.subtract(theirs).count() == 0
    assert theirs.subtract(mine).count() == 0


def test_replay_twice_same_rows(spark, sf_dir):
    a = jobs.replay_raw(spark, sf_dir)
    b = jobs.replay_raw(spark, sf_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pack_then_parse_returns_records(spark, sf_dir):
    """Exported envelopes parse back into exactly the joined records."""
    exported = up_jobs.export_pages(spark, sf_dir)
    raw_pages = exported.select(
        F.format_string("raw/source=casebook/dt=2026-01-01/request=%s/page=%05d.json",
                        "request_id", "page_no").alias("raw_uri"),
        F.col("body").cast("binary").alias("body"))
    parsed = rec.parse_pages(raw_pages)
    assert parsed.filter(F.col("reason").isNotNull()).count() == 0
    rows = rec.landing_rows(parsed, F.lit(None).cast("timestamp"))
    assert rows.count() == exported.agg(F.sum("count")).first()[0]
    incident = spark.read.parquet(f"{sf_dir}/incident.parquet")
    sample = rows.join(incident.select(F.col("id"), F.col("order_item_unit_id").alias("u")), "id")
    assert sample.filter(~F.col("orderItemUnitId").eqNullSafe(F.col("u"))).count() == 0


def test_unknown_fields_brute_force(spark, sf_dir):
    rows = duckdb.connect().execute(f"select raw_uri, body from '{sf_dir}/raw_pages.parquet'").fetchall()
    pages, elements = {}, {}
    for u, b in rows:
        if "source=casebook/" not in u:
            continue
        try:
            doc = json.loads(bytes(b).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        for e in (doc.get("incidents") or []) if isinstance(doc, dict) else []:
            for k in set(e) - KNOWN:
                pages.setdefault(k, set()).add(u)
                elements[k] = elements.get(k, 0) + 1
    got = {r["field"]: (r["pages"], r["elements"]) for r in jobs.unknown_fields(spark, sf_dir).collect()}
    assert got == {k: (len(pages[k]), elements[k]) for k in pages}


def test_bad_pages_rejected_whole(spark):
    # Made-up bodies: each one breaks a different rule.
    good = {"id": "IN1", "issue.id": 1, "threads.id": "TH1", "updatedOn": "2026-01-01T00:00:00.000001+00:00"}
    bodies = {
        "good": json.dumps({"incidents": [good, dict(good, **{"threads.id": "TH2"})], "count": 2}).encode(),
        "empty": b"",
        "truncated": b'{"incidents":[{"id":"IN1"',
        "utf8": b'{"incidents":[{"id":"\xff"}]}',
        "nullid": json.dumps({"incidents": [good, {"id": None}]}).encode(),
        "textscore": json.dumps({"incidents": [dict(good, incidentScore="high")]}).encode(),
        "unknown": json.dumps({"incidents": [dict(good, extra=1)]}).encode(),
        "noarray": json.dumps({"error": "boom"}).encode(),
        "bigid": json.dumps({"incidents": [dict(good, orderItemId=4000000000000001)]}).encode(),
    }
    df = spark.createDataFrame(
        [(f"raw/source=casebook/dt=2026-01-01/request=r/page={i:05d}.json", bytearray(b), n)
         for i, (n, b) in enumerate(bodies.items())], "raw_uri string, body binary, name string")
    parsed = rec.parse_pages(df.drop("name")).join(df.select("raw_uri", "name"), "raw_uri")
    reasons = {r["name"]: r["reason"] for r in parsed.collect()}
    assert reasons == {"good": None, "empty": "malformed_json", "truncated": "malformed_json",
                       "utf8": "invalid_utf8", "nullid": "bad_row", "textscore": "bad_row",
                       "unknown": "bad_row", "noarray": None, "bigid": None}
    rows = rec.landing_rows(parsed, F.lit(None).cast("timestamp")).collect()
    assert len(rows) == 3
    assert any(r["orderItemId"] == 4000000000000001 for r in rows)


# Made-up texts that lenient parsers take for a JSON object.
NOT_OBJECTS = ["{'incidents':[]}", '{"incidents":[]} x', '{"incidents":[]}]', '{"incidents":[]}}',
               '{"incidents":[]},"b":1', '{"incidents":[]},{}', '{"n":NaN}', "[]", "null", '"text"', "", " "]


def stored(spark, bodies):
    rows = [(f"raw/source=casebook/dt=2026-01-01/request=r/page={i:05d}.json", bytearray(body.encode()))
            for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "raw_uri string, body binary")


def test_only_one_whole_json_object_is_a_body(spark):
    reasons = rec.quarantine(rec.parse_pages(stored(spark, NOT_OBJECTS))).collect()
    assert [r["reason"] for r in reasons] == ["malformed_json"] * len(NOT_OBJECTS)


@pytest.mark.parametrize("key,good,bad", [
    ("orderItemId", ["12", "40000000000000000000000001", "null"], ["12.7", '"12"', "1e3", "true", "1" * 39]),
    ("incidentScore", ["-5"], ["1.5", '"high"', "9223372036854775808"]),
    ("resolutionDeadlineBreach", ["true", "false"], ["1", '"yes"', '"true"']),
    ("updatedOn", ['"2026-01-01T00:00:00+00:00"'], ["2024", '"2024"', '"soon"', "true"]),
    ("subject", ['"{}"', '""'], ['{"a":1}', "[1]", "5"]),
])
def test_values_must_have_the_type_of_their_column(spark, key, good, bad):
    bodies = ['{"incidents":[{"id":"IN1","%s":%s}]}' % (key, value) for value in [*good, *bad]]
    pages = rec.parse_pages(stored(spark, bodies))
    rejected = {int(r["raw_uri"][-10:-5]) for r in rec.quarantine(pages).collect()}
    assert rejected == set(range(len(good), len(bodies)))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_unknown_fields_match_sql(spark, request, which):
    from tests.compare import assert_same
    root = request.getfixturevalue(which)
    assert_same(jobs.unknown_fields(spark, root), root, jobs.UNKNOWN_FIELDS_SQL)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_quarantine_matches_sql(spark, request, which):
    from tests.compare import assert_same
    root = request.getfixturevalue(which)
    assert_same(jobs.quarantine_bad_pages(spark, root), root, jobs.QUARANTINE_BAD_PAGES_SQL)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_replay_matches_sql(spark, request, which):
    from tests.compare import assert_same
    root = request.getfixturevalue(which)
    assert_same(jobs.replay_raw(spark, root), root, jobs.REPLAY_RAW_SQL)
