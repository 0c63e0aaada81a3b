import pytest

from pagewright.plans import current as cur_jobs
from pagewright.plans import storage as jobs
from tests.compare import assert_same

CASES = [
    (jobs.upsert_manifest, jobs.UPSERT_MANIFEST_SQL),
    (jobs.unrecorded_objects, jobs.UNRECORDED_OBJECTS_SQL),
    (jobs.verify_raw_against_manifest, jobs.VERIFY_RAW_AGAINST_MANIFEST_SQL),
    (jobs.expired_raw, jobs.EXPIRED_RAW_SQL),
    (jobs.scan_raw, jobs.SCAN_RAW_SQL),
    (jobs.raw_volume_by_day, jobs.RAW_VOLUME_BY_DAY_SQL),
    (jobs.audit_requests, jobs.AUDIT_REQUESTS_SQL),
    (jobs.duplicate_page_loads, jobs.DUPLICATE_PAGE_LOADS_SQL),
    (jobs.landed_not_marked_done, jobs.LANDED_NOT_MARKED_DONE_SQL),
    (jobs.daily_load_volume, jobs.DAILY_LOAD_VOLUME_SQL),
    (jobs.explosion_factor, jobs.EXPLOSION_FACTOR_SQL),
    (jobs.record_keys, jobs.RECORD_KEYS_SQL),
    (jobs.compact_landing, jobs.COMPACT_LANDING_SQL),
    (jobs.page_row_counts, jobs.PAGE_ROW_COUNTS_SQL),
    (cur_jobs.current_view, cur_jobs.CURRENT_VIEW_SQL),
    (cur_jobs.current_winners_by_request, cur_jobs.CURRENT_WINNERS_BY_REQUEST_SQL),
    (cur_jobs.current_rows_by_seller, cur_jobs.CURRENT_ROWS_BY_SELLER_SQL),
    (cur_jobs.merge_current_table, cur_jobs.CURRENT_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_approx_explosion_factor_within_five_percent(spark, sf_dir):
    exact = {r["_request_id"]: r for r in jobs.explosion_factor(spark, sf_dir).collect()}
    approx = jobs.approx_explosion_factor(spark, sf_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r["_request_id"]]
        assert r["rows"] == e["rows"]
        assert abs(r["parents"] - e["parents"]) <= 0.05 * e["parents"]


def test_page_row_counts_brute_force(spark, sf_dir):
    import json
    import duckdb
    con = duckdb.connect()
    bodies = dict(con.execute(f"select raw_uri, body from '{sf_dir}/raw_pages.parquet'").fetchall())
    got = {r["raw_uri"]: r for r in jobs.page_row_counts(spark, sf_dir).collect()}
    for uri, body in bodies.items():
        if "source=casebook/" not in uri:
            continue
        try:
            doc = json.loads(bytes(body).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            doc = None
        want_count = doc.get("count") if isinstance(doc, dict) else None
        inc = doc.get("incidents") if isinstance(doc, dict) else None
        assert got[uri]["body_count"] == want_count
        assert got[uri]["elements"] == (len(inc) if isinstance(inc, list) else None)
    landed = (spark.read.parquet(f"{sf_dir}/landing.parquet").groupBy("_raw_uri").count().collect())
    for r in landed:
        if r["_raw_uri"] in got:
            assert got[r["_raw_uri"]]["landing_rows"] == r["count"]
