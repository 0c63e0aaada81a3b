import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pagewright.functions.ordering import numbered
from pagewright.operators.records import landing_rows, parse_pages
from pagewright.plans import ledger, refresh
from pagewright.session import new_work_dir
from pagewright.sources.spec import SHIPDESK
from pagewright.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_dir

AS_OF = refresh.AS_OF


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(refresh.plan_refresh(spark, root), root, refresh.PLAN_REFRESH_SQL)
    assert_same(ledger.error_frequencies(spark, root), root, ledger.ERROR_FREQUENCIES_SQL)


def test_numbers_follow_the_order_over_all_ranges(spark):
    rows = numbered(spark.range(1000).repartition(7), [F.col("id").desc()]).collect()
    assert len(rows) == 1000 and all(r.position == 999 - r.id for r in rows)
    assert numbered(spark.range(0), [F.col("id")]).count() == 0


def uri(source: str, page: int) -> str:
    return f"raw/source={source}/dt=2026-03-01/request=r1/page={page:05d}.json"


# Made-up bodies, and the (key, value) rows they give; None where the page is rejected.
BODIES = [
    ('{"items": [{"key": "a", "value": 1}, {"key": "a", "value": 1}, {"key": "b"}], "count": 9}', [("a", 1), ("a", 1), ("b", None)]),
    ('{"items": [{"key": "a", "value": 9223372036854775807}]}', [("a", 2 ** 63 - 1)]),
    ('{"items": null}', []), ("{}", []), ('{"items": []}', []),
    ('{"items": [{"key": "a", "value": 9223372036854775808}]}', None), ('{"items": [{"key": "a", "value": 1.5}]}', None),
    ('{"items": [{"key": "a", "value": "1"}]}', None), ('{"items": [{"key": 1, "value": 1}]}', None),
    ('{"items": [{"value": 1}]}', None), ('{"items": [{"key": "a", "other": 1}]}', None), ('{"items": [1]}', None),
    ('{"items": [null]}', None), ('{"items": {"key": "a"}}', None), ("[]", None), ("", None), ('{"items": [', None), (b"\xff{}", None),
]


def stored(spark):
    rows = [(uri("shipdesk", n), bytearray(b if isinstance(b, bytes) else b.encode())) for n, (b, _) in enumerate(BODIES)]
    return spark.createDataFrame(rows, "raw_uri string, body binary")


def test_item_pages_load_whole_or_not_at_all(spark):
    parsed = parse_pages(stored(spark), SHIPDESK)
    reasons = {r.raw_uri: r.reason for r in parsed.collect()}
    assert [reasons[uri("shipdesk", n)] is None for n in range(len(BODIES))] == [rows is not None for _, rows in BODIES]
    got = sorted(((r._page_no, r.key, r.value) for r in landing_rows(parsed, AS_OF, SHIPDESK).collect()), key=str)
    assert got == sorted(((n, *row) for n, (_, rows) in enumerate(BODIES) for row in rows or []), key=str)


def test_repair_reports_each_page_and_updates_the_ledger(spark):
    # Made-up ledger rows: every body above, a casebook page, a page without a body, and one stored too recently.
    casebook = json.dumps({"incidents": [{"id": "IN1"}], "count": 1}).encode()
    raw = stored(spark).union(spark.createDataFrame([(uri("casebook", 0), bytearray(casebook))], "raw_uri string, body binary"))
    old, new = AS_OF - dt.timedelta(minutes=16), AS_OF - dt.timedelta(minutes=15)
    pages = [(f"s{n}", "shipdesk", uri("shipdesk", n), old) for n in range(len(BODIES))]
    pages += [("c", "casebook", uri("casebook", 0), old), ("gone", "paydesk", "raw/none", old), ("late", "paydesk", "raw/none", new)]
    table = spark.createDataFrame([(*p, None, "in_progress", None, None, None) for p in pages],
                                  "job_id string, source string, raw_uri string, raw_written_at timestamp, loaded_at timestamp, "
                                  "status string, record_count int, last_error string, updated_at timestamp")
    out = new_work_dir(spark, "repair_test")
    got = {r.job_id: (r.outcome, r.record_count) for r in refresh.repair_pages(table, raw, out, AS_OF).collect()}
    want = {f"s{n}": ("rejected", None) if rows is None else ("loaded", len(rows)) for n, (_, rows) in enumerate(BODIES)}
    assert got == want | {"c": ("loaded", 1), "gone": ("missing", None)}
    changed = {r.job_id: r for r in spark.read.parquet(f"{out}/ledger").collect()}
    assert set(changed) == set(got) - {"gone"}
    assert all((r.status == "done") == (r.last_error is None) == (got[k][0] == "loaded") for k, r in changed.items())
    assert spark.read.parquet(f"{out}/landing/format=incidents").count() == 1


@pytest.fixture
def large_dir() -> str:
    """Only the largest tables hold pages of item sources, and pages that wait to be loaded."""
    return str(data_dir() / "sf0.1")


def test_every_waiting_page_has_an_outcome(spark, large_dir):
    waiting = read_table(spark, large_dir, "ledger").where(
        "loaded_at is null and raw_written_at < timestamp '2026-03-14 23:45:00'").select("job_id").collect()
    found = refresh.repair_unloaded_pages(spark, large_dir).collect()
    assert sorted(r.job_id for r in found) == sorted(r.job_id for r in waiting) != []


def test_stored_items_are_loaded_as_they_are(spark, large_dir):
    want = []
    for page in read_table(spark, large_dir, "raw_pages").where("raw_uri not like '%source=casebook/%'").collect():
        try:
            want += [(page.raw_uri, i["key"], i["value"]) for i in json.loads(bytes(page.body))["items"]]
        except ValueError:
            continue
    got = [(r._raw_uri, r.key, r.value) for r in refresh.load_item_pages(spark, large_dir).collect()]
    assert sorted(got) == sorted(want) != []
