"""A current table in buckets takes in a batch without moving its stored rows."""

import uuid

import pytest
from pyspark.sql import functions as F

from pagewright.operators import current as cur
from pagewright.plans.current import landing_table


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def stored(spark, tmp_path):
    """Stores a current table of the given rows and reads it from the catalog."""
    def store(rows):
        name = f"current_{uuid.uuid4().hex}"
        cur.store_current(rows, name, str(tmp_path / name))
        return spark.table(name)
    return store


def test_only_the_batch_is_shuffled(spark, sf_dir, stored):
    landing = landing_table(spark, sf_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = cur.merge_stored(stored(cur.current_view(landing)), landing)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    old_side, new_side = plan.split("Bucketed: true")[0], plan.split("Bucketed: true")[1]
    assert "SortMergeJoin" in old_side and "Exchange" not in old_side
    assert new_side.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("odd", [False, True])
def test_merge_equals_the_view_of_all_rows(spark, sf_dir, odd_dir, stored, odd):
    landing = landing_table(spark, odd_dir if odd else sf_dir)
    early = F.coalesce(F.pmod(F.xxhash64("_raw_uri", "threads_id"), F.lit(3)) == 0, F.lit(False))
    table = stored(cur.current_view(landing.where(early)))
    merged = cur.merge_stored(table, landing.where(~early))
    same(merged, cur.current_view(landing))
    # The same batch once more changes nothing.
    same(cur.merge_stored(stored(merged), landing.where(~early)), merged)


def test_null_and_empty_keys_are_different_records(spark, stored):
    schema = "id string, threads_id string, updatedOn int, _ingested_at int, _request_id string, _page_no int"
    old = spark.createDataFrame([("a", None, 1, 1, "r", 0), ("a", "", 5, 1, "r", 0), (None, None, 1, 1, "r", 0)], schema)
    new = spark.createDataFrame([("a", None, 2, 1, "r", 0), ("a", "", None, 9, "r", 0), ("b", None, None, None, None, None)], schema)
    rows = {(r.id, r.threads_id): r.updatedOn for r in cur.merge_stored(stored(old), new).collect()}
    assert rows == {("a", None): 2, ("a", ""): 5, (None, None): 1, ("b", None): None}
