"""The physical plans have the shape the jobs rely on at scale."""

import contextlib
import datetime as dt
import io
import tempfile

from pyspark.sql import functions as F

from pagewright.operators import records as rec
from pagewright.operators.current import current_view, merge_current
from pagewright.operators.profile import top_parents_by_children
from pagewright.plans import current as cur_jobs
from pagewright.plans import fold as fold_jobs
from pagewright.plans import upstream as up_jobs
from pagewright.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_body_parsing_stays_in_the_jvm(spark, sf_dir):
    p = plan(rec.landing_rows(rec.parse_pages(read_table(spark, sf_dir, "raw_pages")), dt.datetime(2026, 1, 1)))
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
        assert python_node not in p


def test_lookup_uses_equi_joins(spark, sf_dir):
    p = plan(up_jobs.lookup_by_keys(spark, sf_dir))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_records_move_to_their_page_before_they_are_gathered(spark, sf_dir):
    p = up_jobs.export_pages(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    _, between, below = p.split("ObjectHashAggregate")
    assert "Exchange" not in between and "REPARTITION_BY_NUM" in below


def test_current_view_limits_rows_before_the_shuffle(spark, sf_dir):
    p = plan(cur_jobs.current_view(spark, sf_dir))
    assert "WindowGroupLimit" in p
    assert p.count("Exchange (") == 1


def test_fold_shuffles_events_once(spark, sf_dir):
    assert plan(fold_jobs.fold_ledger(spark, sf_dir)).count("Exchange (") == 1


def test_column_pruning_reaches_the_scan(spark, sf_dir):
    df = up_jobs.explode_children(spark, sf_dir)
    p = plan(df)
    assert "ReadSchema: struct<id:string,order_id:string,seller_id:string,status_status:string,updated_on:timestamp>" in p


def test_merge_reads_and_shuffles_the_stored_table_once(spark, sf_dir):
    landing = read_table(spark, sf_dir, "landing")
    cutoff = F.lit(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    stored_path = tempfile.mkdtemp(prefix="merge-plan-") + "/stored"
    current_view(landing.filter(F.col("_ingested_at") < cutoff)).write.parquet(stored_path)
    p = plan(merge_current(spark.read.parquet(stored_path), landing.filter(~(F.col("_ingested_at") < cutoff))))
    assert p.count("Scan parquet  (") == 2 and p.count("Exchange (") == 1
    assert "WindowGroupLimit" in p


def test_top_parents_are_broadcast_past_their_children(spark, sf_dir):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(up_jobs.top_parents_by_children(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_top_parents_without_children_stay(spark):
    # Made-up rows: one parent with two threads, one without.
    parents = spark.createDataFrame([("a",), ("b",)], "id string")
    threads = spark.createDataFrame([("a", "t1", None), ("a", "t2", None)], "incident_id string, thread_id string, created_at timestamp")
    found = {(r["rank"], r["id"], r["children"], r["thread_id"]) for r in top_parents_by_children(parents, threads, k=2).collect()}
    assert found == {(1, "a", 2, "t1"), (1, "a", 2, "t2"), (2, "b", 0, None)}
