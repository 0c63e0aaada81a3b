"""Jobs over the current view of landing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators import current as cur
from pagewright.sources.tables import read_table
from pagewright.sources.spec import CASEBOOK
from pagewright.session import new_work_dir

MERGE_CUTOFF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def landing_table(spark: SparkSession, root: str) -> DataFrame:
    """The landing store with exactly the landing columns."""
    return read_table(spark, root, "landing").select(*CASEBOOK.landing_columns)


def current_view(spark: SparkSession, root: str) -> DataFrame:
    """Latest row per (incident, thread) over all of landing."""
    return cur.current_view(landing_table(spark, root))


CURRENT_VIEW_SQL = """
select * exclude (rn) from (
  select *, row_number() over (
    partition by id, threads_id
    order by updatedOn desc nulls last, _ingested_at desc nulls last, _request_id desc, _page_no desc) as rn
  from landing) where rn = 1
"""


def current_winners_by_request(spark: SparkSession, root: str) -> DataFrame:
    """Current rows each fetch request supplied."""
    return cur.winners_by(current_view(spark, root), "_request_id")


CURRENT_WINNERS_BY_REQUEST_SQL = f"""
select _request_id, count(*) as won from ({CURRENT_VIEW_SQL}) group by 1
"""


def current_rows_by_seller(spark: SparkSession, root: str) -> DataFrame:
    """Current rows and distinct incidents per seller."""
    return cur.rows_by_seller(current_view(spark, root))


CURRENT_ROWS_BY_SELLER_SQL = f"""
select sellerId, count(*) as rows, count(distinct id) as incidents from ({CURRENT_VIEW_SQL}) group by 1
"""


def merge_current_table(spark: SparkSession, root: str, cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Materialize the current table as of ``cutoff``, then merge the later batch into it.

    The stored table lies in the shared work folder in buckets by record, so
    the merge shuffles the batch alone, whatever has been stored. The merged
    table is written as a new version beside the old one, in the same buckets,
    and returned.
    """
    landing = landing_table(spark, root)
    before = F.col("_ingested_at") < F.lit(cutoff)
    work = new_work_dir(spark, "current_table")
    version = f"current_{work.rsplit('/', 1)[-1]}_v"
    cur.store_current(cur.current_view(landing.filter(before)), f"{version}0", f"{work}/v0")
    batch = landing.filter(~before | F.col("_ingested_at").isNull())
    cur.store_current(cur.merge_stored(spark.table(f"{version}0"), batch), f"{version}1", f"{work}/v1")
    return spark.table(f"{version}1").select(*CASEBOOK.landing_columns)
