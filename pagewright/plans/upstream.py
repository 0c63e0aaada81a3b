"""Jobs over the upstream tables: lookups, exports and the data profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators import profile as prof
from pagewright.operators import upstream as up
from pagewright.operators.ingest import page_records
from pagewright.sources.spec import CASEBOOK
from pagewright.sources.tables import read_table

EXPECTED_STATUSES = ("open", "awaiting_customer", "escalated", "resolved", "closed", "reopened", "on_hold")


def _t(spark, root, name):
    return read_table(spark, root, name)


def casebook_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ledger pages of the casebook source."""
    return _t(spark, root, "ledger").filter(F.col("source") == CASEBOOK.name)


def explode_children(spark: SparkSession, root: str) -> DataFrame:
    """One row per incident and thread, keeping incidents without threads."""
    parents = _t(spark, root, "incident").select("id", "order_id", "seller_id", "status_status", "updated_on")
    children = _t(spark, root, "thread").select("incident_id", "thread_id", "created_at", "channel_name")
    joined = up.explode_children(parents, children)
    return joined.select("id", "order_id", "seller_id", "status_status", "updated_on",
                         F.col("__c_thread_id").alias("thread_id"),
                         F.col("__c_created_at").alias("thread_created_at"),
                         F.col("__c_channel_name").alias("channel_name"))


EXPLODE_CHILDREN_SQL = """
select i.id, i.order_id, i.seller_id, i.status_status, i.updated_on, t.thread_id,
       t.created_at as thread_created_at, t.channel_name
from incident i left join thread t on t.incident_id = i.id
"""


def lookup_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """Incidents each casebook page's keys select, each once per page."""
    parents = _t(spark, root, "incident").select("id", "order_id")
    return up.lookup_by_keys(casebook_pages(spark, root), parents).select("job_id", "id", "order_id")


_PAGE_KEYS_SQL = """
select job_id, 'incident_ids' as key_field, unnest(from_json(json_extract(page_payload, '$.incident_ids'), '["VARCHAR"]')) as key
from ledger where source = 'casebook' and json_type(json_extract(page_payload, '$.incident_ids')) = 'ARRAY'
union all
select job_id, 'order_ids', unnest(from_json(json_extract(page_payload, '$.order_ids'), '["VARCHAR"]'))
from ledger where source = 'casebook' and json_type(json_extract(page_payload, '$.order_ids')) = 'ARRAY'
"""

LOOKUP_BY_KEYS_SQL = f"""
with k as ({_PAGE_KEYS_SQL})
select distinct k.job_id, i.id, i.order_id from k join incident i
  on (k.key_field = 'incident_ids' and i.id = k.key) or (k.key_field = 'order_ids' and i.order_id = k.key)
"""


def export_pages(spark: SparkSession, root: str) -> DataFrame:
    """The upstream's JSON envelope for every casebook page."""
    pages = casebook_pages(spark, root)
    records = page_records(pages,
                           _t(spark, root, "incident"), _t(spark, root, "thread"))
    return up.pack_envelopes(pages, records)


def null_share(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share for every incident column."""
    return prof.null_share(_t(spark, root, "incident"))


NULL_SHARE_SQL = """
with n as (
  unpivot (select count(*) - count(columns(*)) from incident)
  on columns(*) into name column_name value nulls),
t as (select count(*) as total from incident)
select column_name, nulls, total, case when total > 0 then 100.0 * nulls / total else 0.0 end as pct
from n, t
"""


def prefix_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Tracking numbers by their first four characters."""
    return prof.prefix_histogram(_t(spark, root, "incident"), "tracking_id", 4)


PREFIX_HISTOGRAM_SQL = """
select left(tracking_id, 4) as prefix, count(*) as count from incident
where tracking_id is not null group by 1
"""


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per value of issue, status and queue."""
    return prof.value_frequencies(_t(spark, root, "incident"), ["issue_name", "status_status", "queue"])


VALUE_FREQUENCIES_SQL = """
with p as (
  select 'issue_name' as column_name, issue_name as value from incident
  union all select 'status_status', status_status from incident
  union all select 'queue', queue from incident),
c as (select column_name, value, count(*) as count from p group by 1, 2)
select column_name, value, count,
       row_number() over (partition by column_name order by count desc, value::blob asc nulls last)::int as rank
from c
"""


def multi_child_parents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents with at least two threads."""
    return prof.multi_child_parents(_t(spark, root, "incident"), _t(spark, root, "thread"), 2)


MULTI_CHILD_PARENTS_SQL = """
select i.id, count(*) as children from incident i join thread t on t.incident_id = i.id
group by 1 having count(*) >= 2
"""


def top_parents_by_children(spark: SparkSession, root: str) -> DataFrame:
    """The incident with the most threads, with each of its threads."""
    return prof.top_parents_by_children(_t(spark, root, "incident"), _t(spark, root, "thread"), 1)


TOP_PARENTS_BY_CHILDREN_SQL = """
with c as (select i.id, count(t.thread_id) as children from incident i
           left join thread t on t.incident_id = i.id group by 1),
top as (select id, children, row_number() over (order by children desc, id asc)::int as rank from c
        order by children desc, id asc limit 1)
select top.rank, top.id, top.children, t.thread_id, t.created_at
from top left join thread t on t.incident_id = top.id
"""


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Expected statuses that never occur."""
    return prof.missing_values(_t(spark, root, "incident"), "status_status", EXPECTED_STATUSES)


MISSING_VALUES_SQL = """
select value from (values ('open'), ('awaiting_customer'), ('escalated'), ('resolved'), ('closed'),
                          ('reopened'), ('on_hold')) v(value)
where value not in (select status_status from incident where status_status is not null)
"""


def first_keys(spark: SparkSession, root: str) -> DataFrame:
    """The first thousand incident ids in byte order, numbered from 0."""
    return prof.first_keys(_t(spark, root, "incident"), "id", 1000)


FIRST_KEYS_SQL = """
select (row_number() over (order by id::blob) - 1)::int as pos, id as key
from incident order by id::blob limit 1000
"""
