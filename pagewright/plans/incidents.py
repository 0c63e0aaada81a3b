"""Jobs that rebuild incidents from landing and check what callers received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewright.operators import incidents
from pagewright.plans.current import CURRENT_VIEW_SQL, landing_table
from pagewright.sources.tables import read_table


def assemble_incidents(spark: SparkSession, root: str) -> DataFrame:
    """One document per incident with its latest fields and its conversation in order."""
    return incidents.assemble_incidents(landing_table(spark, root))


ASSEMBLE_INCIDENTS_SQL = f"""
with c as ({CURRENT_VIEW_SQL}),
latest as (
  select *, row_number() over (partition by id order by updatedOn desc nulls last, _ingested_at desc nulls last,
                               _request_id desc, _page_no desc, threads_id desc nulls last) as n from c),
t as (
  select id, list(struct_pack(threads_id, threads_createdAt, threads_createdBy, threads_channel_name,
                               threads_threadEntryType_name) order by threads_createdAt asc nulls last, threads_id) as threads
  from c where threads_id <> '' group by id)
select l.id, l.orderId, l.sellerId, l.subject, l.status_status, l.queue, l.assignedTo, l.updatedOn,
       coalesce(t.threads, []) as threads
from latest l left join t using (id) where n = 1
"""


def incident_history(spark: SparkSession, root: str) -> DataFrame:
    """Which status each incident had from when to when."""
    return incidents.incident_history(landing_table(spark, root))


INCIDENT_HISTORY_SQL = """
with ranked as (
  select id, updatedOn, status_status,
         row_number() over (partition by id, updatedOn order by _ingested_at desc nulls last, _request_id desc,
                            _page_no desc, status_status desc nulls last) as n
  from landing where updatedOn is not null),
marked as (
  select id, updatedOn, status_status, row_number() over w as k, lag(status_status) over w as before
  from ranked where n = 1 window w as (partition by id order by updatedOn))
select id, status_status, updatedOn as valid_from,
       lead(updatedOn) over (partition by id order by updatedOn) as valid_to
from marked where k = 1 or status_status is distinct from before
"""


def unanswered_keys(spark: SparkSession, root: str) -> DataFrame:
    """Requested keys for which a finished page landed nothing."""
    return incidents.unanswered_keys(read_table(spark, root, "ledger"), landing_table(spark, root))


UNANSWERED_KEYS_SQL = """
with done as (select * from ledger where source = 'casebook' and status = 'done' and json_valid(page_payload)),
k as (
  select job_id, request_id, page_no, 'incident_ids' as key_field,
         unnest(from_json(json_extract(page_payload, '$.incident_ids'), '["VARCHAR"]')) as key
  from done where json_type(json_extract(page_payload, '$.incident_ids')) = 'ARRAY'
  union
  select job_id, request_id, page_no, 'order_ids',
         unnest(from_json(json_extract(page_payload, '$.order_ids'), '["VARCHAR"]'))
  from done where json_type(json_extract(page_payload, '$.order_ids')) = 'ARRAY')
select * from k where key is not null and not exists (
  select 1 from landing l where l._request_id = k.request_id and l._page_no = k.page_no
    and k.key = case k.key_field when 'incident_ids' then l.id else l.orderId end)
"""
