"""Jobs that prove landing against the upstream and against its stored evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewright.operators import evidence
from pagewright.plans.current import CURRENT_VIEW_SQL, current_view, landing_table
from pagewright.plans.ingest import PARENT_COLUMNS_SQL
from pagewright.plans.records import QUARANTINE_BAD_PAGES_SQL, REPLAY_RAW_SQL
from pagewright.sources.spec import CASEBOOK
from pagewright.sources.tables import read_table


def compare_upstream(spark: SparkSession, root: str) -> DataFrame:
    """Where the current view and the upstream disagree."""
    upstream = evidence.upstream_rows(read_table(spark, root, "incident"), read_table(spark, root, "thread"))
    return evidence.compare_upstream(upstream, current_view(spark, root))


_COMPARED = [f.landing for f in CASEBOOK.fields if f.landing not in ("id", "threads_id", "agingScore")]

COMPARE_UPSTREAM_SQL = f"""
with u as (select {PARENT_COLUMNS_SQL} from incident i left join thread t on t.incident_id = i.id),
c as ({CURRENT_VIEW_SQL}),
b as (select coalesce(u.id, c.id) as id, coalesce(u.threads_id, c.threads_id) as threads_id, u.id as theirs, c.id as ours,
             list_filter([{", ".join(f"case when u.{c} is distinct from c.{c} then '{c}' end" for c in _COMPARED)}], lambda x: x is not null) as changed
      from u full join c on u.id = c.id and coalesce(u.threads_id, '') = coalesce(c.threads_id, '') and (u.threads_id is null) = (c.threads_id is null))
select id, threads_id, case when ours is null then 'not_landed' when theirs is null then 'not_upstream' else 'changed' end as problem,
       case when ours is not null and theirs is not null then changed end as changed_columns
from b where ours is null or theirs is null or len(changed) > 0
"""


def verify_landing_against_raw(spark: SparkSession, root: str) -> DataFrame:
    """Stored, landed and matching rows of every casebook object."""
    return evidence.verify_landing(read_table(spark, root, "raw_pages"), landing_table(spark, root))


_DATA = ", ".join(f.landing for f in CASEBOOK.fields)

VERIFY_LANDING_AGAINST_RAW_SQL = f"""
with q as ({QUARANTINE_BAD_PAGES_SQL}),
s as (select distinct _raw_uri, {_DATA} from ({REPLAY_RAW_SQL})),
l as (select distinct _raw_uri, {_DATA} from landing),
o as (select distinct raw_uri from raw_pages where regexp_extract(raw_uri, 'source=([^/]*)/dt=([^/]*)/request=([^/]*)/page=([0-9]+)\\.json$', 1) = 'casebook'),
n as (select _raw_uri as raw_uri, count(*) as n from s group by 1),
m as (select _raw_uri as raw_uri, count(*) as n from l group by 1),
b as (select _raw_uri as raw_uri, count(*) as n from (select * from s intersect select * from l) group by 1)
select u.raw_uri, case when o.raw_uri is not null and q.raw_uri is null then coalesce(n.n, 0) end as stored_rows,
       coalesce(m.n, 0) as landed_rows, coalesce(b.n, 0) as matching_rows
from (select raw_uri from o union select _raw_uri from landing) u left join o using (raw_uri) left join (select distinct raw_uri from q) q using (raw_uri)
  left join n using (raw_uri) left join m using (raw_uri) left join b using (raw_uri)
"""
