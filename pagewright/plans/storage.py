"""Jobs over the raw zone, the manifest and the landing table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pagewright.operators import landing as lnd
from pagewright.operators import raw
from pagewright.plans.ledger import AS_OF
from pagewright.session import new_work_dir
from pagewright.sources.spec import CASEBOOK
from pagewright.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def _manifest(spark, root):
    return raw.upsert_manifest(_t(spark, root, "manifest_log"))


def upsert_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Current manifest: one row per object, the last upsert winning; stored in the work folder."""
    path = f"{new_work_dir(spark, 'manifest')}/current"
    _manifest(spark, root).write.parquet(path)
    return spark.read.parquet(path)


UPSERT_MANIFEST_SQL = """
select raw_uri, job_id, request_id, source, page_no, record_count, byte_size, sha256, written_at
from (select *, row_number() over (partition by raw_uri order by logged_at desc, record_count desc) rn
      from manifest_log) where rn = 1
"""

_CURRENT_MANIFEST = UPSERT_MANIFEST_SQL


def unrecorded_objects(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects that no ledger page knows."""
    return raw.unrecorded_objects(_manifest(spark, root), _t(spark, root, "ledger"))


UNRECORDED_OBJECTS_SQL = f"""
with m as ({_CURRENT_MANIFEST})
select raw_uri, job_id, written_at from m
where raw_uri not in (select raw_uri from ledger where raw_uri is not null)
"""


def verify_raw_against_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Stored bytes against the current manifest: every disagreement."""
    return raw.verify_raw_against_manifest(_t(spark, root, "raw_pages"), _manifest(spark, root))


VERIFY_RAW_AGAINST_MANIFEST_SQL = f"""
with m as ({_CURRENT_MANIFEST}),
a as (select raw_uri, octet_length(body)::bigint as actual_size, lower(sha256(body)) as actual_sha256
      from raw_pages),
j as (select coalesce(a.raw_uri, m.raw_uri) as raw_uri,
             case when a.raw_uri is null then 'missing_object'
                  when m.raw_uri is null then 'missing_manifest'
                  when a.actual_size <> m.byte_size then 'size_mismatch'
                  when a.actual_sha256 <> m.sha256 then 'hash_mismatch' end as problem,
             a.actual_size, a.actual_sha256, m.byte_size as manifest_size, m.sha256 as manifest_sha256
      from a full outer join m on a.raw_uri = m.raw_uri)
select * from j where problem is not null
"""


def expired_raw(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, days: int = 90) -> DataFrame:
    """Objects past the retention period; nothing is deleted."""
    return raw.expired_raw(_manifest(spark, root), as_of, days)


EXPIRED_RAW_SQL = f"""
with m as ({_CURRENT_MANIFEST})
select raw_uri, source, written_at,
       floor((epoch_us(TIMESTAMPTZ '2026-03-15 00:00:00+00') - epoch_us(written_at)) / 86400000000)::int as age_days
from m where written_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00' - interval 90 day
"""


def scan_raw(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects with the fields of their paths."""
    return raw.scan_raw(_t(spark, root, "raw_pages"))


SCAN_RAW_SQL = r"""
select raw_uri,
       regexp_extract(raw_uri, 'source=([^/]*)/dt=([^/]*)/request=([^/]*)/page=([0-9]+)\.json$', 1) as source,
       regexp_extract(raw_uri, 'source=([^/]*)/dt=([^/]*)/request=([^/]*)/page=([0-9]+)\.json$', 2)::date as dt,
       regexp_extract(raw_uri, 'source=([^/]*)/dt=([^/]*)/request=([^/]*)/page=([0-9]+)\.json$', 3) as request_id,
       regexp_extract(raw_uri, 'source=([^/]*)/dt=([^/]*)/request=([^/]*)/page=([0-9]+)\.json$', 4)::int as page_no,
       octet_length(body)::bigint as byte_size
from raw_pages
"""


def raw_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Objects, bytes and requests per source and path date."""
    return raw.raw_volume_by_day(_t(spark, root, "raw_pages"))


RAW_VOLUME_BY_DAY_SQL = f"""
select source, dt, count(*) as objects, sum(byte_size)::bigint as bytes,
       count(distinct request_id) as requests
from ({SCAN_RAW_SQL}) group by 1, 2
"""


def page_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Manifest count, body count and landed rows per stored casebook page."""
    return raw.page_row_counts(_manifest(spark, root), _t(spark, root, "raw_pages"),
                               _t(spark, root, "landing"))


PAGE_ROW_COUNTS_SQL = rf"""
with m as ({_CURRENT_MANIFEST}),
mc as (select raw_uri, record_count as manifest_count from m
       where regexp_extract(raw_uri, 'source=([^/]*)/dt=([^/]*)/request=([^/]*)/page=([0-9]+)\.json$', 1) = 'casebook'),
r as (select raw_uri, try(decode(body)) as t from raw_pages
      where regexp_extract(raw_uri, 'source=([^/]*)/dt=([^/]*)/request=([^/]*)/page=([0-9]+)\.json$', 1) = 'casebook'),
rc as (select raw_uri,
              case when not (t is not null and json_valid(t)) then null
                   when json_type(t) <> 'OBJECT' then null
                   when json_type(json_extract(t, '$.count')) in ('BIGINT', 'UBIGINT')
                   then json_extract(t, '$.count')::bigint end as body_count,
              case when not (t is not null and json_valid(t)) then null
                   when json_type(t) <> 'OBJECT' then null
                   when json_type(json_extract(t, '$.incidents')) = 'ARRAY'
                   then json_array_length(json_extract(t, '$.incidents'))::bigint end as elements
       from r),
l as (select _raw_uri as raw_uri, count(*) as landing_rows,
             count(distinct _ingested_at) + max(case when _ingested_at is null then 1 else 0 end) as loads
      from landing group by 1),
u as (select raw_uri from mc union select raw_uri from rc)
select u.raw_uri, mc.manifest_count, rc.body_count, rc.elements,
       coalesce(l.landing_rows, 0) as landing_rows, coalesce(l.loads, 0) as loads
from u left join mc using (raw_uri) left join rc using (raw_uri) left join l using (raw_uri)
"""


def audit_requests(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per request: planned, done, manifest, stored, unloaded and landed counts."""
    return raw.audit_requests(_t(spark, root, "ledger"), _t(spark, root, "manifest_log"),
                              _t(spark, root, "raw_pages"), _t(spark, root, "landing"), as_of)


AUDIT_REQUESTS_SQL = """
with p as (select request_id, max(source) as source, count(*) as planned,
                  count(*) filter (where status = 'done') as done,
                  count(*) filter (where raw_written_at is not null and loaded_at is null
                     and raw_written_at < TIMESTAMPTZ '2026-03-15 00:00:00+00' - interval 15 minute) as unloaded
           from ledger group by 1),
m as (select request_id, count(distinct raw_uri) as n from manifest_log group by 1),
r as (select regexp_extract(raw_uri, 'request=([^/]*)/', 1) as request_id, count(*) as n from raw_pages group by 1),
l as (select _request_id as request_id, count(distinct _page_no) as pages, count(*) as n from landing group by 1)
select p.request_id, p.source, p.planned, p.done, coalesce(m.n, 0) as manifest_objects,
       coalesce(r.n, 0) as raw_objects, p.unloaded, coalesce(l.pages, 0) as landed_pages,
       coalesce(l.n, 0) as landed_rows
from p left join m using (request_id) left join r using (request_id) left join l using (request_id)
"""


def _landing(spark, root):
    return _t(spark, root, "landing").select(*CASEBOOK.landing_columns)


def duplicate_page_loads(spark: SparkSession, root: str) -> DataFrame:
    """Pages appended to landing more than once."""
    return lnd.duplicate_page_loads(_landing(spark, root))


DUPLICATE_PAGE_LOADS_SQL = """
select _request_id, _page_no,
       (count(distinct _ingested_at) + max(case when _ingested_at is null then 1 else 0 end)) as loads,
       count(*) as rows
from landing group by 1, 2
having count(distinct _ingested_at) + max(case when _ingested_at is null then 1 else 0 end) > 1
"""


def landed_not_marked_done(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages the ledger never recorded as loaded."""
    return lnd.landed_not_marked_done(_landing(spark, root), _t(spark, root, "ledger"))


LANDED_NOT_MARKED_DONE_SQL = """
with p as (select _request_id, _page_no, count(*) as rows from landing group by 1, 2)
select p._request_id, p._page_no, l.job_id is not null as in_ledger, l.status, p.rows
from p left join ledger l on l.request_id = p._request_id and l.page_no = p._page_no
where l.job_id is null or l.loaded_at is null
"""


def daily_load_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows, pages and requests loaded per UTC ingest day."""
    return lnd.daily_load_volume(_landing(spark, root))


DAILY_LOAD_VOLUME_SQL = """
select (_ingested_at at time zone 'UTC')::date as ingest_date, count(*) as rows,
       count(distinct (_request_id, _page_no)) as pages, count(distinct _request_id) as requests
from landing group by 1
"""


def explosion_factor(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows per distinct parent, per request and overall."""
    return lnd.explosion_factor(_landing(spark, root))


EXPLOSION_FACTOR_SQL = """
select _request_id, count(*) as rows, count(distinct id) as parents,
       case when count(distinct id) > 0 then count(*) / count(distinct id) else 0.0 end as factor
from landing group by rollup (_request_id)
"""


def approx_explosion_factor(spark: SparkSession, root: str) -> DataFrame:
    """As explosion_factor with a sketch-estimated distinct parent count."""
    return lnd.explosion_factor(_landing(spark, root), approximate=True)


def add_day_summaries(landing: DataFrame, path: str) -> None:
    """Summarise newly landed rows by ingest day, beside the summaries of earlier loads."""
    lnd.day_summaries(landing).write.mode("append").parquet(path)


def explosion_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct parents and their ratio up to each ingest day, from stored day summaries."""
    path = f"{new_work_dir(spark, 'day_summaries')}/days"
    add_day_summaries(_landing(spark, root), path)
    return lnd.explosion_trend(spark.read.parquet(path))


def record_keys(spark: SparkSession, root: str) -> DataFrame:
    """Composite record key of every landing row."""
    return lnd.record_keys(_landing(spark, root))


RECORD_KEYS_SQL = """
select id || '::' || coalesce(nullif(threads_id, ''), 'none') as record_key, id, _request_id, _page_no
from landing
"""


def _compacted(spark: SparkSession, root: str) -> DataFrame:
    path = lnd.compact_landing(_landing(spark, root), f"{new_work_dir(spark, 'landing_compacted')}/landing")
    return spark.read.schema(lnd.compacted_schema(CASEBOOK.landing_schema())).parquet(path)


def compact_landing(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite landing into day partitions of clustered files and read it back."""
    return _compacted(spark, root).select(*CASEBOOK.landing_columns, "ingest_date")


def compacted_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and rows per day partition of landing after compaction."""
    return lnd.partition_files(_compacted(spark, root))


COMPACT_LANDING_SQL = """
select *, (_ingested_at at time zone 'UTC')::date as ingest_date from landing
"""
