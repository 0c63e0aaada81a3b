"""Jobs over the log of upstream calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewright.operators import calls
from pagewright.sources.tables import read_table


def response_types(spark: SparkSession, root: str) -> DataFrame:
    """What the upstream answers: calls, pages and bytes per status code and media type."""
    return calls.response_types(read_table(spark, root, "fetch_calls"))


RESPONSE_TYPES_SQL = """
select http_status,
       case when content_type is not null then lower(trim(split_part(content_type, ';', 1)))
            when error is null then 'application/json' end as media_type,
       count(*) as calls, count(distinct job_id) as pages, coalesce(sum(byte_size), 0)::bigint as bytes
from fetch_calls group by 1, 2
"""


def fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose fetch used up its attempts without an answer."""
    return calls.fetch_failures(read_table(spark, root, "fetch_calls"), read_table(spark, root, "ledger"))


FETCH_FAILURES_SQL = """
with ranked as (
  select *, row_number() over (partition by job_id order by called_at desc, call_id desc) as n,
         count(*) over (partition by job_id) as attempts,
         count(error) over (partition by job_id) as failed
  from fetch_calls)
select r.job_id, l.source, l.request_id, l.page_no, r.attempts,
       left(r.error, 4000) as last_error, r.called_at as last_called_at
from ranked r left join ledger l using (job_id)
where r.n = 1 and r.failed >= 3 and r.failed = r.attempts
"""
