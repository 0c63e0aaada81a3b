"""Jobs that derive the page ledger from its transition events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewright.operators import durations, fold
from pagewright.sources.tables import read_table


def fold_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each page's current ledger row from its append-only events."""
    return fold.fold_ledger(read_table(spark, root, "page_events"))


def fetch_rate(spark: SparkSession, root: str) -> DataFrame:
    """Upstream calls per minute against the paced ceiling."""
    from pagewright.operators import rate
    return rate.fetch_rate(read_table(spark, root, "page_events"))


FETCH_RATE_SQL = """
with c as (select distinct job_id, seq, ts from page_events where event = 'started'),
w as (select to_timestamp(floor(epoch_us(ts) / 60000000) * 60) as window_start, count(*) as calls from c group by 1)
select window_start, window_start + interval 60 second as window_end, calls, 180 as expected,
       calls between 144 and 216 as within
from w
"""


def page_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long pages of each source take from start to loaded, against the lease."""
    return durations.page_durations(read_table(spark, root, "page_events"))


PAGE_DURATIONS_SQL = """
with e as (select distinct on (job_id, seq) job_id, seq, ts, event, source from page_events),
l as (select l.job_id, l.seq, epoch_us(l.ts) - epoch_us(arg_max(s.ts, s.seq)) as micros
      from e l join e s on s.job_id = l.job_id and s.event = 'started' and s.seq < l.seq where l.event = 'loaded' group by l.job_id, l.seq, l.ts),
p as (select job_id, arg_min({'s': source}, seq).s as source from e where event = 'planned' group by 1)
select source, count(*) as loads, quantile_cont(micros, 0.5) / 1e6 as median_seconds, max(micros) / 1e6 as slowest_seconds,
       count(*) filter (where micros > 300000000) as over_lease
from l left join p using (job_id) group by 1
"""
