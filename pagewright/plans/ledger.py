"""Jobs over the page ledger: state, recovery and operational reports.

Each job takes a session and the folder holding the stores, and returns a
lazy DataFrame. ``AS_OF`` replaces the wall clock so every report is
repeatable. The ``*_SQL`` constants state the same results in plain SQL over
the stores registered as views; the tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators import ledger as led
from pagewright.operators import reports as rep
from pagewright.session import new_work_dir
from pagewright.sources.tables import read_table

AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
MAX_ATTEMPTS = 5


def _t(spark, root, name):
    return read_table(spark, root, name)


def apply_controls(spark: SparkSession, root: str) -> DataFrame:
    """Current pause flag per source from the pause and resume log."""
    return led.apply_controls(_t(spark, root, "source_control"))


APPLY_CONTROLS_SQL = """
select source,
       bool_or(paused) as paused,
       max(updated_at) as updated_at
from source_control c
where updated_at = (select max(updated_at) from source_control d where d.source = c.source)
group by source
"""


def runnable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages a worker may take now."""
    pages = led.runnable_pages(_t(spark, root, "ledger"), _t(spark, root, "source_control"))
    return pages.select("job_id", "request_id", "source", "page_no", "status", "attempts")


RUNNABLE_PAGES_SQL = """
with latest as (
  select source, bool_or(paused) as paused from source_control c
  where updated_at = (select max(updated_at) from source_control d where d.source = c.source)
  group by source)
select job_id, request_id, l.source, page_no, status, attempts
from ledger l left join latest p on p.source = l.source
where status not in ('done', 'dead') and not coalesce(p.paused, false)
"""


def recover_expired_leases(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                           max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One lease sweep: requeue or dead-letter expired pages, pick redispatches.

    The swept ledger and the three counters are written to the work folder,
    as the sweep's durable result; the returned frame lists the decisions.
    """
    ledger = _t(spark, root, "ledger")
    decisions = led.sweep_decisions(ledger, _t(spark, root, "dispatches"), as_of, max_attempts)
    work = new_work_dir(spark, "lease_sweep")
    decisions.write.parquet(f"{work}/decisions")
    stored = spark.read.parquet(f"{work}/decisions")
    led.apply_sweep(ledger, as_of, max_attempts).write.parquet(f"{work}/ledger")
    led.sweep_counts(stored).write.parquet(f"{work}/counts")
    return stored


RECOVER_EXPIRED_LEASES_SQL = """
select l.job_id, l.source, l.attempts,
       case when l.attempts < 5 then 'pending' else 'dead' end as new_status,
       case when l.attempts >= 5 then null
            else not exists (select 1 from dispatches d where d.job_id = l.job_id
                             and d.status in ('todo', 'doing')) end as requeue_dispatch
from ledger l
where l.status = 'in_progress' and l.lease_expires_at < TIMESTAMPTZ '2026-03-15 00:00:00+00'
"""


def lease_sweep_counts(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                       max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One row with a sweep's five counters.

    Stalled dispatches retried (``doing`` with a stale worker), stale workers
    pruned, pages requeued, pages dead-lettered, and requeued pages whose
    redispatch is skipped because a live dispatch already holds them.
    """
    dispatches, heartbeats = _t(spark, root, "dispatches"), _t(spark, root, "heartbeats")
    decisions = led.sweep_decisions(_t(spark, root, "ledger"), dispatches, as_of, max_attempts)
    return led.sweep_counts(decisions, led.stalled_dispatches(dispatches, heartbeats, as_of),
                            led.stale_workers(heartbeats, as_of))


LEASE_SWEEP_COUNTS_SQL = f"""
with d as ({RECOVER_EXPIRED_LEASES_SQL}),
stale as (select id from heartbeats
          where epoch_us(TIMESTAMPTZ '2026-03-15 00:00:00+00') - epoch_us(last_heartbeat) >= 60000000)
select (select count(*) from dispatches where status = 'doing' and worker_id in (select id from stale))
         as stalled_retried,
       (select count(*) from stale) as workers_pruned,
       (select count(*) from d where new_status = 'pending') as requeued,
       (select count(*) from d where new_status = 'dead') as dead_lettered,
       (select count(*) from d where requeue_dispatch = false) as redispatch_skipped
"""


def redispatch_pages(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                     max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Requeued pages that need a new dispatch: no todo or doing dispatch holds them."""
    decisions = led.sweep_decisions(_t(spark, root, "ledger"), _t(spark, root, "dispatches"), as_of, max_attempts)
    pages = _t(spark, root, "ledger").select("job_id", "request_id", "page_no")
    return (decisions.filter(F.col("requeue_dispatch")).join(pages, "job_id")
            .select("job_id", "source", "request_id", "page_no", "attempts"))


REDISPATCH_PAGES_SQL = f"""
with d as ({RECOVER_EXPIRED_LEASES_SQL})
select d.job_id, d.source, l.request_id, l.page_no, d.attempts
from d join ledger l using (job_id) where d.requeue_dispatch
"""


def sweep_to_fixpoint(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                      max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Sweep until a round changes nothing; report the final state of swept pages.

    Each round's ledger is written to the work folder before the next round
    reads it, so lineage stays one round deep and a lost executor only
    repeats the current round.
    """
    ledger = _t(spark, root, "ledger")
    work = new_work_dir(spark, "sweep_fixpoint")
    changed = None
    rounds = 0
    for i in itertools.count():
        hit = ledger.filter(led.expired_leases(ledger, as_of))
        if hit.isEmpty():
            break
        rounds += 1
        step = hit.select("job_id", F.when(F.col("attempts") < max_attempts, "pending")
                          .otherwise("dead").alias("final_status"), F.lit(i).alias("__round"))
        changed = step if changed is None else changed.unionByName(step)
        path = f"{work}/round={i}"
        led.apply_sweep(ledger, as_of, max_attempts).write.parquet(path)
        ledger = spark.read.parquet(path)
    if changed is None:
        return spark.createDataFrame([], "job_id string, final_status string, rounds int")
    final = last_round_status(changed)
    return final.select("job_id", "final_status", F.lit(rounds).cast("int").alias("rounds"))


def last_round_status(changed: DataFrame) -> DataFrame:
    """Final status of each page: the one from the last round that changed it."""
    last = F.max(F.struct("__round", "final_status")).alias("m")
    return changed.groupBy("job_id").agg(last).select("job_id", F.col("m.final_status").alias("final_status"))


SWEEP_TO_FIXPOINT_SQL = """
select job_id, case when attempts < 5 then 'pending' else 'dead' end as final_status,
       1::int as rounds
from ledger
where status = 'in_progress' and lease_expires_at < TIMESTAMPTZ '2026-03-15 00:00:00+00'
"""


def request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pages per status for each request."""
    return rep.request_counts(_t(spark, root, "ledger"))


REQUEST_COUNTS_SQL = "select request_id, status, count(*) as pages from ledger group by 1, 2"


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pages per source and status."""
    return rep.status_counts(_t(spark, root, "ledger"))


STATUS_COUNTS_SQL = "select source, status, count(*) as pages from ledger group by 1, 2"


def request_progress(spark: SparkSession, root: str) -> DataFrame:
    """Done, running and total pages per request, and completeness."""
    return rep.request_progress(_t(spark, root, "ledger"))


REQUEST_PROGRESS_SQL = """
select request_id, count(*) filter (where status = 'done') as done,
       count(*) filter (where status = 'in_progress') as running, count(*) as total,
       bool_and(status in ('done', 'dead')) as complete
from ledger group by 1
"""


def backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open work per source."""
    return rep.backlog(_t(spark, root, "ledger"), _t(spark, root, "source_control"))


BACKLOG_SQL = """
with s as (select source from ledger union select source from source_control),
c as (select source, count(*) filter (where status = 'pending') as pending,
             count(*) filter (where status = 'in_progress') as in_progress
      from ledger group by 1)
select s.source, coalesce(pending, 0) as pending, coalesce(in_progress, 0) as in_progress,
       coalesce(pending, 0) + coalesce(in_progress, 0) as open
from s left join c using (source)
"""


def health_summary(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One-row operational health."""
    return rep.health_summary(_t(spark, root, "ledger"), _t(spark, root, "heartbeats"),
                              _t(spark, root, "dispatches"), as_of)


HEALTH_SUMMARY_SQL = """
select
  (select count(*) from ledger where status = 'in_progress'
     and lease_expires_at < TIMESTAMPTZ '2026-03-15 00:00:00+00') as stuck,
  (select count(*) from dispatches where status = 'doing' and worker_id is null) as orphans,
  (select count(*) from heartbeats
     where epoch_us(TIMESTAMPTZ '2026-03-15 00:00:00+00') - epoch_us(last_heartbeat) < 60000000) as live_workers,
  (select count(*) from ledger where raw_written_at is not null and loaded_at is null
     and raw_written_at < TIMESTAMPTZ '2026-03-15 00:00:00+00' - interval 15 minute) as unloaded,
  (select count(*) from ledger where status = 'dead') as dead
"""


def worker_liveness(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Heartbeat age of every worker and whether it is live."""
    return rep.worker_liveness(_t(spark, root, "heartbeats"), as_of)


WORKER_LIVENESS_SQL = """
select id, (epoch_us(TIMESTAMPTZ '2026-03-15 00:00:00+00') - epoch_us(last_heartbeat)) / 1e6 as age_seconds,
       case when (epoch_us(TIMESTAMPTZ '2026-03-15 00:00:00+00') - epoch_us(last_heartbeat)) / 1e6 < 60
            then 'live' else 'stale' end as state
from heartbeats
"""


def live_workers_by_source(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Distinct live workers per source."""
    return rep.live_workers_by_source(_t(spark, root, "heartbeats"), _t(spark, root, "dispatches"),
                                      _t(spark, root, "ledger"), as_of)


LIVE_WORKERS_BY_SOURCE_SQL = """
select l.source, count(distinct h.id) as live_workers
from dispatches d
join heartbeats h on d.worker_id = h.id
join ledger l on l.job_id = d.job_id
where epoch_us(TIMESTAMPTZ '2026-03-15 00:00:00+00') - epoch_us(h.last_heartbeat) < 60000000
group by 1
"""


def source_status(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per source pause flag, page counts and live workers."""
    return rep.source_status(_t(spark, root, "ledger"), _t(spark, root, "source_control"),
                             _t(spark, root, "heartbeats"), _t(spark, root, "dispatches"), as_of)


SOURCE_STATUS_SQL = """
with s as (select source from ledger union select source from source_control),
p as (select source, bool_or(paused) as paused from source_control c
      where updated_at = (select max(updated_at) from source_control d where d.source = c.source)
      group by source),
c as (select source, count(*) filter (where status = 'pending') as pending,
             count(*) filter (where status = 'in_progress') as in_progress,
             count(*) filter (where status = 'done') as done,
             count(*) filter (where status = 'dead') as dead
      from ledger group by 1),
w as (select l.source, count(distinct h.id) as live_workers
      from dispatches d join heartbeats h on d.worker_id = h.id join ledger l on l.job_id = d.job_id
      where epoch_us(TIMESTAMPTZ '2026-03-15 00:00:00+00') - epoch_us(h.last_heartbeat) < 60000000
      group by 1)
select s.source, coalesce(p.paused, false) as paused, coalesce(pending, 0) as pending,
       coalesce(in_progress, 0) as in_progress, coalesce(done, 0) as done, coalesce(dead, 0) as dead,
       coalesce(live_workers, 0) as live_workers
from s left join p using (source) left join c using (source) left join w using (source)
"""


def latest_request_owners(spark: SparkSession, root: str) -> DataFrame:
    """Pages per owner for the newest request."""
    return rep.latest_request_owners(_t(spark, root, "ledger"))


LATEST_REQUEST_OWNERS_SQL = """
with r as (select request_id from ledger group by 1 order by min(created_at) desc, request_id desc limit 1)
select request_id, owner, count(*) as jobs from ledger where request_id in (select request_id from r)
group by 1, 2
"""


def reconcile_unloaded(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                       minutes: int = 15) -> DataFrame:
    """Pages stored but never loaded, older than the grace period."""
    return rep.reconcile_unloaded(_t(spark, root, "ledger"), as_of, minutes)


RECONCILE_UNLOADED_SQL = """
select job_id, source, request_id, page_no, raw_uri, raw_written_at, attempts from ledger
where raw_written_at is not null and loaded_at is null
  and raw_written_at < TIMESTAMPTZ '2026-03-15 00:00:00+00' - interval 15 minute
"""


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Pages that exhausted their attempts."""
    return rep.dead_letters(_t(spark, root, "ledger"))


DEAD_LETTERS_SQL = """
select job_id, source, request_id, page_no, attempts, last_error, updated_at from ledger
where status = 'dead'
"""


def stuck_pages(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """In-progress pages with the lease time they have left."""
    return rep.stuck_pages(_t(spark, root, "ledger"), as_of)


STUCK_PAGES_SQL = """
select job_id, source, owner, attempts, lease_expires_at,
       (epoch_us(lease_expires_at) - epoch_us(TIMESTAMPTZ '2026-03-15 00:00:00+00')) / 1e6 as lease_seconds_left,
       lease_expires_at < TIMESTAMPTZ '2026-03-15 00:00:00+00' as stuck
from ledger where status = 'in_progress'
"""


def known_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every source name in the ledger or the control log."""
    return rep.known_sources(_t(spark, root, "ledger"), _t(spark, root, "source_control"))


KNOWN_SOURCES_SQL = "select source from ledger union select source from source_control"


def pages_per_owner(spark: SparkSession, root: str) -> DataFrame:
    """Completed pages and records per worker."""
    return rep.pages_per_owner(_t(spark, root, "ledger"))


PAGES_PER_OWNER_SQL = """
select source, owner, count(*) as pages, coalesce(sum(record_count), 0) as records
from ledger where status = 'done' group by 1, 2
"""


def error_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Most common last errors per source among unfinished and dead pages."""
    return rep.error_frequencies(_t(spark, root, "ledger"))


ERROR_FREQUENCIES_SQL = """
select source, last_error, count(*) as pages,
       row_number() over (partition by source order by count(*) desc, last_error::blob asc)::int as rank
from ledger where status <> 'done' and last_error is not null group by 1, 2
"""


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of key, uniqueness, status and foreign-key rules."""
    names = ("ledger", "thread", "incident", "manifest_log", "dispatches", "landing")
    return rep.check_constraints(*[_t(spark, root, n) for n in names])


CHECK_CONSTRAINTS_SQL = """
select 'ledger_job_id_unique' as rule,
       (select count(*) from ledger where job_id is null
          or job_id in (select job_id from ledger group by 1 having count(*) > 1)) as violations
union all select 'ledger_request_page_unique',
       (select coalesce(sum(n), 0) from (select count(*) n from ledger group by request_id, page_no having count(*) > 1))
union all select 'ledger_status_allowed',
       (select count(*) from ledger where status is null
          or status not in ('pending', 'in_progress', 'done', 'failed', 'dead'))
union all select 'thread_incident_fk',
       (select count(*) from thread t where t.incident_id is null
          or not exists (select 1 from incident i where i.id = t.incident_id))
union all select 'manifest_job_fk',
       (select count(*) from manifest_log m where not exists (select 1 from ledger l where l.job_id = m.job_id))
union all select 'dispatch_job_fk',
       (select count(*) from dispatches d where not exists (select 1 from ledger l where l.job_id = d.job_id))
union all select 'landing_id_not_null', (select count(*) from landing where id is null)
"""


def in_progress_owners(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """For every in-progress page, whether the worker that owns it is still alive."""
    return rep.in_progress_owners(_t(spark, root, "ledger"), _t(spark, root, "workers"), _t(spark, root, "heartbeats"), as_of)


IN_PROGRESS_OWNERS_SQL = """
with seen as (select w.name, max(h.last_heartbeat) as last_heartbeat from workers w join heartbeats h using (id) group by 1)
select l.job_id, l.source, l.owner, l.lease_expires_at, s.last_heartbeat,
       case when l.owner is not null then coalesce(
         s.last_heartbeat > TIMESTAMPTZ '2026-03-15 00:00:00+00' - interval 60 seconds, false) end as owner_alive
from ledger l left join seen s on s.name = l.owner where l.status = 'in_progress'
"""
