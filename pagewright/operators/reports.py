"""Operational reports over the page ledger, workers and dispatches.

Every report is a lazy aggregate. Counts are conditional aggregates
(``count_if``), which Spark evaluates partially before the shuffle, so a hot
source or request adds no skew: only one partial row per task and group
crosses the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewright.functions.ordering import numbered
from pagewright.operators.ledger import apply_controls, expired_leases, ts


def _count(cond: Column | None = None) -> Column:
    return F.count_if(cond) if cond is not None else F.count(F.lit(1))


def _status(name: str) -> Column:
    return F.col("status") == name


def unloaded(as_of: dt.datetime, minutes: int = 15) -> Column:
    """Raw body stored, never loaded, and older than the grace period."""
    if minutes < 0:
        raise ValueError("minutes must be >= 0")
    cutoff = ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return (F.col("raw_written_at").isNotNull() & F.col("loaded_at").isNull()
            & (F.col("raw_written_at") < cutoff))


def request_counts(ledger: DataFrame) -> DataFrame:
    """Pages per (request, status) present in the ledger."""
    return ledger.groupBy("request_id", "status").agg(_count().alias("pages"))


def status_counts(ledger: DataFrame, by=("source",)) -> DataFrame:
    """Pages per (source, status), or per the given grouping plus status."""
    return ledger.groupBy(*by, "status").agg(_count().alias("pages"))


def status_count_maps(ledger: DataFrame) -> DataFrame:
    """Nested form of the status counts: one row per source with a ``status -> pages`` map."""
    counts = status_counts(ledger)
    return counts.groupBy("source").agg(
        F.map_from_entries(F.collect_list(F.struct("status", "pages"))).alias("counts"))


def request_progress(ledger: DataFrame) -> DataFrame:
    """Done, running and total pages per request, and whether all are done or dead."""
    return ledger.groupBy("request_id").agg(
        _count(_status("done")).alias("done"),
        _count(_status("in_progress")).alias("running"),
        _count().alias("total"),
        F.bool_and(F.col("status").isin("done", "dead")).alias("complete"),
    )


def known_sources(ledger: DataFrame, control: DataFrame) -> DataFrame:
    """Distinct exact source names from the ledger and the control log."""
    return ledger.select("source").union(control.select("source")).distinct()


def _per_source_status(ledger: DataFrame, statuses) -> DataFrame:
    return ledger.groupBy("source").agg(*[_count(_status(s)).alias(s) for s in statuses])


def backlog(ledger: DataFrame, control: DataFrame) -> DataFrame:
    """Pending and in-progress pages per known source; 0 means drained."""
    counts = _per_source_status(ledger, ("pending", "in_progress"))
    out = known_sources(ledger, control).join(counts, "source", "left").fillna(0, ["pending", "in_progress"])
    return out.withColumn("open", F.col("pending") + F.col("in_progress"))


def worker_liveness(heartbeats: DataFrame, as_of: dt.datetime, live_seconds: int = 60) -> DataFrame:
    """Heartbeat age in seconds of every worker and whether it is live."""
    age = (F.unix_micros(ts(as_of)) - F.unix_micros("last_heartbeat")) / F.lit(1_000_000.0)
    return (heartbeats.select("id", age.alias("age_seconds"))
            .withColumn("state", F.when(F.col("age_seconds") < live_seconds, "live").otherwise("stale")))


def live_worker_ids(heartbeats: DataFrame, as_of: dt.datetime, live_seconds: int = 60) -> DataFrame:
    """Ids of workers with a heartbeat younger than ``live_seconds``."""
    return worker_liveness(heartbeats, as_of, live_seconds).filter(F.col("state") == "live").select("id")


def live_workers_by_source(heartbeats: DataFrame, dispatches: DataFrame, ledger: DataFrame,
                           as_of: dt.datetime) -> DataFrame:
    """Distinct live workers holding any dispatch of each source's pages.

    Dispatches are first reduced to distinct (job, worker) pairs of live
    workers, then joined to the ledger on the job id.
    """
    live = live_worker_ids(heartbeats, as_of)
    held = (dispatches.join(live, dispatches.worker_id == live.id, "left_semi")
            .select("job_id", "worker_id").distinct())
    return (held.join(ledger.select("job_id", "source"), "job_id")
            .groupBy("source").agg(F.countDistinct("worker_id").alias("live_workers")))


def source_status(ledger: DataFrame, control: DataFrame, heartbeats: DataFrame,
                  dispatches: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per known source: pause flag, page counts by status and live workers."""
    statuses = ("pending", "in_progress", "done", "dead")
    counts = _per_source_status(ledger, statuses)
    paused = apply_controls(control).select("source", "paused")
    live = live_workers_by_source(heartbeats, dispatches, ledger, as_of)
    out = (known_sources(ledger, control)
           .join(paused, "source", "left")
           .join(counts, "source", "left")
           .join(live, "source", "left"))
    return (out.fillna(False, ["paused"]).fillna(0, list(statuses) + ["live_workers"])
            .select("source", "paused", *statuses, "live_workers"))


def health_summary(ledger: DataFrame, heartbeats: DataFrame, dispatches: DataFrame,
                   as_of: dt.datetime) -> DataFrame:
    """One row of operational health counters.

    Each input gets one global conditional aggregate; the single-row partials
    are stacked and summed, so the report reads each table once and needs no
    join.
    """
    metrics = ("stuck", "orphans", "live_workers", "unloaded", "dead")
    parts = [
        ledger.agg(_count(expired_leases(ledger, as_of)).alias("stuck"),
                   _count(unloaded(as_of)).alias("unloaded"),
                   _count(_status("dead")).alias("dead")),
        dispatches.agg(_count(_status("doing") & F.col("worker_id").isNull()).alias("orphans")),
        worker_liveness(heartbeats, as_of).agg(_count(F.col("state") == "live").alias("live_workers")),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(
        parts[2], allowMissingColumns=True)
    return stacked.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])


def latest_request_owners(ledger: DataFrame) -> DataFrame:
    """Pages per owner for the newest request (greatest first created_at, then id)."""
    firsts = ledger.groupBy("request_id").agg(F.min("created_at").alias("first_at"))
    newest = firsts.orderBy(F.col("first_at").desc_nulls_last(), F.col("request_id").desc()).limit(1)
    pages = ledger.join(F.broadcast(newest.select("request_id")), "request_id", "left_semi")
    return pages.groupBy("request_id", "owner").agg(_count().alias("jobs"))


def reconcile_unloaded(ledger: DataFrame, as_of: dt.datetime, minutes: int = 15) -> DataFrame:
    """Pages stored but never loaded, older than the grace period, in any status."""
    return ledger.filter(unloaded(as_of, minutes)).select(
        "job_id", "source", "request_id", "page_no", "raw_uri", "raw_written_at", "attempts")


def dead_letters(ledger: DataFrame) -> DataFrame:
    """Dead pages with their attempts and last error."""
    return ledger.filter(_status("dead")).select(
        "job_id", "source", "request_id", "page_no", "attempts", "last_error", "updated_at")


def stuck_pages(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """In-progress pages with lease seconds left and whether the lease has expired."""
    left = (F.unix_micros("lease_expires_at") - F.unix_micros(ts(as_of))) / F.lit(1_000_000.0)
    return ledger.filter(_status("in_progress")).select(
        "job_id", "source", "owner", "attempts", "lease_expires_at",
        left.alias("lease_seconds_left"),
        (F.col("lease_expires_at") < ts(as_of)).alias("stuck"))


def pages_per_owner(ledger: DataFrame) -> DataFrame:
    """Completed pages and their records per (source, owner)."""
    return ledger.filter(_status("done")).groupBy("source", "owner").agg(
        _count().alias("pages"),
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("records"))


def error_frequencies(ledger: DataFrame) -> DataFrame:
    """Last errors of unfinished and dead pages, ranked within each source."""
    counts = (ledger.filter((F.col("status") != "done") & F.col("last_error").isNotNull())
              .groupBy("source", "last_error").agg(_count().alias("pages")))
    # A source may have any number of different errors, so none is ranked in one task.
    placed = numbered(counts, [F.col("source"), F.col("pages").desc(), F.col("last_error")])
    first = placed.groupBy(F.col("source").alias("of")).agg(F.min("position").alias("first"))
    return placed.join(first, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "last_error", "pages", (F.col("position") - F.col("first") + 1).cast("int").alias("rank"))


def check_constraints(ledger: DataFrame, thread: DataFrame, incident: DataFrame,
                      manifest_log: DataFrame, dispatches: DataFrame, landing: DataFrame) -> DataFrame:
    """Seven rows: violations of the constraints columnar stores do not enforce."""

    def repeated(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        groups = df.groupBy(*keys).agg(_count().alias("n"))
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        bad = F.when(null_key & F.lit(len(keys) == 1), F.col("n")).when(F.col("n") > 1, F.col("n")).otherwise(0)
        return groups.agg(F.coalesce(F.sum(bad), F.lit(0)).alias("violations")).select(
            F.lit(name).alias("rule"), "violations")

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(_count().alias("violations")).select(F.lit(name).alias("rule"), "violations")

    ledger_ids = ledger.select(F.col("job_id").alias("__job"))
    rules = [
        repeated(ledger, ["job_id"], "ledger_job_id_unique"),
        repeated(ledger, ["request_id", "page_no"], "ledger_request_page_unique"),
        counted(ledger.filter(F.col("status").isNull() | ~F.col("status").isin(
            "pending", "in_progress", "done", "failed", "dead")), "ledger_status_allowed"),
        counted(thread.join(incident.select(F.col("id").alias("__id")),
                            thread.incident_id == F.col("__id"), "left_anti"), "thread_incident_fk"),
        counted(manifest_log.join(ledger_ids, manifest_log.job_id == F.col("__job"), "left_anti"),
                "manifest_job_fk"),
        counted(dispatches.join(ledger_ids, dispatches.job_id == F.col("__job"), "left_anti"),
                "dispatch_job_fk"),
        counted(landing.filter(F.col("id").isNull()), "landing_id_not_null"),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out.select("rule", F.col("violations").cast("bigint"))


def in_progress_owners(ledger: DataFrame, workers: DataFrame, heartbeats: DataFrame, as_of: dt.datetime,
                       live_seconds: int = 60) -> DataFrame:
    """In-progress pages with the latest sign of life of their owner.

    A worker registers anew at each start, so all ids under its name count.
    An owner that never registered or never reported is not alive;
    ``owner_alive`` is null for a page without owner.
    """
    seen = (workers.join(heartbeats, "id").groupBy(F.col("name").alias("owner"))
            .agg(F.max("last_heartbeat").alias("last_heartbeat")))
    alive = F.col("last_heartbeat") > ts(as_of) - F.make_dt_interval(secs=F.lit(live_seconds))
    return (ledger.filter(F.col("status") == "in_progress").join(seen, "owner", "left")
            .select("job_id", "source", "owner", "lease_expires_at", "last_heartbeat",
                    F.when(F.col("owner").isNotNull(), F.coalesce(alive, F.lit(False))).alias("owner_alive")))
