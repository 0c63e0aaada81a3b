"""Page ledger state: pause controls, runnable pages and the lease sweep.

The ledger holds one row per page of a request. Workers take runnable pages,
hold a lease while fetching, and mark pages done after their rows land. A
periodic sweep returns pages whose lease expired to the queue, or sends them
to the dead letters once they have used their attempts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERMINAL = ("done", "dead")
LIVE_DISPATCH = ("todo", "doing")
ALLOWED_STATUS = ("pending", "in_progress", "done", "failed", "dead")


def ts(value: dt.datetime) -> Column:
    """A timestamp literal for an explicit instant (no hidden clock)."""
    return F.lit(value).cast("timestamp")


def apply_controls(control: DataFrame, commands: DataFrame | None = None) -> DataFrame:
    """Current pause flag per exact source name: the latest command wins.

    ``commands`` (new pause or resume commands) are applied on top of the
    log. ``max`` of ``struct(updated_at, paused)`` takes the latest instant,
    and among commands sharing it ``true`` (a pause) ranks above ``false``.
    The aggregate is partial on the map side, so a hot source costs nothing.
    """
    log = control.select("source", "paused", "updated_at")
    if commands is not None:
        log = log.unionByName(commands.select("source", "paused", "updated_at"))
    latest = F.max(F.struct("updated_at", "paused")).alias("m")
    return (log.groupBy("source").agg(latest)
            .select("source", F.col("m.paused").alias("paused"), F.col("m.updated_at").alias("updated_at")))


def paused_sources(control: DataFrame) -> DataFrame:
    """Exact source names whose latest command pauses them."""
    return apply_controls(control).filter(F.col("paused")).select("source")


def runnable_pages(ledger: DataFrame, control: DataFrame | None = None) -> DataFrame:
    """Pages a worker may take: not done or dead, and not from a paused source.

    A source without commands, or no control log at all, is not paused. The
    paused-source set has one row per source name, so adaptive execution
    turns the anti join into a broadcast at run time.
    """
    open_pages = ledger.filter(~F.col("status").isin(*TERMINAL))
    if control is None:
        return open_pages
    return open_pages.join(paused_sources(control), "source", "left_anti")


def expired_leases(ledger: DataFrame, as_of: dt.datetime) -> Column:
    """In-progress rows whose lease ended strictly before ``as_of``."""
    return (F.col("status") == "in_progress") & (F.col("lease_expires_at") < ts(as_of))


def sweep_decisions(ledger: DataFrame, dispatches: DataFrame, as_of: dt.datetime,
                    max_attempts: int = 5) -> DataFrame:
    """Which expired pages go back to pending, which die, which need a new dispatch.

    ``requeue_dispatch`` is false for a requeued page that still has a live
    (todo or doing) dispatch, true when it has none, and null for dead pages.
    Live dispatches are reduced to distinct job ids before the join, so a job
    with many dispatches adds one row.
    """
    expired = ledger.filter(expired_leases(ledger, as_of))
    new_status = F.when(F.col("attempts") < max_attempts, "pending").otherwise("dead")
    live = (dispatches.filter(F.col("status").isin(*LIVE_DISPATCH))
            .select(F.col("job_id").alias("__live_job")).distinct())
    decided = (expired.withColumn("new_status", new_status)
               .join(live, F.col("job_id") == F.col("__live_job"), "left"))
    requeue = (F.when(F.col("new_status") == "dead", F.lit(None).cast("boolean"))
               .otherwise(F.col("__live_job").isNull()))
    return decided.select("job_id", "source", "attempts", "new_status",
                          requeue.alias("requeue_dispatch"))


def apply_sweep(ledger: DataFrame, as_of: dt.datetime, max_attempts: int = 5) -> DataFrame:
    """The ledger after one sweep.

    Requeued pages lose owner and lease; dead pages keep both. ``updated_at``
    of a changed row becomes ``as_of``. Applying it twice changes nothing.
    """
    expired = expired_leases(ledger, as_of)
    requeue = expired & (F.col("attempts") < max_attempts)
    kill = expired & (F.col("attempts") >= max_attempts)
    changes = {
        "status": F.when(requeue, "pending").when(kill, "dead").otherwise(F.col("status")),
        "owner": F.when(requeue, F.lit(None)).otherwise(F.col("owner")),
        "lease_expires_at": F.when(requeue, F.lit(None)).otherwise(F.col("lease_expires_at")),
        "updated_at": F.when(expired, ts(as_of)).otherwise(F.col("updated_at")),
    }
    return ledger.withColumns({k: v for k, v in changes.items() if k in ledger.columns})


def stale_workers(heartbeats: DataFrame, as_of: dt.datetime, live_seconds: int = 60) -> DataFrame:
    """Workers whose last heartbeat is at least ``live_seconds`` old: the ones a sweep prunes."""
    age = F.unix_micros(ts(as_of)) - F.unix_micros("last_heartbeat")
    return heartbeats.filter(age >= live_seconds * 1_000_000).select("id")


def stalled_dispatches(dispatches: DataFrame, heartbeats: DataFrame, as_of: dt.datetime,
                       live_seconds: int = 60) -> DataFrame:
    """``doing`` dispatches held by a stale worker: the sweep moves them back to ``todo``.

    They are found before the stale workers are pruned, since pruning would
    clear their worker id and hide them.
    """
    stale = stale_workers(heartbeats, as_of, live_seconds)
    return (dispatches.filter(F.col("status") == "doing")
            .join(stale, dispatches.worker_id == stale.id, "left_semi"))


def sweep_counts(decisions: DataFrame, stalled: DataFrame | None = None,
                 pruned: DataFrame | None = None) -> DataFrame:
    """One row with the sweep's counters.

    ``requeued``, ``dead_lettered`` and ``redispatch_skipped`` come from the
    lease decisions; with the queue tables given, ``stalled_retried`` and
    ``workers_pruned`` count the stalled dispatches and stale workers.
    """
    out = decisions.agg(
        F.count_if(F.col("new_status") == "pending").alias("requeued"),
        F.count_if(F.col("new_status") == "dead").alias("dead_lettered"),
        F.count_if(F.col("requeue_dispatch") == F.lit(False)).alias("redispatch_skipped"),
    )
    if stalled is None or pruned is None:
        return out
    parts = [out, stalled.agg(F.count(F.lit(1)).alias("stalled_retried")),
             pruned.agg(F.count(F.lit(1)).alias("workers_pruned"))]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(
        parts[2], allowMissingColumns=True)
    names = ("stalled_retried", "workers_pruned", "requeued", "dead_lettered", "redispatch_skipped")
    return stacked.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])
