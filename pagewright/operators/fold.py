"""Fold the append-only page event log into the current ledger row of each page.

Rules, events taken per job in ``seq`` order with exact repeats counted once:

* ``planned`` sets pending, attempts 0, source, request and page number.
* ``paused`` (unless done or dead) sets pending and clears owner and lease.
* ``started`` (unless done or dead) sets in_progress, attempts + 1, owner, lease.
* ``raw_written`` sets the object path and its instant.
* ``loaded`` sets done, loaded_at and record count, clears lease and error,
  keeps the owner, and wins even over a dead page (the data did land).
* ``error`` sets the last error (first 4,000 characters), status unchanged.
* ``lease_expired`` on an in-progress page requeues it (owner and lease
  cleared) or, after ``max_attempts`` starts, marks it dead (both kept).
* ``redelivered`` changes nothing. ``updated_at`` is the instant of the last
  event that took effect.

The rules are sequential, but only through a few facts that window functions
give directly: the ``planned`` segment a row belongs to, the number of starts
so far, the previous status event, and the first event that made the page
done or dead. After that every column is "the last effective event of some
kind", which one grouped aggregate computes. Events are hash-partitioned by
job once; removing exact repeats, the windows and the final aggregate all
reuse that partitioning. A job is one page's life, tens of events; the windows
spill to disk, so a far longer one is slow but does not fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATUS_EVENTS = ("planned", "paused", "started", "loaded", "lease_expired")
FOLDED_COLUMNS = ("job_id", "source", "request_id", "page_no", "status", "attempts", "owner",
                  "lease_expires_at", "raw_uri", "raw_written_at", "loaded_at", "record_count",
                  "last_error", "updated_at")


def _last(cond: Column, *values: Column) -> Column:
    """The values of the row with the greatest seq among rows where ``cond`` holds."""
    return F.max(F.when(cond, F.struct(F.col("seq").alias("__s"), *values)))


def _status_or_null() -> Column:
    ev = F.col("event")
    return F.when(ev.isin(*STATUS_EVENTS), ev)


def _with_first_terminal(rows: DataFrame, max_attempts: int) -> DataFrame:
    ev = F.col("event")
    expires = (ev == "lease_expired") & (F.col("prev_status") == "started")
    terminal = (ev == "loaded") | (expires & (F.col("starts") >= max_attempts))
    return rows.withColumn("__terminal_seq", F.when(terminal, F.col("seq")))


def _facts_by_job(events: DataFrame, max_attempts: int) -> DataFrame:
    """Window facts per job, over events partitioned by job."""
    ev = F.col("event")
    by_job = Window.partitionBy("job_id").orderBy("seq")
    running = by_job.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_job = Window.partitionBy("job_id")
    rows = events.withColumn("seg", F.sum((ev == "planned").cast("int")).over(running))
    by_seg = Window.partitionBy("job_id", "seg").orderBy("seq")
    seg_running = by_seg.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg_before = by_seg.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "starts": F.sum((ev == "started").cast("int")).over(seg_running),
        "prev_status": F.last(_status_or_null(), ignorenulls=True).over(seg_before),
        "last_seg": F.max("seg").over(whole_job),
        "has_plan": F.max((ev == "planned").cast("int")).over(whole_job),
    })
    rows = _with_first_terminal(rows, max_attempts)
    return rows.withColumn("first_terminal", F.min("__terminal_seq").over(Window.partitionBy("job_id", "seg")))


def fold_ledger(events: DataFrame, max_attempts: int = 5, error_chars: int = 4000) -> DataFrame:
    """Each job's current ledger row from its events, in one shuffle by job."""
    distinct = events.repartition("job_id").dropDuplicates(["job_id", "seq"])
    return _fold_from_facts(_facts_by_job(distinct, max_attempts), max_attempts, error_chars)


def _fold_from_facts(rows: DataFrame, max_attempts: int, error_chars: int) -> DataFrame:
    ev = F.col("event")
    seq = F.col("seq")
    ft = F.col("first_terminal")
    pre_terminal = ft.isNull() | (seq < ft)
    effective = (F.when(ev.isin("planned", "raw_written", "error", "loaded"), True)
                 .when(ev.isin("paused", "started"), pre_terminal)
                 .when(ev == "lease_expired", (pre_terminal | (seq == ft)) & (F.col("prev_status") == "started"))
                 .otherwise(False))
    expired_dead = F.col("starts") >= max_attempts
    new_status = (F.when(ev.isin("planned", "paused"), "pending")
                  .when(ev == "started", "in_progress")
                  .when(ev == "loaded", "done")
                  .when(ev == "lease_expired", F.when(expired_dead, "dead").otherwise("pending")))
    rows = rows.withColumns({"eff": effective, "new_status": new_status})

    eff = F.col("eff")
    in_last = F.col("seg") == F.col("last_seg")
    owner_event = eff & (ev.isin("started", "paused") | ((ev == "lease_expired") & ~expired_dead))
    lease_event = eff & (ev.isin("started", "paused", "loaded") | ((ev == "lease_expired") & ~expired_dead))
    started = ev == "started"
    n_starts = F.count_if(in_last & eff & started)

    folded = rows.groupBy("job_id").agg(
        _last(ev == "planned", F.col("source").alias("v1"), F.col("request_id").alias("v2"),
              F.col("page_no").alias("v3")).alias("plan"),
        _last(in_last & eff & ev.isin(*STATUS_EVENTS), F.col("new_status").alias("v")).alias("st"),
        F.when((F.max("has_plan") == 1) | (n_starts > 0), n_starts).cast("int").alias("attempts"),
        _last(owner_event, F.when(started, F.col("owner")).alias("v")).alias("own"),
        _last(lease_event, F.when(started, F.col("lease_expires_at")).alias("v")).alias("lease"),
        _last(ev == "raw_written", F.col("raw_uri").alias("v1"), F.col("ts").alias("v2")).alias("raw"),
        _last(ev == "loaded", F.col("ts").alias("v1"), F.col("record_count").alias("v2")).alias("load"),
        _last(ev.isin("error", "loaded"),
              F.when(ev == "error", F.substring("last_error", 1, error_chars)).alias("v")).alias("err"),
        _last(eff, F.col("ts").alias("v")).alias("upd"),
    )
    return folded.select(
        "job_id",
        F.col("plan.v1").alias("source"), F.col("plan.v2").alias("request_id"),
        F.col("plan.v3").alias("page_no"),
        F.col("st.v").alias("status"), "attempts",
        F.col("own.v").alias("owner"), F.col("lease.v").alias("lease_expires_at"),
        F.col("raw.v1").alias("raw_uri"), F.col("raw.v2").alias("raw_written_at"),
        F.col("load.v1").alias("loaded_at"), F.col("load.v2").alias("record_count"),
        F.col("err.v").alias("last_error"), F.col("upd.v").alias("updated_at"))
