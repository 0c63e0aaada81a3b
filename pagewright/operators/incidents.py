"""Whole incidents and their history, rebuilt from landing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewright.operators.current import RECORD_ORDER, current_view
from pagewright.operators.paging import page_keys
from pagewright.sources.spec import CASEBOOK, SourceSpec

INCIDENT_FIELDS = ("orderId", "sellerId", "subject", "status_status", "queue", "assignedTo", "updatedOn")
THREAD_FIELDS = ("threads_id", "threads_createdAt", "threads_createdBy", "threads_channel_name",
                 "threads_threadEntryType_name")


def assemble_incidents(landing: DataFrame) -> DataFrame:
    """One row per incident: its latest fields, and its threads by creation time.

    The fields come together from the current row that ranks first. Threads
    without a creation time come last; an incident without threads has an
    empty list.
    """
    latest = F.max_by(F.struct(*INCIDENT_FIELDS), F.struct(*RECORD_ORDER, "threads_id")).alias("latest")
    in_order = F.struct(F.col("threads_createdAt").isNull().alias("undated"), F.col("threads_createdAt").alias("at"),
                        F.col("threads_id").alias("id"), F.struct(*THREAD_FIELDS).alias("thread"))
    threads = F.array_sort(F.collect_list(F.when(F.col("threads_id") != "", in_order)))
    return (current_view(landing).groupBy("id").agg(latest, threads.alias("threads"))
            .select("id", "latest.*", F.transform("threads", lambda t: t["thread"]).alias("threads")))


def incident_history(landing: DataFrame) -> DataFrame:
    """The periods in which each incident kept one status.

    Of rows with the same source time the last to arrive decides. The latest
    period is open. Rows without a source time tell nothing.
    """
    order = F.struct("_ingested_at", "_request_id", "_page_no", "status_status")
    times = (landing.filter(F.col("updatedOn").isNotNull()).groupBy("id", "updatedOn")
             .agg(F.max(order).alias("last")).select("id", "updatedOn", F.col("last.status_status").alias("status_status")))
    by_time = Window.partitionBy("id").orderBy("updatedOn")
    starts = (times.withColumns({"__first": F.lag("updatedOn").over(by_time).isNull(),
                                 "__before": F.lag("status_status").over(by_time)})
              .filter(F.col("__first") | ~F.col("status_status").eqNullSafe(F.col("__before"))))
    return starts.select("id", "status_status", F.col("updatedOn").alias("valid_from"),
                         F.lead("updatedOn").over(by_time).alias("valid_to"))


def unanswered_keys(ledger: DataFrame, landing: DataFrame, spec: SourceSpec = CASEBOOK) -> DataFrame:
    """Keys of finished pages for which the page itself landed no row."""
    done = ledger.filter((F.col("source") == spec.name) & (F.col("status") == "done"))
    asked = page_keys(done, spec, page_cols=("request_id", "page_no")).filter(F.col("key").isNotNull()).distinct()
    columns = {f.upstream: f.landing for f in spec.parent_fields()}
    answers = F.array(*[F.struct(F.lit(field).alias("f"), F.col(columns[column]).alias("k"))
                        for field, column in spec.parent_key_columns.items()])
    answered = landing.select("_request_id", "_page_no", F.explode(answers).alias("a")).distinct()
    same = ((F.col("request_id") == F.col("_request_id")) & (F.col("page_no") == F.col("_page_no"))
            & (F.col("key_field") == F.col("a.f")) & (F.col("key") == F.col("a.k")))
    return asked.join(answered, same, "left_anti")
