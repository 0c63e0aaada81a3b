"""Maintain the folded page ledger while transition events stream in.

Each micro-batch appends its events to a stored event table, dealt into
buckets by a hash of the job, and folds again only the jobs it brought events
for, with the same fold as the batch job. It reads no more than the buckets of
these jobs. A late event takes its ``seq`` place; an exact repeat is counted
once. Each batch's refolded rows are appended to a change log; the ledger is
the row from the latest batch of every job. Reports that follow the ledger
(status counts, unloaded alerts) read that log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewright.operators.fold import FOLDED_COLUMNS, fold_ledger
from pagewright.operators.reports import unloaded
from pagewright.session import new_work_dir
from pagewright.streaming.changes import ChangeLog
from pagewright.streaming.common import read_stream, run_until_drained

#: Buckets of the stored event table.
BUCKETS = 64
AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def bucket() -> Column:
    """The bucket of the event table that holds a job's events."""
    return F.pmod(F.xxhash64("job_id"), F.lit(BUCKETS)).cast("int")


def latest_of_jobs(changes: DataFrame) -> DataFrame:
    """The row of every job that its latest batch wrote."""
    row = F.max_by(F.struct(*[c for c in changes.columns if c != "job_id"]), "batch_id").alias("row")
    return changes.groupBy("job_id").agg(row).select("job_id", "row.*").select(changes.columns)


def folded_log(out_dir: str) -> ChangeLog:
    """The refolded jobs of all batches."""
    return ChangeLog(f"{out_dir}/folded", latest_of_jobs)


def alert_log(out_dir: str) -> ChangeLog:
    """The alert states of all batches, raised and cleared ones."""
    return ChangeLog(f"{out_dir}/alerts", latest_of_jobs)


def fold_batch(out_dir: str, alert_as_of: dt.datetime | None = None, alert_minutes: int = 15):
    """The ``foreachBatch`` step: store the batch's events and fold the jobs they belong to.

    With ``alert_as_of``, the batch also appends the unloaded-page alert
    state of every job it refolded to ``alerts``: a job whose state turns
    true has its alert raised in that batch, and cleared when a later batch
    finds it loaded. Each batch overwrites only its own folders.
    """
    def run(events: DataFrame, batch_id: int) -> None:
        spark, table = events.sparkSession, f"{out_dir}/events"
        (events.withColumn("bucket", bucket()).repartition("bucket").write.mode("overwrite")
         .partitionBy("bucket").parquet(f"{table}/batch={batch_id}"))
        schema = T.StructType([*events.schema.fields, T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())])
        stored = spark.read.schema(schema).parquet(table).where(F.col("batch") <= batch_id)
        touched = stored.where(F.col("batch") == batch_id).select("bucket", "job_id").distinct()
        buckets = [row.bucket for row in touched.select("bucket").distinct().collect()]
        mine = stored.where(F.col("bucket").isin(buckets)).join(touched.select("job_id"), "job_id", "left_semi")
        changed = folded_log(out_dir)
        changed.write(fold_ledger(mine.drop("batch", "bucket")).withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)
        if alert_as_of is not None:
            folded = spark.read.parquet(changed.run(0, batch_id))
            alert_log(out_dir).write(folded.select(
                "job_id", "source", "raw_uri", "raw_written_at", "batch_id",
                F.coalesce(unloaded(alert_as_of, alert_minutes), F.lit(False)).alias("alerting")), batch_id)

    return run


def start_fold_stream(events_stream: DataFrame, out_dir: str, alert_as_of: dt.datetime | None = None,
                      alert_minutes: int = 15):
    """Run the ledger stream until the source is drained; resumable from ``out_dir``."""
    writer = events_stream.writeStream.foreachBatch(fold_batch(out_dir, alert_as_of, alert_minutes))
    return run_until_drained(writer, f"{out_dir}/checkpoint")


def read_folded(spark: SparkSession, out_dir: str) -> DataFrame:
    """The folded ledger: the latest row of every job in the change log."""
    return folded_log(out_dir).read(spark).select(*FOLDED_COLUMNS)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pages alerting now: the latest alert state of every job, where it is raised."""
    return alert_log(out_dir).read(spark).where("alerting").select("job_id", "source", "raw_uri", "raw_written_at")


def _folded_stream(spark: SparkSession, root: str, name: str, out_dir: str | None) -> DataFrame:
    out = out_dir or new_work_dir(spark, name)
    start_fold_stream(read_stream(spark, root, "page_events"), out)
    return read_folded(spark, out)


def fold_ledger_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The page ledger folded from the streamed event log."""
    return _folded_stream(spark, root, "fold_stream", out_dir)


def status_counts_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Live pages per source and status from the streamed, folded ledger."""
    folded = _folded_stream(spark, root, "status_stream", out_dir)
    return folded.groupBy("source", "status").agg(F.count(F.lit(1)).alias("pages"))


def unloaded_alerts_stream(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                           minutes: int = 15, out_dir: str | None = None) -> DataFrame:
    """Pages stored but not loaded within the grace period, raised from the streamed ledger.

    The alert log keeps when each alert was raised or cleared; the result is
    the alerts standing once the stream is drained.
    """
    out = out_dir or new_work_dir(spark, "unloaded_stream")
    start_fold_stream(read_stream(spark, root, "page_events"), out, as_of, minutes)
    return read_alerts(spark, out)
