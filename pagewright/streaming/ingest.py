"""Ingest pages continuously as ledger pages arrive.

Each micro-batch takes its runnable casebook pages, drops pages an earlier
batch already completed (the run's own ``done`` table), and runs the same
ingest as the batch job, in the same order: raw objects, manifest, landing,
completion. Progress is checkpointed, so a restarted stream resumes after
the last committed batch; a replayed batch rewrites its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators.ledger import runnable_pages
from pagewright.plans.ingest import ingest_run, landing_reader
from pagewright.session import new_work_dir, read_if_exists
from pagewright.sources.spec import CASEBOOK
from pagewright.sources.tables import read_table
from pagewright.streaming.common import read_stream, run_until_drained


def ingest_batch(root: str, out_dir: str):
    """The ``foreachBatch`` step: ingest the batch's runnable pages not done before."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pages = runnable_pages(batch, read_table(spark, root, "source_control")).filter(
            F.col("source") == CASEBOOK.name).dropDuplicates(["job_id"])
        done = read_if_exists(spark, f"{out_dir}/done")
        if done is not None:
            # The batch's few ids go to the done list, which is read but never shuffled as it grows.
            earlier = done.filter(F.col("run") != f"b{batch_id:010d}").select("job_id")
            pages = pages.join(earlier.join(pages.select("job_id"), "job_id", "left_semi"), "job_id", "left_anti")
        if pages.isEmpty():
            return
        ingest_run(pages, read_table(spark, root, "incident"), read_table(spark, root, "thread"),
                   out_dir, dt.datetime.now(dt.timezone.utc), run=f"b{batch_id:010d}")

    return run


def start_ingest_stream(ledger_stream: DataFrame, root: str, out_dir: str):
    """Run the ingest stream until drained."""
    writer = ledger_stream.writeStream.foreachBatch(ingest_batch(root, out_dir))
    return run_until_drained(writer, f"{out_dir}/checkpoint")


def ingest_pages_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream ledger pages into ingest runs and return all landing rows appended."""
    out = out_dir or new_work_dir(spark, "ingest_stream")
    start_ingest_stream(read_stream(spark, root, "ledger"), root, out)
    if read_if_exists(spark, f"{out}/landing") is None:
        # Nothing was runnable, so nothing has been written.
        return spark.createDataFrame([], CASEBOOK.landing_schema())
    return landing_reader(spark, f"{out}/landing")
