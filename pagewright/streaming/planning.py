"""Plan collect calls as they arrive.

Each micro-batch is validated and paged exactly like the batch planner.
Spark's checkpointed state remembers the ids of all requests seen, so a request
that comes again (for instance after a restart) is never planned twice and a
batch costs the same at any age of the stream. A replayed batch rewrites only
its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewright.plans.paging import PAGE_COLUMNS, plan_submissions
from pagewright.session import new_work_dir
from pagewright.streaming.common import read_stream, run_until_drained


def plan_batch(out_dir: str):
    """The ``foreachBatch`` step: plan the batch's requests."""
    def run(fresh: DataFrame, batch_id: int) -> None:
        plan_submissions(fresh, out_dir, run=str(batch_id))

    return run


def start_plan_stream(submissions_stream: DataFrame, out_dir: str):
    """Run the planning stream until the source is drained; resumable from ``out_dir``."""
    writer = submissions_stream.dropDuplicates(["request_id"]).writeStream.foreachBatch(plan_batch(out_dir))
    return run_until_drained(writer, f"{out_dir}/checkpoint")


def plan_requests_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream submissions through the planner and return all pages planned."""
    out = out_dir or new_work_dir(spark, "plan_stream")
    start_plan_stream(read_stream(spark, root, "submissions"), out)
    return spark.read.parquet(f"{out}/pages").select(*PAGE_COLUMNS)
