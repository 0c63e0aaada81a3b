"""Per-minute upstream call counts kept current from the page event stream.

Exact repeats are removed by a streaming deduplication on (job_id, seq) and
calls are counted per epoch-aligned window, both in Spark's checkpointed
state. No watermark is set, so a late event still counts in its window;
update mode appends each changed window's count to a change log, and the
largest count seen per window is its current count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators.rate import calls, check_window_rates, windowed_calls
from pagewright.session import new_work_dir
from pagewright.streaming.changes import ChangeLog
from pagewright.streaming.common import read_stream, run_until_drained


def change_log(out_dir: str) -> ChangeLog:
    """The changed window counts of all batches under ``out_dir``."""
    return ChangeLog(f"{out_dir}/changes", lambda changes: changes.groupBy("w").agg(F.max("calls").alias("calls")))


def start_rate_stream(events_stream: DataFrame, out_dir: str, window_s: int = 60):
    """Run the call-rate stream until the source is drained; resumable from ``out_dir``."""
    counts = windowed_calls(calls(events_stream), window_s)
    writer = counts.writeStream.outputMode("update").foreachBatch(change_log(out_dir).write)
    return run_until_drained(writer, f"{out_dir}/checkpoint")


def read_rates(spark: SparkSession, out_dir: str, workers: int = 3, min_interval_s: float = 1.0,
               window_s: int = 60) -> DataFrame:
    """Current calls per window (the largest count seen) checked against the bounds."""
    return check_window_rates(change_log(out_dir).read(spark), workers, min_interval_s, window_s)


def fetch_rate_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream page events into per-minute call counts and return the checked windows."""
    out = out_dir or new_work_dir(spark, "rate_stream")
    start_rate_stream(read_stream(spark, root, "page_events"), out)
    return read_rates(spark, out)
