"""Keep the current view up to date while landing rows arrive.

The stream keeps, per (id, threads_id), the best row seen so far in Spark's
checkpointed state store: ``max`` of a struct whose first field ranks rows
exactly as the batch view does (source time, arrival time, request, page;
nulls lowest). Update mode emits only keys whose winner changed in a
micro-batch, and those rows are appended to a change log. No watermark is
used, so no late row is ever dropped: it simply wins or loses on its order
fields. The current table is the best row per key of the change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators.current import RECORD_KEYS, RECORD_ORDER, current_view, rank_struct
from pagewright.session import new_work_dir
from pagewright.sources.spec import CASEBOOK
from pagewright.streaming.changes import ChangeLog
from pagewright.streaming.common import read_stream, run_until_drained


def current_changes(landing_stream: DataFrame, keys=RECORD_KEYS, order_by=RECORD_ORDER) -> DataFrame:
    """Streaming aggregate: the best row so far of every key."""
    cols = landing_stream.columns
    best = F.max(F.struct(rank_struct(order_by).alias("r"), F.struct(*cols).alias("row"))).alias("best")
    return landing_stream.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(best).select(
        "best.row.*")


def change_log(out_dir: str) -> ChangeLog:
    """The changed winners of all batches under ``out_dir``."""
    return ChangeLog(f"{out_dir}/changes", current_view)


def start_current_stream(landing_stream: DataFrame, out_dir: str):
    """Run the stream until the source is drained; resumable from ``out_dir``."""
    writer = (current_changes(landing_stream).writeStream.outputMode("update")
              .foreachBatch(change_log(out_dir).write))
    return run_until_drained(writer, f"{out_dir}/checkpoint")


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained current table: the best row per key of the change log."""
    return change_log(out_dir).read(spark).select(*CASEBOOK.landing_columns)


def current_view_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream landing into a maintained current table and return that table."""
    out = out_dir or new_work_dir(spark, "current_stream")
    start_current_stream(read_stream(spark, root, "landing").select(*CASEBOOK.landing_columns), out)
    return read_current(spark, out)
