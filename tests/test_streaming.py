"""Streams split into many micro-batches, restarted midway, equal their batch jobs."""

import tempfile
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from pagewright.operators.current import current_view
from pagewright.operators.fold import fold_ledger
from pagewright.operators.rate import fetch_rate
from pagewright.streaming import current as cs
from pagewright.streaming import ledger as ls
from pagewright.streaming import rate as rs
from pagewright.streaming.common import stream_path


def split_into_files(df, n, order_col, descending=False):
    """Write ``df`` as ``n`` files, ordered so later files hold later (or earlier) rows."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    order = F.col(order_col).desc() if descending else F.col(order_col)
    rows = df.withColumn("__bucket", F.ntile(n).over(Window.orderBy(order)))
    for i in range(1, n + 1):
        rows.filter(F.col("__bucket") == i).drop("__bucket").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


def stream_files(spark, folder, schema, per_trigger=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger)
            .option("recursiveFileLookup", "true").parquet(folder))


def same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_stream_path_for_single_file(odd_dir):
    assert stream_path(odd_dir, "landing").endswith("landing.parque[t]")


def test_current_stream_restart_and_late_rows(spark, sf_dir):
    landing = spark.read.parquet(f"{sf_dir}/landing.parquet")
    # Newest rows first, so older (losing) rows arrive late.
    src = split_into_files(landing, 6, "_ingested_at", descending=True)
    out = tempfile.mkdtemp(prefix="current-stream-")
    # Stop after the first three files, then resume from the checkpoint.
    part = (spark.readStream.schema(landing.schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(src))
    q = (cs.current_changes(part).writeStream.outputMode("update")
         .foreachBatch(cs.change_log(out).write)
         .option("checkpointLocation", f"{out}/checkpoint").trigger(processingTime="0 seconds").start())
    while len(q.recentProgress) < 3:
        q.awaitTermination(0.5)
    q.stop()
    cs.start_current_stream(stream_files(spark, src, landing.schema), out)
    same(cs.read_current(spark, out), current_view(landing))


def test_fold_stream_out_of_order_and_repeats(spark, sf_dir):
    events = spark.read.parquet(f"{sf_dir}/page_events.parquet")
    # Highest seq first: every job's events arrive in reverse order, with repeats.
    src = split_into_files(events.unionByName(events.limit(50)), 5, "seq", descending=True)
    out = tempfile.mkdtemp(prefix="fold-stream-")
    ls.start_fold_stream(stream_files(spark, src, events.schema), out)
    assert len(list(Path(out, "folded").iterdir())) >= 5
    same(ls.read_folded(spark, out), fold_ledger(events))


def test_rate_stream_late_events(spark, sf_dir):
    events = spark.read.parquet(f"{sf_dir}/page_events.parquet")
    src = split_into_files(events, 4, "ts", descending=True)
    out = tempfile.mkdtemp(prefix="rate-stream-")
    rs.start_rate_stream(stream_files(spark, src, events.schema), out)
    same(rs.read_rates(spark, out), fetch_rate(events))


def test_stream_reports_follow_the_batch_fold(spark, sf_dir):
    import datetime as dt
    from pagewright.operators.reports import unloaded
    folded = fold_ledger(spark.read.parquet(f"{sf_dir}/page_events.parquet"))
    counts = folded.groupBy("source", "status").agg(F.count(F.lit(1)).alias("pages"))
    same(ls.status_counts_stream(spark, sf_dir), counts)
    as_of = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    alerts = folded.filter(unloaded(as_of, 15)).select("job_id", "source", "raw_uri", "raw_written_at")
    got = ls.unloaded_alerts_stream(spark, sf_dir)
    same(got, alerts)
    assert got.count() > 0


def test_alert_log_raises_and_clears(spark, sf_dir):
    import datetime as dt
    events = spark.read.parquet(f"{sf_dir}/page_events.parquet")
    # Events in time order over several files: a page can alert after its
    # raw write and clear once its load arrives in a later batch.
    src = split_into_files(events, 5, "ts")
    out = tempfile.mkdtemp(prefix="alerts-")
    as_of = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    ls.start_fold_stream(stream_files(spark, src, events.schema), out, as_of)
    from pagewright.operators.reports import unloaded
    want = fold_ledger(events).filter(unloaded(as_of, 15)).select("job_id", "source", "raw_uri", "raw_written_at")
    same(ls.read_alerts(spark, out), want)


def test_a_stream_is_resumed_through_its_query(spark, small_dir, tmp_path):
    import shutil
    root, out = tmp_path / "stores", str(tmp_path / "out")
    for part, bit in (("first", 0), ("second", 1)):
        rows = spark.read.parquet(f"{small_dir}/page_events.parquet").where(F.col("seq") % 2 == bit)
        rows.coalesce(1).write.parquet(str(tmp_path / part))
    (root / "page_events.parquet").mkdir(parents=True)
    for part in ("first", "second"):
        for file in (tmp_path / part).glob("*.parquet"):
            shutil.copy(file, root / "page_events.parquet" / f"{part}.parquet")
        found = ls.fold_ledger_stream(spark, str(root), out)
        rates = rs.fetch_rate_stream(spark, str(root), f"{out}/rates")
    events = spark.read.parquet(f"{small_dir}/page_events.parquet")
    assert len(list(Path(out, "folded").iterdir())) == 2
    same(found, fold_ledger(events))
    same(rates, fetch_rate(events))
