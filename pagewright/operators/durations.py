"""How long pages take from their start to their load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewright.functions.ordering import numbered


def page_loads(page_events: DataFrame) -> DataFrame:
    """``source, micros`` of every load that has a start before it; exact repeats of an event count once."""
    events = (page_events.where(F.col("event").isin("planned", "started", "loaded"))
              .select("job_id", "seq", "ts", "event", "source").dropDuplicates(["job_id", "seq"]))
    job = Window.partitionBy("job_id")
    before = job.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    facts = events.withColumns({
        "started": F.last(F.when(F.col("event") == "started", F.col("ts")), ignorenulls=True).over(before),
        "plan": F.min(F.when(F.col("event") == "planned", F.struct("seq", "source"))).over(job)})
    return facts.where("event = 'loaded' and started is not null").select(
        F.col("plan.source").alias("source"), (F.unix_micros("ts") - F.unix_micros("started")).alias("micros"))


def page_durations(page_events: DataFrame, lease_seconds: int = 300) -> DataFrame:
    """Loads per source with their median and slowest duration, and how many outlasted the lease.

    The median is exact: all loads are numbered in order of source and
    duration, so no task holds all durations of a source.
    """
    placed = numbered(page_loads(page_events), [F.col("source"), F.col("micros")])
    known = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")).alias("of")
    totals = placed.groupBy("source").agg(
        F.count(F.lit(1)).alias("loads"), F.min("position").alias("first"), F.max("micros").alias("slowest"),
        F.count_if(F.col("micros") > lease_seconds * 1_000_000).alias("over_lease")).select("*", known)
    middle = placed.select("position", "micros", known).join(totals.select("of", "first", "loads"), "of").where(
        (F.col("position") - F.col("first")).isin(F.floor((F.col("loads") - 1) / 2), F.floor(F.col("loads") / 2)))
    medians = middle.groupBy("of").agg((F.avg("micros") / 1e6).alias("median_seconds"))
    return totals.join(medians, "of").select("source", "loads", "median_seconds", (F.col("slowest") / 1e6).alias("slowest_seconds"), "over_lease")
