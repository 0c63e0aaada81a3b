"""Upstream call rate against the ceiling that workers and pacing allow.

Each worker waits ``min_interval_s`` before every call, so ``workers`` workers
make at most ``workers * window_s / min_interval_s`` calls per window. A
window is within bounds when its count lies inside plus or minus 20 percent of
that ceiling. The same aggregate runs on a batch or on a stream.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rate_bounds(workers: int = 3, min_interval_s: float = 1.0, window_s: int = 60,
                tolerance: float = 0.2) -> tuple[int, int, int]:
    """Expected calls per window and the inclusive lower and upper bounds."""
    expected = math.floor(workers * window_s / min_interval_s)
    return expected, math.floor((1 - tolerance) * expected), math.floor((1 + tolerance) * expected)


def calls(page_events: DataFrame) -> DataFrame:
    """Upstream calls: ``started`` events, exact repeats counted once."""
    return (page_events.filter(F.col("event") == "started")
            .select("job_id", "seq", "ts").dropDuplicates(["job_id", "seq"]))


def windowed_calls(calls_df: DataFrame, window_s: int = 60) -> DataFrame:
    """Calls per epoch-aligned window of ``window_s`` seconds (start inclusive)."""
    return (calls_df.groupBy(F.window("ts", f"{window_s} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("calls")))


def check_window_rates(counts: DataFrame, workers: int = 3, min_interval_s: float = 1.0,
                  window_s: int = 60) -> DataFrame:
    """Window bounds, call counts, the expected count and whether each window is within bounds."""
    expected, lo, hi = rate_bounds(workers, min_interval_s, window_s)
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("calls").cast("bigint").alias("calls"), F.lit(expected).cast("int").alias("expected"),
        F.col("calls").between(lo, hi).alias("within"))


def fetch_rate(page_events: DataFrame, workers: int = 3, min_interval_s: float = 1.0,
               window_s: int = 60) -> DataFrame:
    """Calls per epoch-aligned window checked against the paced ceiling."""
    return check_window_rates(windowed_calls(calls(page_events), window_s), workers, min_interval_s, window_s)
