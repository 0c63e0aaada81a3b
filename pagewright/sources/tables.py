"""Readers for the stores the pipeline keeps.

Each store is a Parquet table named after what it holds, under one root
folder. Readers return lazy DataFrames so that Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewright.session import pin_utc

# Upstream tables, collector state, and storage, by name.
UPSTREAM_TABLES = ("incident", "thread")
STATE_TABLES = ("submissions", "ledger", "page_events", "dispatches", "heartbeats",
                "source_control")
STORAGE_TABLES = ("raw_pages", "manifest_log", "landing")


def table_path(root: str, name: str) -> str:
    """Path of one store under the root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one store as a batch DataFrame (in a UTC session, see ``pin_utc``)."""
    pin_utc(spark)
    return spark.read.parquet(table_path(root, name))
