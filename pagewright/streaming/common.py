"""Shared pieces of the streaming jobs.

Every stream keeps its progress in a checkpoint under its own work folder
and writes its results there, so restarting it with the same folder resumes
after the last committed micro-batch. Sinks are written with
``foreachBatch``; each write is idempotent for a replayed batch id (an
overwrite of that batch's folder), so a batch repeated after a crash leaves
the same files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagewright.session import pin_utc
from pagewright.sources.tables import table_path


def stream_path(root: str, name: str) -> str:
    """Path the file stream source can list for one store.

    A store kept as a folder of files is streamed as is. A store kept as one
    local file is named through a glob that matches exactly that file, since
    the file source lists folders.
    """
    path = table_path(root, name)
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A store as a stream, with the schema taken from the stored files."""
    pin_utc(spark)
    schema = spark.read.parquet(table_path(root, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))


def run_until_drained(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as needed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
