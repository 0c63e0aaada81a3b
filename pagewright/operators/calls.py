"""Reports on the recorded upstream calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def response_types(calls: DataFrame) -> DataFrame:
    """Calls, pages and bytes per status code and media type.

    The media type is the declared content type without its parameters, in
    lower case. A successful answer that declared none counts as JSON.
    """
    declared = F.lower(F.trim(F.substring_index("content_type", ";", 1)))
    media_type = F.coalesce(declared, F.when(F.col("error").isNull(), "application/json"))
    return calls.groupBy("http_status", media_type.alias("media_type")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("job_id").alias("pages"),
        F.coalesce(F.sum("byte_size"), F.lit(0)).cast("bigint").alias("bytes"))


def fetch_failures(calls: DataFrame, ledger: DataFrame, attempts: int = 3, error_chars: int = 4000) -> DataFrame:
    """Pages that failed ``attempts`` times or more and never got an answer, with their latest error."""
    latest = F.max_by(F.struct("error", "called_at"), F.struct("called_at", "call_id")).alias("latest")
    failed = (calls.groupBy("job_id")
              .agg(F.count(F.lit(1)).alias("attempts"), F.count("error").alias("__failed"), latest)
              .filter((F.col("__failed") >= attempts) & (F.col("__failed") == F.col("attempts"))))
    return failed.join(ledger.select("job_id", "source", "request_id", "page_no"), "job_id", "left").select(
        "job_id", "source", "request_id", "page_no", "attempts",
        F.substring("latest.error", 1, error_chars).alias("last_error"),
        F.col("latest.called_at").alias("last_called_at"))
