"""Raw zone and manifest: what was stored, whether it is intact, what it holds.

Every fetched page is kept byte for byte as one object at
``raw/source=S/dt=YYYY-MM-DD/request=R/page=NNNNN.json``; a manifest records
its size and SHA-256. The manifest is an append-only upsert log; its current
state is the last upsert per object.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewright.functions.json_text import STRICT, json_object
from pagewright.operators.ledger import ts

RAW_URI_PATTERN = r"source=([^/]*)/dt=([^/]*)/request=([^/]*)/page=([0-9]+)\.json$"


def uri_part(uri: Column, group: int) -> Column:
    """One field of an object path (1 source, 2 day, 3 request, 4 page)."""
    return F.regexp_extract(uri, RAW_URI_PATTERN, group)


def uri_source(uri: Column) -> Column:
    """The source named in an object path."""
    return uri_part(uri, 1)


def raw_uri(source: Column, day: Column, request_id: Column, page_no: Column) -> Column:
    """Object path of a page: the day is the request's UTC date, the page five digits or more."""
    return F.format_string("raw/source=%s/dt=%s/request=%s/page=%05d.json",
                           source, F.date_format(day, "yyyy-MM-dd"), request_id, page_no.cast("int"))


def scan_raw(raw_pages: DataFrame) -> DataFrame:
    """Stored objects with source, date, request and page taken from the path text."""
    uri = F.col("raw_uri")
    return raw_pages.select(
        "raw_uri",
        uri_part(uri, 1).alias("source"),
        F.to_date(uri_part(uri, 2)).alias("dt"),
        uri_part(uri, 3).alias("request_id"),
        uri_part(uri, 4).cast("int").alias("page_no"),
        F.octet_length("body").cast("bigint").alias("byte_size"),
    )


def raw_volume_by_day(raw_pages: DataFrame) -> DataFrame:
    """Objects, bytes and distinct requests per source and path day."""
    return scan_raw(raw_pages).groupBy("source", "dt").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("byte_size").cast("bigint").alias("bytes"),
        F.countDistinct("request_id").alias("requests"),
    )


MANIFEST_COLUMNS = ("raw_uri", "job_id", "request_id", "source", "page_no", "record_count",
                    "byte_size", "sha256", "written_at")


def upsert_manifest(manifest_log: DataFrame) -> DataFrame:
    """Current manifest: per object the upsert with the greatest logged_at,
    then the greatest record count. Applying the log twice changes nothing."""
    rest = [c for c in MANIFEST_COLUMNS if c not in ("raw_uri", "record_count")]
    last = F.max(F.struct("logged_at", "record_count", *rest)).alias("m")
    return (manifest_log.groupBy("raw_uri").agg(last)
            .select("raw_uri", *[F.col(f"m.{c}").alias(c) for c in MANIFEST_COLUMNS[1:]]))


def unrecorded_objects(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Current manifest objects that no ledger page points to."""
    known = ledger.filter(F.col("raw_uri").isNotNull()).select(F.col("raw_uri").alias("__uri"))
    return (manifest.join(known, manifest.raw_uri == F.col("__uri"), "left_anti")
            .select("raw_uri", "job_id", "written_at"))


def verify_raw_against_manifest(raw_pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every object whose stored bytes disagree with the manifest, or that one side lacks."""
    actual = raw_pages.select(
        F.col("raw_uri").alias("__a_uri"),
        F.octet_length("body").cast("bigint").alias("actual_size"),
        F.sha2("body", 256).alias("actual_sha256"))
    recorded = manifest.select(
        F.col("raw_uri").alias("__m_uri"),
        F.col("byte_size").cast("bigint").alias("manifest_size"),
        F.col("sha256").alias("manifest_sha256"))
    both = actual.join(recorded, F.col("__a_uri") == F.col("__m_uri"), "full_outer")
    problem = (F.when(F.col("__a_uri").isNull(), "missing_object")
               .when(F.col("__m_uri").isNull(), "missing_manifest")
               .when(F.col("actual_size") != F.col("manifest_size"), "size_mismatch")
               .when(F.col("actual_sha256") != F.col("manifest_sha256"), "hash_mismatch"))
    return (both.select(F.coalesce("__a_uri", "__m_uri").alias("raw_uri"), problem.alias("problem"),
                        "actual_size", "actual_sha256", "manifest_size", "manifest_sha256")
            .filter(F.col("problem").isNotNull()))


def expired_raw(manifest: DataFrame, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """Objects written at or before ``as_of - days``; nothing is deleted."""
    cutoff = ts(as_of) - F.make_dt_interval(F.lit(days))
    age = F.floor((F.unix_micros(ts(as_of)) - F.unix_micros("written_at")) / F.lit(86_400_000_000))
    return (manifest.filter(F.col("written_at") <= cutoff)
            .select("raw_uri", "source", "written_at", age.cast("int").alias("age_days")))


ENVELOPE_COUNTS = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("incidents", T.ArrayType(T.StringType())),
])


def body_text(body: Column) -> Column:
    """The body as text when it is valid UTF-8, else null."""
    text = body.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def envelope_counts(raw_pages: DataFrame) -> DataFrame:
    """Per object the envelope's own count and the length of its record array."""
    text = body_text(F.col("body"))
    parsed = F.when(json_object(text).isNotNull(), F.from_json(text, ENVELOPE_COUNTS, STRICT))
    return raw_pages.select(
        "raw_uri",
        parsed["count"].alias("body_count"),
        F.when(parsed["incidents"].isNotNull(), F.size(parsed["incidents"])).cast("bigint").alias("elements"))


def distinct_with_null(c: str) -> Column:
    """Distinct values where null counts as one value of its own."""
    return (F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")


def of_source(df: DataFrame, source: str, column: str = "raw_uri") -> DataFrame:
    """Rows whose object path names the given source."""
    return df.filter(uri_source(F.col(column)) == source)


def page_row_counts(manifest: DataFrame, raw_pages: DataFrame, landing: DataFrame,
                    source: str = "casebook") -> DataFrame:
    """Manifest count, body count and landed rows side by side per stored page."""
    m = of_source(manifest, source).select(F.col("raw_uri").alias("__m"), F.col("record_count").alias("manifest_count"))
    r = envelope_counts(of_source(raw_pages, source)).withColumnRenamed("raw_uri", "__r")
    loads = (landing.groupBy(F.col("_raw_uri").alias("__l"))
             .agg(F.count(F.lit(1)).alias("landing_rows"), distinct_with_null("_ingested_at").alias("loads")))
    pages = m.join(r, F.col("__m") == F.col("__r"), "full_outer").withColumn(
        "raw_uri", F.coalesce("__m", "__r"))
    out = pages.join(loads, F.col("raw_uri") == F.col("__l"), "left")
    return out.select("raw_uri", "manifest_count", "body_count", "elements",
                      F.coalesce("landing_rows", F.lit(0)).cast("bigint").alias("landing_rows"),
                      F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"))


def audit_requests(ledger: DataFrame, manifest_log: DataFrame, raw_pages: DataFrame,
                   landing: DataFrame, as_of: dt.datetime, minutes: int = 15) -> DataFrame:
    """Per request, every store's view of it side by side.

    Each store is aggregated to one row per request before any join, so the
    joins are between small per-request tables whatever the store sizes.
    """
    from pagewright.operators.reports import unloaded

    pages = ledger.groupBy("request_id").agg(
        F.max("source").alias("source"),
        F.count(F.lit(1)).alias("planned"),
        F.count_if(F.col("status") == "done").alias("done"),
        F.count_if(unloaded(as_of, minutes)).alias("unloaded"))
    manifest = manifest_log.groupBy("request_id").agg(F.countDistinct("raw_uri").alias("manifest_objects"))
    raw = (raw_pages.select(F.regexp_extract("raw_uri", "request=([^/]*)/", 1).alias("request_id"))
           .groupBy("request_id").agg(F.count(F.lit(1)).alias("raw_objects")))
    landed = landing.groupBy(F.col("_request_id").alias("request_id")).agg(
        F.countDistinct("_page_no").alias("landed_pages"), F.count(F.lit(1)).alias("landed_rows"))
    out = (pages.join(manifest, "request_id", "left").join(raw, "request_id", "left")
           .join(landed, "request_id", "left"))
    counts = ["manifest_objects", "raw_objects", "landed_pages", "landed_rows"]
    return out.select("request_id", "source", "planned", "done",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts[:2]],
                      "unloaded",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts[2:]])
