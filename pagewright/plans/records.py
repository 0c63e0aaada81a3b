"""Jobs that re-read stored response bodies without calling upstream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewright.operators import records as rec
from pagewright.session import new_work_dir
from pagewright.sources.spec import CASEBOOK, SourceSpec
from pagewright.sources.tables import read_table

REPLAY_INGESTED_AT = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def replay_pages(raw_pages: DataFrame, out_dir: str, ingested_at: dt.datetime,
                 spec: SourceSpec = CASEBOOK) -> DataFrame:
    """Parse stored pages once, quarantine the rejected ones, append the rest to landing.

    One parse, one write: loaded records and quarantined pages land in the
    ``outcome=loaded`` and ``outcome=quarantined`` partitions of one table,
    the loaded ones further partitioned by ingest day. Returns the landing
    rows.
    """
    spark = raw_pages.sparkSession
    outcomes = rec.replay_outcomes(rec.parse_pages(raw_pages, spec), ingested_at, spec)
    (outcomes.withColumn("ingest_date", F.to_date("_ingested_at"))
     .write.partitionBy("outcome", "ingest_date").parquet(f"{out_dir}/replay"))
    schema = T.StructType(list(spec.landing_schema().fields)
                          + [T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())])
    # Filtered by partition, not by path: there may be no loadable page at all.
    outcomes = spark.read.schema(schema).parquet(f"{out_dir}/replay")
    return outcomes.where("outcome = 'loaded'").select(*spec.landing_columns)


def replay_raw(spark: SparkSession, root: str, ingested_at: dt.datetime = REPLAY_INGESTED_AT) -> DataFrame:
    """Rebuild landing rows from stored casebook bodies."""
    out = new_work_dir(spark, "replay_raw")
    return replay_pages(read_table(spark, root, "raw_pages"), out, ingested_at)


def quarantine_bad_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored casebook pages that cannot be loaded, with the first reason."""
    return rec.quarantine(rec.parse_pages(read_table(spark, root, "raw_pages")))


def unknown_fields(spark: SparkSession, root: str) -> DataFrame:
    """Record keys in stored bodies that the landing schema does not know."""
    return rec.unknown_fields(read_table(spark, root, "raw_pages"))


_CASEBOOK_BODIES_SQL = r"""
select raw_uri, try(decode(body)) as t from raw_pages
where regexp_extract(raw_uri, 'source=([^/]*)/dt=([^/]*)/request=([^/]*)/page=([0-9]+)\.json$', 1) = 'casebook'
"""

UNKNOWN_FIELDS_SQL = f"""
with b as ({_CASEBOOK_BODIES_SQL}),
e as (select raw_uri, unnest(json_extract(t, '$.incidents[*]')) as el from b
      where case when not (t is not null and json_valid(t)) then false
                 when json_type(t) <> 'OBJECT' then false
                 else json_type(json_extract(t, '$.incidents')) = 'ARRAY' end),
k as (select raw_uri, el, unnest(json_keys(el)) as field from e where json_type(el) = 'OBJECT')
select field, count(distinct raw_uri) as pages, count(*) as elements from k
where field not in ({", ".join("'" + key + "'" for key in CASEBOOK.export_keys)})
group by 1
"""


_SQL_TYPES = {"long": "BIGINT", "decimal": "DECIMAL(38,0)", "timestamp": "TIMESTAMPTZ", "boolean": "BOOLEAN"}


def _fits_sql(spec=CASEBOOK) -> str:
    """Per-record fit test: every non-text field is null or casts to its landing type."""
    checks = []
    for f in spec.fields:
        kind = f.dtype.typeName()
        if kind in _SQL_TYPES:
            value = f"json_extract_string(el, '$.\"{f.key}\"')"
            checks.append(f"({value} is null or try_cast({value} as {_SQL_TYPES[kind]}) is not null)")
    return " and ".join(checks)


QUARANTINE_BAD_PAGES_SQL = f"""
with b as ({_CASEBOOK_BODIES_SQL.replace("select raw_uri, try(decode(body)) as t",
                                         "select raw_uri, body, try(decode(body)) as t")}),
j as (select raw_uri, t,
             case when t is not null and json_valid(t) then json_type(t) = 'OBJECT' else false end as is_object from b),
e as (select raw_uri, unnest(json_extract(t, '$.incidents[*]')) as el from j
      where case when is_object then json_type(json_extract(t, '$.incidents')) = 'ARRAY' else false end),
bad as (select distinct raw_uri from e
        where json_type(el) <> 'OBJECT'
           or json_extract_string(el, '$.id') is null
           or len(list_filter(json_keys(el), lambda k: k not in ({", ".join("'" + key + "'" for key in CASEBOOK.export_keys)}))) > 0
           or not ({_fits_sql()}))
select raw_uri,
       case when t is null then 'invalid_utf8' when not is_object then 'malformed_json' else 'bad_row' end as reason
from j where t is null or not is_object or raw_uri in (select raw_uri from bad)
"""


def _landing_columns_sql(spec=CASEBOOK) -> str:
    cols = []
    for f in spec.fields:
        value = f"json_extract_string(el, '$.\"{f.key}\"')"
        kind = f.dtype.typeName()
        cols.append(f"try_cast({value} as {_SQL_TYPES[kind]}) as {f.landing}" if kind in _SQL_TYPES
                    else f"{value} as {f.landing}")
    return ",\n       ".join(cols)


REPLAY_RAW_SQL = f"""
with q as ({QUARANTINE_BAD_PAGES_SQL}),
b as ({_CASEBOOK_BODIES_SQL}),
e as (select raw_uri, unnest(json_extract(t, '$.incidents[*]')) as el from b
      where raw_uri not in (select raw_uri from q)
        and case when not (t is not null and json_valid(t)) then false
                 when json_type(t) <> 'OBJECT' then false
                 else json_type(json_extract(t, '$.incidents')) = 'ARRAY' end)
select {_landing_columns_sql()},
       regexp_extract(raw_uri, 'source=([^/]*)/dt=([^/]*)/request=([^/]*)/page=([0-9]+)\\.json$', 3) as _request_id,
       regexp_extract(raw_uri, 'source=([^/]*)/dt=([^/]*)/request=([^/]*)/page=([0-9]+)\\.json$', 4)::bigint as _page_no,
       raw_uri as _raw_uri,
       TIMESTAMPTZ '2026-03-15 00:00:00+00' as _ingested_at
from e
"""
