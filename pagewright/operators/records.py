"""Parse stored response bodies into landing rows.

A stored page is loaded whole or not at all. It is rejected when its bytes
are not UTF-8, when it is not a JSON object, or when any record in it lacks
an id, holds a value that does not fit the landing type, or carries a key
the landing schema does not know. Loadable pages give one landing row per
record with lineage taken from the object path.

Each body is parsed natively into records of variants, so the JSON type of every
value survives, and each value is brought into its landing type once. The checks
are higher-order functions over a page's records, so they need no shuffle.
"""

from __future__ import annotations

import datetime as dt
import io

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewright.functions.json_text import STRICT, json_object
from pagewright.operators.raw import body_text, of_source, uri_part
from pagewright.sources.spec import CASEBOOK, SourceSpec

INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
BAD_ROW = "bad_row"


def _records(text: Column, spec: SourceSpec, record: T.DataType) -> Column:
    """The records of a body: null when absent, null or not a list of objects."""
    return F.from_json(text, T.StructType([T.StructField(spec.array_field, T.ArrayType(record))]), STRICT)[spec.array_field]


def _unknown_keys(text: Column, spec: SourceSpec) -> Column:
    """For each record of a body, its keys that the landing schema does not know."""
    known = F.array(*[F.lit(k) for k in spec.export_keys])
    records = _records(text, spec, T.MapType(T.StringType(), T.StringType()))
    return F.transform(records, lambda e: F.array_except(F.map_keys(e), known))


def _absent(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def conform(value: Column, dtype: T.DataType) -> Column:
    """A JSON value in its landing type; null when it does not fit.

    Text columns take text, boolean columns take true and false, number
    columns take whole numbers in their range, and timestamps take ISO-8601
    text. Nothing is rounded, and no type stands in for another.
    """
    kind = F.schema_of_variant(value)
    if isinstance(dtype, T.TimestampType):
        text = F.try_variant_get(value, "$", "string")
        return F.when((kind == "STRING") & text.rlike(r"^\d{4}-\d\d-\d\d"), text.try_cast(dtype))
    if isinstance(dtype, (T.LongType, T.DecimalType)):
        # 5.0 is kept as the decimal 5 and is whole; 1e3 is not an exact number.
        fits = (kind == "BIGINT") | (kind.startswith("DECIMAL(") & kind.endswith(",0)"))
    else:
        fits = kind == {T.StringType: "STRING", T.BooleanType: "BOOLEAN"}[type(dtype)]
    return F.when(fits, F.try_variant_get(value, "$", dtype.simpleString()))


def _conformed(record: Column, spec: SourceSpec) -> Column:
    """A record in its landing types, with the number of values that it gave."""
    given = sum(((~_absent(record[f.key])).cast("int") for f in spec.fields), F.lit(0))
    return F.struct(*[conform(record[f.key], f.dtype).alias(f.landing) for f in spec.fields], given.alias("__given"))


def _misfit(record: Column, spec: SourceSpec) -> Column:
    """Whether a conformed record lacks its id or has lost a value that did not fit."""
    kept = sum((record[f.landing].isNotNull().cast("int") for f in spec.fields), F.lit(0))
    return F.coalesce(record[spec.parent_id].isNull() | (record["__given"] != kept), F.lit(True))


def parse_pages(raw_pages: DataFrame, spec: SourceSpec = CASEBOOK) -> DataFrame:
    """Stored pages of one source with their parsed records and rejection reason."""
    return (spec.parse or parse_bodies)(of_source(raw_pages, spec.name).select("raw_uri", "body"), spec)


def parse_bodies(pages: DataFrame, spec: SourceSpec = CASEBOOK) -> DataFrame:
    """Read every ``body`` in the format of one source.

    Adds ``records`` in their landing types (null when absent, null or unparseable) and ``reason``
    (null for a loadable page; otherwise the first of ``invalid_utf8``,
    ``malformed_json``, ``bad_row``).
    """
    text = body_text(F.col("body"))
    # Bound by a lambda, the object is parsed once for both questions.
    shape = F.transform(F.array(json_object(text)), lambda o: F.struct(o.isNotNull().alias("object"), o[spec.array_field].isNotNull().alias("given")))[0]
    variants = T.StructType([T.StructField(f.key, T.VariantType()) for f in spec.fields])
    read = F.struct(text.isNotNull().alias("utf8"), shape.alias("shape"),
                    F.exists(_unknown_keys(text, spec), lambda keys: F.size(keys) > 0).alias("unknown"),
                    F.transform(_records(text, spec, variants), lambda e: _conformed(e, spec)).alias("records"))
    # A row of its own for each step: Spark would otherwise merge them and parse the body at every use.
    parsed = pages.select("*", F.explode(F.array(read)).alias("__read"))
    records = F.col("__read.records")
    any_bad = F.coalesce(F.col("__read.unknown") | F.exists(records, lambda e: _misfit(e, spec)), F.lit(False))
    reason = (F.when(~F.col("__read.utf8"), INVALID_UTF8)
              .when(~F.col("__read.shape.object"), MALFORMED_JSON)
              .when((F.col("__read.shape.given") & records.isNull()) | any_bad, BAD_ROW))
    checked = parsed.select(*pages.columns, F.explode(F.array(F.struct(records.alias("records"), reason.alias("reason")))).alias("__checked"))
    return checked.select(*pages.columns, "__checked.*")


def conform_text(value: Column, dtype: T.DataType) -> Column:
    """The text of a value in its landing type; null when it does not fit. Text columns take it unchanged."""
    if isinstance(dtype, T.StringType):
        return value
    forms = {T.BooleanType: "^(true|false)$", T.TimestampType: r"^\d{4}-\d\d-\d\d"}
    return F.when(value.rlike(forms.get(type(dtype), r"^-?\d+$")), value.try_cast(dtype))


def parse_csv_bodies(pages: DataFrame, spec: SourceSpec) -> DataFrame:
    """As ``parse_bodies`` for UTF-8 CSV bodies whose first line names the export keys.

    An unquoted empty value is null, a quoted one is an empty text. A page is
    one answer of an upstream, so it is read whole by Arrow.
    """
    def read(bodies: pa.Array) -> pa.Array:
        out = []
        for body in bodies:
            try:
                names = csv.open_csv(io.BytesIO(body.as_buffer())).schema.names
                table = csv.read_csv(io.BytesIO(body.as_buffer()), parse_options=csv.ParseOptions(newlines_in_values=True), convert_options=csv.ConvertOptions(
                    column_types=dict.fromkeys(names, pa.string()), null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False))
                out.append([list(row.items()) for row in table.to_pylist()])
            except (pa.ArrowInvalid, AttributeError):  # not CSV, or no body at all
                out.append(None)
        return pa.array(out, pa.list_(pa.map_(pa.string(), pa.string())))

    rows = pages.withColumn("__rows", F.arrow_udf(read, "array<map<string,string>>")("body"))
    known = F.array(*[F.lit(k) for k in spec.export_keys])

    def conformed(e: Column) -> Column:
        given = sum((e[f.key].isNotNull().cast("int") for f in spec.fields), F.lit(0)) + F.size(F.array_except(F.map_keys(e), known))
        return F.struct(*[conform_text(e[f.key], f.dtype).alias(f.landing) for f in spec.fields], given.alias("__given"))

    records = F.transform("__rows", conformed)
    reason = F.when(records.isNull(), "malformed_csv").when(F.exists(records, lambda e: _misfit(e, spec)), BAD_ROW)
    return rows.select(*pages.columns, records.alias("records"), reason.alias("reason"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected pages with the first reason found."""
    return parsed.where("reason is not null").select("raw_uri", "reason")


def landing_rows(parsed: DataFrame, ingested_at: dt.datetime | Column, spec: SourceSpec = CASEBOOK,
                 request_id: Column | None = None, page_no: Column | None = None) -> DataFrame:
    """One landing row per record of every loadable page, with lineage from the path or from the given columns.

    Keys with ``.`` land in the column of the same name with ``_``; absent
    keys give null; identifiers keep every digit (decimal).
    """
    at = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at).cast("timestamp")
    uri = F.col("raw_uri")
    rows = parsed.filter(F.col("reason").isNull()).select(
        uri, (uri_part(uri, 3) if request_id is None else request_id).alias("request"), (uri_part(uri, 4) if page_no is None else page_no).alias("page"),
        F.explode("records").alias("e"))
    return rows.select(*[F.col("e")[f.landing].alias(f.landing) for f in spec.fields], F.col("request").alias("_request_id"),
                       F.col("page").cast("bigint").alias("_page_no"), uri.alias("_raw_uri"), at.alias("_ingested_at"))


def replay_outcomes(parsed: DataFrame, ingested_at: dt.datetime | Column, spec: SourceSpec = CASEBOOK) -> DataFrame:
    """Landing rows and quarantined pages from one pass over the parsed pages.

    A loadable page gives one row per record with ``outcome = 'loaded'``; a
    rejected page gives one row with its ``reason`` and
    ``outcome = 'quarantined'``. Writing this partitioned by ``outcome``
    stores both results from a single parse.
    """
    at = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at).cast("timestamp")
    rows = parsed.select("raw_uri", "reason",
                         F.explode_outer(F.when(F.col("reason").isNull(), F.col("records"))).alias("e"))
    rows = rows.filter(F.col("reason").isNotNull() | F.col("e").isNotNull())
    uri = F.col("raw_uri")
    data = [F.col("e")[f.landing].alias(f.landing) for f in spec.fields]
    return rows.select(*data,
                       uri_part(uri, 3).alias("_request_id"),
                       uri_part(uri, 4).cast("bigint").alias("_page_no"),
                       uri.alias("_raw_uri"),
                       at.alias("_ingested_at"),
                       "reason",
                       F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined").alias("outcome"))


def unknown_fields(raw_pages: DataFrame, spec: SourceSpec = CASEBOOK) -> DataFrame:
    """Record keys outside the landing schema, with how many pages and records carry each.

    Only pages that are valid UTF-8 JSON count; the per-record type checks
    of a full parse are not needed to list keys.
    """
    text = body_text(F.col("body"))
    unknown = F.when(json_object(text).isNotNull(), _unknown_keys(text, spec))
    keys = (of_source(raw_pages, spec.name).select("raw_uri", F.explode(unknown).alias("keys"))
            .select("raw_uri", F.explode("keys").alias("field")))
    return keys.groupBy("field").agg(F.countDistinct("raw_uri").alias("pages"),
                                     F.count(F.lit(1)).alias("elements"))
