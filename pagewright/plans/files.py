"""Load records that arrive as CSV files, with the checks and lineage of fetched pages."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.operators.ingest import object_store_uri
from pagewright.operators.records import BAD_ROW, conform_text
from pagewright.plans.ingest import PageRun
from pagewright.session import plain_local
from pagewright.sources.spec import CASEBOOK, SourceSpec

#: Bytes copied at once; a file is never held whole.
BLOCK = 1 << 23
#: Stands for an unquoted empty value while a file is read, so that a quoted one stays an empty text.
NOTHING = "nothing"
MALFORMED_CSV, UNKNOWN_COLUMN = "malformed_csv", "unknown_column"


def store_files(files: DataFrame, root: str, spec: SourceSpec = CASEBOOK) -> DataFrame:
    """Copy each ``path`` unmodified below ``root``: ``path, raw_uri, byte_size, sha256, header``.

    The stored name starts with a checksum of the path, so files of one name
    from different folders stay apart. ``header`` is the first CSV record.
    """
    source = spec.name

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path in batch["path"]:
                uri = f"raw/source={source}/files/{hashlib.sha256(path.encode()).hexdigest()[:16]}-{path.rsplit('/', 1)[-1]}"
                (fs, name), (to, base) = (pafs.FileSystem.from_uri(object_store_uri(plain_local(p))) for p in (path, root))
                with fs.open_input_stream(name) as given:
                    header = next(csv.reader(io.TextIOWrapper(given, "utf-8", errors="replace", newline="")), [])
                to.create_dir(f"{base}/{uri}".rsplit("/", 1)[0], recursive=True)
                part, size, digest = f"{base}/{uri}.{uuid.uuid4().hex}.tmp", 0, hashlib.sha256()
                with fs.open_input_stream(name) as given, to.open_output_stream(part) as copy:
                    while block := given.read(BLOCK):
                        copy.write(block)
                        digest.update(block)
                        size += len(block)
                to.move(part, f"{base}/{uri}")
                out.append((path, uri, size, digest.hexdigest(), header))
            yield pd.DataFrame(out, columns=["path", "raw_uri", "byte_size", "sha256", "header"])

    return files.select("path").mapInPandas(run, "path string, raw_uri string, byte_size long, sha256 string, header array<string>")


def read_files(spark: SparkSession, root: str, stored: DataFrame, spec: SourceSpec = CASEBOOK) -> DataFrame:
    """Every record of the stored files in its landing types, with ``raw_uri`` and the ``reason`` why it does not fit.

    Spark reads the files as a stream of records. Values are found by the
    names in the file's first line, whatever their order.
    """
    places = [f"c{n}" for n in range(len(spec.fields))]
    options = {"header": True, "multiLine": True, "lineSep": "\n", "escape": '"', "nullValue": NOTHING, "emptyValue": "", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "bad", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxColumns": 1000,
               "recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    rows = (spark.read.schema(", ".join(f"{c} string" for c in [*places, "bad"])).options(**options).csv(f"{root}/raw/source={spec.name}/files")
            .withColumn("raw_uri", F.regexp_extract(F.url_decode("_metadata.file_path"), "(raw/source=[^/]*/files/[^/]*)$", 1)))
    keys = F.array(*map(F.lit, spec.export_keys))
    headers = stored.select("raw_uri", F.transform(keys, lambda key: F.array_position("header", key)).alias("at"),
                            (F.size(F.array_except("header", keys)) > 0).alias("unknown"))
    values = F.array(*places)

    def value(n: int) -> Column:
        return F.when(F.col("at")[n] > 0, F.get("values", (F.col("at")[n] - 1).cast("int")))

    placed = rows.select("raw_uri", values.alias("values"), F.col("bad").isNotNull().alias("bad")).join(headers, "raw_uri")
    typed = [conform_text(value(n), f.dtype) for n, f in enumerate(spec.fields)]
    lost = [value(n).isNotNull() & column.isNull() for n, column in enumerate(typed)]
    misfit = F.exists(F.array(*lost), lambda x: x) | value(spec.export_keys.index(spec.parent_id)).isNull()
    reason = F.when(F.col("unknown"), UNKNOWN_COLUMN).when(F.col("bad"), MALFORMED_CSV).when(misfit, BAD_ROW)
    return placed.select("raw_uri", *[column.alias(f.landing) for f, column in zip(spec.fields, typed)], reason.alias("reason"))


def load_files(spark: SparkSession, folder: str, out_dir: str, run_time: dt.datetime, spec: SourceSpec = CASEBOOK, run: str | None = None) -> DataFrame:
    """Store every CSV file below ``folder``, check it, and append its records to landing.

    A file is loaded whole or not at all; ``rejected`` keeps the reason.
    Returns the landing rows of the run, whose request is the run and whose
    page number is a checksum of the file's path.
    """
    this = PageRun(spark, out_dir, run_time, spec, run)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    root = f"{this.path('files')}/raw_root"
    stored = this.stored("file_manifest", lambda: store_files(files, root, spec))
    rows = this.stored("records", lambda: read_files(spark, root, stored, spec))
    rejected = this.stored("rejected", lambda: rows.where("reason is not null").groupBy("raw_uri").agg(F.min("reason").alias("reason")))
    this.land(rows.join(rejected, "raw_uri", "left_anti").select(
        *[f.landing for f in spec.fields], F.lit(this.run).alias("_request_id"), F.crc32("raw_uri").alias("_page_no"),
        F.col("raw_uri").alias("_raw_uri"), F.lit(run_time).cast("timestamp").alias("_ingested_at")))
    return this.landed()
