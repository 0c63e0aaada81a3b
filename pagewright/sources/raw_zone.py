"""Read a raw zone of stored objects as a table.

Objects live at ``<root>/raw/source=S/dt=D/request=R/page=NNNNN.json``. The
binary file source lists them in parallel; the object path relative to the
zone becomes ``raw_uri``, exactly as the manifest records it. Path fields
are taken from the path text, not from partition discovery, which would turn
``request=007`` into the number 7.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.session import pin_utc

RELATIVE_URI = r"(raw/source=[^/]*/dt=[^/]*/request=[^/]*/page=[0-9]+\.json)$"


def read_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """``raw_uri, written_at, body`` for every stored object under ``root``."""
    pin_utc(spark)
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "page=*.json")
             .load(root))
    return files.select(F.regexp_extract("path", RELATIVE_URI, 1).alias("raw_uri"),
                        F.col("modificationTime").alias("written_at"),
                        F.col("content").alias("body"))
