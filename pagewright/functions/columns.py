"""Column-level helpers shared by the loaders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_names(df: DataFrame) -> DataFrame:
    """Replace every ``.`` in column names with ``_``; case and values are unchanged.

    Two names that become equal would silently overwrite each other, so that
    is an error instead.
    """
    names = [c.replace(".", "_") for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"column names collide after flattening: {clashes}")
    return df.toDF(*names)


def flatten_keys(m: Column) -> Column:
    """The same renaming for the keys of a map column."""
    return F.transform_keys(m, lambda k, _: F.replace(k, F.lit("."), F.lit("_")))


def stamp_lineage(records: DataFrame, request_id: Column, page_no: Column, raw_uri: Column,
                  ingested_at: dt.datetime | Column) -> DataFrame:
    """Add ``_request_id``, ``_page_no``, ``_raw_uri`` and ``_ingested_at``.

    The first three replace any same-named data fields.
    """
    at = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at).cast("timestamp")
    return records.withColumns({
        "_request_id": request_id.cast("string"),
        "_page_no": page_no.cast("bigint"),
        "_raw_uri": raw_uri.cast("string"),
        "_ingested_at": at,
    })
