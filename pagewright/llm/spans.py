"""Columns derived from an array of (kind, start, end) spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def of_kinds(spans: str, kinds: tuple[str, ...]) -> Column:
    """The spans of the given kinds, in the order they have."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: str, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined(spans: Column | str) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
