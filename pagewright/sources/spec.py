"""Source specifications.

A source is described once by its limits, its key fields, the flat export
keys of its records and the landing schema they load into. Every operator
that pages, fetches, parses or loads takes a ``SourceSpec`` so that a second
source reuses the whole pipeline by supplying a new spec.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

LINEAGE_FIELDS = (
    ("_request_id", T.StringType()),
    ("_page_no", T.LongType()),
    ("_raw_uri", T.StringType()),
    ("_ingested_at", T.TimestampType()),
)


@dataclass(frozen=True)
class ExportField:
    """One flat key of an upstream record.

    ``key`` is the literal export name (dots are part of the name, not
    nesting); ``upstream`` is the column of the parent or child table it comes
    from; ``side`` says which of the two tables.
    """

    key: str
    upstream: str
    side: str
    dtype: T.DataType

    @property
    def landing(self) -> str:
        return self.key.replace(".", "_")


@dataclass(frozen=True)
class SourceSpec:
    name: str
    key_fields: tuple[str, ...]
    parent_key_columns: dict[str, str]
    fields: tuple[ExportField, ...]
    array_field: str = "incidents"
    table: str = "landing"
    parent_id: str = "id"
    child_id: str = "threads.id"
    child_parent_column: str = "incident_id"
    child_order: tuple[str, ...] = ("created_at", "thread_id")
    batch_cap: int = 50
    min_interval_s: float = 1.0
    lease_seconds: int = 300
    fetch_attempts: int = 3
    max_attempts: int = 5
    error_chars: int = 4000
    #: What tells records apart in the current view, and what makes one newer than another.
    identity: tuple[str, ...] = ("id", "threads_id")
    recency: tuple[str, ...] = ("updatedOn", "_ingested_at", "_request_id", "_page_no")
    #: Order of landing rows within a file.
    cluster_by: tuple[str, ...] = ("id", "trackingId")
    #: Answers pages with ``job_id, body, error``; without it the caller of a run says how to fetch.
    fetch: Callable[[DataFrame], DataFrame] | None = None
    #: Reads stored bodies into ``records`` and ``reason``, for sources that do not answer in JSON.
    parse: Callable[[DataFrame, SourceSpec], DataFrame] | None = None

    @property
    def export_keys(self) -> list[str]:
        return [f.key for f in self.fields]

    @property
    def landing_columns(self) -> list[str]:
        return [f.landing for f in self.fields] + [n for n, _ in LINEAGE_FIELDS]

    def landing_schema(self) -> T.StructType:
        cols = [T.StructField(f.landing, f.dtype) for f in self.fields]
        cols += [T.StructField(n, t) for n, t in LINEAGE_FIELDS]
        return T.StructType(cols)

    def parent_fields(self) -> list[ExportField]:
        return [f for f in self.fields if f.side == "parent"]

    def child_fields(self) -> list[ExportField]:
        return [f for f in self.fields if f.side == "child"]


_L, _S, _D, _TS, _B = T.LongType(), T.StringType(), T.DecimalType(38, 0), T.TimestampType(), T.BooleanType()

# The 35 export keys of a casebook record, in export order, with the upstream
# column each one copies and its landing type.
CASEBOOK_FIELDS = (
    ExportField("id", "id", "parent", _S),
    ExportField("issue.id", "issue_id", "parent", _L),
    ExportField("issue.name", "issue_name", "parent", _S),
    ExportField("issue.parentResponse.id", "issue_parent_id", "parent", _L),
    ExportField("issue.parentResponse.name", "issue_parent_name", "parent", _S),
    ExportField("orderId", "order_id", "parent", _S),
    ExportField("orderItemId", "order_item_id", "parent", _D),
    ExportField("orderItemUnitId", "order_item_unit_id", "parent", _D),
    ExportField("trackingId", "tracking_id", "parent", _S),
    ExportField("orderItemProductFSN", "order_item_product_fsn", "parent", _S),
    ExportField("incidentScore", "incident_score", "parent", _L),
    ExportField("resolutionDeadline", "resolution_deadline", "parent", _TS),
    ExportField("resolutionDeadlineBreach", "resolution_deadline_breach", "parent", _B),
    ExportField("sellerId", "seller_id", "parent", _S),
    ExportField("source", "source", "parent", _S),
    ExportField("status.id", "status_id", "parent", _L),
    ExportField("status.status", "status_status", "parent", _S),
    ExportField("status.statusType", "status_status_type", "parent", _S),
    ExportField("subject", "subject", "parent", _S),
    ExportField("updatedOn", "updated_on", "parent", _TS),
    ExportField("agingScore", "aging_score", "parent", _L),
    ExportField("lastUpdatedByUser", "last_updated_by_user", "parent", _S),
    ExportField("queue", "queue", "parent", _S),
    ExportField("assignedTo", "assigned_to", "parent", _S),
    ExportField("threads.id", "thread_id", "child", _S),
    ExportField("threads.channel.id", "channel_id", "child", _L),
    ExportField("threads.channel.name", "channel_name", "child", _S),
    ExportField("threads.communicationId", "communication_id", "child", _D),
    ExportField("threads.contentType", "content_type", "child", _S),
    ExportField("threads.createdAt", "created_at", "child", _TS),
    ExportField("threads.createdBy", "created_by", "child", _S),
    ExportField("threads.systemThread", "system_thread", "child", _B),
    ExportField("threads.threadEntryType.id", "thread_entry_type_id", "child", _L),
    ExportField("threads.threadEntryType.name", "thread_entry_type_name", "child", _S),
    ExportField("threads.updatedBy", "updated_by", "child", _S),
)

CASEBOOK = SourceSpec(
    name="casebook",
    key_fields=("incident_ids", "order_ids"),
    parent_key_columns={"incident_ids": "id", "order_ids": "order_id"},
    fields=CASEBOOK_FIELDS,
)

#: Sources that collect calls of the shared entry point may name.
SOURCES = {CASEBOOK.name: CASEBOOK}

# Sources that deliver plain items, each with a landing table of its own.
ITEM_FIELDS = (ExportField("key", "key", "parent", _S), ExportField("value", "value", "parent", _L))
SHIPDESK, PAYDESK = ITEM_SOURCES = tuple(
    SourceSpec(name=name, key_fields=("order_ids",), parent_key_columns={"order_ids": "order_id"}, fields=ITEM_FIELDS, array_field="items",
               parent_id="key", table=f"{name}_items", identity=("key",), cluster_by=("key",),
               recency=("_ingested_at", "_request_id", "_page_no"))
    for name in ("shipdesk", "paydesk"))

ALL_SOURCES = SOURCES | {spec.name: spec for spec in ITEM_SOURCES}


def get_source(name: str) -> SourceSpec:
    """Look a source up by its exact name."""
    try:
        return ALL_SOURCES[name]
    except KeyError:
        raise ValueError(f"unknown source {name!r}; known: {sorted(ALL_SOURCES)}") from None
