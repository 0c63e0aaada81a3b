"""Jobs that bring landing up to date: fetch changed incidents again, load stored pages."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewright.functions.ordering import numbered
from pagewright.operators import paging
from pagewright.operators import records as rec
from pagewright.operators.ledger import ts
from pagewright.plans.records import REPLAY_INGESTED_AT, replay_pages
from pagewright.session import new_work_dir
from pagewright.sources.spec import CASEBOOK, SHIPDESK, get_source
from pagewright.sources.tables import read_table

AS_OF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def due_incidents(incident: DataFrame, landing: DataFrame) -> DataFrame:
    """Ids of incidents that never landed, or changed upstream after all that landed of them."""
    now = incident.where("id is not null").groupBy("id").agg(F.max("updated_on").alias("now"))
    seen = landing.groupBy("id").agg(F.max("updatedOn").alias("seen"), F.lit(True).alias("landed"))
    changed = F.col("now").isNotNull() & (F.col("seen").isNull() | (F.col("now") > F.col("seen")))
    return now.join(seen, "id", "left").where(F.col("landed").isNull() | changed).select("id")


def refresh_pages(due: DataFrame, cap: int = CASEBOOK.batch_cap) -> DataFrame:
    """Due ids in byte order, cut into numbered pages of ``cap`` ids."""
    placed = numbered(due, [F.col("id")])
    return (placed.groupBy(F.floor(F.col("position") / cap).cast("int").alias("page_no"))
            .agg(F.sort_array(F.collect_list("id")).alias("keys")).withColumn("n_keys", F.size("keys")))


def plan_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Pages that fetch new and changed incidents again, stored as one new request."""
    out = new_work_dir(spark, "plan_refresh")
    due = due_incidents(read_table(spark, root, "incident"), read_table(spark, root, "landing"))
    refresh_pages(due).write.parquet(f"{out}/pages")
    pages = spark.read.parquet(f"{out}/pages")
    request = pages.withColumns({"request_id": F.lit(str(uuid.uuid4())), "source": F.lit(CASEBOOK.name),
                                 "key_field": F.lit("incident_ids")})
    paging.open_ledger_pages(request, AS_OF).write.parquet(f"{out}/ledger")
    return pages


PLAN_REFRESH_SQL = """
with now as (select id, max(updated_on) as now from incident where id is not null group by id),
seen as (select id, max(updatedOn) as seen from landing group by id),
due as (select now.id, row_number() over (order by now.id::blob) - 1 as n from now left join seen on seen.id = now.id
        where seen.id is null or now > seen or (now is not null and seen is null))
select (n // 50)::int as page_no, list(id order by n) as keys, count(*)::int as n_keys from due group by 1
"""


def load_item_pages(spark: SparkSession, root: str, sources: tuple[str, ...] = ("shipdesk", "paydesk")) -> DataFrame:
    """Items in the stored pages of the named sources, with lineage; an unknown name is an error.

    Each source has its own landing table; rejected pages are kept with a reason.
    """
    out, loaded = new_work_dir(spark, "load_item_pages"), None
    for spec in map(get_source, sources):
        rows = replay_pages(read_table(spark, root, "raw_pages"), f"{out}/{spec.table}", REPLAY_INGESTED_AT, spec)
        rows = rows.select(F.lit(spec.name).alias("source"), "key", "value", "_request_id", "_page_no", "_raw_uri")
        loaded = rows if loaded is None else loaded.unionByName(rows)
    return loaded


def repair_pages(ledger: DataFrame, raw_pages: DataFrame, out_dir: str, as_of: dt.datetime, minutes: int = 15) -> DataFrame:
    """Load pages that were stored ``minutes`` ago and never landed, from their stored bodies.

    Landing rows are appended first, then the changed ledger rows: loaded
    pages are done, rejected ones keep the reason as their last error. Returns
    ``job_id, source, outcome, record_count``. A page whose body is gone is
    ``missing`` and stays as it is.
    """
    spark = ledger.sparkSession
    stuck = ledger.where(F.col("loaded_at").isNull() & (F.col("raw_written_at") < ts(as_of) - F.make_dt_interval(mins=F.lit(minutes))))
    # An inner join, for which Spark can send the few pages to the raw store instead of moving all bodies.
    # Of bodies that are stored twice under one path, the greatest counts.
    found = (stuck.select("job_id", "raw_uri").join(raw_pages.select("raw_uri", "body"), "raw_uri")
             .groupBy("job_id").agg(F.max("body").alias("body"), F.lit(True).alias("stored")))
    stuck.join(found, "job_id", "left").write.parquet(f"{out_dir}/bodies")
    bodies = spark.read.parquet(f"{out_dir}/bodies")
    is_casebook = F.col("source").eqNullSafe(CASEBOOK.name)
    outcomes = None
    for spec, mine in ((CASEBOOK, is_casebook), (SHIPDESK, ~is_casebook)):
        parsed = rec.parse_bodies(bodies.where(mine), spec)
        rec.landing_rows(parsed.where("stored"), as_of, spec).write.parquet(f"{out_dir}/landing/format={spec.array_field}")
        outcome = (F.when(F.col("stored").isNull(), "missing").when(F.col("reason").isNotNull(), "rejected").otherwise("loaded"))
        some = parsed.withColumn("outcome", outcome).withColumn(
            "rows", F.when(F.col("outcome") == "loaded", F.coalesce(F.size("records"), F.lit(0)))).drop("records", "body", "stored")
        outcomes = some if outcomes is None else outcomes.unionByName(some)
    outcomes.write.parquet(f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    loaded = F.col("outcome") == "loaded"
    outcomes.where("outcome <> 'missing'").withColumns({
        "status": F.when(loaded, "done").otherwise(F.col("status")),
        "loaded_at": F.when(loaded, ts(as_of)),
        "record_count": F.when(loaded, F.col("rows")).otherwise(F.col("record_count")),
        "last_error": F.when(loaded, F.col("last_error")).otherwise(F.col("reason")),
        "updated_at": ts(as_of)}).select(ledger.columns).write.parquet(f"{out_dir}/ledger")
    return outcomes.select("job_id", "source", "outcome", F.col("rows").cast("bigint").alias("record_count"))


def repair_unloaded_pages(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of loading every page that was stored but never reached landing."""
    return repair_pages(read_table(spark, root, "ledger"), read_table(spark, root, "raw_pages"),
                        new_work_dir(spark, "repair_unloaded_pages"), AS_OF)
