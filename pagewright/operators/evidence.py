"""Compare landing with what it should hold: the upstream's own rows, and the stored bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.operators.records import parse_pages
from pagewright.operators.upstream import explode_children, export_columns
from pagewright.sources.spec import CASEBOOK, SourceSpec

NOT_LANDED, NOT_UPSTREAM, CHANGED = "not_landed", "not_upstream", "changed"


def upstream_rows(incident: DataFrame, thread: DataFrame, spec: SourceSpec = CASEBOOK) -> DataFrame:
    """All that the upstream would answer, under the landing names."""
    exploded = explode_children(incident, thread, spec)
    return exploded.select(*export_columns(exploded, spec))


def compare_upstream(upstream: DataFrame, current: DataFrame, spec: SourceSpec = CASEBOOK, ignored: tuple[str, ...] = ("agingScore",)) -> DataFrame:
    """Records that only one side has, or whose values differ: ``id, threads_id, problem, changed_columns``.

    A null thread matches only a null thread, and equal values include two
    nulls. ``ignored`` columns change by themselves and are not compared.
    """
    keys = ("id", "threads_id")
    compared = [f.landing for f in spec.fields if f.landing not in (*keys, *ignored)]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("id").alias(f"{name}_id"), F.col("threads_id").alias(f"{name}_thread"),
                         F.coalesce("threads_id", F.lit("")).alias(f"{name}_key"), F.struct(*compared).alias(name))

    both = side(upstream, "theirs").join(side(current, "ours"), (
        (F.col("theirs_id") == F.col("ours_id")) & (F.col("theirs_key") == F.col("ours_key"))
        & (F.col("theirs_thread").isNull() == F.col("ours_thread").isNull())), "full_outer")
    changed = F.array_compact(F.array(*[F.when(~F.col("theirs")[c].eqNullSafe(F.col("ours")[c]), F.lit(c)) for c in compared]))
    problem = F.when(F.col("ours").isNull(), NOT_LANDED).when(F.col("theirs").isNull(), NOT_UPSTREAM).when(F.size(changed) > 0, CHANGED)
    return (both.withColumn("problem", problem).where("problem is not null")
            .select(F.coalesce("theirs_id", "ours_id").alias("id"), F.coalesce("theirs_thread", "ours_thread").alias("threads_id"), "problem",
                    F.when(F.col("problem") == CHANGED, changed).alias("changed_columns")))


def verify_landing(raw_pages: DataFrame, landing: DataFrame, spec: SourceSpec = CASEBOOK) -> DataFrame:
    """Distinct rows that each stored object gives, that landed from it, and that are in both.

    ``stored_rows`` is null for an object that is gone or rejected. One
    grouping by object and values finds the distinct rows of both sides.
    """
    data = [f.landing for f in spec.fields]
    # A body without records, or a rejected one, keeps one row without values.
    parsed = parse_pages(raw_pages, spec).select("raw_uri", F.col("reason").isNull().alias("readable"),
                                                 F.explode_outer(F.when(F.col("reason").isNull(), F.col("records"))).alias("e"))
    stored = parsed.select("raw_uri", *[F.col("e")[c].alias(c) for c in data], "readable", F.col("e").isNotNull().alias("stored"), F.lit(False).alias("landed"))
    landed = landing.select(F.col("_raw_uri").alias("raw_uri"), *data, F.lit(None).cast("boolean").alias("readable"),
                            F.lit(False).alias("stored"), F.lit(True).alias("landed"))
    rows = stored.unionByName(landed).groupBy("raw_uri", *data).agg(*[F.max(c).alias(c) for c in ("readable", "stored", "landed")])
    return rows.groupBy("raw_uri").agg(
        F.when(F.max("readable"), F.count_if("stored")).alias("stored_rows"), F.count_if("landed").alias("landed_rows"),
        F.count_if(F.col("stored") & F.col("landed")).alias("matching_rows"))
