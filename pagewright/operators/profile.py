"""Data profile of the upstream tables: nulls, prefixes, frequencies, fan-out.

These answer "does the upstream look as expected" before and after a load:
how often each column is null, how tracking numbers are distributed, which
category values occur, and how many children parents have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewright.functions.ordering import numbered


def null_share(df: DataFrame) -> DataFrame:
    """One row per column: null count, total rows and percentage.

    One pass computes every column's null count side by side; exploding an
    array of (name, count) structs then turns that single row into one row
    per column.
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__total"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    long = wide.select("__total", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)
    ])).alias("x"))
    pct = F.when(F.col("__total") > 0, F.col("x.nulls") * 100.0 / F.col("__total")).otherwise(F.lit(0.0))
    return long.select(F.col("x.column_name").alias("column_name"), F.col("x.nulls").alias("nulls"),
                       F.col("__total").alias("total"), pct.cast("double").alias("pct"))


def prefix_histogram(df: DataFrame, column: str, n: int = 4) -> DataFrame:
    """Rows per leading ``n`` characters of a column, nulls excluded."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(F.substring(column, 1, n).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("count")))


def value_frequencies(df: DataFrame, columns) -> DataFrame:
    """Rows per (column, value), ranked within each column.

    Values are text as stored; null is its own value and ranks last among
    equal counts.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    # A column may have any number of different values, so none is ranked in one task.
    placed = numbered(counts, [F.col("column_name"), F.col("count").desc(), F.col("value").asc_nulls_last()])
    first = placed.groupBy("column_name").agg(F.min("position").alias("first"))
    return placed.join(first, "column_name").select(
        "column_name", "value", "count", (F.col("position") - F.col("first") + 1).cast("int").alias("rank"))


def child_counts(children: DataFrame, parent_column: str = "incident_id") -> DataFrame:
    """Children per parent id, counted with a partial aggregate."""
    return children.groupBy(F.col(parent_column).alias("id")).agg(F.count(F.lit(1)).alias("children"))


def multi_child_parents(parents: DataFrame, children: DataFrame, min_children: int = 2,
                        parent_column: str = "incident_id") -> DataFrame:
    """Parents with at least ``min_children`` children.

    Children are counted per parent with a partial (map-side) aggregate, so
    a parent with thousands of children costs one row per task.
    """
    counts = child_counts(children, parent_column).filter(F.col("children") >= min_children)
    return counts.join(parents.select("id"), "id", "left_semi")


def top_parents_by_children(parents: DataFrame, children: DataFrame, k: int = 1,
                            parent_column: str = "incident_id",
                            child_columns=("thread_id", "created_at")) -> DataFrame:
    """The ``k`` parents with the most children (ties by id), each listed with its children."""
    counts = (parents.select("id").join(child_counts(children, parent_column), "id", "left")
              .fillna(0, ["children"]))
    top = counts.orderBy(F.col("children").desc(), F.col("id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("children").desc(), F.col("id").asc())).cast("int"))
    kids = children.select(F.col(parent_column).alias("id"), *child_columns)
    # At most k rows: broadcast them, so the top parent's many children are streamed past by
    # every task instead of shuffled into one. An outer join could not broadcast this side.
    columns = ["rank", "id", "children", *child_columns]
    lonely = ranked.filter(F.col("children") == 0).withColumns(
        {c: F.lit(None).cast(children.schema[c].dataType) for c in child_columns})
    return kids.join(F.broadcast(ranked), "id").select(*columns).unionByName(lonely.select(*columns))


def missing_values(observed: DataFrame, column: str, expected) -> DataFrame:
    """Expected values that never occur in ``column`` (exact, case-sensitive)."""
    spark = observed.sparkSession
    wanted = spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in expected])).alias("value")).distinct()
    seen = observed.filter(F.col(column).isin(*expected)).select(F.col(column).alias("value")).distinct()
    return wanted.join(seen, "value", "left_anti")


def first_keys(df: DataFrame, column: str = "id", n: int = 1000) -> DataFrame:
    """The ``n`` smallest keys in byte order, numbered from 0.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    own ``n`` best); only those ``n`` rows are numbered.
    """
    top = df.select(F.col(column).alias("key")).orderBy("key").limit(n)
    return top.select((F.row_number().over(Window.orderBy("key")) - 1).cast("int").alias("pos"), "key")
