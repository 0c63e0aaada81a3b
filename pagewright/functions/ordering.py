"""Numbering rows in a global order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewright.session import new_work_dir

#: Row numbers of ``monotonically_increasing_id`` take the lowest 33 bits, the partition the rest.
ROW_BITS = 33


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: each row's position in the given order, from 0.

    Rows are dealt into ranges and numbered within them; the sizes of the
    ranges before it, one number a range, give each its first position. The
    ranges are written once, since a repeated task could draw other ones.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "numbered")
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    ranged.write.parquet(path)
    rows = spark.read.schema(ranged.schema).parquet(path).withColumn("__range", F.shiftright("__at", ROW_BITS))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("__range").agg(F.count(F.lit(1)).alias("n")).select(
        "__range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__first"))
    return rows.join(F.broadcast(firsts), "__range").withColumn(
        name, F.col("__first") + F.col("__at").bitwiseAND((1 << ROW_BITS) - 1)).drop("__range", "__at", "__first")
