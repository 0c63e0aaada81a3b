"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewright.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every node on an edge; a component is named by its smallest id.

    ``edges`` has two columns of ids. Every round links the neighbours of a
    node to the smallest of them and then shortens the paths, so the number of
    rounds grows with the logarithm of the longest path. A round is written
    out, and the rounds end when nothing changes.
    """
    a, b = (F.col(name) for name in edges.columns)
    links = stage(edges.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where("id != to").distinct(), "links")
    before = None
    while True:
        least = links.groupBy("id").agg(F.min("to").alias("least"))
        joined = links.join(least, "id").select(F.explode(F.array(
            F.struct("id", F.col("least").alias("to")), F.struct(F.col("to").alias("id"), F.col("least").alias("to")))).alias("e"))
        links = joined.select("e.*").where("id != to").distinct()
        least = links.groupBy("id").agg(F.min("to").alias("least")).withColumnRenamed("id", "to")
        links = stage(links.join(least, "to", "left").select("id", F.coalesce("least", "to").alias("to")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select("id", F.col("to").alias("component")).union(links.select("to", "to").distinct())
