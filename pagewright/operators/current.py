"""Current state of every record from an append-only landing table.

Landing keeps every fetch of every (incident, thread) row. The current view
keeps one row per composite key: the greatest source time wins, then the
latest arrival, then the greatest request id and page number. Source time
outranks arrival time, so a stale refetch loses to a real update. Replaying
rows or reordering the input never changes the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_KEYS = ("id", "threads_id")
RECORD_ORDER = ("updatedOn", "_ingested_at", "_request_id", "_page_no")


def _rank_order(order_by) -> list[Column]:
    # Greatest first; a null ranks below every value.
    return [F.col(c).desc_nulls_last() for c in order_by]


def current_view(landing: DataFrame, keys=RECORD_KEYS, order_by=RECORD_ORDER) -> DataFrame:
    """One row per key, the top-ranked one, with every column unchanged.

    Plans as one hash exchange on the keys with a ``WindowGroupLimit`` on
    both sides, so at most one row per key and partition crosses the shuffle.
    A null key is its own group.
    """
    w = Window.partitionBy(*keys).orderBy(*_rank_order(order_by))
    return (landing.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") == 1)
            .drop("__rank"))


def rank_struct(order_by=RECORD_ORDER) -> Column:
    """Struct whose natural ordering equals the current-view ranking.

    Struct comparison takes fields in order and puts null below any value,
    which is exactly "greatest first, nulls lowest". ``max`` of this struct
    is therefore the winner of a key.
    """
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)])


def merge_current(current: DataFrame, batch: DataFrame, keys=RECORD_KEYS,
                  order_by=RECORD_ORDER) -> DataFrame:
    """Merge a batch of landing rows into a stored current table.

    A batch row replaces the stored row of its key only when it ranks strictly
    higher; new keys are inserted; every other stored row passes through.
    Merging the same batch twice changes nothing. The stored table is read
    once, and one exchange on the keys decides every key, whatever the size
    of the batch.
    """
    rows = current.withColumn("__new", F.lit(0)).unionByName(
        batch.select(*current.columns).withColumn("__new", F.lit(1)))
    w = Window.partitionBy(*keys).orderBy(*_rank_order(order_by), "__new")
    return (rows.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") == 1)
            .drop("__rank", "__new"))


def identity(keys=RECORD_KEYS) -> Column:
    """All key fields as one text, in which null differs from every value; it is never null."""
    return F.to_json(F.struct(*keys))


def store_current(rows: DataFrame, table: str, path: str, buckets: int | None = None, keys=RECORD_KEYS) -> None:
    """Store a current table under ``path``, dealt into buckets by record and listed in the catalog as ``table``.

    By default there are as many buckets as shuffle partitions; with fewer,
    Spark would rather deal the stored rows anew for a merge.
    """
    n = buckets or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.withColumn("_record", identity(keys)).write.bucketBy(n, "_record").option("path", path).saveAsTable(table)


def merge_stored(stored: DataFrame, batch: DataFrame, keys=RECORD_KEYS, order_by=RECORD_ORDER) -> DataFrame:
    """``merge_current`` for a table written by ``store_current``: only the batch is shuffled.

    The batch's best row of every record meets the stored one in its bucket;
    finding it and meeting share one exchange.
    """
    columns = [c for c in stored.columns if c != "_record"]
    best = current_view(batch.select(*columns).withColumn("_record", identity(keys)), ("_record",), order_by)
    old, new = (side.select(F.col("_record"), F.struct(*columns).alias(name), rank_struct(order_by).alias(f"{name}_rank"))
                for side, name in ((stored, "old"), (best, "new")))
    newer = F.col("old").isNull() | (F.col("new_rank") > F.col("old_rank"))
    return old.join(new, "_record", "full_outer").select(F.when(newer, F.col("new")).otherwise(F.col("old")).alias("row")).select("row.*")


def winners_by(current: DataFrame, column: str = "_request_id") -> DataFrame:
    """Current rows contributed per value of a lineage column."""
    return current.groupBy(column).agg(F.count(F.lit(1)).alias("won"))


def rows_by_seller(current: DataFrame) -> DataFrame:
    """Current rows and distinct incidents per seller; null is its own seller."""
    return current.groupBy("sellerId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("incidents"),
    )
