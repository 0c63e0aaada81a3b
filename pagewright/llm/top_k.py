"""Exact top-k search by inner product over an impact-ordered index.

Vectors are dealt into shards. A shard keeps one posting list per component,
cut into segments by impact: the bit length of a value's magnitude. Segments
are processed for a whole block of queries, highest impact first, adding each
posting's exact contribution. What the unread segments can still add is bounded
by the norms of the unread values and of the query. A search stops once the
bounds prove that only few vectors can be among the k best; these are scored
again in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Vectors per index shard and queries per block, on average.
SHARD, BLOCK = 4096, 256


class ImpactIndex:
    """Posting segments of one shard, in order of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        impact = np.frexp(np.abs(self.vectors).astype(np.float64))[1]
        self.segments = []
        for level in range(int(impact.max(initial=0)), 0, -1):
            at = impact == level
            if at.any():
                postings = [(d, rows, self.vectors[rows, d]) for d in range(at.shape[1]) if len(rows := np.flatnonzero(at[:, d]))]
                unread = np.sqrt((np.where(impact < level, self.vectors, 0).astype(np.float64) ** 2).sum(axis=1))
                self.segments.append((postings, unread))

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
        """Per query its k best (id, score), highest first, ties to the smaller id, without itself."""
        scores = np.zeros((len(self.ids), len(queries)), np.int64)
        norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        own = self.ids[:, None] == query_ids[None, :]
        size = min(len(self.ids), 4 * k)
        possible = np.ones_like(own)
        for postings, unread in self.segments:
            for component, rows, values in postings:
                scores[rows] += values[:, None] * queries[None, :, component]
            if len(self.ids) > 2 * size:
                # A little more than the bound, for rounding in its computation.
                slack = unread[:, None] * norms[None, :] * (1 + 1e-9) + 1
                least = np.where(own, -np.inf, scores - slack)
                # The k-th best lower bound; rows beyond it by their upper bound are proven out.
                kth = np.partition(least, len(self.ids) - k, axis=0)[len(self.ids) - k]
                possible = scores + slack >= kth
                if possible.sum(axis=0).max() <= size:
                    break
        found = []
        for q, query in enumerate(queries):
            rows = np.flatnonzero(possible[:, q] & ~own[:, q])
            exact = self.vectors[rows] @ query
            best = np.lexsort((self.ids[rows], -exact))[:k]
            found.append([(int(self.ids[rows[i]]), int(exact[i])) for i in best])
        return found


def _matrix(column: pa.Array, row: int) -> np.ndarray:
    vectors = column[row].values
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def quantised(vector: str, scale: int = 1024) -> F.Column:
    """Every component as floor(scale * x); null if any is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """The k vectors with the highest inner product for every query, itself excluded.

    Both inputs hold integer vectors (arrays of bigint) of one dimension; rows
    whose vector is null or empty take no part. Returns ``query_id, rank, vec_id,
    score``, ties to the smaller id.
    """
    def grouped(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = df.where(F.size(vector_col) > 0).select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
        n = -(-rows.count() // size) or 1
        return rows.groupBy(F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int").alias("part")).agg(
            F.collect_list("id").alias("ids"), F.collect_list("v").alias("vs")), n

    def search(ids: pa.Array, shards: pa.Array, query_ids: pa.Array, blocks: pa.Array) -> pa.Array:
        out, last, index = [], None, None
        for row in range(len(ids)):
            if last is None or ids[row] != last:  # blocks of one shard follow each other
                last, index = ids[row], ImpactIndex(ids[row].values.to_numpy(), _matrix(shards, row))
            names = query_ids[row].values.to_numpy()
            found = index.search(_matrix(blocks, row), names, k)
            out.append([{"query_id": int(query), "vec_id": i, "score": s}
                        for query, best in zip(names, found, strict=True) for i, s in best])
        return pa.array(out, pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])))

    shards, n_shards = grouped(vectors, SHARD)
    blocks, _ = grouped(queries, BLOCK)
    blocks = blocks.select(F.col("ids").alias("query_ids"), F.col("vs").alias("queries"),
                           F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("part"))
    # Every block is repeated for every shard, which Spark's size estimate leaves out:
    # without the hint it may send all the copies through the driver as a broadcast.
    hits = shards.hint("merge").join(blocks, "part").select(F.explode(
        arrow_udf(search, "array<struct<query_id: bigint, vec_id: bigint, score: bigint>>")(
            "ids", "vs", "query_ids", "queries")).alias("h")).select("h.*")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
