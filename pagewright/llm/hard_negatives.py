"""Hard negatives for contrastive training, by exact inner-product search.

For an anchor and each of its positives (the best rows of the anchor's own
label), a hard negative is a row of another label that scores nearly as high
as the positive, but not higher.

Anchors that point in similar directions form a block and share one list per
shard of candidates. The list is sorted once, by the highest score that a
candidate can have with any unit vector of the block: its length times the
cosine of its angle to the block's centre, less the block's widest angle.
Every anchor walks the list and stops when the bound proves that no later
candidate can change its result, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagewright.llm.staging import stage

#: Candidates in a shard and anchors in a block, on average; candidates of the first step of a walk.
SHARD, BLOCK, STEP = 4096, 256, 512
#: Anchors that the cluster centres are fitted on, and the most centres. Both only affect speed.
SAMPLE, CENTRES = 2000, 64


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; a zero vector stays zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Directions of ``k`` clusters at most, by spherical k-means."""
    points = unit(vectors)
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)] if len(points) else points
    for _ in range(rounds if len(points) else 0):
        nearest = (points @ centres.T).argmax(axis=1)
        centres = unit(np.stack([points[nearest == c].sum(axis=0) for c in np.unique(nearest)]))
    return centres


class SharedList:
    """One shard's candidates in the order in which a block of anchors walks them."""

    def __init__(self, vectors: np.ndarray, anchors: np.ndarray):
        lengths, members = np.linalg.norm(vectors, axis=1), unit(anchors)
        centre = unit(members.sum(axis=0, keepdims=True))[0]
        widest = np.arccos(np.clip(members @ centre, -1, 1)).max()
        angle = np.arccos(np.clip(unit(vectors) @ centre, -1, 1))
        bounds = lengths * np.cos(np.maximum(angle - widest, 0))
        self.order = np.argsort(-bounds, kind="stable")
        # Rounding errors of the bounds are far below this share of a length.
        self.bounds = bounds[self.order] + 1e-6 * lengths.max(initial=0)
        self.vectors, self.anchors = vectors[self.order], anchors
        self.anchor_lengths = np.linalg.norm(anchors, axis=1)

    def walk(self, finished: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Scores of every anchor (row) with the candidates it has met, the others at minus infinity.

        ``finished(anchors, scores, limits)`` tells which of the given anchors
        are done, as no later candidate scores above their limit.
        """
        scores = np.full((len(self.anchors), len(self.order)), -np.inf)
        active, start, size = np.arange(len(self.anchors)), 0, STEP
        while len(active) and start < len(self.order):
            end = start + size
            scores[active, start:end] = self.anchors[active] @ self.vectors[start:end].T
            if end < len(self.order):
                limits = self.bounds[end] * self.anchor_lengths[active] + 1
                active = active[~finished(active, scores[active, :end], limits)]
            start, size = end, 2 * size
        return scores


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of every row, or minus infinity where there are fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (id, score) of one row of scores, ties to the smaller id."""
    least = kth_best(scores[None], k)[0]
    at = np.flatnonzero((scores >= least) & (scores > -np.inf))
    return [(int(ids[i]), int(scores[i])) for i in at[np.lexsort((ids[at], -scores[at]))][:k]]


def positives_in(shard: dict, block: dict, k: int) -> list[dict]:
    """Every anchor's k best other candidates of its own label within one shard."""
    shared = SharedList(shard["vectors"], block["vectors"])
    ids, labels = shard["ids"][shared.order], shard["labels"][shared.order]
    fits = (labels == block["labels"][:, None]) & (ids != block["ids"][:, None])

    def finished(anchors, scores, limits):
        return kth_best(np.where(fits[anchors, :scores.shape[1]], scores, -np.inf), k) > limits

    scores = np.where(fits, shared.walk(finished), -np.inf)
    return [{"anchor_id": int(anchor), "positive_id": i, "positive_score": s}
            for anchor, row in zip(block["ids"], scores, strict=True) for i, s in best_of(row, ids, k)]


def negatives_in(shard: dict, block: dict, k: int, percent: int) -> list[dict]:
    """The k best candidates of other labels below each positive of every anchor within one shard."""
    shared = SharedList(shard["vectors"], block["vectors"])
    ids, labels = shard["ids"][shared.order], shard["labels"][shared.order]
    other = labels != block["labels"][:, None]
    # Anchors have few positives; the places of missing ones take no score at all.
    width = max(map(len, block["positives"]))
    top = np.array([[p["positive_score"] for p in some] + [-np.inf] * (width - len(some)) for some in block["positives"]])

    def below(scores, anchors, place):
        ceiling = top[anchors, place][:, None]
        fits = other[anchors, :scores.shape[1]] & (scores <= ceiling) & (100 * scores >= percent * ceiling)
        return np.where(fits, scores, -np.inf)

    def finished(anchors, scores, limits):
        done = np.ones(len(anchors), bool)
        for place in range(width):
            goal = top[anchors, place]  # nothing lies between a negative score and a share of it
            done &= (goal < 0) | (percent * goal > 100 * limits) | (kth_best(below(scores, anchors, place), k) > limits)
        return done

    scores, everyone = shared.walk(finished), np.arange(len(block["ids"]))
    out = []
    for place in range(width):
        for anchor, some, row in zip(block["ids"], block["positives"], below(scores, everyone, place), strict=True):
            if place < len(some):
                out += [{"anchor_id": int(anchor), **some[place], "negative_id": i, "negative_score": s} for i, s in best_of(row, ids, k)]
    return out


def _matrix(column: pa.Array, row: int) -> np.ndarray:
    vectors = column[row].values
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _rows(column: pa.Array, row: int) -> dict:
    """The rows gathered in one struct value, as arrays."""
    return {"ids": column.field("id")[row].values.to_numpy(), "labels": np.array(column.field("label")[row].as_py(), object),
            "vectors": _matrix(column.field("vector"), row)}


def _gathered(*columns: str) -> Column:
    """One struct of equally long lists, a list for each column."""
    rows = F.collect_list(F.struct(*columns))
    return F.struct(*[rows[c].alias(c) for c in columns])


def _in_blocks(anchors: DataFrame) -> DataFrame:
    """Add ``block``: similar anchors together, ``BLOCK`` of them on average."""
    some = [r.vector for r in anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()]
    centres = cluster(np.array(some, float).reshape(len(some), -1 if some else 0), min(CENTRES, -(-len(some) // 32)))

    def nearest(vectors: pa.Array) -> pa.Array:
        points = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        return pa.array((points @ centres.T).argmax(axis=1) if len(vectors) else [], pa.int32())

    named = anchors.withColumn("centre", arrow_udf(nearest, "int")("vector"))
    # One number for each centre: into how many blocks its anchors are dealt.
    parts = named.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    return (named.join(F.broadcast(parts), "centre")
            .withColumn("block", F.struct("centre", F.pmod(F.xxhash64("id", "vector"), "parts"))).drop("centre", "parts"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                        id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector") -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Vectors are arrays of bigint of one dimension whose scores stay below
    2^53. An anchor's positives are the ``positives`` other rows of its label
    with the highest scores. Its negatives for a positive are the
    ``negatives`` best rows of other labels that score at most as high as the
    positive and at least ``percent`` hundredths of that. Ties go to the
    smaller id. Rows with a null id, label or vector take no part. Of rows that
    share an anchor's id, the one with the smallest label and vector is the
    anchor, and none is its positive; elsewhere repeated rows count each time.
    Other columns are ignored.
    """
    sound = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    n_shards = -(-sound.count() // SHARD) or 1
    # Written once, as both searches go through all shards.
    shards = stage(sound.groupBy(F.pmod(F.xxhash64("id", "vector"), F.lit(n_shards)).cast("int").alias("shard"))
                   .agg(_gathered("id", "label", "vector").alias("candidates")), "shards")
    first = sound.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first"))
    anchors = stage(_in_blocks(first.select("id", "first.*")), "anchors")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard")

    def found(blocks: DataFrame, search, schema: str) -> DataFrame:
        """What ``search`` finds for every block in every shard."""
        # Spark's size estimate leaves out that every block is repeated for every shard:
        # without the hint it may send all the copies through the driver as a broadcast.
        met = shards.hint("merge").join(blocks.select("*", everywhere), "shard")
        return met.select(F.explode(arrow_udf(search, f"array<struct<{schema}>>")("candidates", *blocks.drop("block").columns)).alias("f")).select("f.*")

    def search_positives(candidates: pa.Array, blocks: pa.Array) -> pa.Array:
        out = [positives_in(_rows(candidates, row), _rows(blocks, row), positives) for row in range(len(blocks))]
        return pa.array(out, pa.list_(pa.struct([(c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")])))

    def search_negatives(candidates: pa.Array, blocks: pa.Array, known: pa.Array) -> pa.Array:
        out = [negatives_in(_rows(candidates, row), _rows(blocks, row) | {"positives": known[row].as_py()}, negatives, percent)
               for row in range(len(blocks))]
        return pa.array(out, pa.list_(pa.struct([(c, pa.int64()) for c in (
            "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")])))

    blocks = anchors.groupBy("block").agg(_gathered("id", "label", "vector").alias("anchors"))
    near = found(blocks, search_positives, "anchor_id: bigint, positive_id: bigint, positive_score: bigint")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
            .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    with_positives = anchors.hint("merge").join(near, "id").groupBy("block").agg(_gathered("id", "label", "vector", "positives").alias("a")).select(
        "block", F.struct("a.id", "a.label", "a.vector").alias("anchors"), F.col("a.positives").alias("positives"))
    far = found(with_positives, search_negatives,
                "anchor_id: bigint, positive_id: bigint, positive_score: bigint, negative_id: bigint, negative_score: bigint")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (far.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
