"""Token ids in directly addressable files.

Documents are stored in ascending id order, many to a block. Each id of a
block is cut into chunks of eight bits, lowest first. Level 0 holds the lowest
chunk of every id, level 1 the next chunk of those ids that need one, and so
on; a bitmap per level tells which ids go on, and a rank directory counts its
set bits up to every 512th position. Any token is then read by one byte and
one rank per level, without decoding what stands before it.

The blocks are rows of a Parquet table, so Spark's committers write them and
a lost executor leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewright.llm.staging import stage, whole_texts
from pagewright.llm.tokens import byte_encoder

RANK_STEP = 512
#: Ids and documents after which a block ends, so that a block fits in memory.
BLOCK_IDS, BLOCK_DOCS = 1 << 17, 4096

BLOCK_SCHEMA = ("shard int, first long, n_ids long, doc_ids array<long>, starts array<long>, "
                "chunks array<binary>, more array<binary>, ranks array<binary>")


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmap and rank directory of each level."""
    chunks, more, ranks = [], [], []
    while True:
        on = ids > 0xFF
        chunks.append((ids & 0xFF).astype(np.uint8).tobytes())
        more.append(np.packbits(on, bitorder="little").tobytes())
        steps = np.add.reduceat(on, np.arange(0, len(on), RANK_STEP), dtype=np.uint32) if len(on) else []
        ranks.append(np.concatenate([[0], np.cumsum(steps)]).astype("<u4").tobytes())
        if not on.any():
            return chunks, more, ranks
        ids = ids[on] >> 8


def _bits(bitmap: bytes, start: int, end: int) -> np.ndarray:
    """Bits start to end of a bitmap, as booleans."""
    low = start // 8
    part = np.frombuffer(bitmap, np.uint8, (end + 7) // 8 - low, low)
    return np.unpackbits(part, bitorder="little")[start - 8 * low:end - 8 * low].astype(bool)


def _rank(bitmap: bytes, directory: np.ndarray, position: int) -> int:
    """Set bits before a position: one directory entry and at most 511 bits."""
    step = position // RANK_STEP
    return int(directory[step]) + int(_bits(bitmap, step * RANK_STEP, position).sum())


def unpack(chunks: list[bytes], more: list[bytes], ranks: list[bytes], start: int, end: int) -> np.ndarray:
    """Ids start to end of a block, reading only their own bytes of each level."""
    ids = np.zeros(max(end - start, 0), np.uint32)
    at = np.arange(len(ids))
    for level in range(len(chunks)):
        if start >= end:
            break
        ids[at] |= np.frombuffer(chunks[level], np.uint8, end - start, start).astype(np.uint32) << (8 * level)
        at = at[_bits(more[level], start, end)]
        directory = np.frombuffer(ranks[level], "<u4")
        start, end = (_rank(more[level], directory, p) for p in (start, end))
    return ids


def _block(shard: int, first: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(parts), "<u4")
    starts = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])]).tolist()
    chunks, more, ranks = pack(ids)
    return pa.RecordBatch.from_pydict({
        "shard": pa.array([shard], pa.int32()), "first": pa.array([first], pa.int64()),
        "n_ids": pa.array([len(ids)], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "starts": pa.array([starts], pa.list_(pa.int64())),
        **{name: pa.array([value], pa.list_(pa.binary()))
           for name, value in (("chunks", chunks), ("more", more), ("ranks", ranks))}})


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and store the ids in ascending id order.

    Returns the stored blocks. A null or empty text is stored as ``end_id``
    alone. Documents without an id come first; repeated ids are ordered by
    text, and each row is stored. Other columns are not stored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = byte_encoder(tokenizer), TaskContext.get().partitionId()
        first, size, doc_ids, parts = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                parts.append(encoder.encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS or len(parts) >= BLOCK_DOCS:
                    yield _block(shard, first, doc_ids, parts)
                    first, size, doc_ids, parts = first + size, 0, [], []
        if parts:
            yield _block(shard, first, doc_ids, parts)

    rows = whole_texts(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return stage(ordered.mapInArrow(encode, BLOCK_SCHEMA), "token_store")


def read_tokens(blocks: DataFrame) -> DataFrame:
    """Every stored document with its ids: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers. One row per stored document.
    """
    # One row per written partition: small enough for one window and a broadcast.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                levels, starts = (block["chunks"], block["more"], block["ranks"]), block["starts"]
                first = block["before"] + block["first"]
                for low in range(0, len(block["doc_ids"]), 256):
                    some = range(low, min(low + 256, len(block["doc_ids"])))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([block["doc_ids"][i] for i in some], pa.int64()),
                        pa.array([first + starts[i] for i in some], pa.int64()),
                        pa.array([unpack(*levels, starts[i], starts[i + 1]).astype("<u4").tobytes() for i in some],
                                 pa.binary())], names=["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(shards), "shard").mapInArrow(decode, "doc_id long, start long, ids binary")
