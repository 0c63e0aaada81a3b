"""Which tokens of two vocabularies stand for the same stretch of a text.

Each text is encoded with a byte-level vocabulary (A) and with a piece
vocabulary (B). Sparse token-byte incidence matrices are multiplied row by row
(Gustavson's method): A times B transposed links tokens that share bytes. Where
no link crosses a border, both sides end a token, and a group is complete. The
product of the two id-group incidence matrices links every id of A with every
id of B in the same group. How many documents hold a linked pair of ids shows
which pairs correspond in general.

Texts are worked on in chunks of about a megabyte. A chunk's distinct pairs are
counted before anything is shuffled, and looked up once for all its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pagewright.llm.staging import stage, whole_texts
from pagewright.llm.tokens import LONG_SPACE, SPACE_RUN, byte_encoder

#: Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK = 1 << 20
#: Single products that a sparse multiplication holds at once.
AT_ONCE = 1 << 20


class Sparse(NamedTuple):
    """Compressed rows: the entries of row r lie from ``starts[r]`` to ``starts[r + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its values."""
    if len(keys) and (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(values, first) if len(first) else values[:0]


def incidence(rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int) -> Sparse:
    """How often each (row, column) is given."""
    keys, counts = summed(rows.astype(np.int64) * n_columns + columns, np.ones(len(rows), np.int64))
    return Sparse(np.searchsorted(keys, np.arange(n_rows + 1) * n_columns), keys % n_columns, counts)


def row_products(left: Sparse, right: Sparse, n_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and values of ``left`` times ``right``, some rows at a time.

    A row of the product is the sum of those rows of ``right`` that the
    entries of the row of ``left`` name, each times its entry.
    """
    widths = np.diff(right.starts)[left.columns]
    before = np.concatenate([[0], np.cumsum(widths)])
    by_row, row, n_rows = before[left.starts], 0, len(left.starts) - 1
    while row < n_rows:
        end = max(row + 1, int(np.searchsorted(by_row, by_row[row] + AT_ONCE, "right")) - 1)
        some = slice(left.starts[row], left.starts[end])
        width = widths[some]
        # Where each product's entry of ``right`` lies: rows one after the other, entries in order.
        at = np.repeat(right.starts[left.columns[some]] - before[:-1][some], width) + np.arange(by_row[row], by_row[end])
        rows = np.repeat(np.repeat(np.arange(row, end), np.diff(left.starts[row:end + 1])), width)
        keys, values = summed(rows * n_columns + right.columns[at], np.repeat(left.values[some], width) * right.values[at])
        yield keys // n_columns, keys % n_columns, values
        row = end


class Vocabularies:
    """Both encoders, the bytes of every token, and the names that groups are written with."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.bytes_path, self.encoding = bytes_path, byte_encoder(bytes_path).encoding
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        n_a, n_b = self.encoding.n_vocab, self.pieces.get_piece_size()
        ranked = {self.encoding.encode_single_token(token): token for token in self.encoding.token_byte_values()}
        self.a_bytes = [ranked.get(i, b"") for i in range(n_a)]
        self.b_bytes = [bytes([int(self.pieces.id_to_piece(i)[1:-1], 16)]) if self.pieces.is_byte(i)
                        else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(n_b)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, some))) for some in (self.a_bytes, self.b_bytes))
        #: Ids as text, followed by what comes next: an id of the same group and side, the other side, the next group.
        self.names = [f"{i}{sign}" for n, signs in ((n_a, ",|"), (n_b, ",;")) for sign in signs for i in range(n)]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none where either side does not give back the text's bytes."""
        nothing = np.empty(0, np.int64)
        if not text:
            return nothing, nothing
        spaced = " " + text
        if len(spaced) > SPACE_RUN and LONG_SPACE.search(spaced):
            library = Tokenizer.from_file(self.bytes_path)
            library.encode_special_tokens = True
            a = library.encode(spaced, add_special_tokens=False).ids
        else:
            a = self.encoding.encode_ordinary(spaced)
        b, data = self.pieces.encode(text), spaced.encode()
        if any(b"".join(map(table.__getitem__, ids)) != data for table, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            return nothing, nothing
        return np.array(a, np.int64), np.array(b, np.int64)


@cache
def vocabularies(bytes_path: str, pieces_path: str) -> Vocabularies:
    """The two vocabularies, shared by all tasks of a worker."""
    return Vocabularies(bytes_path, pieces_path)


def overlap_groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of both sides, from the links between tokens that share bytes."""
    n_bytes, n_b = int(a_sizes.sum()), len(b_sizes)
    once = np.ones(n_bytes, np.int8)
    a_by_byte = Sparse(np.concatenate([[0], np.cumsum(a_sizes)]), np.arange(n_bytes), once)
    byte_by_b = Sparse(np.arange(n_bytes + 1), np.repeat(np.arange(n_b), b_sizes), once)
    a_groups, b_groups, last, group = np.empty(len(a_sizes), np.int64), np.empty(n_b, np.int64), -1, -1
    for rows, columns, _ in row_products(a_by_byte, byte_by_b, n_b):
        new_row = np.concatenate([[True], rows[1:] != rows[:-1]])
        # A token opens a group where it shares nothing with the last partner of the token before it.
        opens = new_row & (columns != np.concatenate([[last], columns[:-1]]))
        groups = group + np.cumsum(opens)
        a_groups[rows], b_groups[columns] = groups, groups
        last, group = columns[-1], groups[-1]
    return a_groups, b_groups


DOCUMENT = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
            ("chunk", pa.int64()), ("slots", pa.binary()), ("times", pa.binary()),
            ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int32())])))]


def align_chunk(texts: list[str | None], known: Vocabularies, chunk: int) -> list[dict]:
    """One row for each text, as ``align_tokens`` describes."""
    coded = [known.encode(text) for text in texts]
    counts = np.array([(len(a), len(b)) for a, b in coded])
    (a_ids, b_ids), n_a, n_b = map(np.concatenate, zip(*coded)), len(known.a_sizes), len(known.b_sizes)
    a_groups, b_groups = overlap_groups(known.a_sizes[a_ids], known.b_sizes[b_ids])
    n_groups = int(a_groups[-1]) + 1 if len(a_groups) else 0

    # Rows are the ids of each text, so that one product serves the whole chunk.
    owner = np.repeat(np.arange(len(texts)), counts[:, 0])
    ids_of_texts, rows = np.unique(owner * n_a + a_ids, return_inverse=True)
    links = [(ids_of_texts[r], c, v) for r, c, v in row_products(
        incidence(rows, a_groups, len(ids_of_texts), n_groups), incidence(b_groups, b_ids, n_groups, n_b), n_b)]
    a_of_link, b_of_link, times = map(np.concatenate, zip(*links)) if links else (np.empty(0, np.int64),) * 3
    pairs, slots, docs = np.unique(a_of_link % n_a * n_b + b_of_link, return_inverse=True, return_counts=True)
    link_ends = np.searchsorted(a_of_link, np.arange(len(texts) + 1) * n_a)

    # Written out, each group's ids of A stand before its ids of B.
    a_last, b_last = (np.concatenate([groups[1:] != groups[:-1], [True]])[:len(groups)] for groups in (a_groups, b_groups))
    written = np.empty(len(a_ids) + len(b_ids), np.int64)
    written[np.arange(len(a_ids)) + np.searchsorted(b_groups, a_groups)] = a_ids + n_a * a_last
    written[np.arange(len(b_ids)) + np.searchsorted(a_groups, b_groups, "right")] = 2 * n_a + b_ids + n_b * b_last
    ends = np.concatenate([[0], np.cumsum(counts.sum(axis=1))])
    a_ends = np.concatenate([[0], np.cumsum(counts[:, 0])])
    group_ends = np.searchsorted(np.flatnonzero(a_last), a_ends)

    slots, out = slots.astype(np.int32), []
    for i, (size_a, size_b) in enumerate(counts.tolist()):
        mine = slice(link_ends[i], link_ends[i + 1])
        out.append({"n_a": size_a, "n_b": size_b, "n_groups": int(group_ends[i + 1] - group_ends[i]), "n_links": int(times[mine].sum()),
                    "groups": "".join(map(known.names.__getitem__, written[ends[i]:ends[i + 1]].tolist()))[:-1],
                    "chunk": chunk, "slots": slots[mine].tobytes(), "times": times[mine].tobytes(), "pairs": None})
    found = [(pairs // n_b).astype(np.int32), (pairs % n_b).astype(np.int32), docs.astype(np.int32)]
    out[0]["pairs"] = pa.StructArray.from_arrays(list(map(pa.array, found)), names=["a", "b", "docs"])
    return out


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens in both vocabularies, grouped where both end.

    Returns ``doc_id``, the counts ``n_a, n_b, n_groups, n_links``, and
    ``groups`` as text: ``a1,a2|b1;a3|b2,b3``. The other columns hold the
    linked pairs of ids for ``count_links``. Side A encodes the text after a
    blank, which side B adds by itself; strings of special tokens are plain
    text. A null or empty text, and one that a vocabulary changes, has no
    tokens. Repeated rows are documents of their own; other columns are left out.
    """
    schema = (f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups string, "
              "chunk long, slots binary, times binary, pairs array<struct<a: int, b: int, docs: int>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(bytes_path, pieces_path)
        chunk = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, texts = batch.columns
            start, size = 0, 0
            for row in range(len(ids)):
                size += len(texts[row].as_buffer() or b"") if texts[row].is_valid else 0
                if size >= CHUNK or row == len(ids) - 1:
                    rows = align_chunk(texts[start:row + 1].to_pylist(), known, chunk)
                    columns = [pa.array([r[name] for r in rows], kind) for name, kind in DOCUMENT[:-1]]
                    # The chunk's pairs go with its first text.
                    pairs = pa.ListArray.from_arrays(pa.array([0] + [len(rows[0]["pairs"])] * len(rows), pa.int32()), rows[0]["pairs"])
                    yield pa.RecordBatch.from_arrays([ids[start:row + 1], *columns, pairs], names=["doc_id", *[name for name, _ in DOCUMENT]])
                    chunk, start, size = chunk + 1, row + 1, 0

    return whole_texts(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """How common each document's links are in the whole corpus.

    ``aligned`` holds stored rows of ``align_tokens``; their own columns stay,
    with ``n_best`` and ``count_sum`` for those that held the pairs. The count
    of a pair of ids is the number of documents that hold it linked.
    ``count_sum`` adds it up over all links of a document, and ``n_best``
    counts the links whose pair is the most common one of its id of A.
    """
    named = aligned.select(F.col("chunk").alias("part"), F.posexplode("pairs").alias("slot", "pair")).select("part", "slot", "pair.*")
    counts = stage(named.groupBy("a", "b").agg(F.sum("docs").alias("count")), "pairs")
    # One row for each id of the vocabulary at most.
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    common = named.select("part", "slot", "a", "b").join(counts.join(F.broadcast(best), "a"), ["a", "b"]).select(
        "part", "slot", "count", (F.col("count") == F.col("best")).alias("is_best"))
    own = [c for c in aligned.columns if c not in ("chunk", "slots", "times", "pairs")]

    def run(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        count, is_best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        slots = pairs["slot"].to_numpy()
        count[slots], is_best[slots] = pairs["count"].to_numpy(), pairs["is_best"].to_numpy()
        sums, bests = [], []
        for slots, times in zip(rows["slots"], rows["times"], strict=True):
            at, n = np.frombuffer(slots.as_py(), np.int32), np.frombuffer(times.as_py(), np.int64)
            sums.append(int(count[at] @ n))
            bests.append(int(is_best[at] @ n))
        return rows.select(own).append_column("n_best", pa.array(bests, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))

    schema = T.StructType([aligned.schema[c] for c in own]).add("n_best", "long").add("count_sum", "long")
    return aligned.drop("pairs").groupBy("chunk").cogroup(common.groupBy("part")).applyInArrow(run, schema)
