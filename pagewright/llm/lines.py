"""Lines that many documents share.

A line's key is the line without the white space (blank, tab to carriage
return) at its ends and with A-Z in lower case; two lines are the same when
their 128-bit key hashes are equal. Only hashes are shuffled to find the
common lines. Texts are split at ``\\n``; a null or empty text is one empty
line.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagewright.llm.staging import stage, whole_texts


def line_key(line: bytes) -> bytes:
    """Key of one UTF-8 encoded line; bytes methods touch ASCII characters only."""
    return line.strip(b" \t\n\v\f\r").lower()


def hashed(key: bytes) -> bytes:
    """128-bit hash of a line key."""
    return xxhash.xxh3_128_digest(key)


def _distinct_keys(texts: pa.Array, min_chars: pa.Array) -> pa.Array:
    """Hashes of the distinct line keys of each text that are long enough."""
    least = min_chars[0].as_py() if len(min_chars) else 0
    out = []
    for text in texts:
        keys = {line_key(line) for line in (text.as_py() or b"").split(b"\n")}
        out.append([hashed(k) for k in keys if len(k) >= least and len(k.decode("utf-8", "replace")) >= least])
    return pa.array(out, pa.list_(pa.binary()))


def _n_words(lines: list[bytes]) -> int:
    return sum(len(line.split()) for line in lines)


def _without_lines(texts: pa.Array, drops: pa.Array, min_left: pa.Array) -> pa.Array:
    """Each text without the lines whose key hash is listed, in the order they had.

    A text that would keep less than ``min_left`` percent of its words stays whole.
    """
    least = min_left[0].as_py() if len(min_left) else 0
    kept, n_lines, n_dropped = [], [], []
    for text, drop in zip(texts, drops.to_pylist(), strict=True):
        lines = (text.as_py() or b"").split(b"\n")
        n_lines.append(len(lines))
        if drop:
            drop = set(drop)
            left = [line for line in lines if hashed(line_key(line)) not in drop]
            if not least or 100 * _n_words(left) >= least * _n_words(lines):
                lines = left
        n_dropped.append(n_lines[-1] - len(lines))
        kept.append(b"\n".join(lines))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        names=["text", "n_lines", "n_dropped"])


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      id_col: str = "doc_id", text_col: str = "text", groups: DataFrame | None = None,
                      min_left: int = 0) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_docs`` documents.

    Documents are told apart by ``id_col``: repeated rows count once, and rows
    without an id count together as one document. Keys shorter than
    ``min_chars`` code points are never removed. Returns all rows and columns
    of ``docs`` with ``text_col`` replaced by the lines that stay, joined by
    ``\\n`` (a null text becomes an empty one), and with the columns
    ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of
    the same names.

    ``groups`` (an id and its group, one row per id) makes all documents of a
    group count as one, so copies of a text do not make its lines common. A
    document that would keep less than ``min_left`` percent of its words is
    left whole.
    """
    distinct_keys = arrow_udf(_distinct_keys, "array<binary>")
    without_lines = arrow_udf(_without_lines, "text string, n_lines bigint, n_dropped bigint")
    docs = whole_texts(docs)
    pairs = docs.select(
        F.col(id_col).alias("_doc"),
        F.explode(distinct_keys(F.col(text_col).cast("binary"), F.lit(min_chars))).alias("_key"))
    counted, counts_as = pairs, "_doc"
    if groups is not None:
        counted, counts_as = pairs.join(groups.toDF("_doc", "_group"), "_doc", "left"), "_group"
    # A struct is never null, so documents without an id are counted too.
    # Stored before the join, so that Spark knows its size: it is sent to every executor where it is small,
    # and otherwise the rows of a very common line are split over several tasks.
    common = stage(counted.groupBy("_key").agg(F.countDistinct(F.struct(counts_as)).alias("_n"))
                   .where(F.col("_n") >= min_docs).select("_key"), "common_lines")
    drops = (pairs.join(common, "_key").groupBy("_doc")
             .agg(F.collect_set("_key").alias("_drop")))
    joined = docs.drop("n_lines", "n_dropped").join(drops, docs[id_col].eqNullSafe(drops["_doc"]), "left")
    out = joined.withColumn("_r", without_lines(F.col(text_col).cast("binary"), F.col("_drop"), F.lit(min_left)))
    return (out.withColumns({text_col: F.col("_r.text"), "n_lines": F.col("_r.n_lines"),
                             "n_dropped": F.col("_r.n_dropped")})
            .drop("_r", "_doc", "_drop"))
