"""Quality rules: measures of a text itself, and lines its host repeats.

A host's boilerplate is found by counting, for every normalised line, in how
many different texts of that host it stands. Exact copies of a text count
once, so copies alone never make a text look like boilerplate. Lines above
the limit are taken out, and a document of which little is left is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagewright.llm.lines import hashed, line_key
from pagewright.llm.staging import stage, whole_texts

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\v\f\r"
WINDOW = 8

MEASURES = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("digest", pa.binary()),
    ("lines", pa.list_(pa.struct([("key", pa.binary()), ("words", pa.int64())])))])


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found at least twice in the text."""
    if len(words) <= size:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - size + 1
    windows = np.zeros(n, np.uint64)
    for k in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> dict:
    """Measures of one UTF-8 text, and its lines with their numbers of words."""
    words, seen, lines, dup_lines = text.split(), set(), {}, 0
    for line in text.split(b"\n"):
        if n := len(line.split()):
            dup_lines += line in seen
            seen.add(line)
            key = hashed(line_key(line))
            lines[key] = lines.get(key, 0) + n
    return {
        "n_words": len(words), "word_chars": len(b"".join(words).decode("utf-8", "replace")),
        "n_symbols": sum(map(text.count, (SYMBOLS[i:i + 1] for i in range(len(SYMBOLS))))),
        "n_dup_lines": dup_lines, "n_repeat_words": repeated_words(words),
        "digest": xxhash.xxh3_128_digest(text), "lines": [{"key": k, "words": n} for k, n in lines.items()]}


def _measures(texts: pa.Array) -> pa.Array:
    return pa.array([measure(text.as_py() or b"") for text in texts], MEASURES)


def judge_quality(docs: DataFrame, host_limit: int = 10, min_left: int = 20, min_words: int = 20,
                  max_repeated: int = 30, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source") -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of them in repeated windows. ``kept`` is false for these,
    and for documents that keep less than ``min_left`` percent of their words once the
    lines found in ``host_limit`` or more different texts of their host are
    out. A null text counts as empty; rows without a host form one host.
    """
    measures = arrow_udf(_measures, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                    "n_repeat_words long, digest binary, lines array<struct<key: binary, words: long>>")
    rows = stage(whole_texts(docs).select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                             measures(F.col(text_col).cast("binary")).alias("m")).select("doc_id", "host", "m.*"), "quality")
    lines = rows.select("host", "digest", F.explode("lines").alias("l")).select("host", "digest", "l.key", "l.words").distinct()
    # Stored before the join, whose hot lines Spark can then split, or spare the shuffle.
    common = stage(lines.groupBy("host", "key").count().where(F.col("count") >= host_limit).select("host", "key"), "common_host_lines")
    removed = lines.join(common, ["host", "key"]).groupBy("host", "digest").agg(F.sum("words").alias("n_host_words"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("n_host_words", F.lit(0))
    return (rows.drop("lines").join(removed, ["host", "digest"], "left")
            .withColumns({"base_failed": failed, "kept": ~failed & (100 * left >= min_left * F.col("n_words"))})
            .drop("digest"))
