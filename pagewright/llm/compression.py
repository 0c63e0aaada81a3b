"""A quality classifier made of two compression dictionaries.

One zstandard dictionary is built from texts labelled good and one from texts
labelled bad. A text that is more like the good ones becomes smaller with the
good dictionary. A logistic curve, fitted to labelled texts that neither
dictionary has seen, turns the normalised difference of the two compressed
sizes, together with how far the text can be compressed at all, into a
probability.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagewright.llm.staging import stage, whole_texts

#: Labelled texts per class that the classifier is fitted on: half for the dictionaries, half for the curve.
SAMPLE = 3000
#: Characters that one text gives to a dictionary, taken from a place that depends on the text.
EXCERPT = 1000
DICTIONARY_BYTES = 1 << 16
LEVEL = 3


class QualityModel(NamedTuple):
    """The dictionaries of bad and good text, and the curve's weights on standardised measures."""

    dictionaries: tuple[bytes, bytes]
    mean: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]


def build_dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the joined texts where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES]


@cache
def compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    """A compressor for each dictionary, shared by all tasks of a worker."""
    return [zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False,
                                     **({"dict_data": zstandard.ZstdCompressionDict(some)} if some else {}))
            for some in dictionaries]


def measures(texts: pa.Array, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Per text: size difference over both sizes and over the text's, and the smaller size over the text's."""
    out = np.empty((len(texts), 3))
    for row, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        bad, good = (len(c.compress(data)) for c in compressors(dictionaries))
        out[row] = (bad - good) / (bad + good), (bad - good) / (len(data) + 1), min(bad, good) / (len(data) + 1)
    return out


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, scale and weights (the constant first) of a logistic regression, by Newton's method."""
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-9) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    inputs = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curvature, inputs.T @ (y - p) - ridge * weights)
    return mean, scale, weights


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", sample: int = SAMPLE) -> QualityModel:
    """A classifier learned from at most ``sample`` labelled ids of each class (1 good, 0 bad).

    Rows with other labels, null ids or null texts teach nothing. Equal
    excerpts count once. With no labelled text at all every score is 0.5.
    """
    chosen = None
    for label in (0, 1):
        of_class = (labels.where((F.col(label_col) == label) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.lit(label).alias("label"))
                    .distinct().orderBy(F.xxhash64("id"), "id").limit(sample))
        chosen = of_class if chosen is None else chosen.unionByName(of_class)
    # At most two samples of ids are broadcast, whatever the size of the tables.
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = stage(named.join(F.broadcast(chosen), "id").withColumn("part", F.pmod(F.xxhash64("text"), F.lit(2))), "labelled")

    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    excerpts = rows.where("part = 0").select("label", F.substring(F.col("text"), place, F.lit(EXCERPT)).alias("excerpt"))
    taught = excerpts.distinct().orderBy("label", F.xxhash64("excerpt")).limit(2 * sample).collect()
    dictionaries = tuple(build_dictionary([r.excerpt.encode() for r in taught if r.label == label]) for label in (0, 1))

    measured = whole_texts(rows.where("part = 1")).select("label", _measured(dictionaries)("text").alias("m")).limit(2 * sample).collect()
    curve = fit_curve(np.array([r.m for r in measured], float).reshape(-1, 3), np.array([r.label for r in measured], float))
    return QualityModel(dictionaries, *(tuple(map(float, part)) for part in curve))


def _measured(dictionaries: tuple[bytes, bytes]):
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(list(measures(texts, dictionaries)), pa.list_(pa.float64()))

    return arrow_udf(run, "array<double>")


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``: how likely each whole text is good, from 0 to 1.

    A null text counts as empty, and an empty text is scored by the same
    curve. Repeated rows get equal scores; a column called ``score`` is replaced.
    """
    def run(texts: pa.Array) -> pa.Array:
        x = (measures(texts, model.dictionaries) - model.mean) / model.scale
        return pa.array(1 / (1 + np.exp(-np.clip(model.weights[0] + x @ np.array(model.weights[1:]), -30, 30))), pa.float64())

    return whole_texts(docs).withColumn("score", arrow_udf(run, "double")(F.col(text_col)))
