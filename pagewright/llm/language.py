"""Language identification by a bidirectional gated recurrent network over bytes.

Every position of a text gets a probability for each language from the states
of a forward and a backward pass; a document's probabilities are their means.
Texts are read whole, in windows of ``WINDOW`` bytes that run side by side.
The network is trained here, by backpropagation through time in numpy, on a
bounded sample of labelled texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagewright.llm.staging import whole_texts

UNKNOWN = "und"
#: Bytes per window, state size per direction, windows computed together.
WINDOW, STATE, LANES = 64, 8, 4096
#: Parts of a language that its sample is first drawn from.
PARTS = 64
LETTER = regex.compile(r"\p{L}")

Weights = dict[str, np.ndarray]


def squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|): from -1 to 1 like the hyperbolic tangent, and much cheaper."""
    return x / (1 + np.abs(x))


def _slope(y: np.ndarray) -> np.ndarray:
    """Derivative of ``squash`` by its result."""
    return (1 - np.abs(y)) ** 2


def run(signs: np.ndarray, table: np.ndarray, recur: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each byte (steps, lanes, STATE) of windows given as (steps, lanes)."""
    n = STATE
    state = np.zeros((signs.shape[1], n), np.float32)
    states = np.empty((*signs.shape, n), np.float32)
    for t, at in enumerate(signs):
        given, past = table[at], state @ recur
        gates = squash(given[:, :2 * n] + past[:, :2 * n])
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:, :n], gates[:, n:]
        fresh = squash(given[:, 2 * n:] + reset * past[:, 2 * n:])
        if keep is not None:
            keep.append((state, past, gates, fresh))
        state = fresh + update * (state - fresh)
        states[t] = state
    return states


def position_probabilities(signs: np.ndarray, w: Weights) -> np.ndarray:
    """Probability of every language at every position (steps, lanes, languages)."""
    ahead = run(signs, w["table_f"], w["recur_f"])
    back = run(signs[::-1], w["table_b"], w["recur_b"])[::-1]
    scores = ahead @ w["out_f"] + back @ w["out_b"] + w["bias"]
    np.exp(scores - scores.max(axis=2, keepdims=True), out=scores)
    return scores / scores.sum(axis=2, keepdims=True)


def _back(signs: np.ndarray, recur: np.ndarray, keep: list, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte table and the recurrent weights from those of the states."""
    n, g_table, g_recur = STATE, np.zeros((256, 3 * STATE), np.float32), np.zeros_like(recur)
    later = np.zeros_like(pull[0])
    for t in range(len(signs) - 1, -1, -1):
        state, past, gates, fresh = keep[t]
        update, reset = gates[:, :n], gates[:, n:]
        later = later + pull[t]
        g_fresh = later * (1 - update) * _slope(fresh)
        g_gates = np.concatenate([later * (state - fresh), g_fresh * past[:, 2 * n:]], axis=1) * 0.5 * _slope(2 * gates - 1)
        given = np.concatenate([g_gates, g_fresh], axis=1)
        through = np.concatenate([g_gates, g_fresh * reset], axis=1)
        np.add.at(g_table, signs[t], given)
        g_recur += state.T @ through
        later = later * update + through @ recur.T
    return g_table, g_recur


def train(windows: np.ndarray, labels: np.ndarray, n_languages: int, steps: int = 300, batch: int = 192) -> Weights:
    """Weights fitted to windows (rows of WINDOW bytes) and their language numbers."""
    rng = np.random.default_rng(8)
    w = {name: rng.normal(0, scale, shape).astype(np.float32) for name, scale, shape in (
        ("table_f", 0.5, (256, 3 * STATE)), ("table_b", 0.5, (256, 3 * STATE)), ("recur_f", 0.3, (STATE, 3 * STATE)),
        ("recur_b", 0.3, (STATE, 3 * STATE)), ("out_f", 0.3, (STATE, n_languages)), ("out_b", 0.3, (STATE, n_languages)),
        ("bias", 0, (n_languages,)))}
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    by_label = [np.flatnonzero(labels == k) for k in range(n_languages)]
    for step in range(1, steps + 1):
        # Every language has the same share of a batch, however rare it is.
        chosen = np.concatenate([rng.choice(rows, batch // n_languages + 1) for rows in by_label])
        signs = windows[chosen].T
        keep_f, keep_b = [], []
        ahead = run(signs, w["table_f"], w["recur_f"], keep_f)
        back = run(signs[::-1], w["table_b"], w["recur_b"], keep_b)
        scores = ahead @ w["out_f"] + back[::-1] @ w["out_b"] + w["bias"]
        error = np.exp(scores - scores.max(axis=2, keepdims=True))
        error /= error.sum(axis=2, keepdims=True)
        error[:, np.arange(len(chosen)), labels[chosen]] -= 1
        error /= error.shape[0] * error.shape[1]
        grads = {"bias": error.sum(axis=(0, 1)), "out_f": np.einsum("tls,tlc->sc", ahead, error),
                 "out_b": np.einsum("tls,tlc->sc", back[::-1], error)}
        grads["table_f"], grads["recur_f"] = _back(signs, w["recur_f"], keep_f, error @ w["out_f"].T)
        grads["table_b"], grads["recur_b"] = _back(signs[::-1], w["recur_b"], keep_b, (error @ w["out_b"].T)[::-1])
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g * g - spread[k])
            w[k] -= (0.03 * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9 ** step))
                     / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return w


def pooled(texts: list[bytes], w: Weights) -> np.ndarray:
    """Mean probabilities over all positions of each non-empty text."""
    counts = np.array([-(-len(text) // WINDOW) for text in texts])
    windows = np.frombuffer(b"".join(text.ljust(n * WINDOW, b" ") for text, n in zip(texts, counts)), np.uint8).reshape(-1, WINDOW)
    # Padding behind the end of a text has no say.
    used = np.full(len(windows), WINDOW)
    used[np.cumsum(counts) - 1] = [len(text) - (n - 1) * WINDOW for text, n in zip(texts, counts)]
    sums = np.empty((len(windows), len(w["bias"])), np.float64)
    for at in range(0, len(windows), LANES):
        some = position_probabilities(windows[at:at + LANES].T, w)
        some *= (np.arange(WINDOW)[:, None] < used[None, at:at + LANES])[:, :, None]
        sums[at:at + LANES] = some.sum(axis=0)
    return np.add.reduceat(sums, np.cumsum(counts) - counts, axis=0) / np.array([len(t) for t in texts])[:, None]


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 500) -> tuple[list[str], Weights]:
    """Languages and weights learned from at most ``per_language`` texts of each language.

    The sample is chosen by a hash of the text, and copies of a text count
    once; of each chosen text four windows are used. Rows without text or
    language are left out.
    """
    length = 4 * WINDOW
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("h")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    start = F.pmod("h", F.greatest(F.length("text") - length, F.lit(1))).cast("int") + 1
    first = Window.orderBy("h", "part")
    # Ranked within parts of a language before the whole of it, so that no task reads all its texts.
    sample = (rows.select("lang", "h", F.substring("text", start, F.lit(length)).alias("part")).distinct()
              .withColumn("n", F.row_number().over(first.partitionBy("lang", F.pmod("h", F.lit(PARTS))))).where(F.col("n") <= per_language)
              .withColumn("n", F.row_number().over(first.partitionBy("lang"))).where(F.col("n") <= per_language)
              .orderBy("lang", "n").collect())
    languages = sorted({row.lang for row in sample})
    parts, labels = [], []
    for row in sample:
        signs = row.part.encode()
        for at in range(0, max(len(signs) - WINDOW, 0) + 1, WINDOW):
            parts.append(signs[at:at + WINDOW].ljust(WINDOW, b" "))
            labels.append(languages.index(row.lang))
    if not languages:
        return [], {}
    return languages, train(np.frombuffer(b"".join(parts), np.uint8).reshape(-1, WINDOW), np.array(labels), len(languages))


def identify(docs: DataFrame, model: tuple[list[str], Weights], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its mean probability), replacing such columns.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if nothing was learned.
    """
    languages, weights = model

    def predict(texts: pa.Array) -> pa.Array:
        names, scores, rows = [UNKNOWN] * len(texts), [0.0] * len(texts), []
        for row, text in enumerate(texts):
            text = text.as_py()
            if languages and text and LETTER.search(text):
                rows.append((row, text.encode()))
            # A few texts at a time, so a large batch is never held twice.
            if rows and (len(rows) == 256 or row == len(texts) - 1):
                found = pooled([text for _, text in rows], weights)
                for (at, _), shares in zip(rows, found, strict=True):
                    names[at], scores[at] = languages[int(shares.argmax())], min(float(shares.max()), 1.0)
                rows = []
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    named = whole_texts(docs).withColumn("_l", arrow_udf(predict, "lang string, score double")(F.col(text_col)))
    return named.withColumns({"lang_pred": F.col("_l.lang"), "score": F.col("_l.score")}).drop("_l")
