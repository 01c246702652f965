"""A text-quality classifier learned from preferences.

Labels say which of two documents is the better one. A Bradley-Terry model
gives every document a score such that the difference of two scores is the
log-odds of the first being preferred: logistic regression on differences of
features, without an intercept. A quantile of the labelled documents' scores
then separates accepted from rejected ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.sources.tables import load_table

# A score of this much or more accepts a document.
ACCEPT = 0.7

# Partners that each labelled document is compared with.
PARTNERS = 10

# Measures of a text.
FEATURES = 18

_LOWER, _UPPER, _DIGIT, _SPACE, _BREAK, _STOP, _SYMBOL, _OTHER = range(8)


def _character_classes() -> np.ndarray:
    """The class of every code point of the first planes' scripts; letters beyond Latin are of no case."""
    classes = np.full(0x250, _SYMBOL, np.uint8)
    for c in range(0x250):
        ch = chr(c)
        if ch.isalpha():
            classes[c] = _UPPER if ch.isupper() else _LOWER
        elif ch.isdigit():
            classes[c] = _DIGIT
        elif ch.isspace():
            classes[c] = _BREAK if ch in "\n\r" else _SPACE
        elif ch in ".,;:?'\"()-":
            classes[c] = _STOP
    return classes


_CLASSES = _character_classes()


def features(text: str | None) -> np.ndarray:
    """Measures of a whole text: shares of kinds of characters, and how much its words and lines vary."""
    words = text.split() if text else []
    if not words:
        return np.zeros(FEATURES)
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.where(code < len(_CLASSES), _CLASSES[np.minimum(code, len(_CLASSES) - 1)], _OTHER)
    counts = np.bincount(kinds, minlength=8) / len(code)
    letters = counts[_LOWER] + counts[_UPPER] + counts[_OTHER] + 1e-9
    n = len(words)
    pairs = len(set(zip(words, words[1:], strict=False)))
    lines = [x for x in text.split("\n") if x]
    log_n = math.log(n + 1)
    return np.array(
        [
            counts[_UPPER] / letters,
            math.sqrt(counts[_UPPER] / letters),
            counts[_SYMBOL],
            math.sqrt(counts[_SYMBOL]),
            counts[_DIGIT],
            math.sqrt(counts[_DIGIT]),
            counts[_STOP],
            counts[_BREAK],
            counts[_SPACE],
            letters,
            math.log(len(set(words)) + 1) / log_n,
            len(set(words)) / n,
            (pairs + 1) / n,
            math.log(len(text) / n),
            len(set(lines)) / max(1, len(lines)),
            math.log(len(lines) + 1) / log_n,
            log_n,
            1 / n,
        ]
    )


@dataclass(frozen=True)
class Model:
    """Weights for standardised features, and the raw score from which a document is accepted."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; ``ACCEPT`` at the cut."""
        return 1 / (1 + np.exp(-np.clip(self.raw(x) - self.cut + math.log(ACCEPT / (1 - ACCEPT)), -500, 500)))


def fit(x: np.ndarray, good: np.ndarray, ridge: float = 1e-3, seed: int = 3) -> Model:
    """Learn a model from features and labels (true for the preferred documents).

    The cut is the quantile of the scores that equals the share of documents
    that aren't good. With labels of one kind only there is nothing to
    prefer: all documents are then accepted, or none if none is good. Without
    any labels all are.
    """
    good = np.asarray(good, bool)
    if not len(x) or good.all() or not good.any():
        width = x.shape[1]
        return Model(np.zeros(width), np.ones(width), np.zeros(width), -1.0 if good.all() else 1.0)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    z = np.clip((x - mean) / scale, -8, 8)
    rng = np.random.default_rng(seed)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    a = np.concatenate([np.repeat(better, PARTNERS), rng.choice(better, len(worse) * PARTNERS)])
    b = np.concatenate([rng.choice(worse, len(better) * PARTNERS), np.repeat(worse, PARTNERS)])
    d = z[a] - z[b]
    w = np.zeros(d.shape[1])
    for _ in range(50):
        lost = 1 / (1 + np.exp(np.clip(d @ w, -500, 500)))
        gradient = d.T @ lost / len(d) - ridge * w
        curve = (d * (lost * (1 - lost))[:, None]).T @ d / len(d) + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        w += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return Model(mean, scale, w, float(np.quantile(z @ w, 1 - good.mean())))


def held_out(id_col: str | Column) -> Column:
    """True for the quarter of ids whose labels are never learned from."""
    id_ = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(id_.cast("string")) % 4 == 2, F.lit(False))


def learn(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 20_000
) -> Model:
    """Learn from the labelled documents (``quality`` 1 or 0) outside the held-out quarter.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    ids; the texts are measured by Spark and only the features of these
    documents reach the driver. Rows with a null id or label are ignored.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col("quality").cast("int").alias("quality"))
        .where(F.col("id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out("id"))
        .orderBy(F.xxhash64("id"), "id", "quality")
        .limit(sample)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = texts.join(F.broadcast(chosen), "id")

    def measured(frames):
        for f in frames:
            x = [features(t).tolist() for t in f["text"]]
            yield pd.DataFrame({"id": f["id"], "quality": f["quality"], "x": x})

    found = known.mapInPandas(measured, "id long, quality int, x array<double>").toPandas()
    found = found.sort_values(["id", "quality"], kind="stable")
    x = np.array([list(v) for v in found["x"]]).reshape(len(found), FEATURES)
    return fit(x, found["quality"].to_numpy() == 1)


def quality_score(model: Model, text: str | Column) -> Column:
    """The model's score of a text, from 0 to 1; 0 for a text without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([features(t) for t in texts]).reshape(len(texts), FEATURES)
        return pd.Series(np.where(x.any(1), model.score(x), 0.0))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7).

    Only texts enter a score. Null and empty texts score 0. Rows without an
    id are scored like others. If no document has a label, all with words in
    them are accepted. Other columns are ignored.
    """
    score = quality_score(learn(docs, labels, id_col, text_col), text_col)
    return docs.select(F.col(id_col), held_out(id_col).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int")
    )


def score_quality_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all rows of ``documents``, learned from ``labels``."""
    return score_quality(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
