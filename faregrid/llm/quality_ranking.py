"""Document quality by pairwise ranking (Bradley-Terry).

Labelled documents give preference pairs: a good one is preferred to a poor
one.  The model is linear in features of the text, so the probability of a
preference is the logistic function of the difference of two scores, and the
weights follow from logistic loss on feature differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import rows_with_ids

FEATURES = (
    "symbols", "marks", "capitals", "digits", "beyond_ascii", "long_words", "short_words",
    "stuttering", "repeated_words", "few_words", "shouting", "lines",
)
#: At most so many labelled rows are used to fit the weights and the threshold.
MAX_TRAINING_ROWS = 20_000
#: Each labelled row of the rarer kind is compared with so many of the other kind.
PARTNERS = 20

_MARKS = np.frombuffer(b"!?.,;:'\"()-", np.uint8)
_SYMBOLS = np.array([c for c in range(33, 127) if not chr(c).isalnum() and c not in _MARKS], np.uint8)


def text_features(text: str | None) -> list[float]:
    """Shares between 0 and 1 that describe the whole text; an empty text has none but ``few_words``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    n, size = len(words), max(1, len(data))
    letters = max(1, counts[65:91].sum() + counts[97:123].sum())
    distinct = len(set(words))
    lengths = np.fromiter(map(len, words), np.int64, n)
    return [
        min(1.0, 10 * counts[_SYMBOLS].sum() / size),
        min(1.0, 5 * counts[_MARKS].sum() / size),
        counts[65:91].sum() / letters,
        min(1.0, 5 * counts[48:58].sum() / size),
        counts[128:].sum() / size,
        (lengths > 16).mean() if n else 0.0,
        (lengths < 2).mean() if n else 0.0,
        sum(map(eq, words, words[1:])) / max(1, n - 1),
        1 - distinct / n ** 0.9 if n > distinct else 0.0,
        1 / (1 + n / 5),
        min(1.0, (data.count(b"! ") + data.count(b"!\n")) / max(1, n) * 2),
        min(1.0, data.count(b"\n") / max(1, n) * 5),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the weighted sum (a quantile of the training rows') at which a document passes."""

    weights: tuple[float, ...]
    cut: float
    threshold: float = 0.7

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; a document at ``cut`` gets ``threshold``."""
        z = features @ np.array(self.weights) - self.cut + np.log(self.threshold / (1 - self.threshold))
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _preference_weights(good: np.ndarray, poor: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Weights that minimise the mean logistic loss of ``good`` over ``poor`` (Newton's method)."""
    rng = np.random.default_rng(7)
    fewer, more = sorted((good, poor), key=len)
    left = np.repeat(np.arange(len(fewer)), PARTNERS)
    differences = fewer[left] - more[rng.integers(0, len(more), len(left))]
    x = differences if fewer is good else -differences
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(np.clip(x @ w, -50, 50)))
        gradient = ridge * w - x.T @ p / len(x)
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_model(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Weights from preference pairs, and the score quantile that best separates the labels.

    With only one kind of label there are no pairs: every text then scores
    above the threshold if the labels are 1 or missing, and below it if they are 0.
    """
    good, poor = features[labels == 1], features[labels == 0]
    if not len(good) or not len(poor):
        return QualityModel((0.0,) * features.shape[1], 1.0 if len(poor) else -1.0)
    weights = _preference_weights(good, poor)
    raw = features @ weights
    quantiles = np.unique(np.quantile(raw, np.linspace(0, 1, 1001)))
    low, high = np.sort(raw[labels == 0]), np.sort(raw[labels == 1])
    errors = len(low) - np.searchsorted(low, quantiles) + np.searchsorted(high, quantiles)
    best = quantiles[errors == errors.min()]
    return QualityModel(tuple(weights), float(best.mean()))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id, label`` of 0 or 1), at most ``max_rows`` of them, chosen by hash of the id."""
    chosen = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = rows_with_ids(documents.select("doc_id", "text"), chosen.select("doc_id"), max_rows)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", _features("text").alias("x")).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_model(x, rows["label"].to_numpy())


def _features(column: str):
    @F.pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield t.map(text_features, na_action=None)

    return features(column)


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from the threshold up).

    Every row gets a score from its whole text; null and empty texts score
    alike.  Existing columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            x = np.array([text_features(v) for v in t], dtype=float).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(x))

    scored = documents.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= model.threshold).cast("int"))
