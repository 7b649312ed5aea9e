"""Quality classifier: a linear model over n-grams weighted by Naive Bayes.

Every word and word pair is an indicator feature, hashed into `BUCKETS`. Each is
scaled by its class log-count ratio, and a linear model with hinge loss is fitted
on the scaled vectors by dual coordinate descent. A logistic curve, fitted on
documents that the descent did not see, turns margins into probabilities.

Training uses at most `MAX_TRAINING` labelled documents. NULL and empty texts
have no features and get the score of the intercept. Without labels of both
kinds every document scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.labelled import training_sample
from orderlens.llm.word_hash import gram_hashes, word_hashes

BUCKETS = 1 << 18
MAX_TRAINING = 8_000


def features(text: str | None) -> np.ndarray:
    """The distinct buckets of a text's words and word pairs."""
    words = word_hashes(text)
    grams = np.concatenate([gram_hashes(words, 1), gram_hashes(words, 2)])
    return np.unique((grams % np.uint64(BUCKETS)).astype(np.int32))


def log_count_ratio(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per bucket, the log of its smoothed share in good over that in bad rows."""
    def share(chosen: np.ndarray) -> np.ndarray:
        picked = [rows[i] for i in np.flatnonzero(chosen)]
        counts = 1.0 + np.bincount(np.concatenate(picked), minlength=BUCKETS)
        return counts / counts.sum()

    return np.log(share(good) / share(~good))


def dual_descent(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, cost: np.ndarray, epochs: int = 12) -> np.ndarray:
    """Weights of the linear hinge-loss model; the last one is the intercept.

    Each step solves one document's dual variable exactly, between 0 and its cost.
    """
    w, alpha = np.zeros(BUCKETS + 1), np.zeros(len(rows))
    norm = np.array([float(v @ v) + 1.0 for v in values])
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            margin = y[i] * (w[rows[i]] @ values[i] + w[-1])
            new = min(max(alpha[i] + (1.0 - margin) / norm[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[rows[i]] += step * values[i]
                w[-1] += step
                alpha[i] = new
    return w


def logistic_curve(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the curve from margins to probabilities."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    targets = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (p - targets) + 1e-3 * (at - [1.0, 0.0]))
    return float(max(at[0], 1e-3)), float(at[1])


@dataclass(frozen=True)
class QualityModel:
    """Bucket weights with the ratios folded in, and the curve's two numbers."""

    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def margin(self, row: np.ndarray) -> float:
        return float(self.weights[row].sum()) / max(1.0, len(row)) ** 0.5 + self.intercept

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -30, 30))))


def fit_rows(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit the model on feature rows; every fourth row is for the curve only."""
    if good.all() or not good.any():
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 1.0, 0.0)
    fold = np.arange(len(rows)) % 4 == 0
    if len(rows) < 40 or len(set(good[fold])) < 2 or len(set(good[~fold])) < 2:
        fold = np.zeros(len(rows), bool)
    part = np.flatnonzero(~fold)
    ratio = log_count_ratio([rows[i] for i in part], good[part])
    values = [(ratio[rows[i]] / max(1.0, len(rows[i])) ** 0.5).astype(np.float32) for i in part]
    y = np.where(good[part], 1.0, -1.0)
    balance = np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum()))
    w = dual_descent([rows[i] for i in part], values, y, balance)
    model = QualityModel((w[:-1] * ratio).astype(np.float32), float(w[-1]), 1.0, 0.0)
    seen = np.flatnonzero(fold) if fold.any() else part
    slope, offset = logistic_curve(np.array([model.margin(rows[i]) for i in seen]), good[seen])
    return QualityModel(model.weights, model.intercept, slope, offset)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING) -> QualityModel:
    """Fit the model on labelled documents outside the held-out fifth."""
    @F.pandas_udf("binary")
    def rows_of(text: pd.Series) -> pd.Series:
        return text.map(lambda t: features(t).tobytes())

    sample = training_sample(docs, labels, "quality", most).select("doc_id", "label", rows_of("text").alias("row")).toPandas()
    sample = sample.sort_values(["doc_id", "label"])
    return fit_rows([np.frombuffer(r, np.int32) for r in sample["row"]], sample["label"].to_numpy() == 1)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability, 0 to 1, that a text is of good quality."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    return scored(text)
