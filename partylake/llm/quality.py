"""Scores documents for quality with a ranking learnt from pairs of labelled documents.

For pairs of one good and one bad document, the chance that the good one ranks
higher is the logistic function of the difference of their scores, which are
linear in the features of the text (Bradley-Terry).  A quantile of the scores
of the labelled documents separates good from bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The model is fitted on at most so many labelled documents and pairs of them.
SAMPLE_DOCS, SAMPLE_PAIRS = 6000, 30_000
N_FEATURES = 134


def features(text: str | None) -> np.ndarray:
    """Shares of the ASCII characters (square roots), of other bytes, and the shape of words and lines."""
    raw = (text or "").encode()
    out = np.zeros(N_FEATURES)
    words = raw.split()
    if not words:
        out[-1] = 1
        return out
    counts = np.bincount(np.frombuffer(raw, "uint8"), minlength=256)
    out[:128] = np.sqrt(counts[:128] / len(raw))
    out[128] = np.sqrt(counts[128:].sum() / len(raw))
    out[129] = np.log(len(raw) / len(words))
    out[130] = len(set(words)) / len(words) ** 0.9
    out[131] = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    lines = raw.split(b"\n")
    out[132] = len(set(lines)) / len(lines)
    return out


@dataclass
class QualityModel:
    """Weights over standardised features; scores of ``cut`` and more are good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def rank(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, text: Column) -> Column:
        """0 to 1, from 0.5 for good documents; null and empty texts are scored too."""
        model = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            x = np.array([features(t) for t in texts]).reshape(-1, N_FEATURES)
            return pd.Series(1 / (1 + np.exp(-np.clip(model.rank(x) - model.cut, -500, 500))))

        return scored(text)


def fit_ranking(x: np.ndarray, good: np.ndarray, pairs: int = SAMPLE_PAIRS, seed: int = 5) -> QualityModel:
    """Minimises the logistic loss over random pairs of a good and a bad row.

    Without both kinds of rows nothing can be ranked: all scores are 0.5.
    """
    model = QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES))
    if not good.any() or good.all():
        return model
    model.mean, model.scale = x.mean(0), x.std(0) + 0.02
    z = np.clip((x - model.mean) / model.scale, -8, 8)
    rng = np.random.default_rng(seed)
    gap = z[rng.choice(np.flatnonzero(good), pairs)] - z[rng.choice(np.flatnonzero(~good), pairs)]
    speed = np.zeros(N_FEATURES)
    for _ in range(300):
        lost = 1 / (1 + np.exp(np.clip(gap @ model.weights, -500, 500)))
        speed = 0.9 * speed + lost @ gap / pairs - 0.002 * model.weights
        model.weights = model.weights + 0.05 * speed
    bad = 1 - good.mean()
    model.cut = float(np.quantile(model.rank(x), [max(0, bad - 0.01), min(1, bad + 0.01)]).mean())
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> QualityModel:
    """Fits the ranking on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1).

    At most ``sample`` labels are used, those with the smallest hash of the
    ID; rows with a null label or ID are left out.
    """
    drawn = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))

    @F.pandas_udf("array<double>")
    def as_features(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most ``sample`` small rows
            .select("doc_id", "quality", as_features("text").alias("x")).orderBy("doc_id", "quality").limit(2 * sample).collect())
    x = np.array([r["x"] for r in rows]).reshape(-1, N_FEATURES)
    return fit_ranking(x, np.array([r["quality"] == 1 for r in rows], bool))
