"""A small logistic regression, fitted on the driver over a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Logistic:
    weights: np.ndarray
    intercept: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.intercept, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> Logistic:
    """Ridge logistic regression by Newton steps, on columns scaled to unit
    variance. Without both classes the model gives the smoothed share of ones."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    if len(y) == 0 or y.min() == y.max():
        return Logistic(np.zeros(x.shape[1]), float(np.log(share / (1 - share))))
    middle, scale = x.mean(0), x.std(0)
    scale[scale < 1e-9] = 1
    z = np.hstack([(x - middle) / scale, np.ones((len(x), 1))])
    ridge = np.diag([penalty] * x.shape[1] + [1e-6])
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    weights = w[:-1] / scale
    return Logistic(weights, float(w[-1] - weights @ middle))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, most: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``id``, ``text``, ``label``) of at most ``most`` labelled documents, picked by a hash of their ids.

    The ids are picked before the texts are read, so the side that is
    broadcast has ``most`` rows at most."""
    picked = (labels.where(F.col(target).isNotNull() & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(target).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "label").limit(most))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "id")
