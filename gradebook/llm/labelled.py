"""Samples of labelled documents and calibrated scores, shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(parts: int) -> Column:
    """crc32 of the document id as text, modulo ``parts``; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def labelled_sample(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Columns doc_id, y and ``tuning``: at most ``per_class`` ids of each class, in hash order.

    A fifth of each class is marked for tuning, so that scores are calibrated
    on documents whose n-grams were not counted.
    """
    rows = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("y"))
    order = F.xxhash64("doc_id")
    own = [rows.filter(F.col("y") == y).orderBy(order).limit(per_class) for y in (0, 1)]
    return own[0].union(own[1]).withColumn("tuning", F.pmod(F.shiftright(order, 7), F.lit(5)) == 0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(scores: np.ndarray, y: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset that turn scores into the probability of class 1, which has ``share`` of all labels.

    Logistic regression by Newton steps, with a weak pull of the slope to 0.
    With one class only, every text gets that class's probability.
    """
    share = min(max(share, 1e-3), 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    if len(set(y.tolist())) < 2:
        return 0.0, prior
    weight = np.where(y == 1, share / (y == 1).mean(), (1 - share) / (y == 0).mean())
    centre, spread = scores.mean(), scores.std() or 1.0
    x = np.stack([(scores - centre) / spread, np.ones(len(y))], axis=1)
    w = np.array([0.0, prior])
    for _ in range(50):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + [0.1 * w[0], 0]
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-6])
        w = w - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(w[0] / spread), float(w[1] - w[0] * centre / spread)
