"""Bounded, repeatable samples of labelled texts, and logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, per_label: int, max_chars: int
) -> list[tuple[str, object]]:
    """About per_label (text, label) rows of every label value, never more.

    documents has doc_id and text, labels has doc_id and the label column.
    Rows are picked by a hash of their doc_id, from the narrow labels, so only
    the texts of the picked rows leave the scan.  Rows without text or label
    and texts over max_chars characters are not used.  The driver thus holds
    at most per_label * max_chars characters for each label value.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    picked = F.lit(False)
    for value, count in counts.items():
        picked |= (F.col(label) == F.lit(value)) & (place < per_label / count)
    chosen = known.where(picked).select("doc_id", F.col(label).alias("_label"), place.alias("_place"))
    rows = (
        documents.where(F.length("text") <= max_chars)
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "_label", "_place")
        .collect()
    )
    rows.sort(key=lambda r: (r["_place"], r["text"]))
    return [(r["text"], v) for v in sorted(counts) for r in [r for r in rows if r["_label"] == v][:per_label]]


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights (intercept last) of a ridge-regularised logistic regression,
    fitted by Newton's method with halved steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    y = labels.astype(float)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - y * z) + 0.5 * ridge * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - y) + ridge * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step, size = np.linalg.solve(hessian, gradient), 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))
