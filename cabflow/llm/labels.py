"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is kept from learning: one in ``folds`` by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``per_class`` documents of either class.

    Held-out rows and null labels are left out; of conflicting labels the larger counts.
    The choice goes by a hash of the id, so it is the same in every run.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"))
    )
    chosen = known.where("label = 0").limit(per_class).union(known.where("label = 1").limit(per_class))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with steps scaled by running moments."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return x
