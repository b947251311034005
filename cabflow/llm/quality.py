"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, what the lines around it look
like and how labels follow each other decide. A document's quality is the share of its
length that lies in good lines, by the exact marginals of the chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cabflow.llm.labels import ascend, held_out, labelled_sample
from cabflow.llm.text import documents, free_name, whole
from cabflow.llm.words import text_blocks, words_of

# Labelled documents of either class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 3000
ACCEPTED = 0.3


def _class(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


UPPER = _class(bytes(range(65, 91)))
DIGIT = _class(b"0123456789")
PLAIN = _class(b".,;:'\"()-?")
SYMBOL = _class(bytes(c for c in range(33, 127) if not chr(c).isalnum())) & ~PLAIN


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and how many lines each text has.

    A text has one line more than it has line feeds, so an empty text has one empty line.
    """
    feeds = np.flatnonzero(data == 10)
    per_text = np.bincount(np.searchsorted(offsets, feeds, side="right") - 1, minlength=len(offsets) - 1)
    # An offset that repeats belongs to empty texts; searching from the right finds the text that holds the byte.
    per_text = per_text[: len(offsets) - 1] + 1
    firsts = np.cumsum(per_text) - per_text
    starts, ends = np.empty(per_text.sum(), dtype=np.int64), np.empty(per_text.sum(), dtype=np.int64)
    later = np.ones(len(starts), dtype=bool)
    later[firsts] = False
    starts[firsts], starts[later] = offsets[:-1], feeds + 1
    lasts = firsts + per_text - 1
    earlier = np.ones(len(starts), dtype=bool)
    earlier[lasts] = False
    ends[lasts], ends[earlier] = offsets[1:], feeds
    size = ends - starts

    def share(table: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype=np.int32)
        np.cumsum(table[data], out=sums[1:])
        return (sums[ends] - sums[starts]) / np.maximum(size, 1)

    at, word_ends, hashes = words_of(data, offsets)
    marks = np.zeros(len(at) + 1, dtype=np.int64)
    marks[1:] = np.cumsum((word_ends - at == 1) & SYMBOL[data[at]])
    again = np.zeros(len(at) + 1, dtype=np.int64)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(at) > 1 else 0
    a, b = np.searchsorted(at, starts), np.searchsorted(at, ends)
    words = b - a
    repeats = np.where(words > 1, again[b] - again[np.minimum(a + 1, b)], 0) / np.maximum(words, 1)
    own = np.column_stack(
        [
            np.log1p(words) / 4,
            np.minimum(size / np.maximum(words, 1), 40) / 10,
            share(UPPER) * 3,
            share(DIGIT) * 3,
            share(SYMBOL) * 5,
            repeats * 3,
            (marks[b] - marks[a]) / np.maximum(words, 1) * 3,
            words == 0,
        ]
    )
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[firsts] = after[lasts] = 0
    alone = np.ones((len(own), 1))
    return np.hstack([own, before, after, alone]), size, per_text


def marginals(unary: np.ndarray, per_text: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected counts of neighbouring labels.

    ``unary`` is the score of good over bad, ``links`` the 2 x 2 scores of a label after
    another. Forward and backward sums run over all texts side by side, one line at a time.
    """
    order = np.argsort(-per_text, kind="stable")
    lengths = per_text[order]
    first = (np.cumsum(per_text) - per_text)[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    top = np.maximum(unary, 0)
    own = np.column_stack([np.exp(-top), np.exp(unary - top)])
    step = np.exp(links - links.max())
    forward, backward = np.empty_like(own), np.ones_like(own)
    for t, n in enumerate(active):
        at = first[:n] + t
        now = own[at] if t == 0 else (forward[at - 1] @ step) * own[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        ahead = own[at] * backward[at]
        behind = ahead @ step.T
        total = behind.sum(axis=1, keepdims=True)
        backward[at - 1] = behind / total
        joint = np.einsum("ni,nj->nij", forward[at - 1], ahead) * step
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def _spread(values: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    return np.repeat(values, per_text)


def _text_sums(values: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(per_text) - per_text)


def good_share(good: np.ndarray, size: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Share of each text's length in good lines; every line counts a byte more than it has."""
    return _text_sums(good * (size + 1), per_text) / _text_sums(size + 1, per_text)


@dataclass
class QualityModel:
    """Fitted weights; without labels of both classes every text scores ``prior``."""

    weights: np.ndarray | None
    links: np.ndarray | None
    slope: float
    shift: float
    prior: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(offsets) - 1, self.prior)
        features, size, per_text = line_features(data, offsets)
        good, _ = marginals(features @ self.weights, per_text, self.links)
        return 1 / (1 + np.exp(-(self.slope * good_share(good, size, per_text) + self.shift)))


def fit_lines(features, size, per_text, label: np.ndarray, prior: float) -> QualityModel:
    """Fit on documents that are labelled as a whole.

    All lines of a good document are good. A bad document may hold good lines too: at first
    all its lines count as bad, then those that the model itself finds bad, the worst one at least.
    """
    n, truth = features.shape[1], _spread(label, per_text).astype(float)
    firsts = np.cumsum(per_text) - per_text
    inner = np.ones(len(truth), dtype=bool)
    inner[firsts] = False
    after = np.flatnonzero(inner)
    x = np.zeros(n + 4)
    for steps in (120, 60, 60):
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[after - 1].astype(int), truth[after].astype(int)), 1)

        def gradient(x):
            good, pairs = marginals(features @ x[:n], per_text, x[n:].reshape(2, 2))
            return np.concatenate([features.T @ (truth - good), (seen - pairs).ravel()]) / len(truth) - 1e-4 * x

        x = ascend(gradient, x, steps, 0.15)
        good, _ = marginals(features @ x[:n], per_text, x[n:].reshape(2, 2))
        worst = np.minimum.reduceat(good, firsts)
        truth = np.where(_spread(label, per_text) == 1, 1.0, (good > 0.5) & (good > _spread(worst, per_text)))
    share = good_share(good, size, per_text)
    weight = np.where(label == 1, prior / label.mean(), (1 - prior) / (1 - label.mean()))
    columns = np.column_stack([share, np.ones(len(share))])

    def calibrate(x):
        return columns.T @ (weight * (label - 1 / (1 + np.exp(-columns @ x)))) / len(label) - 1e-4 * x

    slope, shift = ascend(calibrate, np.zeros(2), 1500, 0.05)
    return QualityModel(x[:n], x[n:].reshape(2, 2), float(slope), float(shift), prior)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on a sample of at most ``per_class`` good and as many bad documents.

    Workers turn the sampled texts into line features; only those reach the driver.
    """
    seen = {r.quality: r["count"] for r in labels.where(~held_out()).groupBy("quality").count().collect()}
    good, bad = seen.get(1, 0), seen.get(0, 0)
    prior = (good + 1) / (good + bad + 2)
    if not good or not bad:
        return QualityModel(None, None, 0.0, 0.0, prior)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch.column(0)):
                features, size, per_text = line_features(data, offsets)
                cuts = np.cumsum(per_text)[:-1]
                rows = {
                    "label": batch.column(1).slice(a, b - a).to_numpy(zero_copy_only=False).astype(np.int32),
                    "features": [x.astype(np.float32).ravel() for x in np.split(features, cuts)],
                    "size": np.split(size, cuts),
                }
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows), preserve_index=False)

    sample = labelled_sample(docs, labels, "quality", per_class)
    rows = sample.mapInArrow(run, "label int, features array<float>, size array<bigint>").collect()
    if len({r.label for r in rows}) < 2:
        return QualityModel(None, None, 0.0, 0.0, prior)
    per_text = np.array([len(r["size"]) for r in rows])
    size = np.concatenate([r["size"] for r in rows])
    features = np.concatenate([np.array(r.features, dtype=np.float64) for r in rows]).reshape(len(size), -1)
    return fit_lines(features, size, per_text, np.array([r.label for r in rows]), prior)


def with_quality(df: DataFrame, model: QualityModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """``df`` with the quality of each whole text, 0 to 1.

    A null text counts as empty; empty texts are one empty line and are scored like others.
    Rows stay as they are; an existing column ``into`` is replaced.
    """
    df = df.drop(into)
    source = free_name(df, "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            scores = [model.score(data, offsets) for _, _, data, offsets in text_blocks(texts)]
            column = pa.array(np.concatenate(scores) if scores else [], type=pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=[*batch.schema.names[:-1], into])

    schema = StructType([*df.schema.fields, StructField(into, DoubleType())])
    return df.withColumn(source, whole(F.col(text_col))).mapInArrow(run, schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )
