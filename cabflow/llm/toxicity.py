"""Toxic text by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. A window
of 15 bytes that compresses better with the toxic dictionary speaks against its text. How
much a gain says was calibrated on labelled text, for each window length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cabflow.llm.labels import ascend, held_out, labelled_sample
from cabflow.llm.text import documents, free_name, whole

# Labelled documents of either class that the dictionaries and thresholds are fitted on, at most.
SAMPLE_PER_CLASS = 3000
# Windows remembered by a Python worker; beyond it the memory starts anew.
REMEMBERED_WINDOWS = 400_000
# Beginnings of words, in bytes, that dictionaries are made of.
SHORTEST, LONGEST = 4, 7
# A beginning must occur in so many texts of a class, and this many times as often as in the other's.
LEAST_TEXTS, TOXIC_LIFT, ORDINARY_LIFT = 5, 6.0, 1.5
# How likely chance alone may put any beginning at all into a dictionary.
CHANCE = 0.05
# Evidence below this log ratio is taken as chance.
LEAST_EVIDENCE = 1.5
LENGTHS = GAINS = 16
WINDOW = LENGTHS - 1
# Where words begin inside a run between blanks: after punctuation, and at every character of three bytes
# or more, as Chinese, Japanese, Thai and others are written without blanks.
BEGINNING = re.compile(rb"(?<=[!-/:-@\[-`{-~])[0-9a-z\x80-\xFF]|[\xE0-\xFF]")
# Longer runs are rarely met again and not remembered.
LONGEST_REMEMBERED = 64
# Ends every window and both dictionaries. zstandard looks for no match in a window's last bytes and
# stores it raw unless matches pay for a header; this common end takes both effects out of the comparison.
COMMON_END = bytes(range(1, 9)) + bytes(range(14, 30))


def surprise(own: int, other: int, share: float) -> float:
    """Negative log of a bound on the chance that ``own`` or more of all texts with a beginning are of a class with this share of texts."""
    found = own / (own + other)
    if found <= share:
        return 0.0
    rest = other * math.log((1 - found) / (1 - share)) if other else 0.0
    return own * math.log(found / share) + rest


def train_dictionary(own: Counter, texts: int, other: Counter, other_texts: int, lift: float) -> bytes:
    """All beginnings of words that set a class apart, the most frequent last, where references to them are short.

    How rare a beginning is does not matter, so words of a language with few texts are learned too.
    """
    least, share = math.log(max(1, len(own)) / CHANCE), texts / (texts + other_texts)
    found = {
        g for g, n in own.items()
        if n >= LEAST_TEXTS and n / texts > lift * (other[g] + 1) / other_texts and surprise(n, other[g], share) > least
    }
    shortest = [g for g in found if len(g) == SHORTEST or g[:-1] not in found]
    ranked = sorted(shortest, key=lambda g: (-own[g], g))
    return b"".join(b" " + g for g in reversed(ranked)) + COMMON_END + bytes(8)


def windows_of(run: bytes) -> Iterator[bytes]:
    """Windows that together hold every byte of a run between blanks: one from each beginning of a word, and more along long words."""
    for start, end in pairwise([0, *(m.start() for m in BEGINNING.finditer(run, 1)), len(run)]):
        yield run[start : start + WINDOW]
        while end - start > WINDOW:
            start += WINDOW // 2
            while start < end and run[start] & 0xC0 == 0x80:  # inside a character
                start += 1
            yield run[start : start + WINDOW]


def beginnings(texts: Iterable[bytes]) -> Counter:
    """In how many texts a word begins so.

    A word counts only where its neighbours differ from those in earlier texts: near copies of one text say no more than the text itself.
    """
    seen: Counter = Counter()
    places: set[int] = set()
    for text in texts:
        runs = text.split()
        here = {hash(place): place[1] for place in zip([b"", *runs], runs, [*runs[1:], b""])}
        words = {w[:LONGEST] for run in {here[k] for k in here.keys() - places} for w in windows_of(run)}
        places.update(here)
        seen.update({w[:k] for w in words for k in range(SHORTEST, len(w) + 1)})
    return seen


class Windows(dict):
    """For each run between blanks the cells of its windows: their length and the bytes saved by the toxic dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.known: dict[bytes, int] = {}
        self.compressors = [self._compressor(ordinary), self._compressor(toxic)]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(
            1, source_size=64, dict_size=len(content), min_match=5, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)

    def __missing__(self, run: bytes) -> bytes:
        cells = bytes(map(self.cell, windows_of(run)))
        if len(self) < REMEMBERED_WINDOWS and len(run) <= LONGEST_REMEMBERED:
            self[run] = cells
        return cells

    def cell(self, window: bytes) -> int:
        if (cell := self.known.get(window)) is None:
            ordinary, toxic = (len(c.compress(b" " + window + b" " + COMMON_END)) for c in self.compressors)
            cell = len(window) * GAINS + min(max(ordinary - toxic + 4, 0), GAINS - 1)
            if len(self.known) < REMEMBERED_WINDOWS:
                self.known[window] = cell
        return cell

    def clear(self) -> None:
        super().clear()
        self.known.clear()

    def cells(self, text: bytes) -> np.ndarray:
        """How many windows of a text fall into each cell."""
        found = b"".join(map(self.__getitem__, text.lower().split()))
        return np.bincount(np.frombuffer(found, np.uint8), minlength=LENGTHS * GAINS)


@dataclass
class ToxicityModel:
    """Dictionaries and calibrated evidence; without labels of both classes every text scores ``prior``."""

    toxic: bytes
    ordinary: bytes
    evidence: np.ndarray | None
    weights: np.ndarray | None
    prior: float

    def measures(self, cells: np.ndarray) -> np.ndarray:
        """Evidence in total and per window, and a constant."""
        total = cells @ self.evidence
        return np.column_stack([total / 10, total / (cells.sum(axis=1) + 5) * 20, np.ones(len(total))])


_WINDOWS: dict[tuple[bytes, bytes], Windows] = {}


def _windows(model: ToxicityModel) -> Windows:
    """This worker's memory of windows for a model, kept from task to task."""
    key = (model.toxic, model.ordinary)
    if key not in _WINDOWS:
        _WINDOWS.clear()
        _WINDOWS[key] = Windows(*key)
    if max(len(_WINDOWS[key]), len(_WINDOWS[key].known)) >= REMEMBERED_WINDOWS:
        _WINDOWS[key].clear()
    return _WINDOWS[key]


def fit_texts(texts: list[bytes], label: np.ndarray, prior: float) -> ToxicityModel:
    """Train both dictionaries, then calibrate what gains say and how evidence adds up."""
    texts = [t.lower() for t in texts]
    sides = [{t for t, y in zip(texts, label) if y == side} for side in (0, 1)]
    ordinary, toxic = beginnings(sorted(sides[0])), beginnings(sorted(sides[1]))
    sizes = len(sides[0]), len(sides[1])
    model = ToxicityModel(
        train_dictionary(toxic, sizes[1], ordinary, sizes[0], TOXIC_LIFT),
        train_dictionary(ordinary, sizes[0], toxic, sizes[1], ORDINARY_LIFT),
        None, None, prior,
    )
    windows = Windows(model.toxic, model.ordinary)
    cells = np.array([windows.cells(t) for t in texts], dtype=float)
    bad, good = cells[label == 1].sum(axis=0), cells[label == 0].sum(axis=0)
    evidence = np.log((bad + 0.5) / (bad.sum() + 1) / ((good + 0.5) / (good.sum() + 1)))
    model.evidence = np.where((evidence > LEAST_EVIDENCE) & (bad > 0), evidence, 0)
    columns = model.measures(cells)
    weight = np.where(label == 1, prior / label.mean(), (1 - prior) / (1 - label.mean()))

    def gradient(x):
        return columns.T @ (weight * (label - 1 / (1 + np.exp(-columns @ x)))) / len(label) - 1e-4 * x

    model.weights = ascend(gradient, np.zeros(3), 1500, 0.05)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on a sample of at most ``per_class`` toxic and as many ordinary documents."""
    seen = {r.toxic: r["count"] for r in labels.where(~held_out()).groupBy("toxic").count().collect()}
    bad, good = seen.get(1, 0), seen.get(0, 0)
    prior = (bad + 1) / (good + bad + 2)
    rows = labelled_sample(docs, labels, "toxic", per_class).collect()
    label = np.array([r.label for r in rows])
    if len(set(label.tolist())) < 2:
        return ToxicityModel(b"", b"", None, None, prior)
    return fit_texts([r.text.encode() for r in rows], label, prior)


def with_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """``df`` with the toxicity of each whole text, 0 to 1.

    Null and empty texts have no windows and get the score of no evidence. Rows stay as they
    are; an existing column ``into`` is replaced.
    """
    df = df.drop(into)
    source = free_name(df, "_text")

    def scores(texts: list[bytes]) -> np.ndarray:
        if model.evidence is None or not texts:
            return np.full(len(texts), model.prior)
        windows = _windows(model)
        cells = np.array([windows.cells(t) for t in texts])
        return 1 / (1 + np.exp(-model.measures(cells) @ model.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.array(scores(batch.column(batch.num_columns - 1).to_pylist()), type=pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=[*batch.schema.names[:-1], into])

    schema = StructType([*df.schema.fields, StructField(into, DoubleType())])
    return df.withColumn(source, whole(F.col(text_col)).cast("binary")).mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
