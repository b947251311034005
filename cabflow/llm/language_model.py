"""Scoring texts with a bigram model smoothed by deleted interpolation.

A word's probability mixes its share after the word before it, its share of all words and an equal share for
every word. How they are mixed depends on how often the word before was seen; expectation-maximisation finds
the weights on counts of documents that were left out for it.

Tokens travel as packed arrays. Documents are gathered into blocks, each of which numbers its words. Every block asks for the
counts of its distinct words and word pairs, keys are summed up part by part across all blocks, and the answers
go back. So each distinct key of a block is shuffled once, and the counts cover the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.components import stored
from cabflow.llm.text import documents, whole
from cabflow.llm.words import mixed, text_blocks, words_of

# Tokens gathered into one block, and keys that a task sums up, about.
BLOCK_TOKENS = 3_000_000
PART_KEYS = 2_000_000
# Tokens of a block whose counts are looked up at once.
SLICE = 1 << 18
END = np.uint64(0x5BF0_3635_D0A1_7C11)
_FIRST, _SECOND = np.uint64(0xA24B_AED4_963E_E407), np.uint64(0x9FB2_1C65_1E98_DF25)
WORDS, PAIRS = 0, 1

# Contexts are grouped by the binary logarithm of their frequency.
GROUPS = 48
# Held-out events are summed by group and by both shares, in steps of a tenth of a decade; the last step stands for zero.
STEPS, PER_DECADE = 120, 10

LEARNED, LEFT_OUT, SCORED_ONLY = 0, 1, 2


def pack(values: np.ndarray) -> bytes:
    """An array, compressed byte by byte position, so that high bytes that are mostly zero cost little."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(data: bytes, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and each key's number among them; ``np.unique`` takes about twice the memory."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    numbers = np.empty(len(keys), dtype=np.uint32)
    numbers[order] = np.cumsum(first, dtype=np.uint32) - np.uint32(1)
    return keys[first], numbers


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with the same use: ids, lengths in tokens, distinct words and the tokens as numbers of words."""
    task, made = TaskContext.get().partitionId(), 0
    waiting: dict[int, list] = {}

    def block(use: int) -> pa.RecordBatch:
        nonlocal made
        ids, lengths, tokens = (np.concatenate(x) for x in zip(*waiting.pop(use)))
        words, stream = _numbered(tokens)
        made += 1
        row = {
            "block": [(task << 24) + made], "use": [use], "tokens": [len(tokens)], "ids": [pack(ids)],
            "lengths": [pack(lengths)], "words": [pack_sorted(words)], "stream": [pack(stream)],
        }
        return pa.RecordBatch.from_pydict(row, schema=pa.schema(_BLOCK))

    for batch in batches:
        uses, ids = batch.column(1).to_numpy(zero_copy_only=False), batch.column(0).to_numpy(zero_copy_only=False)
        for a, b, data, offsets in text_blocks(batch.column(2)):
            at, _, hashes = words_of(data, offsets)
            lengths = np.diff(np.searchsorted(at, offsets)) + 1
            tokens = np.full(lengths.sum(), END)
            inner = np.ones(len(tokens), dtype=bool)
            inner[np.cumsum(lengths) - 1] = False
            tokens[inner] = hashes
            for use in np.unique(uses[a:b]):
                mine = uses[a:b] == use
                part = (ids[a:b][mine], lengths[mine].astype(np.uint32), tokens[np.repeat(mine, lengths)])
                waiting.setdefault(int(use), []).append(part)
                if sum(len(p[2]) for p in waiting[int(use)]) >= BLOCK_TOKENS:
                    yield block(int(use))
    for use in list(waiting):
        yield block(use)


_BLOCK = [
    ("block", pa.int64()), ("use", pa.int32()), ("tokens", pa.int64()), ("ids", pa.binary()),
    ("lengths", pa.binary()), ("words", pa.binary()), ("stream", pa.binary()),
]


def _pairs(words: np.ndarray, stream: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pair keys, each token's pair among them, and each token's word before it (the end, at a start)."""
    before = np.empty_like(stream)
    before[1:] = stream[:-1]
    before[np.cumsum(lengths) - lengths] = np.searchsorted(words, END)
    distinct, numbers = _numbered(mixed(words[before] * _FIRST + words[stream] * _SECOND))
    return distinct, numbers, before


def _requests(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each kind of key and part with a block's keys and how often each occurs in it."""
        for row in _rows(batches):
            words, stream, lengths = unpack_sorted(row["words"]), unpack(row["stream"], np.uint32), unpack(row["lengths"], np.uint32)
            pairs, numbers, _ = _pairs(words, stream, lengths)
            for kind, keys, at in ((WORDS, words, stream), (PAIRS, pairs, numbers)):
                counts = np.bincount(at, minlength=len(keys)).astype(np.uint32)
                cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
                spans = list(zip([0, *cuts], [*cuts, len(keys)]))
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": [k * 2 + kind for k, (a, b) in enumerate(spans) if b > a],
                        "block": [row["block"]] * sum(b > a for a, b in spans),
                        "use": pa.array([row["use"]] * sum(b > a for a, b in spans), pa.int32()),
                        "keys": [pack_sorted(keys[a:b]) for a, b in spans if b > a],
                        "counts": [pack(counts[a:b]) for a, b in spans if b > a],
                    }
                )

    return run


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum up one part: for each block's keys how often learned documents have them, and those left out."""
    keys = [unpack_sorted(k) for k in rows["keys"]]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    places = np.split(at, cuts)
    totals = np.zeros((2, len(known)), dtype=np.int64)
    for use, place, counts in zip(rows["use"], places, rows["counts"]):
        if use != SCORED_ONLY:
            totals[use, place] += unpack(counts, np.uint32)
    distinct = np.zeros(len(rows), dtype=np.int64)
    distinct[0] = (totals.sum(axis=0) > 0).sum()
    return pd.DataFrame(
        {
            "block": rows["block"], "part": rows["part"], "distinct": distinct,
            "learned": [pack(totals[LEARNED, p]) for p in places],
            "left_out": [pack(totals[LEFT_OUT, p]) for p in places],
        }
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, as each can be large."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _counts(row: dict) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each slice of a block's tokens, counts of their pairs, of the words before and of themselves, for learned and for left-out documents."""
    words, stream, lengths = unpack_sorted(row["words"]), unpack(row["stream"], np.uint32), unpack(row["lengths"], np.uint32)
    _, numbers, before = _pairs(words, stream, lengths)
    answers = sorted(row["answers"], key=lambda a: a["part"])
    both = [
        [np.concatenate([unpack(a[name], np.int64) for a in answers if a["part"] % 2 == kind]) for kind in (WORDS, PAIRS)]
        for name in ("learned", "left_out")
    ]
    for k in range(0, len(stream), SLICE):
        at = slice(k, k + SLICE)
        yield at, *(np.stack([pair[numbers[at]], word[before[at]], word[stream[at]]]) for word, pair in both)


def group_of(context: np.ndarray) -> np.ndarray:
    """Group of a context by its frequency; 0 for one never seen."""
    return np.minimum(np.frexp(context.astype(np.float64))[1], GROUPS - 1)


def _step(share: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(share > 0, np.minimum(-np.log10(share) * PER_DECADE, STEPS - 2), STEPS - 1).astype(np.int64)


def _events(total: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many tokens of left-out documents fall to each group and pair of shares, by the learned counts alone."""
        for row in _rows(batches):
            for _, (pair, context, word), _ in _counts(row):
                cell = (group_of(context) * STEPS + _step(pair / np.maximum(context, 1))) * STEPS + _step(word / max(total, 1))
                cells, n = np.unique(cell, return_counts=True)
                yield pa.RecordBatch.from_pydict({"cell": cells, "n": n.astype(np.int64)})

    return run


def mixture(cells: np.ndarray, n: np.ndarray, equal_share: float, rounds: int = 200) -> np.ndarray:
    """Weights of pair, word and equal share for each group, by expectation-maximisation."""
    value = np.append(10 ** (-(np.arange(STEPS - 1) + 0.5) / PER_DECADE), 0.0)
    group = cells // (STEPS * STEPS)
    shares = np.column_stack([value[cells // STEPS % STEPS], value[cells % STEPS], np.full(len(cells), equal_share)])
    weights = np.full((GROUPS, 3), 1 / 3)
    weights[0] = [0, 0.5, 0.5]  # there are no pairs after a word never seen
    for _ in range(rounds):
        part = weights[group] * shares
        part *= (n / part.sum(axis=1))[:, None]
        # One event for each share keeps groups without events, and shares without use, above nothing.
        sums = np.stack([np.bincount(group, part[:, k], GROUPS) for k in range(3)], axis=1) + np.where(weights > 0, 0.01, 0)
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _scores(weights: np.ndarray, total: int, distinct: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            lengths = unpack(row["lengths"], np.uint32)
            tokens = int(lengths.sum(dtype=np.int64))
            known, base, score = np.empty(tokens, dtype=bool), np.empty(tokens), np.empty(tokens)
            for at, learned, left_out in _counts(row):
                pair, context, word = learned + left_out
                w = weights[group_of(context)]
                chance = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(total, 1) + w[:, 2] / (distinct + 1)
                known[at], base[at], score[at] = word > 0, np.log10((word + 1) / (total + distinct + 1)), np.log10(chance)
            starts = np.cumsum(lengths, dtype=np.int64) - lengths
            yield pa.RecordBatch.from_pydict(
                {
                    "id": unpack(row["ids"], np.int64),
                    "n_tokens": lengths.astype(np.int64),
                    "n_known": np.add.reduceat(known, starts, dtype=np.int64),
                    "base_score": np.add.reduceat(base, starts),
                    "score": np.add.reduceat(score, starts),
                }
            )

    return run


def score_texts(df: DataFrame, learn, leave_out, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Log10 probability of every whole text: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Rows where ``learn`` holds are learned from; those of them where ``leave_out`` holds fit the mixture
    and count in the final model too. ``base_score`` is that of single words with one added to every count. Case of A to Z does
    not count. A null or empty text is one end token. Ids are kept as they are and may repeat; a null id becomes 0. An
    empty table gives an empty result, and with nothing to learn from all words share alike.
    """
    use = F.when(~learn, SCORED_ONLY).when(leave_out, LEFT_OUT).otherwise(LEARNED)
    rows = df.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(0)), F.coalesce(use, F.lit(SCORED_ONLY)), whole(F.col(text_col)))
    blocks = stored(
        rows.mapInArrow(_gather, "block bigint, use int, tokens bigint, ids binary, lengths binary, words binary, stream binary"),
        "model-blocks",
    )
    seen = {r.use: r.n for r in blocks.groupBy("use").agg(F.sum("tokens").alias("n")).collect()}
    learned, left_out = seen.get(LEARNED, 0), seen.get(LEFT_OUT, 0)
    bits = max(0, (sum(seen.values()) // PART_KEYS).bit_length())
    requests = blocks.select("block", "use", "lengths", "words", "stream").mapInArrow(
        _requests(bits), "part bigint, block bigint, use int, keys binary, counts binary"
    )
    answers = stored(
        requests.groupBy("part").applyInPandas(_answer, "block bigint, part bigint, distinct bigint, learned binary, left_out binary"),
        "model-counts",
    )
    distinct = answers.where(F.col("part") % 2 == WORDS).agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]

    def counted(some: DataFrame) -> DataFrame:
        chosen = answers.join(some.select("block"), "block", "left_semi") if some is not blocks else answers
        back = chosen.groupBy("block").agg(F.collect_list(F.struct("part", "learned", "left_out")).alias("answers"))
        return some.select("block", "ids", "lengths", "words", "stream").join(back, "block")

    events = counted(blocks.where(F.col("use") == LEFT_OUT)).mapInArrow(_events(learned), "cell bigint, n bigint")
    events = events.groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").collect()
    weights = mixture(np.array([e.cell for e in events], dtype=np.int64), np.array([e.n for e in events], dtype=float), 1 / (distinct + 1))
    total = learned + left_out
    scored = counted(blocks).mapInArrow(
        _scores(weights, total, distinct), "id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")


def _fold(id_col: str = "doc_id"):
    return F.crc32(F.col(id_col).cast("string")) % 7


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a model learned from six sevenths of them."""
    scored = score_texts(documents(spark, data_dir), _fold() != 2, _fold() == 3)
    return scored.select(
        "doc_id", (_fold() == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
