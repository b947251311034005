"""Packing tokenized documents into as few training sequences of one length as possible.

Pieces are dealt into partitions of bounded size, and each is packed best fit
decreasing. Dual-feasible functions give a number of sequences that no packing can beat. A
partition that needs more exchanges its loosely filled sequences with others, and they are packed again.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.components import stored
from cabflow.llm.text import documents, whole

CAPACITY = 2048

# Pieces packed together by one task.
PIECES_PER_PART = 20_000

# Rounding functions tried for the bound.
ROUNDINGS = 60

# A worker remembers the ids of this many words, up to this length.
WORDS_KEPT, LONGEST_KEPT = 600_000, 64


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers.

    The tokenizer splits at blanks and between letters and signs, and lowers case, so a word's
    ids follow from those of its letters and of the signs after them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        body = word.rstrip(string.punctuation)
        if any(t in word for t in self.special):
            ids = self._encode(word)
        elif body and body != word:
            ids = self[body] + self[word[len(body) :]]
        elif word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        else:
            ids = self._encode(word)
        if len(self) < WORDS_KEPT and len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids


@cache
def remembered_words(path: str) -> WordIds:
    """The words of a tokenizer that this worker has met, in all its tasks."""
    return WordIds(path)


def token_ids(text: str, words: WordIds) -> bytes:
    """Ids of a text and then id 0, which ends a document."""
    for blank in "\n\t\r":
        text = text.replace(blank, " ")
    return b"".join(map(words.__getitem__, text.split(" "))) + bytes(4)


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    text_col: str = "text",
    id_col: str = "doc_id",
    capacity: int = CAPACITY,
    with_ids: bool = True,
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: the id, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    ``tokenizer`` is the path of a tokenizer file that splits texts at blanks and lowers case. Id 0 ends each
    document, so an empty or null text is one piece of one token. Only documents longer
    than ``capacity`` are cut. Rows are taken one by one, also those with equal or null ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered_words(tokenizer)
        for batch in batches:
            of, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                found = memoryview(token_ids(text.as_py(), words))
                for k, at in enumerate(range(0, len(found), 4 * capacity)):
                    part = found[at : at + 4 * capacity]
                    of.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, dtype="<i4"))
            columns = {
                id_col: batch.column(0).take(pa.array(of, pa.int64())),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = docs.select(F.col(id_col), whole(F.col(text_col)).alias("_whole"))
    return texts.mapInArrow(cut, schema + (", ids array<int>" if with_ids else ""))


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences below which no packing exists; ``counts[x]`` pieces have length ``x``.

    A dual-feasible function changes lengths so that whatever fitted into a sequence still
    does. The changed lengths then add up to a bound, and the best of many functions counts.
    """
    counts = counts.astype(np.int64)
    size = np.arange(capacity + 1)
    n, total = np.cumsum(counts), np.cumsum(counts * size)
    # Leave out pieces shorter than e and count those longer than capacity - e as whole sequences.
    e = np.arange(capacity // 2 + 1)
    longer = n[-1] - n[capacity - e]
    between = total[capacity - e] - np.where(e > 0, total[e - 1], 0)
    best = int(np.max(-(-(longer * capacity + between) // capacity)))
    # Round lengths down to multiples of 1 / k of a sequence.
    for k in range(1, ROUNDINGS):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-int(np.dot(counts, value)) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit decreasing: the sequence of each piece, its place there, and what every sequence has left.

    Bit ``r`` of ``rooms`` says whether a sequence with ``r`` free places exists, so the tightest fit is the lowest
    bit from the piece's length on.
    """
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, free = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        free[at] = room = room - length
        if room:
            with_room[room].append(at)
            rooms |= 1 << room
    return sequence, offset, np.array(free, dtype=np.int64)


def _packed(pieces: DataFrame, capacity: int, turn: int) -> DataFrame:
    """Pieces dealt into parts and packed there, with ``_loose`` for sequences to be packed again."""
    parts = max(1, -(-pieces.count() // PIECES_PER_PART))
    dealt = pieces.drop("sequence_id", "offset", "_loose").withColumn("_part", F.floor(F.rand(turn) * parts))

    def pack_part(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = np.asarray(table["length"].fill_null(0))
        if lengths.max() > capacity:
            raise ValueError(f"a piece is longer than {capacity}")
        sequence, offset, free = best_fit(lengths, capacity)
        if len(free) > least_sequences(np.bincount(lengths, minlength=capacity + 1), capacity):
            loose = free > 0
        else:
            # No packing of this part is better; its emptiest sequence may still join those of other parts.
            loose = np.arange(len(free)) == np.argmax(free)
        first = (turn << 52) + (key[0].as_py() << 24)
        return (
            table.drop_columns(["_part"])
            .append_column("sequence_id", pa.array(first + sequence))
            .append_column("offset", pa.array(offset))
            .append_column("_loose", pa.array(loose[sequence]))
        )

    schema = dealt.drop("_part").withColumns(
        {"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint"), "_loose": F.lit(True)}
    ).schema
    return stored(dealt.groupBy("_part").applyInArrow(pack_part, schema), "packed")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Every row of ``pieces`` with its ``sequence_id`` and its ``offset`` there, without gaps from 0.

    ``length`` must be at most ``capacity``; null counts as 0. Any other columns pass through, but for
    ``sequence_id`` and ``offset``, which are replaced. Loose sequences are
    exchanged and packed again for as long as that saves any. An empty table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    latest = _packed(pieces, capacity, 0)
    settled = latest.where("not _loose")
    loose = latest.where("_loose")
    sequences = lambda df: df.where("offset = 0 and length > 0").count()
    before = sequences(loose)
    for turn in count(1):
        lengths = loose.groupBy("length").count().collect()
        if not lengths:
            break
        counts = np.zeros(capacity + 1, dtype=np.int64)
        for r in lengths:
            counts[r.length or 0] += r["count"]
        if before <= least_sequences(counts, capacity):
            break
        again = _packed(loose, capacity, turn)
        after = sequences(again)
        if after >= before:
            break
        settled = settled.union(again.where("not _loose"))
        loose = again.where("_loose")
        before = sequences(loose)
    return settled.union(loose).drop("_loose")


def joined(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and the ``ids`` of each whole sequence, from packed pieces with ``ids``."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(in_order, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    pieces = token_pieces(documents(spark, data_dir), default_tokenizer(), with_ids=False)
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
