"""Encoding text to SentencePiece BPE ids, and decoding, with a prefix table.

Byte-pair merging has a useful property: every prefix of a word has exactly one
last token, and that token does not depend on what follows. So one pass over a
word fills a table of last tokens. An automaton lists the vocabulary pieces that
end at a position, and the right one is the piece that can stand after the last token of
the prefix before it. Reading the table backwards gives the ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType, StringType

from cabflow.llm.text import documents, free_name, whole

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# Words remembered by a Python worker; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000
# Longer ones are rarely met again; in scripts without blanks a word can be a whole text.
LONGEST_REMEMBERED = 64
# Pairs of tokens of which an encoder remembers whether they can stand side by side.
REMEMBERED_PAIRS = 2_000_000
# Rows encoded or decoded at a time.
BATCH_ROWS = 500
UNKNOWN_TEXT = " ⁇ "


def read_vocabulary(model_path: str) -> list[tuple[str, float, int]]:
    """Piece, score and type of every id of a model file.

    Only models that this module encodes exactly are accepted: BPE with byte fallback,
    text taken as it is, a space put in front, and spaces only at the start of pieces.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as f:
        model.ParseFromString(f.read())
    how, trained = model.normalizer_spec, model.trainer_spec
    inner = any(SPACE in p.piece[1:] and p.piece.strip(SPACE) for p in model.pieces)
    if (
        trained.model_type != 2
        or not trained.byte_fallback
        or how.precompiled_charsmap
        or how.remove_extra_whitespaces
        or not how.add_dummy_prefix
        or inner
    ):
        raise ValueError(f"{model_path} is not a plain BPE model with byte fallback")
    return [(p.piece, p.score, p.type) for p in model.pieces]


class PrefixEncoder:
    """Encodes words of one vocabulary; keeps tables that only depend on the vocabulary."""

    def __init__(self, vocabulary: list[tuple[str, float, int]]):
        self.byte_ids = [0] * 256
        self.runs: dict[int, int] = {}
        self.rank: dict[str, int] = {}
        self.ids: dict[str, int] = {}
        normal = [(score, i, piece) for i, (piece, score, kind) in enumerate(vocabulary) if kind == NORMAL]
        for i, (piece, _, kind) in enumerate(vocabulary):
            if kind == BYTE:
                self.byte_ids[int(piece[3:5], 16)] = i
        for order, (_, i, piece) in enumerate(sorted(normal, key=lambda x: (-x[0], x[1]))):
            if piece.strip(SPACE):
                self.rank[piece] = order
            else:
                self.runs[len(piece)] = i
            self.ids[piece] = i
        # How each piece comes about: its last merge, or None for a single character.
        self.parts: dict[str, tuple[str, str] | None] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in [SPACE, *self.rank]:
            if len(piece) == 1:
                self.parts[piece] = None
            elif (last := self._last_merge(piece)) is not None:
                self.parts[piece] = last
            else:
                continue  # merging never yields this piece
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merging joins last into ``piece``; None if it ends otherwise."""
        parts, never = list(piece), len(self.rank)
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, never) for a, b in zip(parts, parts[1:])]
            k = ranks.index(best := min(ranks))
            if best == never:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], parts[1]

    def _edge(self, piece: str, side: int) -> list[tuple[str, int]]:
        """Tokens that stand at one edge of ``piece`` while it is merged, each with the
        rank of the merge that ends it, from the whole piece down to one character."""
        edge, ends = [(piece, len(self.rank))], piece
        while (parts := self.parts[ends]) is not None:
            edge.append((parts[side], self.rank[ends]))
            ends = parts[side]
        return edge

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart when they are neighbours.

        They grow together if two tokens meet at the boundary whose own merge comes
        before the merges that take either away. Of equal merges the left one is first.
        """
        rights = self._edge(right, 0)
        for a, a_ends in self._edge(left, 1):
            a_starts = self.rank.get(a, -1) if len(a) > 1 else -1
            for b, b_ends in rights:
                b_starts = self.rank.get(b, -1) if len(b) > 1 else -1
                joined = self.rank.get(a + b)
                if joined is not None and joined < a_ends and joined <= b_ends and a_starts < b_ends and b_starts < a_ends:
                    return False
        return True

    def last_tokens(self, word: str) -> list[str]:
        """The last token of every prefix of ``word``; a character outside the vocabulary stands alone."""
        last, fits = list(word), self.fits
        known = [False] * len(word)
        for end, piece in self.automaton.iter(word):
            if known[end]:
                continue
            start = end - len(piece) + 1
            if start:
                pair = (last[start - 1], piece)
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = pair[0] not in self.parts or self._fit(*pair)
                if not fit:
                    continue
            last[end], known[end] = piece, True
        return last

    def encode_word(self, spaced: str) -> list[int]:
        """Ids of a run of spaces (possibly none) and the word after it."""
        word = spaced.lstrip(SPACE)
        spaces = len(spaced) - len(word)
        tokens: list[str] = []
        if word:
            body = SPACE + word if spaces else word
            last, at = self.last_tokens(body), len(body)
            while at:
                tokens.append(last[at - 1])
                at -= len(tokens[-1])
            tokens.reverse()
            spaces -= bool(spaces)
            if tokens[0] == SPACE:
                spaces, tokens = spaces + 1, tokens[1:]
        return self._spaces(spaces) + [i for t in tokens for i in self._ids_of(t)]

    def _spaces(self, n: int) -> list[int]:
        """A run of spaces grows from its left end as long as there are pieces for it.

        All such pieces rank alike, after every other merge. A piece grows by one space, or by what the
        spaces after it have become when there is no piece one longer.
        """
        out: list[int] = []
        while n:
            size = 1
            while size < n:
                step = next((k for k in range(1, n - size + 1) if size + k in self.runs and self._reach(k)), None)
                if step is None:
                    break
                size += step
            out.append(self.runs[size])
            n -= size
        return out

    def _reach(self, k: int) -> bool:
        return all(j in self.runs for j in range(1, k + 1))

    def _ids_of(self, token: str) -> list[int]:
        found = self.ids.get(token)
        return [found] if found is not None else [self.byte_ids[b] for b in token.encode()]


class _Memory(dict):
    """Ids of words seen so far, as the bytes of 32-bit integers."""

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoder.encode_word(word), dtype=np.int32).tobytes()
        if len(self.encoder.fits) > REMEMBERED_PAIRS:
            self.encoder.fits.clear()
        if len(word) <= LONGEST_REMEMBERED and len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids


_MEMORIES: dict[int, _Memory] = {}


def _memory(vocabulary) -> _Memory:
    """This worker's memory for a vocabulary, kept from task to task and emptied when full."""
    key = hash(tuple(vocabulary))
    if key not in _MEMORIES:
        _MEMORIES.clear()
        _MEMORIES[key] = _Memory(PrefixEncoder(vocabulary))
    memory = _MEMORIES[key]
    if len(memory) >= REMEMBERED_WORDS:
        memory.clear()
        memory.encoder.fits.clear()
    return memory


def split_words(text: str) -> list[str]:
    """The text with its leading space, cut before each run of spaces, where no piece reaches across."""
    text = SPACE + text.replace(" ", SPACE)
    words = text.split(SPACE)
    if "" not in words[1:]:
        return [SPACE + w for w in words[1:]]
    out, spaces = [], 0
    for w in words[1:]:
        spaces += 1
        if w:
            out.append(SPACE * spaces + w)
            spaces = 0
    return out + [SPACE * spaces] * bool(spaces)


def decode_ids(ids: list[int], texts: list[bytes], first: list[bytes]) -> str:
    """Text of ``ids``: pieces joined, without the space put in front.

    Bytes that are no UTF-8 become one replacement character each.
    """
    start = next((k for k, i in enumerate(ids) if texts[i]), None)
    if start is None:
        return ""
    whole = first[ids[start]] + b"".join(map(texts.__getitem__, ids[start + 1 :]))
    try:
        return whole.decode()
    except UnicodeDecodeError:
        out, at = [], 0
        while at < len(whole):
            for size in (1, 2, 3, 4):
                try:
                    out.append(whole[at : at + size].decode())
                    break
                except UnicodeDecodeError:
                    continue
            else:
                out.append("�")
                size = 1
            at += size
        return "".join(out)


def piece_texts(vocabulary) -> tuple[list[bytes], list[bytes]]:
    """The bytes that each id stands for, within a text and at its start."""
    texts = []
    for piece, _, kind in vocabulary:
        if kind == BYTE:
            texts.append(bytes([int(piece[3:5], 16)]))
        else:
            texts.append({UNKNOWN: UNKNOWN_TEXT, CONTROL: ""}.get(kind, piece.replace(SPACE, " ")).encode())
    return texts, [t[1:] if kind == NORMAL and t[:1] == b" " else t for t, (_, _, kind) in zip(texts, vocabulary)]


def _short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few rows, as ids and texts of a batch are held side by side."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def _encoded(texts: pa.Array, vocabulary) -> pa.ListArray:
    memory = _memory(vocabulary)
    packed = [b"".join(map(memory.__getitem__, split_words(text))) if text else b"" for text in texts.to_pylist()]
    ends = np.cumsum([0] + [len(p) // 4 for p in packed], dtype=np.int64).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))


def _decoded(ids: pa.ListArray, texts: list[bytes], first: list[bytes]) -> pa.Array:
    values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return pa.array([decode_ids(values[a:b].tolist(), texts, first) for a, b in zip(ends, ends[1:])], type=pa.string())


def encode(df: DataFrame, model_path: str, text_col: str = "text", into: str = "ids", decoded: str | None = None) -> DataFrame:
    """``df`` with the ids of each whole text as an array of integers.

    The ids are those of the sentencepiece library without begin and end marks. A null or
    empty text has none. Rows stay as they are, repeated ones too; an existing column ``into`` is replaced.
    With ``decoded``, a column of that name holds the text that the ids stand for, as ``decode`` gives it.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))
    added = [StructField(into, ArrayType(IntegerType()))] + ([StructField(decoded, StringType())] if decoded else [])
    df = df.drop(*[f.name for f in added])
    source = free_name(df, "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, first = piece_texts(vocabulary.value)
        for batch in _short(batches):
            ids = _encoded(batch.column(batch.num_columns - 1), vocabulary.value)
            columns = [*batch.columns[:-1], ids] + ([_decoded(ids, texts, first)] if decoded else [])
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], *[f.name for f in added]])

    schema = StructType([*df.schema.fields, *added])
    return df.withColumn(source, whole(F.col(text_col))).mapInArrow(run, schema)


def decode(df: DataFrame, model_path: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``df`` with the text that the ids stand for; null or empty ids give an empty text."""
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))
    df = df.drop(into)
    source = free_name(df, "_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, first = piece_texts(vocabulary.value)
        for batch in _short(batches):
            columns = [*batch.columns[:-1], _decoded(batch.column(batch.num_columns - 1), texts, first)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], into])

    schema = StructType([*df.schema.fields, StructField(into, StringType())])
    empty = F.array().cast("array<int>")
    return df.withColumn(source, F.coalesce(F.col(ids_col), empty)).mapInArrow(run, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return encode(docs, default_model(), decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
