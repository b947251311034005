"""Secrets in texts, also where they are encoded several times over.

Each text starts a worklist. A layer is searched, then its encoded parts are unwrapped
(URL escapes, Unicode escapes, base64, compressed data) and join the list, until nothing new
turns up. Places found in a decoded layer are mapped back to the text itself.
"""

from __future__ import annotations

import base64
import html
import io
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain, takewhile
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from cabflow.llm.text import documents, free_name, whole

KINDS = ("assign", "access", "hex")
NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}(?:%[0-9A-Fa-f]{2})*|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#[xX]?[0-9A-Fa-f]{1,6};")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
# A further line of wrapped base64, perhaps indented or quoted. In source code the line end is an escape.
NEXT_LINE = re.compile(r"""(?:\r?\n|\r|(?:\\r)?\\n)[\x20\t>]*([A-Za-z0-9+/_-]+={0,2})(?![^\s"'<\\,;)])""")
# Characters of base64 that may also end a prefix, and how compressed data begins in base64.
PREFIX_END = re.compile("[+/]")
PACKED = re.compile("H4sI|KLUv/|e[AFJN]")
# Characters of the shortest secret: "token", a colon and six more.
SHORTEST = 12
# Compressed data is read in pieces of this size. Each is searched with the end of the one before: so many bytes, and all of
# an encoded string that runs on. Only a single string longer than the last figure is searched in parts.
PIECE, OVERLAP, LONGEST_STRING = 4 << 20, 64 << 10, 64 << 20
STRING_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\\r\n"
# So many base64 digits tell whether compressed data begins there.
PROBE = 1024


def search(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of each secret that stands in the text as it is."""
    low = text.lower()
    if any(name in low for name in NAMES):
        for m in ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 6:
                yield m.start(), 0, m.end()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            yield m.start(), 1, m.end()
    for m in HEX.finditer(text):
        yield m.start(), 2, m.end()


Places = list[tuple[int, int]]
Span = Callable[[int, int], tuple[int, int]]


def unescaped(text: str) -> tuple[str, Places] | None:
    """The text with every escape resolved, and which part of ``text`` each of its characters comes from."""
    parts: list[str] = []
    places: Places = []
    at = 0
    for m in ESCAPE.finditer(text):
        found = m.group()
        if found[0] == "%":
            plain = unquote_to_bytes(found).decode("utf-8", "replace")
        elif found[0] == "&":
            plain = html.unescape(found)
        else:
            plain = chr(int(found[2:], 16))
        parts += [text[at : m.start()], plain]
        places += [(i, i + 1) for i in range(at, m.start())]
        cuts = [m.start() + k * len(found) // max(1, len(plain)) for k in range(len(plain) + 1)]
        places += zip(cuts, cuts[1:])
        at = m.end()
    if not parts:
        return None
    parts.append(text[at:])
    return "".join(parts), places + [(i, i + 1) for i in range(at, len(text))]


class Inflated(io.RawIOBase):
    """Content of gzip or zlib data, of all members, up to where it is damaged."""

    def __init__(self, source: io.BufferedReader):
        self.source, self.rest, self.member = source, b"", zlib.decompressobj(47)

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        while True:
            data = self.rest or self.source.read1(1 << 16)
            if self.member.eof:
                self.rest = data.lstrip(b"\0")  # members may be padded
                if not data:
                    return 0
                if self.rest:
                    self.member = zlib.decompressobj(47)
                continue
            try:
                content = self.member.decompress(data, len(into))
            except zlib.error:
                return 0
            self.rest = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if content or not data and not self.member.eof:
                into[: len(content)] = content
                return len(content)


class Unframed(io.RawIOBase):
    """Content of zstandard data, of all frames, up to where it is damaged."""

    def __init__(self, source: io.BufferedReader):
        self.content = zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True)

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        try:
            content = self.content.read1(len(into))
        except zstandard.ZstdError:
            return 0
        into[: len(content)] = content
        return len(content)


class Followed(io.RawIOBase):
    """Bytes already read from a source, and then the rest of it."""

    def __init__(self, head: bytes, source: io.BufferedReader):
        self.head, self.source = io.BytesIO(head), source

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        return self.head.readinto(into) or self.source.readinto(into)


def unpacker(data: bytes) -> Callable[[io.BufferedReader], io.RawIOBase] | None:
    """What reads compressed data that begins like this; nothing for other data."""
    if data[:4] == b"\x28\xb5\x2f\xfd":
        return Unframed
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0:
        try:
            zlib.decompressobj(47).decompress(data[:PROBE], 1)
        except zlib.error:
            return None
        return Inflated
    return None


def unpacked(source: io.RawIOBase) -> Iterator[bytes]:
    """Content of compressed data in overlapping pieces, however often it was compressed; nothing for other data.

    A layer that begins like one around it, over a whole piece, is that layer again: such data unpacks to itself and ends here.
    """
    content = io.BufferedReader(source)
    seen: set[int] = set()
    while unpack := unpacker(head := content.read(PIECE)):
        if hash(head) in seen:
            return
        seen.add(hash(head))
        # A layer read to its end needs those around it no more.
        content = io.BufferedReader(unpack(io.BytesIO(head) if len(head) < PIECE else io.BufferedReader(Followed(head, content))))
    if not seen:
        return
    held = b""
    for piece in takewhile(len, chain([head], iter(lambda: content.read(PIECE), b""))):
        held += piece
        string = len(held.rstrip(STRING_BYTES))
        if string <= OVERLAP and PIECE <= len(held) < LONGEST_STRING:
            continue
        yield held
        string = string if len(held) - string < LONGEST_STRING else len(held)
        held = held[max(0, min(string, len(held) - OVERLAP)) :]
    if held:
        yield held


class Decoded(io.RawIOBase):
    """Data behind base64 digits, decoded as far as it is read."""

    def __init__(self, digits: str, at: int):
        self.digits, self.at = digits, at

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        data = from_base64(self.digits[self.at : self.at + len(into) // 3 * 4])
        self.at += len(into) // 3 * 4
        into[: len(data)] = data
        return len(data)


def from_base64(digits: str) -> bytes:
    """Data behind base64 digits; a last one that makes no byte is left out."""
    digits = digits[: len(digits) - (len(digits) % 4 == 1)]
    return base64.b64decode(digits + "=" * (-len(digits) % 4))


class Run:
    """A base64 string that stands on one line of a text or on several."""

    def __init__(self, text: str, lines: Places):
        self.lines = lines
        self.digits = "".join(text[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
        self.firsts = [0, *accumulate(b - a for a, b in lines[:-1])]

    def place(self, digit: int) -> int:
        line = bisect_right(self.firsts, digit) - 1
        return self.lines[line][0] + digit - self.firsts[line]

    def begins(self) -> set[int]:
        """Digits at which data may begin. A path or a prefix can run into the string, and a word can stand on the line before."""
        return {*self.firsts, *(m.end() for m in PREFIX_END.finditer(self.digits))}

    def layers(self) -> Iterator[tuple[str, Span]]:
        """Texts behind the string. One decoded from each of four digits shows all that is not compressed."""
        begins = self.begins()
        for begin in sorted({b % 4 for b in begins}):
            for text, size, first in readings(from_base64(self.digits[begin:])):
                yield text, partial(self.behind, begin, size, first)

    def packed(self) -> Iterator[tuple[int, Iterator[bytes], tuple[int, int]]]:
        """Compressed data in the string: its first digit, its content and its place. Only its first digits are read for now."""
        for begin in sorted(b for b in self.begins() if PACKED.match(self.digits, b)):
            if unpacker(from_base64(self.digits[begin : begin + PROBE])):
                yield begin, unpacked(Decoded(self.digits, begin)), (self.place(begin), self.lines[-1][1])

    def behind(self, begin: int, size: int, first: int, a: int, b: int) -> tuple[int, int]:
        """The part of the text behind characters ``a`` to ``b`` of a reading."""
        start, end = first + a * size, first + (b - 1) * size + 1
        return self.place(begin + start * 4 // 3), self.place(begin - end * 4 // -3 - 1) + 1


def same_end(one: str, begin: int, other: str, start: int) -> bool:
    """Whether two strings are equal from ``begin`` and ``start`` on; the first characters mostly tell."""
    alike = len(one) - begin == len(other) - start and one[begin : begin + PROBE] == other[start : start + PROBE]
    return alike and one[begin:] == other[start:]


def base64_runs(text: str) -> Iterator[Run]:
    """Each base64 string by itself, and strings on consecutive lines also together.

    Wrapped lines are equally long; only the last may be shorter, and the first of any length, as other text can stand before it.
    """
    joined = 0
    for m in BASE64.finditer(text):
        yield Run(text, [m.span()])
        if m.start() < joined:
            continue
        lines, at, width = [m.span()], m.end(), 0
        while text[at - 1] != "=" and (further := NEXT_LINE.match(text, at)):
            start, end = further.span(1)
            width = width or end - start
            if end - start > width:
                break
            lines.append((start, end))
            at = further.end()
            if end - start < width:
                break
        if len(lines) > 1:
            joined = lines[-1][0] if len(lines) == 2 else at
            yield Run(text, lines)


def readings(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Texts that ``data`` may stand for, with the bytes a character takes and the first byte read.

    Secrets and encodings are ASCII, which Latin-1 shows in UTF-8 text and between any other bytes too.
    Only UTF-16 hides it, with a NUL beside each ASCII character; all others are read as one that no secret holds.
    """
    yield data.decode("latin-1"), 1, 0
    if data.count(0) >= SHORTEST:
        raw = np.frombuffer(data, np.uint8)
        blank = np.pad(raw == 0, 1, constant_values=True)
        text = np.where(blank[:-2] | blank[2:], raw, 128).astype(np.uint8)
        for first in (0, 1):
            yield text[first::2].tobytes().decode("latin-1"), 2, first


def find(text: str) -> list[tuple[int, int, int, int]]:
    """Start, kind, end and layer of all secrets, each place once, with the layer nearest to the text.

    Places count characters of ``text``; for compressed data nothing finer can be said than where all of it stands.
    A layer that has been seen before is not read again, so encodings that contain themselves end too.
    """
    found: dict[tuple[int, int, int], int] = {}
    seen = {text}
    # Each layer, or the pieces of a compressed one, with its depth, what tells the part of the text behind a part
    # of it, and the compressed data around it. Each piece is done with before the next is read.
    work: deque[tuple[str | Iterator[bytes], int, Span, tuple[tuple[str, int], ...]]] = deque([(text, 0, lambda a, b: (a, b), ())])
    while work:
        layer, depth, span, around = work.popleft()
        if not isinstance(layer, str):
            if piece := next(layer, None):
                work.appendleft((layer, depth, span, around))
                work.extendleft((inner, depth, span, around) for inner, _, _ in readings(piece))
            continue

        def add(inner: str, part: Span) -> None:
            item = inner, depth + 1, lambda a, b, span=span: span(*part(a, b)), around
            if around:
                work.appendleft(item)
            elif inner not in seen:
                seen.add(inner)
                work.append(item)

        for a, kind, b in search(layer):
            place = *span(a, b), kind
            found[place] = min(depth, found.get(place, depth))
        if ("%" in layer or "\\" in layer or "&#" in layer) and (plain := unescaped(layer)):
            inner, places = plain
            add(inner, lambda a, b, places=places: (places[a][0], places[b - 1][1]))
        for run in base64_runs(layer):
            for inner, part in run.layers():
                add(inner, part)
            for begin, pieces, (a, b) in run.packed():
                if not any(same_end(run.digits, begin, *outer) for outer in around):
                    place = span(a, b)
                    work.appendleft((pieces, depth + 1, lambda a, b, place=place: place, (*around, (run.digits, begin))))
    return sorted((a, kind, b, depth) for (a, b, kind), depth in found.items())


SECRET = StructType(
    [
        StructField("start", IntegerType()),
        StructField("kind", StringType()),
        StructField("end", IntegerType()),
        StructField("layer", IntegerType()),
    ]
)


def with_secrets(df: DataFrame, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """``df`` with the secrets of each whole text: start, kind, end (exclusive) and layer.

    Layer 0 is the text as it stands; deeper layers were decoded. Null and empty texts hold none.
    Rows stay as they are, repeated ones too; an existing column ``into`` is replaced.
    """
    df = df.drop(into)
    source = free_name(df, "_text")
    schema = StructType([*df.schema.fields, StructField(into, ArrayType(SECRET))])
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("layer", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [{"start": a, "kind": KINDS[k], "end": b, "layer": d} for a, k, b, d in find(text)]
                for text in batch.column(batch.num_columns - 1).to_pylist()
            ]
            columns = [*batch.columns[:-1], pa.array(rows, type=arrow)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], into])

    return df.withColumn(source, whole(F.col(text_col))).mapInArrow(run, schema)


def joined(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the plain ones, and all places."""
    found = with_secrets(documents(spark, data_dir).select("doc_id", "text")).drop("text")
    plain = F.filter("secrets", lambda s: s.layer == 0)
    count = lambda kind: F.size(F.filter("secrets", lambda s: (s.layer == 0) & (s.kind == kind))).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(plain), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
