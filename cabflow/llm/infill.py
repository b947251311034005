"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A text is a row of units, each a run of letters or one other character. Two cuts
at units part it into prefix, middle and suffix, which are written in an order
that lets a model learn to fill the gap, with a mark before each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm.text import documents, free_name, whole

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = f"{PREFIX}|{SUFFIX}|{MIDDLE}"

# One match keeps where each repetition of the group ended.
UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
_OTHER = regex.compile(r"[^A-Za-z]")

# Longer texts are matched in parts of about this many characters, since a match remembers every unit.
PART_CHARS = 500_000


def _parts(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of a text that begin and end between units."""
    start = 0
    while len(text) - start > PART_CHARS:
        cut = _OTHER.search(text, start + PART_CHARS)
        if cut is None:
            break
        yield start, cut.start()
        start = cut.start()
    yield start, len(text)


def unit_ends(text: str) -> np.ndarray:
    """Where each unit of a text ends, in code points."""
    ends = [np.array(UNITS.fullmatch(text, start, end).ends(1), dtype=np.int32) for start, end in _parts(text)]
    return ends[0] if len(ends) == 1 else np.concatenate(ends)


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in ("n", "low", "high")]))
def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Number of units, and the smaller and larger cut that two random numbers choose."""
    for texts, first, second in batches:
        found = []
        for text, a, b in zip(texts, first, second):
            ends = unit_ends(text)
            n = len(ends)
            low, high = sorted((a % (n + 1), b % (n + 1)))
            found.append((n, int(ends[low - 1]) if low else 0, int(ends[high - 1]) if high else 0))
        yield pd.DataFrame(found, columns=["n", "low", "high"])


def _draw(id_col: str, k: int) -> Column:
    """The ``k``-th of eight random numbers below 2**32 that belong to an id."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("bigint")


def move_middles(
    df: DataFrame, text_col: str = "text", id_col: str = "doc_id", moved: int = 90, suffix_first: int = 20
) -> DataFrame:
    """Every row of ``df`` with ``output``, ``form``, ``n``, ``prefix_chars`` and ``middle_chars``.

    Of 100 texts about ``moved`` are rearranged, and of those about ``suffix_first`` put the suffix
    first (form ``spm``), the others the prefix (``psm``). The rest stay as they are (``plain``), as do empty
    texts and those that hold a mark already, so that every output can be read back. Choices
    depend on the id alone: reruns agree, and rows with equal ids are cut alike. A null text counts as
    empty, a null id as an empty one. ``n`` is the number of units; the lengths are in
    code points, null for plain texts. Input columns that have one of the five names are replaced.
    """
    text = free_name(df, "_whole")
    cuts = free_name(df, "_cuts")
    df = df.drop("output", "form", "n", "prefix_chars", "middle_chars")
    low, high = F.col(f"{cuts}.low").cast("int"), F.col(f"{cuts}.high").cast("int")
    plain = (F.col(text) == "") | F.col(text).rlike(_MARK) | (_draw(id_col, 3) % 100 >= moved)
    rest = F.lit(2**31 - 1)
    prefix = F.substring(text, F.lit(1), low)
    middle = F.substring(text, low + 1, high - low)
    suffix = F.substring(text, high + 1, rest)
    form = F.when(plain, "plain").when(_draw(id_col, 4) % 100 < suffix_first, "spm").otherwise("psm")
    rows = df.withColumn(text, whole(F.col(text_col)))
    rows = rows.withColumn(cuts, _cuts(text, _draw(id_col, 1), _draw(id_col, 2))).withColumn("form", form)
    is_plain = F.col("form") == "plain"
    output = (
        F.when(is_plain, F.col(text))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    return rows.select(
        *df.columns,
        output.alias("output"),
        "form",
        F.col(f"{cuts}.n").alias("n"),
        F.when(~is_plain, low.cast("bigint")).alias("prefix_chars"),
        F.when(~is_plain, (high - low).cast("bigint")).alias("middle_chars"),
    )


def original(output: Column, form: Column) -> Column:
    """The text that an output of :func:`move_middles` was made from."""
    part = F.split(output, _MARK)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(part[1], part[3], part[2]))
        .otherwise(F.concat(part[2], part[3], part[1]))
    )


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was rearranged, with checksums of the outcome and of the text restored from it."""
    docs = move_middles(documents(spark, data_dir).select("doc_id", "text"))
    digest = lambda text: F.sha2(text, 256)
    return docs.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(original(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
