"""What each document filter removes by itself, in any order, and as its fair share.

Filters overlap, so how much one removes depends on those before it. The rows that every
coalition of filters removes are tabulated once. Differences of coalitions
then tell what each step of an order removes, and a least-squares fit over all coalitions gives each
filter's Shapley value.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.text import documents, whole

FILTERS = "ABCDE"
BLANKS = r"[\x20\x09-\x0D]+"
COUNTS = ["documents", "good", "toxic"]


def _solved(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solutions of a system of linear equations for several right-hand sides at once."""
    rows = [m + r for m, r in zip(matrix, right)]
    n = len(rows)
    for k in range(n):
        pivot = next(i for i in range(k, n) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i in range(n):
            if i != k and rows[i][k]:
                rows[i] = [x - rows[i][k] * y for x, y in zip(rows[i], rows[k])]
    return [r[n:] for r in rows]


def shapley_weights(filters: int) -> list[list[int]]:
    """For each filter the weight of every coalition's removals in its Shapley value, times the number of orders.

    The values are the additive model that fits the removals of all coalitions best under the
    Shapley kernel, while adding up to the removals of all filters. The normal equations, with one multiplier
    for that constraint, are solved in exact fractions. They are linear in
    the removals, so one solution serves every table.
    """
    full = 2**filters - 1
    normal = [[Fraction(0)] * (filters + 1) for _ in range(filters + 1)]
    right = [[Fraction(0)] * (full + 1) for _ in range(filters + 1)]
    for coalition in range(1, full):
        members = [i for i in range(filters) if coalition >> i & 1]
        size = len(members)
        kernel = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
        for i in members:
            right[i][coalition] += kernel
            for j in members:
                normal[i][j] += kernel
    for i in range(filters):
        normal[i][filters] = normal[filters][i] = Fraction(1)
    right[filters][full] = Fraction(1)
    weights = [[w * factorial(filters) for w in row] for row in _solved(normal, right)[:filters]]
    return [[int(w) for w in row] for row in weights]


def _steps(filters: str) -> Column:
    """Every step of every order: its filter, and the coalitions before and after it."""
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for k, i in enumerate(order):
            after = before | 1 << i
            steps.append({"filter_order": "".join(filters[j] for j in order), "step": k + 1, "i": i, "before": before, "after": after})
            before = after
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,i:int,before:int,after:int>>")


def audit(tally: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from a ``tally`` of what documents fail.

    ``tally`` has ``part``, ``failed`` (bit ``i`` set if the ``i``-th filter fails) and the numbers
    of such ``documents``, of ``good`` and of ``toxic`` ones; it may hold several rows of a kind. Each row tells how many documents of the part
    the step leaves (``kept``) and removes (``removed``), how many failing ones were gone already
    (``redundant``), how many fail no other filter (``unique_fails``), how many good and toxic ones it
    removes, and its filter's ``shapley``: what it removes, summed over all orders. The number of rows a part
    grows with the factorial of the number of filters. An empty tally gives an empty result.
    """
    full = 2 ** len(filters) - 1
    each = tally.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS])
    removed = (
        each.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(full))))
        .groupBy("part", "coalition")
        .agg(
            F.sum("documents").alias("total"),
            *[F.sum(F.when(F.col("failed").bitwiseAND(F.col("coalition")) != 0, F.col(c)).otherwise(0)).alias(c) for c in COUNTS],
        )
    )
    table = F.array_sort(F.collect_list(F.struct("coalition", *COUNTS)))
    per_part = removed.groupBy("part").agg(F.first("total").alias("total"), table.alias("by"))
    shares = [
        F.aggregate(
            F.zip_with("by", F.array(*[F.lit(w) for w in weights]), lambda v, w: v["documents"] * w),
            F.lit(0).cast("bigint"),
            lambda a, b: a + b,
        )
        for weights in shapley_weights(len(filters))
    ]
    steps = per_part.withColumn("shares", F.array(*shares)).select("*", F.inline(_steps(filters)))
    gone = lambda coalition, c="documents": F.get("by", coalition)[c]
    own = F.lit(1)
    for i in range(1, len(filters)):
        own = F.when(F.col("i") == i, 1 << i).otherwise(own)
    step_removes = lambda c: gone(F.col("after"), c) - gone(F.col("before"), c)
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - gone(F.col("after"))).alias("kept"),
        step_removes("documents").alias("removed"),
        (gone(own) - step_removes("documents")).alias("redundant"),
        (gone(F.lit(full)) - gone(F.lit(full) - own)).alias("unique_fails"),
        step_removes("good").alias("good_lost"),
        step_removes("toxic").alias("toxic_lost"),
        F.get("shares", F.col("i")).alias("shapley"),
    )


def failed_filters(text: Column, words: Column) -> Column:
    """Bits of the filters that a text fails by itself; ``words`` may hold empty strings at its ends.

    A: under 100 words. B: under 80% of the words are distinct. C: over 10% of the characters are
    capitals A to Z. D: it holds one of ``#$%&*|``.
    """
    blank = F.lit("")
    n = F.size(words) - F.size(F.filter(words, lambda w: w == blank))
    distinct = F.size(F.array_remove(F.array_distinct(words), ""))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [n < 100, 100 * distinct < 80 * n, 100 * capitals > 10 * F.char_length(text), text.rlike(r"[#$%&*|]")]
    return sum(F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails))


def failure_tally(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """Documents counted by part and by the filters they fail, for :func:`audit`.

    Besides the filters of :func:`failed_filters`, E removes texts that a document with a smaller
    ``doc_id`` has too, in whatever part. Null texts and parts count as empty. Of rows
    with the smallest id of a text, one passes E; a row without an id passes only if no other has its text. Where labels conflict, the
    larger counts. Equal texts are counted before they meet, so a text that very many documents share is no burden.
    """
    marked = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    text = whole(F.col("text"))
    checked = (
        docs.select("doc_id", F.coalesce(part_col, F.lit("")).alias("part"), text.alias("text"))
        .withColumn("words", F.split("text", BLANKS))
        .select(
            "doc_id",
            "part",
            failed_filters(F.col("text"), F.col("words")).alias("failed"),
            F.unhex(F.sha2("text", 256)).alias("same"),
        )
    )
    known = marked.where("good = 1 or toxic = 1")
    counted = (
        checked.join(known, "doc_id", "left")
        .groupBy("same", "part", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    )
    is_first = F.row_number().over(Window.partitionBy("same").orderBy(F.col("first").asc_nulls_last())) == 1
    firsts = counted.withColumn("passing", is_first.cast("int"))
    groups = F.array(
        F.struct(F.col("failed").alias("failed"), F.col("passing").cast("bigint").alias("documents")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("passing")).alias("documents")),
    )
    return (
        firsts.select("part", "good", "toxic", F.inline(groups))
        .where("documents > 0")
        .select("part", "failed", "documents", *[(F.col(c) * F.col("documents")).alias(c) for c in ("good", "toxic")])
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in every order, by language."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return audit(failure_tally(documents(spark, data_dir), labels))
