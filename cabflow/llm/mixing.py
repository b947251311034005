"""Mixing sources to target weights by systematic sampling.

Within a source, documents stand in order of size and each adds its expected
number of copies to a running sum that starts at one random offset. A document
is taken once for every whole number that its share of the sum passes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.text import documents, word_count
from cabflow.session import fresh_dir

# Rows of one source and size are numbered in slices of about this many.
ROWS_PER_SLICE = 10_000


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source its size and target, from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn. Together
    they share ``share`` times all sizes by weight; a target stops at ``most`` times its source's
    size and the others take the excess by weight. The level at which the sharing
    settles is found on the sources ordered by how soon they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumns(
        {
            "weight": F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1),
            "limit": F.col("source_size") * F.lit(float(most)),
        }
    )
    whole = Window.partitionBy()
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    later = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(later)
    settled = per_source.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(whole)
    )
    wanted = F.col("level") * F.col("weight")
    return settled.select(
        "source", "source_size", F.when(wanted < F.col("limit"), wanted).otherwise(F.col("limit")).alias("target")
    )


def with_copies(df: DataFrame, id_col: str = "doc_id", seed: int = 17, **sharing) -> DataFrame:
    """Rows of ``df`` (with ``source`` and ``size``) plus ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix takes the row: never more than the limit of
    :func:`source_targets`, rounded up. Numbering rows in order of size keeps the
    words taken from a source within about one document of its target. Null sources form a source of
    their own; rows of size 0 are numbered like others; a source without any words takes none.
    The result depends on ids, sizes, sources and ``seed`` only, so reruns agree.
    Rows repeated whole are numbered one by one. Other columns pass through, but for
    those with a name given here, which are replaced.
    """
    spark = df.sparkSession
    df = df.drop("source_size", "target", "copies", "_slice", "_before", "_rank")
    slices = max(1, math.ceil(df.count() / ROWS_PER_SLICE))
    rows = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(id_col)), F.lit(slices)).cast("int"))

    # Counts by source, size and slice are small beside the rows; stored once, they serve each step below.
    path = fresh_dir(spark, "mix-counts")
    rows.groupBy("source", "size", "_slice").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    running = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    smaller = (
        counts.groupBy("source", "size")
        .agg(F.sum("n").alias("n"))
        .select("source", "size", running(Window.partitionBy("source").orderBy("size")).alias("smaller"))
    )
    within = counts.select(
        "source", "size", "_slice", running(Window.partitionBy("source", "size").orderBy("_slice")).alias("earlier")
    )
    targets = source_targets(counts.select("source", (F.col("size") * F.col("n")).alias("size")), **sharing)
    same = lambda a, b, cols: [a[c].eqNullSafe(b[c]) for c in cols]
    starts = within.join(smaller, same(within, smaller, ["source", "size"])).select(
        within["source"], within["size"], "_slice", (F.col("smaller") + F.col("earlier")).alias("_before")
    )
    starts = starts.join(targets, same(starts, targets, ["source"])).drop(targets["source"])

    order = Window.partitionBy("source", "size", "_slice").orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col))
    ranked = rows.withColumn("_rank", F.row_number().over(order))
    joined = ranked.join(starts, same(ranked, starts, ["source", "size", "_slice"])).drop(
        starts["source"], starts["size"], starts["_slice"]
    )
    each = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    upto = F.col("_before") + F.col("_rank")
    passed = lambda k: F.floor(offset + each * k)
    return joined.withColumn("copies", passed(upto) - passed(upto - 1)).drop("_slice", "_before", "_rank")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    path = fresh_dir(spark, "mix-sizes")
    docs.write.parquet(path)
    mixed = with_copies(spark.read.parquet(path))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
