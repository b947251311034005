"""Approximate aggregates and sampling that merge across tasks.

HyperLogLog++ distinct counts and quantile summaries are built per task and
merged in the shuffle, so a hot group costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: Column | str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(c: Column | str, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Mergeable quantile summary; rank error at most 1/accuracy of the group's size."""
    return F.percentile_approx(c, probabilities, accuracy)


def heavy_hitters(df: DataFrame, keys: list[str], min_share: float, total: int | None = None) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    Counts are combined map-side per task, so the shuffle carries one row per
    distinct key and task rather than per row; ``total`` defaults to the row count.
    """
    n = df.count() if total is None else total
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("est_trips"))
    return counts.where(F.col("est_trips") >= F.lit(min_share * n))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a file scan independently with probability ``fraction``.

    A hash of the seed, the file's name and the row's place in it decides, so the same seed and
    files give the same rows, however they are split over tasks.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(1 << 40))
    return df.where(draw < F.lit(int(fraction * (1 << 40))))
