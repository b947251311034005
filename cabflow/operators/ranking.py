"""Ranking and exact percentiles that stay safe under skewed keys.

Windows here always run over rows that were aggregated first (one row per
group and value), so a hot key never gathers its raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` (a total order), numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def nearest_rank_percentiles(
    df: DataFrame,
    group: list[str],
    value: str,
    percents: dict[str, int],
) -> DataFrame:
    """Exact nearest-rank percentiles of an integer-valued column per group.

    For each name and percent p in ``percents`` the result holds the smallest
    value v such that at least p% of the group's values are at most v. Values
    are first counted per (group, value) with a map-side combine; the running
    count then runs over those distinct values only. Also returns ``n`` (rows)
    and ``value_sum`` (exact sum of the values) per group.
    """
    return counted_percentiles(df.withColumn("_one", F.lit(1)), group, value, "_one", percents)


def counted_percentiles(df: DataFrame, group: list[str], value: str, times: str, percents: dict[str, int]) -> DataFrame:
    """As :func:`nearest_rank_percentiles`, with each row standing for as many values as the column ``times`` says."""
    hist = df.groupBy(*group, value).agg(F.sum(times).alias("_n"))
    running = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    hist = hist.withColumn("_cum", F.sum("_n").over(running)).withColumn("_total", F.sum("_n").over(whole))
    aggs = [F.sum("_n").alias("n"), F.sum(F.col(value) * F.col("_n")).alias("value_sum")]
    for name, pct in percents.items():
        reached = F.col("_cum") * 100 >= F.col("_total") * pct
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return hist.groupBy(*group).agg(*aggs)
