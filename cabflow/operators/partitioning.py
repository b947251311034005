"""Spreading rows over the cluster before heavy work."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's parallelism when the scan yields fewer partitions.

    A large input already arrives in more splits than there are cores and is
    returned unchanged (no shuffle); a small file read as one split is spread
    so that hashing, casting and encoding run on every core.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def spread_by_rows(df: DataFrame, most: int) -> DataFrame:
    """Deal the rows evenly over partitions of about ``most`` rows or fewer, whatever files they come from.

    A table of up to ``most`` rows is returned unchanged. For work that keeps a partition's rows and
    reads them again and again.
    """
    rows = df.count()
    if rows <= most:
        return df
    return df.repartition(max(math.ceil(rows / most), df.sparkSession.sparkContext.defaultParallelism))
