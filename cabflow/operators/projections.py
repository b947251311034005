"""Column selections: per-feed warehouse subsets, dropping dead columns, publishing views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.schemas import FEEDS


def project_feed(df: DataFrame, feed: str) -> DataFrame:
    """The warehouse column subset of a feed: yellow 18, green 19, legacy for-hire 4 columns."""
    return df.select(*FEEDS[feed].kept_columns)


def drop_dead_column(df: DataFrame, name: str, verify: bool = False) -> DataFrame:
    """Drop a column known to be all NULL; with ``verify`` the drop fails if any value is set."""
    if verify and df.where(F.col(name).isNotNull()).limit(1).count():
        raise ValueError(f"column {name} holds values")
    return df.drop(name)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temporary view; nothing is stored or computed."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
