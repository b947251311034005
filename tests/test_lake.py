"""Landing-listing and run-log jobs against their SQL statements."""

from __future__ import annotations

import os

import pytest

from cabflow.plans import marts


def test_target_month_example(spark):
    from pyspark.sql import functions as F
    from cabflow.functions import lagged_month

    df = spark.createDataFrame([("2020-01-02 00:00:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    m, y = lagged_month("t", 2)
    row = df.select(m.alias("m"), y.alias("y")).first()
    assert (row.m, row.y) == ("2019-11", "2019")


def test_growth_covers_every_month(spark, small_dir):
    assert marts.month_over_month_growth(spark, small_dir).count() == 4 * 45
