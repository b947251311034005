"""Guards around partitioning and broadcasting."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabflow.operators.joins import bounded_broadcast, is_small
from cabflow.operators.partitioning import spread_if_narrow


def test_narrow_input_is_spread_and_wide_input_left_alone(spark):
    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread_if_narrow(narrow).rdd.getNumPartitions() == target
    wide = spark.range(0, 1000, 1, target * 2)
    assert spread_if_narrow(wide) is wide
    assert sorted(r.id for r in spread_if_narrow(narrow).collect()) == list(range(100))


def test_broadcast_only_within_the_row_limit(spark):
    dim = spark.range(3).withColumnRenamed("id", "k")
    assert is_small(dim, 3) and not is_small(dim, 2)
    facts = spark.range(10).withColumn("k", F.col("id") % 4)
    hinted = facts.join(bounded_broadcast(dim, 3), "k")
    assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
    assert bounded_broadcast(dim, 2) is dim
