"""Zone centrality in the trip flow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.operators.graph import flow_rank
from cabflow.operators.joins import is_small
from cabflow.plans.marts import staged, zones


def zone_flow_edges(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(edges, nodes): trips between known zones per (pickup, drop-off) pair, self-loops included."""
    nodes = zones(spark, data_dir).select(F.col("locationid").alias("id")).distinct()
    known = F.broadcast(nodes) if is_small(nodes) else nodes
    trips = staged(spark, data_dir).select(F.col("PickUp_LocationID").alias("src"), F.col("DropOff_LocationID").alias("dst"))
    inside = trips.join(known.select(F.col("id").alias("src")), "src", "left_semi").join(
        known.select(F.col("id").alias("dst")), "dst", "left_semi"
    )
    edges = inside.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return edges, nodes


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's flow rank and its position (1 = most central, ties to the smaller id)."""
    edges, nodes = zone_flow_edges(spark, data_dir)
    ranks = flow_rank(edges, nodes)
    # The ranking runs over one row per zone, a bounded dimension.
    order = Window.orderBy(F.desc("flow_rank"), F.asc("location_id"))
    named = ranks.select(F.col("id").alias("location_id"), F.col("rank").alias("flow_rank"))
    return named.withColumn("position", F.row_number().over(order).cast("int"))
