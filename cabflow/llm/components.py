"""Connected components of a large graph, in joins that halve paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which ends its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    ``larger`` takes each node's larger neighbours, otherwise its smaller ones and itself.
    """
    if larger:
        edges = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    around = edges.select("node", F.col("low").alias("next"))
    least = around.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("least", "node"))
    joined = around.join(least, "node")
    if larger:
        linked = joined.where("next > node").select(F.col("next").alias("node"), F.col("least").alias("low"))
    else:
        linked = joined.select(F.col("next").alias("node"), F.col("least").alias("low")).union(
            least.select("node", F.col("least").alias("low"))
        )
    return linked.where("low < node").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node with an edge to another.

    ``edges`` has two id columns; direction, repeats and loops do not matter, and edges with a
    null end are left out. Every step is stored in the shared folder, so a lost executor costs one step at most.
    """
    a, b = edges.columns
    edges = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct(),
        "components",
    )
    state = None
    while True:
        edges = stored(_star(_star(edges, larger=True), larger=False), "components")
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if found == state:
            break
        state = found
    return edges.select("node", F.col("low").alias("component")).union(edges.select("low", "low").distinct())
