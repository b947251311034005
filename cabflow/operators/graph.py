"""Rank of nodes in a weighted flow graph (PageRank with dangling-node redistribution).

Edge weights are aggregated from the data by Spark; the graph then has one
row per node pair with traffic, bounded by the square of the node count.
Each power-iteration step joins the transition table with the current ranks
(broadcast when the node count is small) and sums per destination. The rank
table is checkpointed into the shared checkpoint folder after every step, so
the plan never grows, and one action per step reads the largest relative
change and the rank held by dangling nodes, which the next step spreads
evenly over all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.joins import BROADCAST_ROW_LIMIT
from cabflow.session import shared_root


def flow_rank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
    max_iter: int = 500,
) -> DataFrame:
    """Fixpoint of r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + dangling/N).

    ``edges`` has (src, dst, w); ``nodes`` has (id) and must contain every
    endpoint. Dangling nodes have no outgoing weight. Iterates until the
    largest relative change of a step is below ``tol`` and raises if that takes more than ``max_iter`` steps; the remaining error is
    then below tol * d / (1 - d). Returns (id, rank) with ranks summing to 1.
    """
    shared_root(edges.sparkSession)
    edges = edges.checkpoint()
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    transitions = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")).checkpoint()
    members = (
        nodes.join(out.select(F.col("src").alias("id"), F.lit(False).alias("_has_out")), "id", "left")
        .select("id", F.col("_has_out").isNull().alias("dangling"))
        .checkpoint()
    )
    ranks = members.select("id", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0)))).first()[0]
    base = (1.0 - damping) / n
    small = n <= BROADCAST_ROW_LIMIT
    for _ in range(max_iter):
        current = ranks.select(F.col("id").alias("src"), "rank")
        inflow = (
            transitions.join(F.broadcast(current) if small else current, "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("_in"))
        )
        spread = F.lit(dangling_mass / n)
        ranks = (
            ranks.select("id", "dangling", F.col("rank").alias("_prev"))
            .join(inflow, "id", "left")
            .select(
                "id",
                "dangling",
                "_prev",
                (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + spread)).alias("rank"),
            )
            .checkpoint()
        )
        stats = ranks.agg(
            F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank")).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("mass"),
        ).first()
        dangling_mass = stats.mass
        ranks = ranks.drop("_prev")
        if stats.delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats.delta:.2g} after {max_iter} steps")
    return ranks.select("id", "rank")
