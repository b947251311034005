"""Dimension joins with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def is_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when the dimension has at most ``max_rows`` rows (counts no further)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the dimension is proven small.

    The row count is checked first; a larger dimension is returned unhinted so
    Spark plans a shuffle join (with adaptive skew handling) instead.
    """
    return F.broadcast(dim) if is_small(dim, max_rows) else dim


def zone_names(zones: DataFrame, id_col: str = "locationid") -> DataFrame:
    """The zone dimension reduced to an integer id plus borough and zone name."""
    return zones.select(F.col(id_col).cast("bigint").alias("zone_id"), "borough", "zone")


def attach_zone(
    trips: DataFrame,
    names: DataFrame,
    id_col: str,
    borough_as: str,
    zone_as: str,
    broadcast: bool = True,
) -> DataFrame:
    """Left join on the zone id: a NULL or unknown id keeps the trip with NULL names.

    ``broadcast`` should come from :func:`is_small` on the dimension.
    """
    role = names.select(
        F.col("zone_id").alias(f"_{borough_as}_id"),
        F.col("borough").alias(borough_as),
        F.col("zone").alias(zone_as),
    )
    if broadcast:
        role = F.broadcast(role)
    joined = trips.join(role, trips[id_col] == role[f"_{borough_as}_id"], "left")
    return joined.drop(f"_{borough_as}_id")
