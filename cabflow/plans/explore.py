"""Approximate summaries and samples of the raw high-volume trips for exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import partition_date
from cabflow.operators.sketches import approx_distinct, approx_quantiles, bernoulli_sample, heavy_hitters
from cabflow.sources import read_feed

# Routes at or above this share of all trips are reported as heavy hitters.
HEAVY_ROUTE_SHARE = 0.005
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20190201


def approx_distinct_bases_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raw dispatching bases active per pickup date ('' counts as a value)."""
    hv = read_feed(spark, data_dir, "fhvhv", with_source_file=False)
    return hv.groupBy(partition_date("pickup_datetime").alias("pickup_date")).agg(
        approx_distinct("dispatching_base_num").alias("active_bases")
    )


def approx_fare_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trip count with approximate median and 90th percentile base fare per pickup zone."""
    hv = read_feed(spark, data_dir, "fhvhv", with_source_file=False).where(F.col("base_passenger_fare").isNotNull())
    q = hv.groupBy(F.col("PULocationID").alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("trips"), approx_quantiles("base_passenger_fare", [0.5, 0.9]).alias("_q")
    )
    return q.select("pickup_location_id", "trips", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup / drop-off pairs carrying at least half a percent of all trips."""
    hv = read_feed(spark, data_dir, "fhvhv", with_source_file=False)
    total = hv.count()
    routes = hv.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).select(
        F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id")
    )
    return heavy_hitters(routes, ["pickup_location_id", "dropoff_location_id"], HEAVY_ROUTE_SHARE, total)


def sample_trips(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each raw trip kept independently with probability ``fraction``, so every monthly file is sampled alike."""
    return bernoulli_sample(read_feed(spark, data_dir, "fhvhv"), fraction, seed)


def sample_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-percent sample of raw trips per monthly file, all 25 columns."""
    return sample_trips(spark, data_dir)


APPROX_TOP_ROUTES_SQL = """
SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, count(*) AS est_trips
FROM hv_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 0.005 * (SELECT count(*) FROM hv_trips)
"""
