"""Learned models over the trips, trained and scored with Spark MLlib.

Training uses trips with pickups before 2022-07-01; the four months from
2022-07 to 2022-10 are held out and scored. Features are plain numeric
columns (ids as numbers; trees split on them), assembled into one vector.
Random forests train their trees in parallel across the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.partitioning import spread_by_rows
from cabflow.plans.marts import staged
from cabflow.sources import read_feed

TRAIN_END = "2022-07-01"
HOLDOUT_END = "2022-11-01"
SEED = 7
# Training rows in a partition. A forest keeps them in memory, a few hundred bytes each, and reads them at every level.
ROWS_PER_TASK = 250_000


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def split_by_time(df: DataFrame, ts_col: str) -> tuple[DataFrame, DataFrame]:
    """Training rows before 2022-07-01 and held-out rows from then up to 2022-11-01."""
    train = df.where(F.col(ts_col) < _ts(TRAIN_END))
    test = df.where((F.col(ts_col) >= _ts(TRAIN_END)) & (F.col(ts_col) < _ts(HOLDOUT_END)))
    return train, test


def _num(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(-1.0))


def time_features(ts_col: str) -> list[Column]:
    return [
        F.hour(ts_col).cast("double").alias("f_hour"),
        F.weekday(ts_col).cast("double").alias("f_weekday"),
    ]


def _forest_regressor(label: str) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=40, maxDepth=9, seed=SEED)


def fit_and_score(train: DataFrame, test: DataFrame, features: list[str], estimator) -> DataFrame:
    """Fit ``estimator`` on ``train`` over the named feature columns and score ``test``."""
    train = spread_by_rows(train.select(*features, estimator.getLabelCol()), ROWS_PER_TASK)
    model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), estimator]).fit(train)
    return model.transform(test)


def _hv_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged(spark, data_dir).where((F.col("trip_miles") > 0) & (F.col("trip_time") > 0))
    return s.select(
        "pickup_datetime",
        F.col("PickUp_LocationID").alias("pickup_location_id"),
        F.col("DropOff_LocationID").alias("dropoff_location_id"),
        F.col("trip_miles").cast("double").alias("f_miles"),
        F.col("trip_time").cast("double").alias("f_seconds"),
        _num("PickUp_LocationID").alias("f_pickup"),
        _num("DropOff_LocationID").alias("f_dropoff"),
        *time_features("pickup_datetime"),
        F.col("trip_time").alias("trip_time"),
        F.col("base_passenger_fare").cast("double").alias("fare"),
    )


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted base fare of held-out trips from distance, duration, zones, hour and weekday."""
    usable = _hv_usable(spark, data_dir).where(F.col("fare") > 0)
    train, test = split_by_time(usable, "pickup_datetime")
    features = ["f_miles", "f_seconds", "f_pickup", "f_dropoff", "f_hour", "f_weekday"]
    scored = fit_and_score(train, test, features, _forest_regressor("fare"))
    return scored.select(
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        F.col("fare").alias("actual_fare"),
        F.col("prediction").alias("predicted_fare"),
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted duration in seconds of held-out trips from distance, zones, hour and weekday."""
    usable = _hv_usable(spark, data_dir)
    train, test = split_by_time(usable, "pickup_datetime")
    features = ["f_miles", "f_pickup", "f_dropoff", "f_hour", "f_weekday"]
    scored = fit_and_score(train, test, features, _forest_regressor("f_seconds"))
    return scored.select(
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        F.col("trip_time").alias("actual_seconds"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_seconds"),
    )


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a held-out yellow-taxi trip is tipped, from payment type, fare, distance, zones and time."""
    yellow = read_feed(spark, data_dir, "yellow", False).where((F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    rows = yellow.select(
        "tpep_pickup_datetime",
        F.col("PULocationID").alias("pickup_location_id"),
        "payment_type",
        (F.col("tip_amount") > 0).alias("tipped"),
        (F.col("tip_amount") > 0).cast("double").alias("label"),
        _num("payment_type").alias("f_payment"),
        F.col("fare_amount").alias("f_fare"),
        _num("trip_distance").alias("f_distance"),
        _num("passenger_count").alias("f_passengers"),
        _num("PULocationID").alias("f_pickup"),
        _num("DOLocationID").alias("f_dropoff"),
        *time_features("tpep_pickup_datetime"),
    )
    train, test = split_by_time(rows, "tpep_pickup_datetime")
    features = ["f_payment", "f_fare", "f_distance", "f_passengers", "f_pickup", "f_dropoff", "f_hour", "f_weekday"]
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=8, seed=SEED)
    scored = fit_and_score(train, test, features, forest)
    return scored.select(
        "tpep_pickup_datetime",
        "pickup_location_id",
        "payment_type",
        "tipped",
        vector_to_array("probability")[1].alias("tip_probability"),
    )
