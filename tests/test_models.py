"""Held-out accuracy of the learned models at the 0.01 scale."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from cabflow.plans import marts, models


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _holdout_rows(spark, d, label_filter):
    s = marts.staged(spark, d).where(label_filter)
    return models.split_by_time(s, "pickup_datetime")


def test_fare_model_beats_median_baseline(spark, mid_dir):
    out = models.fare_model(spark, mid_dir)
    usable = (F.col("base_passenger_fare") > 0) & (F.col("trip_miles") > 0) & (F.col("trip_time") > 0)
    train, test = _holdout_rows(spark, mid_dir, usable)
    assert out.count() == test.count()
    median = train.select(F.col("base_passenger_fare").cast("double").alias("y")).approxQuantile("y", [0.5], 0.0)[0]
    mae = out.select(F.avg(F.abs(F.col("actual_fare") - F.col("predicted_fare")))).first()[0]
    base = out.select(F.avg(F.abs(F.col("actual_fare") - F.lit(median)))).first()[0]
    assert mae <= 0.4 * base
    assert out.where(F.isnan("predicted_fare") | F.col("predicted_fare").isNull()).count() == 0


def test_duration_model_beats_median_baseline(spark, mid_dir):
    out = models.trip_duration_model(spark, mid_dir)
    usable = (F.col("trip_miles") > 0) & (F.col("trip_time") > 0)
    train, test = _holdout_rows(spark, mid_dir, usable)
    assert out.count() == test.count()
    median = train.select(F.col("trip_time").cast("double").alias("y")).approxQuantile("y", [0.5], 0.0)[0]
    mae = out.select(F.avg(F.abs(F.col("actual_seconds") - F.col("predicted_seconds")))).first()[0]
    base = out.select(F.avg(F.abs(F.col("actual_seconds") - F.lit(median)))).first()[0]
    assert mae <= 0.7 * base
    assert out.where(F.col("predicted_seconds") < 0).count() == 0


def test_tip_model_ranks_tipped_trips_first(spark, mid_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    out = models.tip_propensity_model(spark, mid_dir)
    scored = out.select(F.col("tipped").cast("double").alias("label"), F.col("tip_probability").alias("rawPrediction"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    assert auc >= 0.75
    assert out.where((F.col("tip_probability") < 0) | (F.col("tip_probability") > 1)).count() == 0


def test_training_rows_are_dealt_over_tasks_of_bounded_size(spark, monkeypatch):
    sizes = []

    class Watched(RandomForestRegressor):
        def _fit(self, dataset):
            sizes.extend(dataset.rdd.glom().map(len).collect())
            return super()._fit(dataset)

    monkeypatch.setattr(models, "ROWS_PER_TASK", 100)
    rows = spark.range(3000).select(F.col("id").cast("double").alias("x"), (F.col("id") * 2.0).alias("y")).coalesce(1)
    scored = models.fit_and_score(rows, rows, ["x"], Watched(labelCol="y", numTrees=2, maxDepth=3, seed=1))
    assert scored.count() == 3000
    assert sum(sizes) == 3000 and max(sizes) <= 120
